"""Shared fixtures: one local Spark session, the test tables folder, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

from playpulse.session import build_session

PROJECT_TABLES = ["raw_events", "event_requests", "topic_messages", "session_seeds", "stored_day_metrics",
                  "stored_top_movies", "stored_retention", "stored_metrics"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_root() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", "playpulse-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    import decimal
    import pandas as pd
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def as_rows(records, cols):
    rows = [tuple(norm(r[c]) for c in cols) for r in records]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(df, expected_records, drop=("computed_at",)):
    cols = [c for c in df.columns if c not in drop]
    got = as_rows([r.asDict() for r in df.collect()], cols)
    exp = as_rows(expected_records, cols)
    assert got == exp, f"{len(got)} vs {len(exp)} rows; first differences: " \
                       f"{[r for r in got if r not in set(exp)][:3]} / {[r for r in exp if r not in set(got)][:3]}"
