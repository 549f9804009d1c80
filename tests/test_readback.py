"""Read-backs of stored results and of the fact table."""

from __future__ import annotations

import datetime as dt

import pytest

from playpulse import queries
from playpulse.operators import readback
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name,sql", [
    ("latest_day_metrics", readback.LATEST_DAY_METRICS_SQL),
    ("recent_day_metrics", readback.RECENT_DAY_METRICS_SQL),
    ("recent_top_movies", readback.RECENT_TOP_MOVIES_SQL),
    ("recent_retention", readback.RECENT_RETENTION_SQL),
    ("list_daily_metrics", readback.LIST_DAILY_METRICS_SQL),
    ("recent_events", readback.RECENT_EVENTS_SQL),
])
def test_matches_duckdb(spark, tables_root, name, sql):
    tables = f"{tables_root}/odd"
    df = getattr(queries, name)(spark, tables)
    exp = duck(tables).execute(sql).fetchdf().to_dict("records")
    if name == "latest_day_metrics":
        df, exp = df.drop("dau", "avg_view_time", "view_started", "view_finished", "conversion"), exp
    assert_same_rows(df, exp)


def test_read_top_movies_per_day(spark, tables_root):
    tables = f"{tables_root}/odd"
    stored = queries.read_table(spark, tables, "stored_top_movies")
    days = [r[0] for r in stored.select("date").distinct().collect()]
    for day in days[:5]:
        got = readback.read_top_movies(stored, day).collect()
        rows = sorted((r for r in stored.where(stored.date == day).collect()),
                      key=lambda r: (-r["views"], r["movie_id"]))[:10]
        assert [(r["rank"], r["movie_id"], r["views"]) for r in got] == \
            [(i + 1, r["movie_id"], r["views"]) for i, r in enumerate(rows)]


def test_retention_curve_in_offset_order(spark, tables_root):
    stored = queries.read_table(spark, f"{tables_root}/odd", "stored_retention")
    day = stored.first()["cohort_date"]
    offsets = [r["days_since"] for r in readback.read_retention_curve(stored, day).collect()]
    assert offsets == sorted(offsets) and offsets
    assert readback.read_retention_curve(stored, dt.date(1999, 1, 1)).count() == 0


def test_duplicates_match_duckdb(spark, tables_root):
    from playpulse.operators.audit import DUPLICATE_EVENT_IDS_SQL
    tables = f"{tables_root}/odd"
    assert_same_rows(queries.duplicate_event_ids(spark, tables),
                     duck(tables).execute(DUPLICATE_EVENT_IDS_SQL).fetchdf().to_dict("records"))
