"""The metric store and refresh jobs: replacement, clearing, merging, repeatability."""

from __future__ import annotations

import datetime as dt

from playpulse import queries
from playpulse.operators import longform, metrics, ranking, retention
from playpulse.plans import refresh
from tests.conftest import assert_same_rows, duck
from tests.events_fixture import  frame

D = dt.date


def test_long_metrics_match_duckdb(spark, tables_root):
    tables = f"{tables_root}/odd"
    con = duck(tables)
    for name, sql in [("scalar_metrics_long", longform.SCALAR_METRICS_LONG_SQL),
                      ("retention_metrics_long", longform.RETENTION_METRICS_LONG_SQL),
                      ("top_movie_metrics_long", longform.TOP_MOVIE_METRICS_LONG_SQL),
                      ("daily_metrics", longform.DAILY_METRICS_SQL)]:
        assert_same_rows(getattr(queries, name)(spark, tables), con.execute(sql).fetchdf().to_dict("records"))


def test_export_limits_flag_long_names(spark):
    long_id = "m" * 120
    events = frame(spark, [("x1", "u1", long_id, "VIEW_STARTED", 1772400000000, 0)])
    problems = longform.check_export_limits(longform.long_metrics_doubles(
        metrics.day_metrics(events), ranking.top_movies_daily(events), retention.retention_cohorts(events))).collect()
    assert [(r["problem"], r["length"]) for r in problems] == [("name_too_long", 136)]
