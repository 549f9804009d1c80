"""Physical plans: pruning, pushdown, partial aggregation, top-k limits, no Python evaluation."""

from __future__ import annotations

import datetime as dt

from playpulse import queries

D = dt.date


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reaches_the_scan(spark, tables_root):
    text = plan(queries.day_metrics(spark, f"{tables_root}/sf0.001", (D(2026, 3, 1), D(2026, 3, 7))))
    assert "GreaterThanOrEqual(timestamp_ms,1772323200000)" in text
    assert "LessThan(timestamp_ms,1772928000000)" in text
    assert "partial_count" in text


def test_top_movies_limits_before_the_shuffle(spark, tables_root):
    df = queries.top_movies_daily(spark, f"{tables_root}/sf0.001")
    df.collect()
    text = plan(df)
    assert "WindowGroupLimit" in text


def test_retention_is_one_exchange_of_events(spark, tables_root):
    text = plan(queries.retention_cohorts(spark, f"{tables_root}/sf0.001"))
    assert "partial_collect_set" in text
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_column_pruning(spark, tables_root):
    text = plan(queries.daily_active_users(spark, f"{tables_root}/sf0.001"))
    assert "ReadSchema: struct<user_id:string,timestamp_ms:bigint>" in text
