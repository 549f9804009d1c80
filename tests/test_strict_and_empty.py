"""Text after a JSON object, jobs that run twice, tables without rows, and hot users."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playpulse import queries
from playpulse.operators import metrics, readback
from playpulse.schemas import EVENT_REQUESTS
from tests.events_fixture import rows

NOW = dt.datetime(2026, 4, 28, 12, tzinfo=dt.timezone.utc)
GOOD = ['{"user_id":"u"}', ' {"user_id":"a","user_id":"u"}\n', '{"user_id":"u","_end":5}', '{"user_id":"u","x":{"y":[1]}}']
# Made-up bodies with something besides the one object.
BAD = ['{"user_id":"u"} xyz', '{"user_id":"u"}{"user_id":"v"}', '{"user_id":"u"},{"_end":1}', '{"user_id":"u"}]',
       '{"user_id":"u"}, "x": 1', '{"user_id":"u"},', '[{"user_id":"u"}]', '{"user_id":"u"', "", " ", "null", "5"]
ACCEPTED = ('{"user_id":"u","event_type":"SEARCHED","device_type":"TV","timestamp":"2026-04-24T12:00:00Z"}')


def requests(spark, bodies):
    return spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)], EVENT_REQUESTS)


def test_long_metrics_are_numbered_across_days(spark):
    day = dt.date(2026, 4, 1)
    stored = spark.createDataFrame([(day, "b", None), (None, "a", None), (dt.date(2026, 4, 2), "z", None), (day, "a", None)],
                                   "date date, metric_name string, metric_value decimal(18,6)")
    listed = readback.list_daily_metrics(stored.withColumn("computed_at", F.lit(NOW))).orderBy("rank").collect()
    assert [(r["rank"], r["metric_name"]) for r in listed] == [(1, "z"), (2, "a"), (3, "b"), (4, "a")]


def test_a_hot_user_is_split(spark, tables_root, tmp_path):
    # Spark splits a partition between the outputs of several tasks, so the events need several files.
    spark.read.parquet(f"{tables_root}/sf0.01/raw_events.parquet").repartition(8).write.parquet(f"{tmp_path}/raw_events.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        activity = queries.cohort_activity(spark, str(tmp_path))
        activity.collect()
        assert "skew=true" in activity._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
