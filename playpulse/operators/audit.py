"""Audits of the fact table, which holds redelivered events, and of stored metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.operators.longform import DAILY_METRICS_SQL
from playpulse.schemas import WIRE_COLUMNS


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids stored more than once, and whether all their copies are identical.

    A plain count finds the repeated ids first, so only their rows are compared.
    Identity is checked as "smallest wire row equals largest wire row", which
    needs no distinct set; only the user count is an exact distinct count.
    """
    repeated = (events.groupBy(F.col("event_id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("stored"))
                .where("stored >= 2"))
    copies = events.join(repeated, F.col("event_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    wire = F.struct(*[F.col(c) for c in WIRE_COLUMNS])
    return (copies.groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.count_distinct("user_id").alias("distinct_users"),
                 (F.min(wire) == F.max(wire)).alias("exact_copies"),
                 F.min("ingested_at").alias("first_ingested"),
                 F.max("ingested_at").alias("last_ingested")))


def reconcile_metrics(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Where stored long metrics and freshly computed ones disagree, with both values.

    A (date, metric_name) is ``missing`` if it is only expected, ``stale`` if it is
    only stored, and ``different`` if the values differ or the stored one is null.
    Of repeated stored rows the latest counts. Stored rows without a date or
    name can't be matched; each is listed as ``unkeyed``.
    """
    key = ["date", "metric_name"]
    latest = F.max_by("metric_value", F.struct("computed_at", "metric_value"))
    kept = stored.where("date IS NOT NULL AND metric_name IS NOT NULL").groupBy(key).agg(
        latest.alias("stored_value"), F.lit(True).alias("is_stored"))
    fresh = expected.select(*key, F.col("metric_value").alias("expected_value"), F.lit(True).alias("is_expected"))
    status = (F.when(F.col("is_stored").isNull(), "missing").when(F.col("is_expected").isNull(), "stale")
              .when(~F.col("stored_value").eqNullSafe(F.col("expected_value")), "different"))
    columns = [*key, "status", "stored_value", "expected_value"]
    differences = kept.join(fresh, key, "full").withColumn("status", status).where("status IS NOT NULL").select(columns)
    unkeyed = stored.where("date IS NULL OR metric_name IS NULL").select(
        *key, F.lit("unkeyed").alias("status"), F.col("metric_value").alias("stored_value"),
        F.lit(None).cast("decimal(18,6)").alias("expected_value"))
    return differences.unionByName(unkeyed)


DUPLICATE_EVENT_IDS_SQL = """
SELECT event_id, count(*) AS occurrences, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT (user_id, movie_id, event_type, timestamp_ms, device_type, session_id, progress_seconds)) = 1 AS exact_copies,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM raw_events GROUP BY event_id HAVING count(*) >= 2
"""

RECONCILE_METRICS_SQL = f"""
WITH e AS ({DAILY_METRICS_SQL}),
     s AS (SELECT date, metric_name, metric_value FROM stored_metrics WHERE date IS NOT NULL AND metric_name IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY date, metric_name
                                      ORDER BY computed_at DESC NULLS LAST, metric_value DESC NULLS LAST) = 1)
SELECT coalesce(s.date, e.date) AS date, coalesce(s.metric_name, e.metric_name) AS metric_name,
       CASE WHEN s.date IS NULL THEN 'missing' WHEN e.date IS NULL THEN 'stale' ELSE 'different' END AS status,
       s.metric_value AS stored_value, e.metric_value AS expected_value
FROM s FULL JOIN e ON s.date = e.date AND s.metric_name = e.metric_name
WHERE s.date IS NULL OR e.date IS NULL OR s.metric_value IS DISTINCT FROM e.metric_value
UNION ALL
SELECT date, metric_name, 'unkeyed', metric_value, NULL FROM stored_metrics WHERE date IS NULL OR metric_name IS NULL
"""
