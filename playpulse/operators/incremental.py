"""What a batch of newly landed events forces a refresh to recompute.

A new event on day d changes that day's metrics and ranking. It can also
change retention: if d is before its user's known first day, the user moves
to cohort d and leaves the old cohort; otherwise it may add a returning day
to the user's cohort when d is within the horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.tables import with_date

HORIZON = 7


def batch_first_days(batch: DataFrame) -> DataFrame:
    """Per user of the batch: the earliest day among their batch rows."""
    return with_date(batch).groupBy("user_id").agg(F.min("date").alias("batch_first"))


def cohort_changes(known: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch user: known first day (``old``, null when new) and the first day with the batch (``new``).

    ``known`` has ``user_id, cohort_date`` (one row per user). The join
    touches only users of the batch.
    """
    firsts = batch_first_days(batch)
    joined = firsts.join(known.select("user_id", F.col("cohort_date").alias("old")), "user_id", "left")
    return joined.select("user_id", "old", "batch_first",
                         F.least(F.coalesce("old", "batch_first"), F.col("batch_first")).alias("new"))


def affected_cohorts(changes: DataFrame, horizon: int = HORIZON, *by: str) -> DataFrame:
    """Cohort days to recompute: a user's old cohort when it moved, and the new one when
    it changed or when a batch row falls within its horizon; with ``by``, per those columns."""
    moved_from = changes.where(F.col("old").isNotNull() & (F.col("old") != F.col("new"))).select(*by, F.col("old").alias("day"))
    touched = changes.where(
        F.col("old").isNull() | (F.col("old") != F.col("new"))
        | (F.col("batch_first") <= F.date_add(F.col("new"), horizon))
    ).select(*by, F.col("new").alias("day"))
    return moved_from.unionByName(touched).distinct()


def affected_days(known: DataFrame, batch: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Rows ``(kind, day)``: metric days (``day``) and cohort days (``cohort``) to recompute."""
    days = with_date(batch).select(F.lit("day").alias("kind"), F.col("date").alias("day")).distinct()
    cohorts = affected_cohorts(cohort_changes(known, batch), horizon).select(F.lit("cohort").alias("kind"), "day")
    return days.unionByName(cohorts)


def apply_first_days(known: DataFrame, changes: DataFrame) -> DataFrame:
    """The user -> first-day table after a batch; ``moves`` counts batches that lowered it.

    Replaying the same batch changes nothing: the second time ``new`` equals
    ``old``.
    """
    updated = changes.select(
        "user_id",
        F.col("new").alias("cohort_date"),
        F.when(F.col("old").isNotNull() & (F.col("new") < F.col("old")), F.lit(1)).otherwise(F.lit(0)).alias("bump"),
    )
    merged = known.join(updated, "user_id", "full")
    return merged.select(
        "user_id",
        F.coalesce(updated["cohort_date"], known["cohort_date"]).alias("cohort_date"),
        (F.coalesce(known["moves"], F.lit(0)) + F.coalesce(F.col("bump"), F.lit(0))).cast("int").alias("moves"),
    )


def first_day_history(events: DataFrame, batch_of) -> DataFrame:
    """The user -> first-day table after applying every batch in order, in one pass.

    ``batch_of`` is a column naming each row's batch (sortable). Per user and
    batch the earliest day is taken map-side; a window over those few rows per
    user (one per batch) then counts the batches after the first that lowered
    the running minimum.
    """
    per_batch = (with_date(events).groupBy("user_id", batch_of.alias("batch"))
                 .agg(F.min("date").alias("batch_first")))
    earlier = Window.partitionBy("user_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_batch.withColumn("lowered", F.col("batch_first") < F.min("batch_first").over(earlier))
    return flagged.groupBy("user_id").agg(
        F.min("batch_first").alias("cohort_date"),
        F.count_if(F.coalesce(F.col("lowered"), F.lit(False))).cast("int").alias("moves"))


AFFECTED_DAYS_SQL = """
WITH ev AS (SELECT user_id, CAST(epoch_ms(timestamp_ms) AS DATE) AS date,
                   ingested_at < TIMESTAMPTZ '2026-04-20 00:00:00+00' AS hist FROM raw_events),
     h AS (SELECT user_id, min(date) AS old FROM ev WHERE hist GROUP BY user_id),
     b AS (SELECT user_id, min(date) AS bmin FROM ev WHERE NOT hist GROUP BY user_id),
     c AS (SELECT b.user_id, h.old, b.bmin, least(coalesce(h.old, b.bmin), b.bmin) AS new FROM b LEFT JOIN h USING (user_id))
SELECT DISTINCT 'day' AS kind, date AS day FROM ev WHERE NOT hist
UNION
SELECT 'cohort', old FROM c WHERE old IS NOT NULL AND old <> new
UNION
SELECT 'cohort', new FROM c WHERE old IS NULL OR old <> new OR bmin <= new + INTERVAL 7 DAY
"""

MAINTAIN_USER_FIRST_DAY_SQL = """
WITH b AS (SELECT user_id, CAST(ingested_at AS DATE) AS batch, min(CAST(epoch_ms(timestamp_ms) AS DATE)) AS bmin
           FROM raw_events GROUP BY 1, 2),
     w AS (SELECT *, min(bmin) OVER (PARTITION BY user_id ORDER BY batch
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM b)
SELECT user_id, min(bmin) AS cohort_date, CAST(count(*) FILTER (WHERE bmin < before) AS INTEGER) AS moves
FROM w GROUP BY user_id
"""
