"""Daily scalar metrics over landed events.

Every operator groups by ``date``, the UTC day of ``timestamp_ms``, so one job
covers one day or a whole backfill. Event types compare exactly, repeated rows
count again (except in distinct-user counts), and nothing is deduplicated.

All aggregates are expressed with built-in functions so they run as
partial (map-side) and final hash aggregates: a hot user or a hot day is
collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.sources.tables import day_range, day_spine, in_days, with_date

STARTED = "VIEW_STARTED"
FINISHED = "VIEW_FINISHED"


def _started() -> Column:
    return F.col("event_type") == F.lit(STARTED)


def _finished() -> Column:
    return F.col("event_type") == F.lit(FINISHED)


def dau_column() -> Column:
    """Exact distinct users; user ids compare byte for byte."""
    return F.count_distinct("user_id").alias("dau")


def avg_view_time_column() -> Column:
    """Mean reported position of finished views; 0.0 when the day has none."""
    return F.coalesce(F.avg(F.when(_finished(), F.col("progress_seconds").cast("double"))),
                      F.lit(0.0)).alias("avg_view_time")


def view_started_column() -> Column:
    return F.count_if(_started()).alias("view_started")


def view_finished_column() -> Column:
    return F.count_if(_finished()).alias("view_finished")


def conversion_of(finished: Column, started: Column) -> Column:
    """Finished over started as a double; 0.0 when nothing started. It may exceed 1."""
    return F.coalesce(F.try_divide(finished.cast("double"), started.cast("double")), F.lit(0.0))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Exact number of distinct users with any event, per UTC day."""
    return with_date(events).groupBy("date").agg(dau_column())


def avg_view_time(events: DataFrame) -> DataFrame:
    """Average reported playback position of finished views, per UTC day."""
    return with_date(events).groupBy("date").agg(avg_view_time_column())


def view_counts(events: DataFrame) -> DataFrame:
    """Started and finished view events per UTC day (events, not distinct viewers)."""
    return with_date(events).groupBy("date").agg(view_started_column(), view_finished_column())


def view_conversion(events: DataFrame) -> DataFrame:
    """Ratio of same-day finished to started view events."""
    counts = view_counts(events)
    return counts.select("date", conversion_of(F.col("view_finished"), F.col("view_started")).alias("conversion"))


def processed_records(events: DataFrame) -> DataFrame:
    """All stored events per UTC day, of any type, valid or not."""
    return with_date(events).groupBy("date").agg(F.count(F.lit(1)).alias("processed_records"))


def approx_daily_active_users(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct users per day from a HyperLogLog++ sketch.

    The sketch is a fixed-size per-day aggregation buffer, so its cost does not
    grow with the number of users; repeated rows cannot change it.
    """
    return (with_date(events).groupBy("date")
            .agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("bigint").alias("dau_estimate")))


def day_metrics(events: DataFrame, days: tuple | None = None, computed_at: Column | None = None) -> DataFrame:
    """All scalar metrics of a day in one aggregation pass.

    Without ``days`` there is one row per date that has events. With an
    inclusive ``(from, to)`` range there is one row per day of the range and an
    empty day gets zeros; the range filter is applied before the aggregation so
    it reaches the scan (and prunes date partitions of a landed table).
    """
    ev = with_date(events)
    if days is not None:
        start, end = day_range(*days)
        ev = in_days(events, start, end)
    stamp = computed_at if computed_at is not None else F.current_timestamp()
    agg = ev.groupBy("date").agg(
        dau_column(),
        avg_view_time_column(),
        view_started_column(),
        view_finished_column(),
        F.count(F.lit(1)).alias("processed_records"),
    )
    if days is not None:
        # Both sides hold at most one row per day of the requested range, so
        # adaptive execution turns this join into a broadcast at runtime.
        spine = day_spine(events.sparkSession, start, end)
        agg = spine.join(agg, "date", "left")
        agg = agg.select(
            "date",
            F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
            F.coalesce("avg_view_time", F.lit(0.0)).alias("avg_view_time"),
            F.coalesce("view_started", F.lit(0)).cast("bigint").alias("view_started"),
            F.coalesce("view_finished", F.lit(0)).cast("bigint").alias("view_finished"),
            F.coalesce("processed_records", F.lit(0)).cast("bigint").alias("processed_records"),
        )
    return agg.select(
        "date", "dau", "avg_view_time", "view_started", "view_finished",
        conversion_of(F.col("view_finished"), F.col("view_started")).alias("conversion"),
        "processed_records",
        stamp.alias("computed_at"),
    )


# DuckDB statements over a view ``raw_events`` that state what each query returns.
DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, count(DISTINCT user_id) AS dau
FROM raw_events GROUP BY 1
"""

AVG_VIEW_TIME_SQL = """
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date,
       coalesce(avg(CAST(progress_seconds AS DOUBLE)) FILTER (WHERE event_type = 'VIEW_FINISHED'), 0.0) AS avg_view_time
FROM raw_events GROUP BY 1
"""

VIEW_COUNTS_SQL = """
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date,
       count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS view_started,
       count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS view_finished
FROM raw_events GROUP BY 1
"""

VIEW_CONVERSION_SQL = """
SELECT date, CASE WHEN s = 0 THEN 0.0 ELSE CAST(f AS DOUBLE) / s END AS conversion
FROM (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date,
             count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS s,
             count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS f
      FROM raw_events GROUP BY 1)
"""

EVENT_COUNTS_SQL = """
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, event_type, count(*) AS events
FROM raw_events GROUP BY 1, 2
"""

PROCESSED_RECORDS_SQL = """
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, count(*) AS processed_records
FROM raw_events GROUP BY 1
"""

DAY_METRICS_SQL = """
SELECT date, dau, avg_view_time, view_started, view_finished,
       CASE WHEN view_started = 0 THEN 0.0 ELSE CAST(view_finished AS DOUBLE) / view_started END AS conversion,
       processed_records, now() AS computed_at
FROM (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date,
             count(DISTINCT user_id) AS dau,
             coalesce(avg(CAST(progress_seconds AS DOUBLE)) FILTER (WHERE event_type = 'VIEW_FINISHED'), 0.0) AS avg_view_time,
             count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS view_started,
             count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS view_finished,
             count(*) AS processed_records
      FROM raw_events GROUP BY 1)
"""
