"""Read-back views of stored results and of the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.tables import with_date


def _ranked(df: DataFrame, order: list, n: int | None, rank_type: str = "int") -> DataFrame:
    """Number rows 1.. by ``order`` and keep the first ``n`` (a top-n report).

    With ``n`` the plan is a single ``TakeOrderedAndProject``-style top-n
    followed by numbering of at most ``n`` rows.
    """
    if n is not None:
        top = df.orderBy(*order).limit(n)
    else:
        top = df
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast(rank_type))


def latest_day_metrics(stored_day_metrics: DataFrame, events: DataFrame) -> DataFrame:
    """Each stored day's most recently computed row, with the day's live record count.

    ``max_by`` over a struct keeps all columns of one winning row; ties on
    ``computed_at`` may pick any of them.
    """
    cols = ["dau", "avg_view_time", "view_started", "view_finished", "conversion", "computed_at"]
    latest = (stored_day_metrics.groupBy("date")
              .agg(F.max_by(F.struct(*cols), "computed_at").alias("row"))
              .select("date", *[F.col("row")[c].alias(c) for c in cols]))
    records = with_date(events).groupBy("date").agg(F.count(F.lit(1)).alias("processed_records"))
    return (latest.join(records, "date", "left")
            .select("date", *cols, F.coalesce("processed_records", F.lit(0)).cast("bigint").alias("processed_records")))


def read_top_movies(stored_top_movies: DataFrame, day, k: int = 10) -> DataFrame:
    """A day's stored ranking, most views first, every stored version included."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    rows = stored_top_movies.where(F.col("date") == F.lit(d))
    order = [F.desc("views"), F.asc("movie_id"), F.desc("computed_at")]
    return _ranked(rows, order, k).select("date", "rank", "movie_id", "views", "computed_at")


def read_top_movies_all_days(stored_top_movies: DataFrame, k: int = 10) -> DataFrame:
    """``read_top_movies`` for every stored day at once, ranked per day."""
    w = Window.partitionBy("date").orderBy(F.desc("views"), F.asc("movie_id"), F.desc("computed_at"))
    return (stored_top_movies.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("date", "rank", "movie_id", "views", "computed_at"))


def read_retention_curve(stored_retention: DataFrame, day) -> DataFrame:
    """One cohort's stored curve in offset order, every stored version included."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return stored_retention.where(F.col("cohort_date") == F.lit(d)).orderBy("days_since", F.desc("computed_at"))


def recent_day_metrics(stored_day_metrics: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently computed stored day-metrics rows."""
    order = [F.desc("computed_at"), F.desc("date"), F.asc("dau"), F.asc("avg_view_time"),
             F.asc("view_started"), F.asc("view_finished"), F.asc("conversion")]
    return _ranked(stored_day_metrics, order, n).select(
        "date", "dau", "avg_view_time", "view_started", "view_finished", "conversion", "computed_at", "rank")


def recent_top_movies(stored_top_movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently computed stored ranking rows, most views first."""
    order = [F.desc("computed_at"), F.desc("views"), F.desc("date"), F.asc("movie_id")]
    return _ranked(stored_top_movies, order, n).select("date", "movie_id", "views", "computed_at", "rank")


def recent_retention(stored_retention: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stored retention rows of the latest cohorts, in offset order."""
    order = [F.desc("cohort_date"), F.asc("days_since"), F.desc("computed_at"), F.asc("cohort_size"),
             F.asc("returning_users"), F.asc("retention")]
    return _ranked(stored_retention, order, n).select(
        "cohort_date", "days_since", "cohort_size", "returning_users", "retention", "computed_at", "rank")


def list_daily_metrics(stored_metrics: DataFrame) -> DataFrame:
    """The whole stored long-format table, newest day first, names in code-point order.

    Rows are numbered within their day, after all rows of newer days. Only the
    row counts of the days, one per calendar day, are added up in one task.
    """
    newest_first = Window.orderBy(F.desc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, -1)
    newer = (stored_metrics.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
             .select("day", F.coalesce(F.sum("rows").over(newest_first), F.lit(0)).alias("newer_rows")))
    within_day = Window.partitionBy("date").orderBy(
        F.asc_nulls_last("metric_name"), F.asc_nulls_last("metric_value"), F.asc_nulls_last("computed_at"))
    return (stored_metrics.withColumn("place", F.row_number().over(within_day))
            .join(newer, F.col("date").eqNullSafe(F.col("day")))
            .select((F.col("newer_rows") + F.col("place")).alias("rank"), "date", "metric_name", "metric_value",
                    "computed_at"))


def recent_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest events by event time; future clock errors count like any other."""
    order = [F.desc("timestamp_ms"), F.asc("event_id"), F.asc("user_id"), F.asc("ingested_at")]
    return _ranked(events, order, n).select(
        "event_id", "user_id", "movie_id", "event_type", "timestamp_ms", "device_type", "session_id",
        "progress_seconds", "ingested_at", "rank")


def lookup_event(events: DataFrame, event_id: str) -> DataFrame:
    """Every stored event with exactly this id, repeated rows included, with its UTC day."""
    return with_date(events).where(F.col("event_id") == F.lit(event_id))


LATEST_DAY_METRICS_SQL = """
WITH l AS (SELECT date, arg_max(struct_pack(dau, avg_view_time, view_started, view_finished, conversion, computed_at), computed_at) AS r
           FROM stored_day_metrics GROUP BY date),
     p AS (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, count(*) AS processed_records FROM raw_events GROUP BY 1)
SELECT l.date, r.dau, r.avg_view_time, r.view_started, r.view_finished, r.conversion, r.computed_at,
       coalesce(p.processed_records, 0) AS processed_records
FROM l LEFT JOIN p USING (date)
"""

RECENT_DAY_METRICS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY computed_at DESC, date DESC, dau, avg_view_time, view_started, view_finished, conversion) AS INTEGER) AS rank
FROM stored_day_metrics
ORDER BY computed_at DESC, date DESC, dau, avg_view_time, view_started, view_finished, conversion LIMIT 5
"""

RECENT_TOP_MOVIES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY computed_at DESC, views DESC, date DESC, movie_id) AS INTEGER) AS rank
FROM stored_top_movies ORDER BY computed_at DESC, views DESC, date DESC, movie_id LIMIT 10
"""

RECENT_RETENTION_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY cohort_date DESC, days_since, computed_at DESC, cohort_size, returning_users, retention) AS INTEGER) AS rank
FROM stored_retention ORDER BY cohort_date DESC, days_since, computed_at DESC, cohort_size, returning_users, retention LIMIT 20
"""

LIST_DAILY_METRICS_SQL = """
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, metric_name ASC NULLS LAST, metric_value NULLS LAST, computed_at NULLS LAST) AS rank,
       date, metric_name, metric_value, computed_at
FROM stored_metrics
"""

RECENT_EVENTS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY timestamp_ms DESC, event_id, user_id, ingested_at) AS INTEGER) AS rank
FROM raw_events ORDER BY timestamp_ms DESC, event_id, user_id, ingested_at LIMIT 10
"""

LOOKUP_EVENT_SQL = """
SELECT *, CAST(epoch_ms(timestamp_ms) AS DATE) AS date FROM raw_events WHERE event_id = 'evt_7'
"""

READ_TOP_MOVIES_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, movie_id, views, computed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY views DESC, movie_id, computed_at DESC) AS rank
  FROM stored_top_movies) WHERE rank <= 10
"""

READ_RETENTION_CURVE_SQL = """
SELECT * FROM stored_retention
"""
