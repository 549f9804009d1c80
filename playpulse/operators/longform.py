"""Long-format metrics: one (date, metric_name, metric_value) row per number.

This is the export shape. Scalar day metrics become six rows, each retention
offset of interest two rows under its cohort's date, and each ranked movie one
row named after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.columns import metric_decimal

# Export names of the scalar day metrics, with the day-metrics column each comes from.
SCALAR_METRICS = (
    ("DAU", "dau"),
    ("avg_view_time", "avg_view_time"),
    ("view_started", "view_started"),
    ("view_finished", "view_finished"),
    ("conversion", "conversion"),
    ("processed_records", "processed_records"),
)
RETENTION_OFFSETS = (1, 7)
TOP_MOVIE_PREFIX = "top_movie_views:"
# Limits of the export table: metric names up to 128 characters, and values
# that fit decimal(18,6), so an absolute value below 10^12.
MAX_METRIC_NAME = 128
MAX_METRIC_VALUE = 10 ** 12


def scalar_metrics_long(day_metrics: DataFrame, *keep: str) -> DataFrame:
    """Six name/value rows per day-metrics row, values as doubles."""
    pairs = [F.struct(F.lit(name).alias("metric_name"), F.col(column).cast("double").alias("metric_value"))
             for name, column in SCALAR_METRICS]
    return day_metrics.select(*keep, "date", F.inline(F.array(*pairs)))


def retention_metrics_long(retention: DataFrame, *keep: str, offsets: tuple = RETENTION_OFFSETS) -> DataFrame:
    """``retention_D{n}`` and ``retention_D{n}_users`` for offsets that have a row.

    An offset nobody returned on has no retention row, so it yields no metric
    rather than a zero.
    """
    picked = retention.where(F.col("days_since").isin(*offsets))
    name = F.format_string("retention_D%d", F.col("days_since"))
    pairs = F.array(
        F.struct(name.alias("metric_name"), F.col("retention").cast("double").alias("metric_value")),
        F.struct(F.concat(name, F.lit("_users")).alias("metric_name"),
                 F.col("returning_users").cast("double").alias("metric_value")),
    )
    return picked.select(*keep, F.col("cohort_date").alias("date"), F.inline(pairs))


def top_movie_metrics_long(top_movies: DataFrame, *keep: str) -> DataFrame:
    """``top_movie_views:{movie_id}`` with the day's view count."""
    return top_movies.select(
        *keep, "date",
        F.concat(F.lit(TOP_MOVIE_PREFIX), F.col("movie_id")).alias("metric_name"),
        F.col("views").cast("double").alias("metric_value"),
    )


def long_metrics_doubles(day_metrics: DataFrame, top_movies: DataFrame, retention: DataFrame,
                         *keep: str) -> DataFrame:
    """The union of the three long forms, before rounding; columns ``keep`` stay on each row."""
    return (scalar_metrics_long(day_metrics, *keep)
            .unionByName(retention_metrics_long(retention, *keep))
            .unionByName(top_movie_metrics_long(top_movies, *keep)))


def daily_metrics(day_metrics: DataFrame, top_movies: DataFrame, retention: DataFrame,
                  computed_at: Column | None = None, *keep: str) -> DataFrame:
    """The long-format export table, values rounded to six decimals; columns ``keep`` stay on each row."""
    stamp = computed_at if computed_at is not None else F.current_timestamp()
    return long_metrics_doubles(day_metrics, top_movies, retention, *keep).select(
        *keep, "date", "metric_name", metric_decimal("metric_value").alias("metric_value"), stamp.alias("computed_at"))


def check_export_limits(long_doubles: DataFrame) -> DataFrame:
    """Rows that would not fit the export table: long names or values too large for the decimal."""
    length = F.char_length("metric_name")
    problems = F.array_compact(F.array(
        F.when(length > MAX_METRIC_NAME, F.lit("name_too_long")),
        F.when(F.abs("metric_value") >= F.lit(float(MAX_METRIC_VALUE)), F.lit("value_overflow")),
    ))
    return (long_doubles.select("date", "metric_name", length.cast("int").alias("length"),
                                F.explode(problems).alias("problem"))
            .select("date", "metric_name", "problem", "length"))


_DAY = """(SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date,
        CAST(count(DISTINCT user_id) AS DOUBLE) AS dau,
        coalesce(avg(CAST(progress_seconds AS DOUBLE)) FILTER (WHERE event_type = 'VIEW_FINISHED'), 0.0) AS avg_view_time,
        CAST(count(*) FILTER (WHERE event_type = 'VIEW_STARTED') AS DOUBLE) AS view_started,
        CAST(count(*) FILTER (WHERE event_type = 'VIEW_FINISHED') AS DOUBLE) AS view_finished,
        CAST(count(*) AS DOUBLE) AS processed_records
      FROM raw_events GROUP BY 1)"""

SCALAR_METRICS_LONG_SQL = f"""
SELECT date, metric_name, metric_value FROM (
  SELECT date, dau AS "DAU", avg_view_time, view_started, view_finished,
         CASE WHEN view_started = 0 THEN 0.0 ELSE view_finished / view_started END AS conversion,
         processed_records
  FROM {_DAY}) UNPIVOT (metric_value FOR metric_name IN
    ("DAU", avg_view_time, view_started, view_finished, conversion, processed_records))
"""

_RETENTION = """(WITH ev AS (SELECT user_id, CAST(epoch_ms(timestamp_ms) AS DATE) AS date FROM raw_events),
     c AS (SELECT user_id, min(date) AS cohort_date FROM ev GROUP BY user_id),
     s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT c.cohort_date, date_diff('day', c.cohort_date, ev.date) AS days_since,
       count(DISTINCT ev.user_id) AS returning_users,
       count(DISTINCT ev.user_id) / any_value(s.cohort_size) AS retention
FROM ev JOIN c USING (user_id) JOIN s USING (cohort_date)
WHERE date_diff('day', c.cohort_date, ev.date) BETWEEN 0 AND 7
GROUP BY 1, 2)"""

RETENTION_METRICS_LONG_SQL = f"""
SELECT cohort_date AS date, 'retention_D' || days_since AS metric_name, CAST(retention AS DOUBLE) AS metric_value
FROM {_RETENTION} WHERE days_since IN (1, 7)
UNION ALL
SELECT cohort_date, 'retention_D' || days_since || '_users', CAST(returning_users AS DOUBLE)
FROM {_RETENTION} WHERE days_since IN (1, 7)
"""

_TOP = """(SELECT date, movie_id, views FROM (
  SELECT date, movie_id, views,
         row_number() OVER (PARTITION BY date ORDER BY views DESC, movie_id ASC) AS rn
  FROM (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, movie_id, count(*) AS views
        FROM raw_events WHERE event_type = 'VIEW_STARTED' AND movie_id <> '' GROUP BY 1, 2))
  WHERE rn <= 10)"""

TOP_MOVIE_METRICS_LONG_SQL = f"""
SELECT date, 'top_movie_views:' || movie_id AS metric_name, CAST(views AS DOUBLE) AS metric_value FROM {_TOP}
"""

DAILY_METRICS_SQL = f"""
SELECT date, metric_name,
       CAST(CAST(metric_value AS VARCHAR) AS DECIMAL(18,6)) AS metric_value, now() AS computed_at
FROM ({SCALAR_METRICS_LONG_SQL} UNION ALL {RETENTION_METRICS_LONG_SQL} UNION ALL {TOP_MOVIE_METRICS_LONG_SQL})
"""

CHECK_EXPORT_LIMITS_SQL = f"""
WITH m AS ({SCALAR_METRICS_LONG_SQL} UNION ALL {RETENTION_METRICS_LONG_SQL} UNION ALL {TOP_MOVIE_METRICS_LONG_SQL})
SELECT date, metric_name, 'name_too_long' AS problem, CAST(length(metric_name) AS INTEGER) AS length
FROM m WHERE length(metric_name) > 128
UNION ALL
SELECT date, metric_name, 'value_overflow', CAST(length(metric_name) AS INTEGER)
FROM m WHERE abs(metric_value) >= 1e12
"""
