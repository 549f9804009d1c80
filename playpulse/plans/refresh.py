"""Refresh jobs: recompute stored aggregates for days and cohorts, upsert long metrics.

Every refresh recomputes from the fact table and replaces whole day
partitions, so it is safe to repeat: a second run changes only
``computed_at``. Long metrics are merged, never deleted.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators.longform import daily_metrics
from playpulse.operators.metrics import day_metrics
from playpulse.operators.ranking import top_movies_daily
from playpulse.operators.retention import retention_cohorts
from playpulse.session import run_concurrently
from playpulse.sinks.store import MetricStore
from playpulse.sources.tables import day_range, with_date

DATE_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def run_time(now: dt.datetime | None = None):
    """One ``computed_at`` for every row a run writes."""
    stamp = now or dt.datetime.now(dt.timezone.utc)
    return F.lit(stamp.replace(microsecond=0)).cast("timestamp")


def days_of(start: dt.date, end: dt.date) -> list:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def refresh_days(spark: SparkSession, events: DataFrame, store: MetricStore, days: tuple,
                 now: dt.datetime | None = None) -> DataFrame:
    """Recompute the three aggregate tables for an inclusive range of days.

    Day metrics and rankings are computed for the range only (the date filter
    reaches the scan); retention covers the cohorts whose first day is in the
    range, over all history. The long metrics of those days are then merged
    into the store. Returns ``(date, processed_records, dau)`` per range day,
    read back from what was stored.
    """
    return refresh_dates(spark, events, store, days_of(*day_range(*days)), now)


def refresh_dates(spark: SparkSession, events: DataFrame, store: MetricStore, dates: list,
                  now: dt.datetime | None = None) -> DataFrame:
    """The same for a list of single days; stored rows of other days stay untouched."""
    stamp = run_time(now)
    ev = with_date(events)
    span = (min(dates), max(dates))
    # Every day gets a day-metrics row (zeros when empty); rankings and
    # cohorts may be empty, so their written days are read off the staging.
    run_concurrently(
        lambda: store.replace_days("day_metrics", day_metrics(ev, span, stamp), dates, present=set(dates), stage=False),
        lambda: store.replace_days("top_movies_daily", top_movies_daily(ev, 10, span, stamp), dates),
        lambda: store.replace_days("retention_cohorts", retention_cohorts(ev, span, computed_at=stamp), dates),
    )
    stored = [store.read_days(table, dates) for table in ("day_metrics", "top_movies_daily", "retention_cohorts")]
    store.upsert_metrics(daily_metrics(*stored, stamp))
    return store.read_days("day_metrics", dates).select("date", "processed_records", "dau")


def aggregate_date_request(spark: SparkSession, events: DataFrame, store: MetricStore, date_text,
                           now: dt.datetime | None = None) -> DataFrame:
    """A manual refresh of one day named by text, answered with one status row.

    Missing or empty text is ``missing date``; text that is not a real
    calendar day written YYYY-MM-DD is ``invalid date format``. A bad
    parameter writes nothing.
    """
    schema = "status string, error string, date string, records bigint, dau bigint"
    if date_text is None or date_text == "":
        return spark.createDataFrame([("error", "missing date", None, None, None)], schema)
    day = None
    if DATE_TEXT.match(date_text):
        try:
            day = dt.date.fromisoformat(date_text)
        except ValueError:
            day = None
    if day is None:
        return spark.createDataFrame([("error", "invalid date format", None, None, None)], schema)
    result = refresh_days(spark, events, store, (day, day), now)
    return result.select(F.lit("ok").alias("status"), F.lit(None).cast("string").alias("error"),
                         F.lit(date_text).alias("date"), F.col("processed_records").alias("records"), "dau")


def refresh_yesterday(spark: SparkSession, events: DataFrame, store: MetricStore, tick: dt.datetime,
                      now: dt.datetime | None = None) -> DataFrame:
    """A scheduled tick: refresh the UTC day that was 24 hours before the tick."""
    if tick.tzinfo is None:
        tick = tick.replace(tzinfo=dt.timezone.utc)
    day = (tick.astimezone(dt.timezone.utc) - dt.timedelta(hours=24)).date()
    return refresh_days(spark, events, store, (day, day), now)


def event_day_bounds(events: DataFrame):
    """The earliest and latest UTC day of the events (one small aggregate)."""
    row = with_date(events).agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return row["lo"], row["hi"]


def backfill_all_days(spark: SparkSession, events: DataFrame, store: MetricStore,
                      now: dt.datetime | None = None) -> DataFrame:
    """Recompute every aggregate over the whole history in one job, replacing all stored aggregates.

    Retention is the join-free one-scan form, so all cohorts come from a
    single pass over history. Long metrics are merged, not replaced. Without
    events the aggregates end up empty.
    """
    lo, hi = event_day_bounds(events)
    stamp = run_time(now)
    ev = with_date(events).where("date IS NOT NULL")
    span = None if lo is None else (lo, hi)
    run_concurrently(
        lambda: store.overwrite_all("day_metrics", day_metrics(ev, span, stamp)),
        lambda: store.overwrite_all("top_movies_daily", top_movies_daily(ev, 10, None, stamp)),
        lambda: store.overwrite_all("retention_cohorts", retention_cohorts(ev, None, computed_at=stamp)),
    )
    store.upsert_metrics(daily_metrics(store.read("day_metrics"), store.read("top_movies_daily"),
                                       store.read("retention_cohorts"), stamp))
    return store.read("day_metrics").select("date", "processed_records", "dau")


def _records_and_users_sql(first_day: str, last_day: str) -> str:
    return f"""
WITH d AS (SELECT CAST(range AS DATE) AS date
           FROM range(DATE '{first_day}', DATE '{last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
     m AS (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, count(*) AS processed_records,
                  count(DISTINCT user_id) AS dau FROM raw_events GROUP BY 1)
SELECT d.date, coalesce(m.processed_records, 0) AS processed_records, coalesce(m.dau, 0) AS dau
FROM d LEFT JOIN m USING (date)
"""


# DuckDB statements over the tables, for the default parameters of each job.
REFRESH_DAYS_SQL = _records_and_users_sql("2026-04-01", "2026-04-07")
REFRESH_YESTERDAY_SQL = _records_and_users_sql("2026-04-07", "2026-04-07")
AGGREGATE_DATE_REQUEST_SQL = f"""
SELECT 'ok' AS status, CAST(NULL AS VARCHAR) AS error, '2026-04-28' AS date,
       processed_records AS records, dau FROM ({_records_and_users_sql("2026-04-28", "2026-04-28")})
"""
BACKFILL_ALL_DAYS_SQL = """
WITH b AS (SELECT min(CAST(epoch_ms(timestamp_ms) AS DATE)) AS lo, max(CAST(epoch_ms(timestamp_ms) AS DATE)) AS hi
           FROM raw_events),
     d AS (SELECT CAST(range AS DATE) AS date FROM b, range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY)),
     m AS (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, count(*) AS processed_records,
                  count(DISTINCT user_id) AS dau FROM raw_events GROUP BY 1)
SELECT d.date, coalesce(m.processed_records, 0) AS processed_records, coalesce(m.dau, 0) AS dau
FROM d LEFT JOIN m USING (date)
"""
