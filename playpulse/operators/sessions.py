"""Audience and session views beyond the daily scalar metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.functions.columns import is_view_event
from playpulse.sources.tables import with_date


def device_activity(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and device type (device spelled as stored)."""
    return (with_date(events).groupBy("date", "device_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def session_watch_time(events: DataFrame) -> DataFrame:
    """Per viewing session: first day, playback events, last reported position and completion.

    A session is a (user, session id) pair of view events with a non-empty id.
    The last position is the progress of the latest view event (ties by the
    larger position); sessions that cross midnight count under their first day.
    """
    views = with_date(events).where(is_view_event() & (F.col("session_id") != F.lit("")))
    return (views.groupBy("user_id", "session_id")
            .agg(F.min("date").alias("first_date"),
                 F.count(F.lit(1)).alias("view_events"),
                 F.max_by("progress_seconds", F.struct("timestamp_ms", "progress_seconds")).alias("last_position"),
                 F.max("progress_seconds").alias("max_position"),
                 F.max(F.col("event_type") == F.lit("VIEW_FINISHED")).alias("finished")))


def session_completion_daily(events: DataFrame) -> DataFrame:
    """Viewing sessions started per UTC day and the share that reached ``VIEW_FINISHED``.

    A session is a (user, session id) pair with a non-empty id and at least one
    ``VIEW_STARTED``; it belongs to the day of its first start, and it is
    complete when it has any ``VIEW_FINISHED``, whatever its day (a session
    crossing midnight counts once, under the day it started). Sessions are
    reduced map-side before the shuffle on (user, session), then counted per day.
    """
    views = with_date(events).where(is_view_event() & (F.col("session_id") != F.lit("")))
    per_session = (views.groupBy("user_id", "session_id")
                   .agg(F.min(F.when(F.col("event_type") == F.lit("VIEW_STARTED"), F.col("date"))).alias("start_date"),
                        F.max(F.col("event_type") == F.lit("VIEW_FINISHED")).alias("finished"))
                   .where(F.col("start_date").isNotNull()))
    daily = per_session.groupBy(F.col("start_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions_started"),
        F.count_if("finished").alias("sessions_finished"))
    return daily.withColumn("completion_rate", F.col("sessions_finished") / F.col("sessions_started"))


DEVICE_ACTIVITY_SQL = """
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, device_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM raw_events GROUP BY 1, 2
"""

SESSION_WATCH_TIME_SQL = """
SELECT user_id, session_id, min(CAST(epoch_ms(timestamp_ms) AS DATE)) AS first_date, count(*) AS view_events,
       arg_max(progress_seconds, (timestamp_ms, progress_seconds)) AS last_position,
       max(progress_seconds) AS max_position, bool_or(event_type = 'VIEW_FINISHED') AS finished
FROM raw_events
WHERE event_type IN ('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED', 'VIEW_RESUMED') AND session_id <> ''
GROUP BY user_id, session_id
"""

SESSION_COMPLETION_DAILY_SQL = """
SELECT start_date AS date, count(*) AS sessions_started, count(*) FILTER (WHERE finished) AS sessions_finished,
       count(*) FILTER (WHERE finished) / count(*) AS completion_rate
FROM (SELECT user_id, session_id,
             min(CAST(epoch_ms(timestamp_ms) AS DATE)) FILTER (WHERE event_type = 'VIEW_STARTED') AS start_date,
             bool_or(event_type = 'VIEW_FINISHED') AS finished
      FROM raw_events
      WHERE event_type IN ('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED', 'VIEW_RESUMED') AND session_id <> ''
      GROUP BY user_id, session_id)
WHERE start_date IS NOT NULL
GROUP BY start_date
"""
