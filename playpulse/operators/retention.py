"""User cohorts and day-N retention.

A user's cohort day is the first UTC day with any of their events over the
whole history. Retention of day N is the share of a cohort active on exactly
cohort day + N, by any event type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.tables import day_range, in_days, with_date

HORIZON = 7


def user_cohorts(events: DataFrame, days: tuple | None = None) -> DataFrame:
    """Each user's first active day; with ``days``, only users whose first day is in it.

    The range is applied after the minimum is taken, never before it, or
    returning users would be counted as new.
    """
    cohorts = with_date(events).groupBy("user_id").agg(F.min("date").alias("cohort_date"))
    if days is not None:
        start, end = day_range(*days)
        cohorts = cohorts.where(F.col("cohort_date").between(F.lit(start), F.lit(end)))
    return cohorts


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """New users per cohort day."""
    return cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_activity(events: DataFrame, cohorts: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Each event of a cohort user from the cohort day to ``horizon`` days after.

    An equi-join on ``user_id``. Adaptive execution splits the events of a hot
    user over several tasks if ``cohorts`` is read from a table; it cannot
    where ``cohorts`` is still to be aggregated in the same plan.
    """
    ev = with_date(events)
    joined = ev.join(cohorts, "user_id")
    return (joined.withColumn("days_since", F.datediff("date", "cohort_date"))
            .where(F.col("days_since").between(0, horizon))
            .select("event_id", "user_id", "event_type", "date", "cohort_date", "days_since"))


def attach_cohort_size(activity: DataFrame, sizes: DataFrame) -> DataFrame:
    """Put the cohort's size on every activity row.

    ``sizes`` has one row per cohort day, so it is bounded by the calendar
    span of the data and is broadcast.
    """
    return activity.join(F.broadcast(sizes), "cohort_date").select(
        "event_id", "user_id", "event_type", "date", "cohort_date", "days_since", "cohort_size")


def retention_cohorts(events: DataFrame, days: tuple | None = None, horizon: int = HORIZON,
                      computed_at: Column | None = None) -> DataFrame:
    """Per cohort day and offset 0..horizon: cohort size, returning users and their share.

    One scan of the events, with no join: events are reduced to distinct users
    and days, each user's days are collected (at most the days of the
    calendar), their minimum is the cohort day, and the days within the horizon
    are exploded and counted per (cohort day, offset). Offsets nobody returned
    on have no row. With a cohort range, events after its end plus the horizon
    are pruned at the scan: they can neither lower a first day inside the
    range nor fall in a counted offset.
    """
    ev = with_date(events)
    if days is not None:
        start, end = day_range(*days)
        ev = in_days(events, None, end + dt.timedelta(days=horizon))
    stamp = computed_at if computed_at is not None else F.current_timestamp()
    per_user = ev.select("user_id", "date").distinct().groupBy("user_id").agg(F.collect_set("date").alias("active_days"))
    per_user = per_user.select(F.array_min("active_days").alias("cohort_date"), "active_days")
    if days is not None:
        per_user = per_user.where(F.col("cohort_date").between(F.lit(start), F.lit(end)))
    offsets = per_user.select(
        "cohort_date",
        F.explode(F.filter("active_days", lambda d: F.datediff(d, F.col("cohort_date")) <= horizon)).alias("day"),
    ).select("cohort_date", F.datediff("day", "cohort_date").alias("days_since"))
    counts = offsets.groupBy("cohort_date", "days_since").agg(F.count(F.lit(1)).alias("returning_users"))
    # Every cohort user is active on day 0, so the day-0 count is the cohort size.
    per_cohort = Window.partitionBy("cohort_date")
    size = F.max(F.when(F.col("days_since") == 0, F.col("returning_users"))).over(per_cohort)
    return counts.select(
        "cohort_date",
        F.col("days_since").cast("int").alias("days_since"),
        size.alias("cohort_size"),
        "returning_users",
        (F.col("returning_users") / size).alias("retention"),
        stamp.alias("computed_at"),
    )


USER_COHORTS_SQL = """
SELECT user_id, min(CAST(epoch_ms(timestamp_ms) AS DATE)) AS cohort_date
FROM raw_events GROUP BY user_id
"""

COHORT_SIZES_SQL = """
SELECT cohort_date, count(*) AS cohort_size
FROM (SELECT user_id, min(CAST(epoch_ms(timestamp_ms) AS DATE)) AS cohort_date FROM raw_events GROUP BY user_id)
GROUP BY cohort_date
"""

COHORT_ACTIVITY_SQL = """
WITH ev AS (SELECT *, CAST(epoch_ms(timestamp_ms) AS DATE) AS date FROM raw_events),
     c AS (SELECT user_id, min(date) AS cohort_date FROM ev GROUP BY user_id)
SELECT ev.event_id, ev.user_id, ev.event_type, ev.date, c.cohort_date,
       CAST(date_diff('day', c.cohort_date, ev.date) AS INTEGER) AS days_since
FROM ev JOIN c USING (user_id)
WHERE date_diff('day', c.cohort_date, ev.date) BETWEEN 0 AND 7
"""

ATTACH_COHORT_SIZE_SQL = """
WITH ev AS (SELECT *, CAST(epoch_ms(timestamp_ms) AS DATE) AS date FROM raw_events),
     c AS (SELECT user_id, min(date) AS cohort_date FROM ev GROUP BY user_id),
     s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT ev.event_id, ev.user_id, ev.event_type, ev.date, c.cohort_date,
       CAST(date_diff('day', c.cohort_date, ev.date) AS INTEGER) AS days_since, s.cohort_size
FROM ev JOIN c USING (user_id) JOIN s USING (cohort_date)
WHERE date_diff('day', c.cohort_date, ev.date) BETWEEN 0 AND 7
"""

RETENTION_COHORTS_SQL = """
WITH ev AS (SELECT user_id, CAST(epoch_ms(timestamp_ms) AS DATE) AS date FROM raw_events),
     c AS (SELECT user_id, min(date) AS cohort_date FROM ev GROUP BY user_id),
     s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT c.cohort_date, CAST(date_diff('day', c.cohort_date, ev.date) AS INTEGER) AS days_since,
       s.cohort_size, count(DISTINCT ev.user_id) AS returning_users,
       count(DISTINCT ev.user_id) / s.cohort_size AS retention, now() AS computed_at
FROM ev JOIN c USING (user_id) JOIN s USING (cohort_date)
WHERE date_diff('day', c.cohort_date, ev.date) BETWEEN 0 AND 7
GROUP BY c.cohort_date, days_since, s.cohort_size
"""
