"""When and how far movies are played: peak load, playing time, drop-off and the size of the audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.columns import MILLIS_PER_DAY, is_view_event, utc_date_from_millis
from playpulse.sources.tables import day_spine, with_date

MILLIS_PER_HOUR = 3_600_000


def _viewings(events: DataFrame, *keys: str) -> DataFrame:
    """Playback events that name all of ``keys`` and have a calendar day."""
    views = with_date(events).where(is_view_event() & F.col("date").isNotNull())
    for key in keys:
        views = views.where(F.col(key) != F.lit(""))
    return views


def playing_stretches(views: DataFrame, *keys: str) -> DataFrame:
    """``start`` and ``stop`` in epoch milliseconds of every stretch in which a viewing (``keys``) plays.

    It plays from a start or resumption until its next event. A stretch without
    a next event, or with one over 24 hours later (a device clock error), does not
    count. Repeated events change nothing.
    """
    plays = F.max(F.col("event_type").isin("VIEW_STARTED", "VIEW_RESUMED")).alias("plays")
    moments = views.groupBy(*keys, F.col("timestamp_ms").alias("start")).agg(plays)
    following = F.lead("start").over(Window.partitionBy(*keys).orderBy("start"))
    return (moments.withColumn("stop", following).where("plays")
            .where(F.col("stop") - F.col("start") <= MILLIS_PER_DAY).drop("plays"))


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """The largest number of sessions that play in one millisecond of each UTC day, and the first such millisecond.

    A sweep over starts (+1) and stops (-1). These are added up per millisecond
    first, so an hour has a bounded number of rows however many sessions there are.
    Hours are then summed side by side, each from the total that the earlier ones leave.
    """
    stretches = playing_stretches(_viewings(events, "session_id"), "user_id", "session_id")
    midnight = F.floor((F.col("stop") - 1) / MILLIS_PER_DAY) * MILLIS_PER_DAY
    # Sessions that play over midnight add a step of 0 there, so that the new day sees their number.
    step = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("step"))
    steps = stretches.select(F.inline(F.array(
        step(F.col("start"), 1), step(F.col("stop"), -1), step(F.greatest("start", midnight), 0))))
    changes = steps.groupBy("at").agg(F.sum("step").alias("step")).withColumn("hour", F.floor(F.col("at") / MILLIS_PER_HOUR))
    # One row per hour of the calendar: small enough for one task.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("hour").agg(F.sum("step").alias("total")).select(
        "hour", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    playing = changes.withColumn("here", F.sum("step").over(so_far)).join(carried, "hour").select(
        utc_date_from_millis("at").alias("date"), (F.col("here") + F.col("carried")).alias("sessions"), "at")
    peak = F.max(F.struct("sessions", (-F.col("at")).alias("at"))).alias("peak")
    return playing.where("sessions > 0").groupBy("date").agg(peak).select(
        "date", F.col("peak.sessions").alias("peak_sessions"), F.timestamp_millis(-F.col("peak.at")).alias("peak_at"))


def movie_play_time(events: DataFrame) -> DataFrame:
    """Milliseconds that each movie was played per UTC month, and by how many users.

    Viewings at the same time count in full each. A stretch over the end of a
    month is divided there; it lasts a day at most, so it touches two months at most.
    """
    keys = ("user_id", "session_id", "movie_id")
    month_of = lambda millis: F.trunc(utc_date_from_millis(millis), "month")
    turn = F.unix_date(month_of(F.col("stop") - 1)).cast("long") * MILLIS_PER_DAY
    part = lambda start, stop: F.struct(start.alias("start"), stop.alias("stop"))
    parts = F.array(part(F.col("start"), F.greatest("start", turn)), part(F.greatest("start", turn), F.col("stop")))
    played = playing_stretches(_viewings(events, *keys), *keys).select("user_id", "movie_id", F.inline(parts)).where("stop > start")
    per_user = played.groupBy(month_of(F.col("start")).alias("month"), "movie_id", "user_id").agg(
        F.sum(F.col("stop") - F.col("start")).alias("played_ms"))
    return per_user.groupBy("month", "movie_id").agg(F.sum("played_ms").alias("played_ms"), F.count("*").alias("viewers"))


def movie_dropoff(events: DataFrame, step: int = 5) -> DataFrame:
    """Per movie and last position, in steps of ``step`` minutes: viewings that end there, and those that get as far.

    A viewing is a user, session and movie; its last position is the largest it reported.
    """
    keys = ("user_id", "session_id", "movie_id")
    position = F.greatest(F.max("progress_seconds"), F.lit(0))
    viewings = _viewings(events, *keys).groupBy(*keys).agg(
        (F.floor(position / (60 * step)) * step).cast("int").alias("minute"),
        F.max(F.col("event_type") == "VIEW_FINISHED").alias("done"))
    ends = viewings.groupBy("movie_id", "minute").agg(F.count("*").alias("ended"), F.count_if("done").alias("finished"))
    from_end = Window.partitionBy("movie_id").orderBy(F.desc("minute"))
    return ends.withColumn("reached", F.sum("ended").over(from_end)).withColumn(
        "share", F.col("reached") / F.sum("ended").over(Window.partitionBy("movie_id")))


def audience_growth(events: DataFrame, window: int = 7) -> DataFrame:
    """Active, new, returning and lapsed users of every UTC day from the first event to the last.

    A user is active from a day with an event until ``window - 1`` days after it.
    Each user's days become a few changes, which are counted per day and summed over the calendar.
    """
    days = with_date(events).where("date IS NOT NULL").select("user_id", "date").distinct()
    by_user = Window.partitionBy("user_id").orderBy("date")
    days = days.withColumns({"last": F.lag("date").over(by_user), "next": F.lead("date").over(by_user)})
    away = lambda a, b: F.datediff(b, a) > window
    change = lambda kind, date: F.struct(F.lit(kind).alias("kind"), date.alias("date"))
    changes = days.select(F.inline(F.array_compact(F.array(
        F.when(F.col("last").isNull(), change("joined", F.col("date"))),
        F.when(away("last", "date"), change("returned", F.col("date"))),
        F.when(F.col("next").isNull() | away("date", "next"), change("lapsed", F.date_add("date", window)))))))
    counts = changes.groupBy("date").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ("joined", "returned", "lapsed")])
    first, last = days.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return counts.select("date", F.lit(0).cast("long").alias("active"), "joined", "returned", "lapsed")
    filled = day_spine(events.sparkSession, first, last).join(counts, "date", "left").fillna(0)
    # One row per day of the calendar: small enough for one task.
    growth = F.col("joined") + F.col("returned") - F.col("lapsed")
    return filled.select("date", F.sum(growth).over(Window.orderBy("date")).alias("active"), "joined", "returned", "lapsed")


def _stretches_sql(*keys: str) -> str:
    names, filled = ", ".join(keys), " AND ".join(f"{key} <> ''" for key in keys if key != "user_id" or len(keys) > 2)
    return f"""
SELECT * FROM (
  SELECT {names}, timestamp_ms AS start, bool_or(event_type IN ('VIEW_STARTED', 'VIEW_RESUMED')) AS plays,
         lead(timestamp_ms) OVER (PARTITION BY {names} ORDER BY timestamp_ms) AS stop
  FROM raw_events
  WHERE event_type IN ('VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED') AND {filled}
  GROUP BY {names}, timestamp_ms)
WHERE plays AND stop - start <= 86400000"""


# DuckDB statements over the raw table.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS ({_stretches_sql("user_id", "session_id")}),
     c AS (SELECT start AS moment, 1 AS step FROM s UNION ALL SELECT stop, -1 FROM s
           UNION ALL SELECT (stop - 1) // 86400000 * 86400000, 0 FROM s WHERE (stop - 1) // 86400000 > start // 86400000),
     t AS (SELECT moment, sum(sum(step)) OVER (ORDER BY moment) AS playing FROM c GROUP BY moment),
     d AS (SELECT CAST(epoch_ms(moment) AS DATE) AS date, playing, moment FROM t WHERE playing > 0)
SELECT date, CAST(max(playing) AS BIGINT) AS peak_sessions, epoch_ms(arg_max(moment, (playing, -moment))) AS peak_at
FROM d GROUP BY date
"""

MOVIE_PLAY_TIME_SQL = f"""
WITH s AS ({_stretches_sql("user_id", "session_id", "movie_id")}),
     p AS (SELECT *, unnest([date_trunc('month', epoch_ms(start)), date_trunc('month', epoch_ms(stop - 1))]) AS month FROM s),
     m AS (SELECT DISTINCT user_id, session_id, movie_id, month,
                  greatest(start, epoch_ms(month)) AS a, least(stop, epoch_ms(month + INTERVAL 1 MONTH)) AS b FROM p)
SELECT CAST(month AS DATE) AS month, movie_id, CAST(sum(b - a) AS BIGINT) AS played_ms, count(DISTINCT user_id) AS viewers
FROM m GROUP BY 1, 2
"""

MOVIE_DROPOFF_SQL = """
WITH v AS (SELECT movie_id, greatest(max(progress_seconds), 0) // 300 * 5 AS minute, bool_or(event_type = 'VIEW_FINISHED') AS done
           FROM raw_events
           WHERE event_type IN ('VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED')
             AND user_id <> '' AND session_id <> '' AND movie_id <> ''
           GROUP BY user_id, session_id, movie_id)
SELECT movie_id, CAST(minute AS INTEGER) AS minute, count(*) AS ended, count(*) FILTER (WHERE done) AS finished,
       CAST(sum(count(*)) OVER (PARTITION BY movie_id ORDER BY minute DESC) AS BIGINT) AS reached,
       sum(count(*)) OVER (PARTITION BY movie_id ORDER BY minute DESC) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM v GROUP BY movie_id, minute
"""

AUDIENCE_GROWTH_SQL = """
WITH e AS (SELECT DISTINCT user_id, CAST(epoch_ms(timestamp_ms) AS DATE) AS d FROM raw_events),
     f AS (SELECT user_id, min(d) AS first FROM e GROUP BY user_id),
     a AS (SELECT DISTINCT user_id, CAST(d + to_days(CAST(k AS INTEGER)) AS DATE) AS date FROM e, range(7) AS r(k)),
     b AS (SELECT CAST(range AS DATE) AS date
           FROM (SELECT min(d) AS lo, max(d) AS hi FROM e), range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)),
     p AS (SELECT coalesce(t.date, y.date + 1) AS date, t.date IS NOT NULL AS today, y.date IS NOT NULL AS before,
                  coalesce(t.user_id, y.user_id) AS user_id
           FROM a AS t FULL JOIN a AS y ON t.user_id = y.user_id AND t.date = y.date + 1)
SELECT b.date, count(*) FILTER (WHERE today) AS active, count(*) FILTER (WHERE first = b.date) AS joined,
       count(*) FILTER (WHERE today AND NOT before AND first < b.date) AS returned,
       count(*) FILTER (WHERE before AND NOT today) AS lapsed
FROM b LEFT JOIN p ON p.date = b.date LEFT JOIN f ON f.user_id = p.user_id GROUP BY b.date
"""
