"""Movie view counts and the daily top-k ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.sources.tables import day_range, in_days, with_date


def movie_views(events: DataFrame, days: tuple | None = None, by: tuple = ()) -> DataFrame:
    """Count ``VIEW_STARTED`` events per UTC day and non-empty movie id, and per the columns ``by``.

    A hot movie is collapsed by the partial aggregate before the shuffle on
    ``(date, movie_id)``.
    """
    ev = with_date(events)
    if days is not None:
        ev = in_days(events, *day_range(*days))
    return (ev.where((F.col("event_type") == F.lit("VIEW_STARTED")) & (F.col("movie_id") != F.lit("")))
            .groupBy(*by, "date", "movie_id")
            .agg(F.count(F.lit(1)).alias("views")))


def rank_movies(views: DataFrame, k: int = 10, within: tuple = ("date",)) -> DataFrame:
    """Keep the ``k`` most-viewed movies of each day, ties broken by movie id.

    ``row_number() <= k`` is planned as a partial window group limit before the
    shuffle on ``date``, so at most ``k`` rows per day and map partition move.
    """
    w = Window.partitionBy(*within).orderBy(F.desc("views"), F.asc("movie_id"))
    return (views.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= F.lit(k))
            .drop("_rank"))


def top_movies_daily(events: DataFrame, k: int = 10, days: tuple | None = None,
                     computed_at: Column | None = None) -> DataFrame:
    """The ``k`` most-started movies of each UTC day, with the run time."""
    stamp = computed_at if computed_at is not None else F.current_timestamp()
    ranked = rank_movies(movie_views(events, days), k)
    return ranked.select("date", "movie_id", "views", stamp.alias("computed_at"))


MOVIE_VIEWS_SQL = """
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, movie_id, count(*) AS views
FROM raw_events WHERE event_type = 'VIEW_STARTED' AND movie_id <> ''
GROUP BY 1, 2
"""

TOP_MOVIES_DAILY_SQL = """
SELECT date, movie_id, views, now() AS computed_at FROM (
  SELECT date, movie_id, views,
         row_number() OVER (PARTITION BY date ORDER BY views DESC, movie_id ASC) AS rn
  FROM (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS date, movie_id, count(*) AS views
        FROM raw_events WHERE event_type = 'VIEW_STARTED' AND movie_id <> ''
        GROUP BY 1, 2))
WHERE rn <= 10
"""
