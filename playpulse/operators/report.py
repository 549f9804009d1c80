"""One report record per day: scalar metrics, ranked movies and the day's cohort curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_report(day_metrics: DataFrame, top_movies: DataFrame, retention: DataFrame) -> DataFrame:
    """Assemble per-day reports with a ranked movie list and a retention map.

    The movie list of a day holds at most k entries and the retention map at
    most horizon + 1, so the collected arrays are bounded regardless of data
    size. Days without movies or without a cohort get empty collections.
    """
    movies = (top_movies
              .groupBy("date")
              .agg(F.sort_array(F.collect_list(F.struct(
                  (-F.col("views")).alias("order_views"), F.col("movie_id"), F.col("views")))).alias("ranked")))
    movies = movies.select("date", F.transform("ranked", lambda m: F.struct(
        m["movie_id"].alias("movie_id"), m["views"].alias("views"))).alias("top_movies"))
    curve = (retention
             .groupBy(F.col("cohort_date").alias("date"))
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 F.col("days_since"),
                 F.struct("cohort_size", "returning_users", "retention")))).alias("retention")))
    empty_movies = F.array().cast("array<struct<movie_id:string,views:bigint>>")
    empty_curve = F.create_map().cast(
        "map<int,struct<cohort_size:bigint,returning_users:bigint,retention:double>>")
    return (day_metrics.select("date", "dau", "avg_view_time", "view_started", "view_finished",
                               "conversion", "processed_records")
            .join(movies, "date", "left")
            .join(curve, "date", "left")
            .select("date", "dau", "avg_view_time", "view_started", "view_finished", "conversion",
                    "processed_records",
                    F.coalesce("top_movies", empty_movies).alias("top_movies"),
                    F.coalesce("retention", empty_curve).alias("retention")))
