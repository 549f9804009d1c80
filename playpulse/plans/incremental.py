"""Keep the metrics current as event batches land, late events included.

Each event is read once and reduced to small counts per batch: events per user
and day, and views per movie and day. Affected days are then recomputed from
those counts, and affected cohorts from the users' active days, so no batch
reads the event history again.

A backlog of batches is applied in one go. Counts only add up, so their running
totals in batch order give the metrics as they stood after every single batch.
All tables hold each batch in partitions of its own (``sinks.batch_table``): a job
that stops between any two writes can apply its batches again and ends with the same
tables. The counts are partitioned by day first, so a batch reads only the days it affects.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.columns import utc_date_of_timestamp
from playpulse.operators.incremental import HORIZON, affected_cohorts
from playpulse.operators.longform import daily_metrics
from playpulse.operators.metrics import FINISHED, STARTED, conversion_of
from playpulse.operators.ranking import movie_views, rank_movies
from playpulse.plans.refresh import run_time
from playpulse.schemas import RAW_EVENTS
from playpulse.session import run_concurrently
from playpulse.sinks.batch_table import BatchTable
from playpulse.sources.tables import with_date

COUNTS = ("events", "started", "finished", "timed", "watched")


def user_day_counts(events: DataFrame) -> DataFrame:
    """Per batch, user and day: events, started and finished views, and the positions of the finished ones."""
    finished = F.col("event_type") == FINISHED
    return events.groupBy("batch", "date", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == STARTED).alias("started"),
        F.count_if(finished).alias("finished"), F.count(F.when(finished, F.col("progress_seconds"))).alias("timed"),
        F.sum(F.when(finished, F.col("progress_seconds").cast("double"))).alias("watched"))


def top_movies_after(batch_days: DataFrame, views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed movies of each day of ``batch_days`` as they stood after its batch.

    ``views`` has one row per batch, day and movie. A movie's total holds from one
    batch with views of it until the next. Of the totals of a day that hold for the same
    batches only the first ``k`` can rank, so the rest are never compared batch by batch.
    """
    by_movie = Window.partitionBy("date", "movie_id").orderBy("batch")
    totals = views.select("date", "movie_id", F.sum("views").over(by_movie).alias("views"), F.col("batch").alias("since"),
                          F.lead("batch").over(by_movie).alias("until"))
    held = (batch_days.join(rank_movies(totals, k, within=("date", "since", "until")), "date")
            .where("since <= batch AND (until IS NULL OR batch < until)"))
    return rank_movies(held, k, within=("batch", "date"))


def day_metrics_after(user_days: DataFrame, stamp) -> DataFrame:
    """Metrics of each day as they stood after each batch that has rows on it."""
    first_seen = F.min("batch").over(Window.partitionBy("date", "user_id"))
    new_user = F.col("user_id").isNotNull() & (F.col("batch") == F.col("first_seen"))
    steps = (user_days.withColumn("first_seen", first_seen).groupBy("date", "batch")
             .agg(F.count_if(new_user).alias("users"), *[F.sum(name).alias(name) for name in COUNTS]))
    so_far = Window.partitionBy("date").orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = steps.select("date", "batch", *[F.sum(name).over(so_far).alias(name) for name in ("users", *COUNTS)])
    return total.select(
        "date", "batch", F.col("users").alias("dau"),
        F.coalesce(F.try_divide("watched", "timed"), F.lit(0.0)).alias("avg_view_time"),
        F.col("started").alias("view_started"), F.col("finished").alias("view_finished"),
        conversion_of(F.col("finished"), F.col("started")).alias("conversion"),
        F.col("events").alias("processed_records"), stamp.alias("computed_at"))


def first_days_of(changes: DataFrame) -> DataFrame:
    """Each user's first day from the stored changes, and how many batches lowered it."""
    lowered = F.coalesce((F.col("new") < F.col("old")).cast("int"), F.lit(0))
    return changes.groupBy("user_id").agg(F.min("new").alias("cohort_date"), F.sum(lowered).cast("int").alias("moves"))


def first_day_changes(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Per batch and user of the batch: their first day before the batch (``old``) and after it (``new``).

    ``landed`` holds the counts of the batches, ``known`` the stored changes before them,
    of which only those of the batches' users are looked at.
    """
    firsts = landed.groupBy("user_id", "batch").agg(F.min("date").alias("batch_first"))
    changed = known.where("old IS NULL OR new < old").select(F.col("user_id").alias("known_user"), "new")
    before = (changed.join(firsts.select("user_id"), F.col("known_user").eqNullSafe(F.col("user_id")), "left_semi")
              .groupBy("known_user").agg(F.min("new").alias("known_first")))
    earlier = Window.partitionBy("user_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    old = F.least("known_first", F.min("batch_first").over(earlier))
    return (firsts.join(before, F.col("user_id").eqNullSafe(F.col("known_user")), "left").withColumn("old", old)
            .select("user_id", "batch", "old", "batch_first", F.least("old", "batch_first").alias("new")))


def cohort_stays(changes: DataFrame, cohorts: list) -> DataFrame:
    """Per user and cohort of ``cohorts``: the batches in which the user joined it and, if so, left it."""
    def step(cohort, joined, left):
        return F.struct(F.col(cohort).alias("cohort_date"), joined.alias("joined"), left.alias("left"))

    batch, none = F.col("batch"), F.lit(None).cast("string")
    steps = F.when(F.col("old").isNull(), F.array(step("new", batch, none))) \
        .when(F.col("old") != F.col("new"), F.array(step("new", batch, none), step("old", none, batch)))
    return (changes.where(F.col("new").isin(cohorts) | F.col("old").isin(cohorts))
            .select(F.col("user_id").alias("member"), F.inline(steps)).where(F.col("cohort_date").isin(cohorts))
            .groupBy("member", "cohort_date").agg(F.max("joined").alias("joined"), F.max("left").alias("left")))


# Metric tables and the columns that name what a batch recomputes as a whole.
RESULTS = {
    "day_metrics": ("date date, dau bigint, avg_view_time double, view_started bigint, view_finished bigint, "
                    "conversion double, processed_records bigint, computed_at timestamp", ["date"]),
    "top_movies_daily": ("date date, movie_id string, views bigint, computed_at timestamp", ["date"]),
    "retention_cohorts": ("cohort_date date, days_since int, cohort_size bigint, returning_users bigint, "
                          "retention double, computed_at timestamp", ["cohort_date"]),
    "daily_metrics": ("date date, metric_name string, metric_value decimal(18,6), computed_at timestamp",
                      ["date", "metric_name"]),
}


class IncrementalRefresh:
    """Applies event batches to the metric tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, horizon: int = HORIZON):
        self.horizon = horizon

        def table(name, schema, *by):
            return BatchTable(spark, f"{root.rstrip('/')}/{name}", schema, *by)

        self.user_days = table("user_days", "date date, user_id string, events bigint, started bigint, finished bigint, "
                                            "timed bigint, watched double", "date")
        self.movie_days = table("movie_days", "date date, movie_id string, views bigint", "date")
        self.first_days = table("user_first_day", "user_id string, old date, batch_first date, new date")
        self.results = {name: table(name, schema) for name, (schema, _) in RESULTS.items()}

    def read(self, name: str) -> DataFrame:
        """A metric table, or ``user_first_day``, after the last applied batch."""
        if name == "user_first_day":
            return first_days_of(self.first_days.read())
        last = F.max("batch").over(Window.partitionBy(*RESULTS[name][1]))
        rows = self.results[name].read().withColumn("last", last).where("batch = last").drop("batch", "last")
        return rows.where("days_since IS NOT NULL") if name == "retention_cohorts" else rows

    def is_applied(self, batch_id: str) -> bool:
        """Whether a batch was applied in full; the long metrics are written last."""
        return not self.results["daily_metrics"].read(batch_id, batch_id).isEmpty()

    def apply_batches(self, events: DataFrame, first: str, last: str, now: dt.datetime | None = None) -> None:
        """Apply the events of all batches from ``first`` to ``last``; the column ``batch`` names each row's.

        No batch between the two may be missing. Events without a calendar day
        (device clocks outside the years 1 to 9999) count nowhere.
        """
        dated = with_date(events).where("date IS NOT NULL")
        run_concurrently(lambda: self.user_days.write(user_day_counts(dated)),
                         lambda: self.movie_days.write(movie_views(dated, by=("batch",))))
        self.first_days.write(first_day_changes(self.user_days.read(first, last), self.first_days.read(before=first)))
        self._recompute(first, last, run_time(now))

    def _recompute(self, first: str, last: str, stamp) -> None:
        """Store the metrics of the days and cohorts that each batch changed, as they stood after it."""
        batch_days = self.user_days.read(first, last).select("batch", "date").distinct()
        batch_cohorts = affected_cohorts(self.first_days.read(first, last), self.horizon, "batch")
        # Days of the calendar, so these two lists stay short.
        found = {r["kind"]: r["days"] for r in
                 batch_days.select(F.lit("day").alias("kind"), F.col("date").alias("day"))
                 .unionByName(batch_cohorts.select(F.lit("cohort").alias("kind"), "day"))
                 .groupBy("kind").agg(F.collect_set("day").alias("days")).collect()}
        on_days = F.col("date").isin(found.get("day", []))
        metrics = day_metrics_after(self.user_days.read(last=last).where(on_days), stamp)
        views = self.movie_days.read(last=last).where(on_days)
        run_concurrently(
            lambda: self.results["day_metrics"].write(metrics.where(F.col("batch") >= first)),
            lambda: self.results["top_movies_daily"].write(
                top_movies_after(batch_days, views).withColumn("computed_at", stamp)),
            lambda: self.results["retention_cohorts"].write(
                self.retention(last, batch_cohorts, found.get("cohort", []), stamp)))
        self.results["daily_metrics"].write(daily_metrics(
            *[self.results[name].read(first, last) for name in ("day_metrics", "top_movies_daily", "retention_cohorts")],
            stamp, "batch"))

    def retention(self, last: str, batch_cohorts: DataFrame, cohorts: list, stamp) -> DataFrame:
        """Retention of each cohort after each batch that changed it; one without users gets a row without an offset.

        A returning user counts from the batch that showed both the cohort and
        the active day until the batch that moved the user elsewhere.
        """
        span = sorted({c + dt.timedelta(days=k) for c in cohorts for k in range(self.horizon + 1)
                       if (dt.date.max - c).days >= k})
        active = (self.user_days.read(last=last).where(F.col("date").isin(span))
                  .groupBy("user_id", "date").agg(F.min("batch").alias("seen")))
        offset, start = F.datediff("date", "cohort_date"), F.greatest("seen", "joined")
        steps = F.array_compact(F.array(
            F.struct(start.alias("since"), F.lit(1).alias("step")),
            F.when(F.col("left").isNotNull(), F.struct(F.col("left").alias("since"), F.lit(-1).alias("step")))))
        changes = (active.join(cohort_stays(self.first_days.read(last=last), cohorts),
                               F.col("user_id").eqNullSafe(F.col("member")))
                   .where(offset.between(0, self.horizon) & (F.col("left").isNull() | (start < F.col("left"))))
                   .select("cohort_date", offset.alias("days_since"), F.inline(steps))
                   .groupBy("cohort_date", "days_since", "since").agg(F.sum("step").alias("step")))
        changed = batch_cohorts.select("batch", F.col("day").alias("cohort_date"))
        counts = (changed.join(changes, "cohort_date").where("since <= batch")
                  .groupBy("batch", "cohort_date", "days_since").agg(F.sum("step").alias("returning_users"))
                  .where("returning_users > 0"))
        # All members are active on day 0, so that count is the size of the cohort.
        size = F.max(F.when(F.col("days_since") == 0, F.col("returning_users"))).over(
            Window.partitionBy("batch", "cohort_date"))
        return (changed.join(counts, ["batch", "cohort_date"], "left").withColumn("cohort_size", size)
                .select("*", (F.col("returning_users") / F.col("cohort_size")).alias("retention"),
                        stamp.alias("computed_at")))


def land_ingest_day_batches(events: DataFrame, folder: str) -> list:
    """Write events to one folder per UTC day of ``ingested_at``; returns the ordered batch ids.

    Events without a landing time form the first batch.
    """
    day = F.coalesce(F.date_format(utc_date_of_timestamp("ingested_at"), "yyyy-MM-dd"), F.lit("0000-00-00"))
    tagged = events.select(*RAW_EVENTS.names, day.alias("batch"))
    tagged.hint("rebalance", "batch").write.partitionBy("batch").parquet(folder)
    return sorted(r["batch"] for r in tagged.select("batch").distinct().collect())


def read_batches(spark: SparkSession, folder: str, first: str, last: str) -> DataFrame:
    """The events of the landed batches from ``first`` to ``last``; other batches are not read."""
    schema = T.StructType([*RAW_EVENTS.fields, T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).parquet(folder).where(F.col("batch").between(first, last))


def refresh_incremental(spark: SparkSession, events: DataFrame, root: str) -> IncrementalRefresh:
    """Land events below ``root`` and apply them by day of ingestion, oldest first, to empty tables."""
    runner = IncrementalRefresh(spark, f"{root}/metrics")
    ids = land_ingest_day_batches(events, f"{root}/batches")
    if ids:
        runner.apply_batches(read_batches(spark, f"{root}/batches", ids[0], ids[-1]), ids[0], ids[-1])
    return runner
