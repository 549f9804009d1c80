"""Named queries over a tables folder.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder and returns a DataFrame. Jobs that write (landing, refreshes,
upserts) write to a fresh folder under the session's ``spark.checkpoint.dir``
and return what they read back, so every call is independent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators import audit, longform, metrics, ranking, readback, retention, viewing
from playpulse.operators.report import day_report as assemble_day_report
from playpulse.plans import refresh
from playpulse.schemas import LANDED_EVENTS
from playpulse.session import new_run_dir, run_concurrently, use_utc
from playpulse.sinks.catalog import register_table
from playpulse.sources.tables import read_events, read_table

UTC = dt.timezone.utc


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_events(spark, tables_dir)


# --- daily metrics -----------------------------------------------------------

def daily_active_users(spark, tables_dir):
    """Exact distinct users with any event, per UTC day."""
    return metrics.daily_active_users(_events(spark, tables_dir))


def avg_view_time(spark, tables_dir):
    """Mean reported position of finished views per UTC day (0 when none)."""
    return metrics.avg_view_time(_events(spark, tables_dir))


def view_counts(spark, tables_dir):
    """Started and finished view events per UTC day."""
    return metrics.view_counts(_events(spark, tables_dir))


def view_conversion(spark, tables_dir):
    """Finished over started view events per UTC day (0 when nothing started)."""
    return metrics.view_conversion(_events(spark, tables_dir))


def processed_records(spark, tables_dir):
    """All landed events per UTC day."""
    return metrics.processed_records(_events(spark, tables_dir))


def day_metrics(spark, tables_dir, days=None):
    """Every scalar metric of a day in one row; with ``days``, one row per day of the range."""
    return metrics.day_metrics(_events(spark, tables_dir), days)


def approx_daily_active_users(spark, tables_dir):
    """Distinct users per day from a fixed-size sketch, for long histories."""
    return metrics.approx_daily_active_users(_events(spark, tables_dir))


# --- rankings and retention --------------------------------------------------

def movie_views(spark, tables_dir):
    """View starts per UTC day and movie."""
    return ranking.movie_views(_events(spark, tables_dir))


def top_movies_daily(spark, tables_dir, k=10):
    """The ``k`` most-started movies of each UTC day, ties broken by movie id."""
    return ranking.top_movies_daily(_events(spark, tables_dir), k)


def user_cohorts(spark, tables_dir, days=None):
    """Each user's first active UTC day over all history."""
    return retention.user_cohorts(_events(spark, tables_dir), days)


def cohort_sizes(spark, tables_dir):
    """New users per cohort day."""
    return retention.cohort_sizes(retention.user_cohorts(_events(spark, tables_dir)))


def _stored_cohorts(spark, events):
    """The users' cohorts as a table of this run, so that joins with it can split a hot user."""
    path = new_run_dir(spark, "cohorts")
    retention.user_cohorts(events).write.parquet(path)
    return spark.read.schema("user_id string, cohort_date date").parquet(path)


def cohort_activity(spark, tables_dir, horizon=7):
    """Events from each user's cohort day to ``horizon`` days later, with the offset."""
    ev = _events(spark, tables_dir)
    return retention.cohort_activity(ev, _stored_cohorts(spark, ev), horizon)


def attach_cohort_size(spark, tables_dir, horizon=7):
    """Cohort activity rows with their cohort's size."""
    ev = _events(spark, tables_dir)
    cohorts = _stored_cohorts(spark, ev)
    return retention.attach_cohort_size(retention.cohort_activity(ev, cohorts, horizon),
                                        retention.cohort_sizes(cohorts))


def retention_cohorts(spark, tables_dir, days=None):
    """Cohort size, returning users and retention per cohort day and offset 0..7."""
    return retention.retention_cohorts(_events(spark, tables_dir), days)


# --- long format and reports -------------------------------------------------

def _aggregates(spark, tables_dir):
    ev = _events(spark, tables_dir)
    return metrics.day_metrics(ev), ranking.top_movies_daily(ev), retention.retention_cohorts(ev)


def scalar_metrics_long(spark, tables_dir):
    """Each day's six scalar metrics as name/value rows."""
    return longform.scalar_metrics_long(metrics.day_metrics(_events(spark, tables_dir)))


def retention_metrics_long(spark, tables_dir):
    """Day-1 and day-7 retention and returning users as name/value rows under the cohort day."""
    return longform.retention_metrics_long(retention.retention_cohorts(_events(spark, tables_dir)))


def top_movie_metrics_long(spark, tables_dir):
    """Each day's top-movie view counts as name/value rows."""
    return longform.top_movie_metrics_long(ranking.top_movies_daily(_events(spark, tables_dir)))


def daily_metrics(spark, tables_dir):
    """The long-format export table, values rounded to six decimals."""
    return longform.daily_metrics(*_aggregates(spark, tables_dir))


def check_export_limits(spark, tables_dir):
    """Long-format rows whose name or value would not fit the export table."""
    return longform.check_export_limits(longform.long_metrics_doubles(*_aggregates(spark, tables_dir)))


def day_report(spark, tables_dir):
    """One record per day: scalar metrics, ranked movie list and the day's cohort curve."""
    return assemble_day_report(*_aggregates(spark, tables_dir))


# --- stored results read back --------------------------------------------------

def latest_day_metrics(spark, tables_dir):
    """Each stored day's latest computed metrics row with the day's live record count."""
    return readback.latest_day_metrics(read_table(spark, tables_dir, "stored_day_metrics"),
                                       _events(spark, tables_dir))


def read_top_movies(spark, tables_dir, k=10):
    """Every stored day's ranking read back (one read per day, computed together)."""
    use_utc(spark)
    return readback.read_top_movies_all_days(read_table(spark, tables_dir, "stored_top_movies"), k)


def read_retention_curve(spark, tables_dir):
    """Every stored cohort's curve in offset order."""
    use_utc(spark)
    return read_table(spark, tables_dir, "stored_retention").orderBy("cohort_date", "days_since")


def recent_day_metrics(spark, tables_dir):
    """The five most recently computed stored day-metrics rows."""
    use_utc(spark)
    return readback.recent_day_metrics(read_table(spark, tables_dir, "stored_day_metrics"))


def recent_top_movies(spark, tables_dir):
    """The ten most recently computed stored ranking rows."""
    use_utc(spark)
    return readback.recent_top_movies(read_table(spark, tables_dir, "stored_top_movies"))


def recent_retention(spark, tables_dir):
    """The twenty stored retention rows of the latest cohorts, in offset order."""
    use_utc(spark)
    return readback.recent_retention(read_table(spark, tables_dir, "stored_retention"))


def list_daily_metrics(spark, tables_dir):
    """The stored long-format table, newest day first, names in code-point order."""
    use_utc(spark)
    return readback.list_daily_metrics(read_table(spark, tables_dir, "stored_metrics"))


def recent_events(spark, tables_dir, n=10):
    """The ``n`` newest events by event time."""
    use_utc(spark)
    return readback.recent_events(read_table(spark, tables_dir, "raw_events"), n)


def lookup_event(spark, tables_dir, event_id="evt_7"):
    """Every stored event with one event id."""
    return readback.lookup_event(_events(spark, tables_dir), event_id)


# --- fact table ------------------------------------------------------------------


# --- refreshes and upserts -------------------------------------------------------


# --- request ingest ---------------------------------------------------------------

def _requests(spark, tables_dir):
    use_utc(spark)
    return read_table(spark, tables_dir, "event_requests")


# --- wire events and the topic -------------------------------------------------------


# DuckDB statement: the keyed messages of the events that pass the pre-publish check.
ENCODE_MESSAGES_SQL = """
SELECT encode(user_id) AS msg_key,
       encode(CAST(json_object('event_id', event_id, 'user_id', user_id, 'movie_id', movie_id,
                               'event_type', event_type, 'timestamp_ms', timestamp_ms,
                               'device_type', device_type, 'session_id', session_id,
                               'progress_seconds', progress_seconds) AS VARCHAR)) AS msg_value,
       epoch_ms(timestamp_ms) AS msg_time
FROM raw_events
WHERE NOT (event_id = '' OR user_id = '' OR event_type = '' OR device_type = '' OR timestamp_ms <= 0
           OR (event_type IN ('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED', 'VIEW_RESUMED')
               AND (movie_id = '' OR session_id = '')))
"""


DERIVE_EVENT_DATE_SQL = """
SELECT *, epoch_ms(timestamp_ms - (((timestamp_ms % 1000) + 1000) % 1000)) AS event_date,
       CAST(epoch_ms(timestamp_ms) AS DATE) AS date FROM raw_events
"""


def derive_event_date(spark, tables_dir):
    """Landed events with their whole-second event time and UTC day."""
    from playpulse.functions.columns import utc_date_from_millis, whole_second_from_millis
    use_utc(spark)
    return (read_table(spark, tables_dir, "raw_events")
            .withColumn("event_date", whole_second_from_millis("timestamp_ms"))
            .withColumn("date", utc_date_from_millis("timestamp_ms")))


def duplicate_event_ids(spark, tables_dir):
    """Event ids stored more than once, and whether the copies are identical."""
    from playpulse.operators.audit import duplicate_event_ids as duplicates
    use_utc(spark)
    return duplicates(read_table(spark, tables_dir, "raw_events"))


# --- demo generator --------------------------------------------------------------------

def expand_view_sessions(spark, tables_dir):
    """Five demo playback events per session seed."""
    from playpulse.operators.generate import expand_view_sessions as expand
    use_utc(spark)
    return expand(read_table(spark, tables_dir, "session_seeds"))


def expand_return_visits(spark, tables_dir):
    """Seeds with a gap: their session plus a search that many days later."""
    from playpulse.operators.generate import expand_return_visits as expand
    use_utc(spark)
    return expand(read_table(spark, tables_dir, "session_seeds"))


# --- incremental refresh ------------------------------------------------------------------

def affected_days(spark, tables_dir, cutoff=dt.datetime(2026, 4, 20, tzinfo=UTC)):
    """Metric days and cohort days a batch (rows landed from the cutoff on) forces to recompute."""
    from playpulse.operators.incremental import affected_days as affected
    ev = _events(spark, tables_dir)
    cut = F.lit(cutoff).cast("timestamp")
    history = ev.where(F.col("ingested_at") < cut)
    batch = ev.where(~(F.col("ingested_at") < cut))
    return affected(retention.user_cohorts(history), batch)


def maintain_user_first_day(spark, tables_dir):
    """The user -> first-day table after applying ingest-day batches in order, with moves."""
    from playpulse.functions.columns import utc_date_of_timestamp
    from playpulse.operators.incremental import first_day_history
    ev = _events(spark, tables_dir)
    return first_day_history(ev, utc_date_of_timestamp("ingested_at")).select("user_id", "cohort_date", "moves")


def refresh_incremental(spark, tables_dir):
    """Apply ingest-day batches in order to empty tables; return the resulting day metrics."""
    from playpulse.plans.incremental import refresh_incremental as run
    runner = run(spark, _events(spark, tables_dir).drop("date"), new_run_dir(spark, "incremental"))
    return runner.read("day_metrics").drop("computed_at")


# --- audience and sessions ---------------------------------------------------------------

def device_activity(spark, tables_dir):
    """Events and distinct users per UTC day and device type."""
    from playpulse.operators.sessions import device_activity as devices
    return devices(_events(spark, tables_dir))


def session_watch_time(spark, tables_dir):
    """Per viewing session: first day, view events, last and largest position, completion."""
    from playpulse.operators.sessions import session_watch_time as sessions
    return sessions(_events(spark, tables_dir))


def session_completion_daily(spark, tables_dir):
    """Viewing sessions started per UTC day and the share that reached a finish."""
    from playpulse.operators.sessions import session_completion_daily as completion
    return completion(_events(spark, tables_dir))


def peak_concurrent_sessions(spark, tables_dir):
    """The most sessions that play at the same moment of each UTC day, and when."""
    return viewing.peak_concurrent_sessions(_events(spark, tables_dir))


def movie_play_time(spark, tables_dir):
    """Milliseconds each movie was really played per UTC month, and its viewers."""
    return viewing.movie_play_time(_events(spark, tables_dir))


def movie_dropoff(spark, tables_dir):
    """Per movie and five minutes of position: viewings that end there and viewings that get as far."""
    return viewing.movie_dropoff(_events(spark, tables_dir))


def audience_growth(spark, tables_dir):
    """Users who are active, join, come back or drop away on each UTC day."""
    return viewing.audience_growth(_events(spark, tables_dir))


# --- clean-up and audits of what is stored -------------------------------------------------


def reconcile_metrics(spark, tables_dir):
    """Stored long metrics that differ from what the events give now."""
    return audit.reconcile_metrics(read_table(spark, tables_dir, "stored_metrics"), daily_metrics(spark, tables_dir))
