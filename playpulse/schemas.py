"""Schemas and enumerations of the playback-event data model.

Every reader passes one of these explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Valid event types, and the four of them that describe playback of a movie.
EVENT_TYPES = ("VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED", "LIKED", "SEARCHED")
VIEW_EVENT_TYPES = ("VIEW_STARTED", "VIEW_FINISHED", "VIEW_PAUSED", "VIEW_RESUMED")
# Valid device types.
DEVICE_TYPES = ("MOBILE", "DESKTOP", "TV", "TABLET")

# Topic that carries wire events, and its partition count.
EVENT_TOPIC = "movie-events"
TOPIC_PARTITIONS = 3

# Columns of a wire event, in wire order.
WIRE_COLUMNS = ("event_id", "user_id", "movie_id", "event_type", "timestamp_ms",
                "device_type", "session_id", "progress_seconds")

WIRE_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("progress_seconds", T.IntegerType()),
])

# Landed wire events as delivered: the wire event plus its landing time.
RAW_EVENTS = T.StructType(WIRE_EVENT.fields + [T.StructField("ingested_at", T.TimestampType())])

# What ingest jobs land: the wire event and its UTC day.
LANDED_EVENTS = T.StructType(WIRE_EVENT.fields + [T.StructField("date", T.DateType())])

# The date-partitioned fact table: wire event, whole-second event time and UTC day.
FACT_TABLE = T.StructType(WIRE_EVENT.fields + [
    T.StructField("event_date", T.TimestampType()),
    T.StructField("date", T.DateType()),
])

EVENT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
])

SESSION_SEEDS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("gap_days", T.IntegerType()),
])

DAY_METRICS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dau", T.LongType()),
    T.StructField("avg_view_time", T.DoubleType()),
    T.StructField("view_started", T.LongType()),
    T.StructField("view_finished", T.LongType()),
    T.StructField("conversion", T.DoubleType()),
    T.StructField("processed_records", T.LongType()),
    T.StructField("computed_at", T.TimestampType()),
])

# Stored day metrics as earlier refreshes wrote them (no record count).
STORED_DAY_METRICS = T.StructType([f for f in DAY_METRICS.fields if f.name != "processed_records"])

TOP_MOVIES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("computed_at", T.TimestampType()),
])

RETENTION = T.StructType([
    T.StructField("cohort_date", T.DateType()),
    T.StructField("days_since", T.IntegerType()),
    T.StructField("cohort_size", T.LongType()),
    T.StructField("returning_users", T.LongType()),
    T.StructField("retention", T.DoubleType()),
    T.StructField("computed_at", T.TimestampType()),
])

LONG_METRICS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DecimalType(18, 6)),
    T.StructField("computed_at", T.TimestampType()),
])

# Schema of every table a tables folder may hold, by name.
TABLE_SCHEMAS = {
    "raw_events": RAW_EVENTS,
    "event_requests": EVENT_REQUESTS,
    "topic_messages": TOPIC_MESSAGES,
    "session_seeds": SESSION_SEEDS,
    "stored_day_metrics": STORED_DAY_METRICS,
    "stored_top_movies": TOP_MOVIES,
    "stored_retention": RETENTION,
    "stored_metrics": LONG_METRICS,
}
