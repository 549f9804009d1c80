"""Publish keyed messages to a partitioned topic folder (or a Kafka topic).

A topic folder mirrors a topic: ``topic_partition`` is chosen by hashing the
key, so each user's messages share one partition, and ``position`` numbers
the messages of a partition without gaps. Within a partition a key's
messages are ordered by event time, then event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.schemas import EVENT_TOPIC, TOPIC_PARTITIONS
from playpulse.session import checkpoint_root, has_data_files

TOPIC_FOLDER_SCHEMA = ("msg_key binary, msg_value binary, topic string, topic_partition int, "
                       "position bigint, msg_time timestamp")


def partition_of(key, partitions: int = TOPIC_PARTITIONS):
    """The partition of a message key; a null key goes to partition 0."""
    return F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(partitions))).cast("int")


def event_id_of(value: str = "msg_value"):
    return F.get_json_object(F.col(value).cast("string"), "$.event_id")


def assign_positions(messages: DataFrame, start_positions: DataFrame | None = None,
                     partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Number each partition's messages from 0 in order of event time, then event id.

    Messages are sorted in slices of about equal size, however many share an
    hour, and each slice is numbered alone. The first position of a partition in
    each slice follows from the counts of the slices before, a table of one row
    per slice and partition.
    """
    checkpoint_root(messages.sparkSession)
    order = ["topic_partition", "msg_time", "event_id", "msg_key", "msg_value"]
    rows = (messages.select("msg_key", "msg_value", "msg_time", event_id_of().alias("event_id"),
                            partition_of(F.col("msg_key"), partitions).alias("topic_partition"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("at", F.monotonically_increasing_id()).drop("event_id").checkpoint())
    rows = rows.withColumn("slice", F.shiftright("at", 33))
    before = Window.partitionBy("topic_partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("topic_partition", "slice").agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        "topic_partition", "slice", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    if start_positions is not None:
        starts = starts.join(start_positions, "topic_partition", "left").withColumn(
            "start", F.col("start") + F.coalesce("next_position", F.lit(0)))
    position = F.col("start") + F.col("at") - F.col("first")
    return rows.join(F.broadcast(starts), ["topic_partition", "slice"]).select(
        "msg_key", "msg_value", F.lit(EVENT_TOPIC).alias("topic"), "topic_partition", position.alias("position"), "msg_time")


def in_key_order(messages: DataFrame) -> DataFrame:
    """Messages of a key in one task, in order of event time, then event id, as a producer must send them."""
    return messages.repartition("msg_key").sortWithinPartitions("msg_key", "msg_time", event_id_of())


def publish_events(spark: SparkSession, messages: DataFrame, target: str, partitions: int = TOPIC_PARTITIONS,
                   fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish one batch of messages.

    ``fmt="kafka"`` writes to a topic with every replica acknowledging
    (``kafka.acks=all``) and idempotent producers; it needs the Kafka
    connector on the classpath and is not exercised here. Otherwise the batch
    is appended to a topic folder, continuing each partition's positions;
    Spark's job commit publishes all of the batch's files or none.
    """
    if fmt == "kafka":
        opts = {"kafka.acks": "all", "kafka.enable.idempotence": "true", "topic": EVENT_TOPIC}
        opts.update(options or {})
        (in_key_order(messages).select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").options(**opts).save())
        return
    start = None
    if has_data_files(spark, target):
        start = (spark.read.schema(TOPIC_FOLDER_SCHEMA).parquet(target)
                 .groupBy("topic_partition").agg((F.max("position") + 1).alias("next_position")))
    numbered = assign_positions(messages, start, partitions)
    (numbered.sortWithinPartitions("topic_partition", "position")
     .write.mode("append").partitionBy("topic_partition").parquet(target))


def read_topic_folder(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TOPIC_FOLDER_SCHEMA).option("basePath", target).parquet(target)
