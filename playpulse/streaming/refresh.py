"""Streaming driver of the incremental refresh.

A stateless stream lands events in the fact table and marks them with the start
of their micro-batch, which the checkpoint keeps, so a restart gives the same mark.
The refresher takes all marks that no batch has covered yet, records them as the next
numbered batch, and applies it. A restart first finishes the batch that was under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.functions.columns import utc_date_from_millis
from playpulse.plans.incremental import IncrementalRefresh
from playpulse.schemas import RAW_EVENTS
from playpulse.session import has_data_files
from playpulse.sinks.batch_table import BatchTable

LANDED = T.StructType([*RAW_EVENTS.fields, T.StructField("landed", T.StringType())])


def start_landing(events: DataFrame, fact_table: str, checkpoint: str, available_now: bool = True):
    """Land streamed events by UTC day and micro-batch; stateless."""
    marked = events.withColumns({"date": utc_date_from_millis("timestamp_ms"),
                                 "landed": F.date_format(F.current_timestamp(), "yyyyMMdd-HHmmss-SSS")})
    writer = (marked.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .partitionBy("date", "landed"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(fact_table)


class StreamRefresh:
    """Applies the landed micro-batches that the metric tables below ``root`` have not seen yet."""

    def __init__(self, spark: SparkSession, root: str, fact_table: str):
        self.spark = spark
        self.fact_table = fact_table
        self.metrics = IncrementalRefresh(spark, root)
        self.covered = BatchTable(spark, f"{root.rstrip('/')}/covered", "landed string")

    def _landed(self) -> DataFrame:
        return self.spark.read.schema(LANDED).parquet(self.fact_table)

    def _apply(self, batch_id: str) -> None:
        marks = [r["landed"] for r in self.covered.read(batch_id, batch_id).collect()]
        events = self._landed().where(F.col("landed").isin(marks)).drop("landed")
        self.metrics.apply_batches(events.withColumn("batch", F.lit(batch_id)), batch_id, batch_id)

    def catch_up(self) -> list:
        """Finish a batch that was interrupted, then apply all that landed since as one; returns the batch ids."""
        last = self.covered.read().agg(F.max("batch")).first()[0]
        done = []
        if last is not None and not self.metrics.is_applied(last):
            self._apply(last)
            done.append(last)
        if not has_data_files(self.spark, self.fact_table):
            return done
        new = self._landed().select("landed").distinct().join(self.covered.read().select("landed"), "landed", "left_anti")
        if not new.isEmpty():
            batch_id = f"{0 if last is None else int(last) + 1:012d}"
            self.covered.write(new.withColumn("batch", F.lit(batch_id)))
            self._apply(batch_id)
            done.append(batch_id)
        return done
