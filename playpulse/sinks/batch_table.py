"""Parquet tables that hold the rows of each batch in partitions of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playpulse.session import path_exists


class BatchTable:
    """A table below ``path``, partitioned by the columns ``by`` and then by ``batch``.

    Batch ids are texts in the order in which the batches apply. Writing a batch
    again replaces its partitions, so a job that failed can simply run again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *by: str):
        self.spark = spark
        self.path = path
        self.schema = T.StructType.fromDDL(f"{schema}, batch string")
        self.partitions = [*by, "batch"]

    def write(self, rows: DataFrame) -> None:
        """Store rows, the column ``batch`` naming each one's batch, in place of earlier ones of those batches."""
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        (typed.hint("rebalance", *self.partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partitions).parquet(self.path))

    def read(self, first: str | None = None, last: str | None = None, before: str | None = None) -> DataFrame:
        """Rows of the batches from ``first`` to ``last``, or of those ``before`` one; other partitions are not read."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        for bound, inside in ((first, F.col("batch") >= first), (last, F.col("batch") <= last), (before, F.col("batch") < before)):
            rows = rows if bound is None else rows.where(inside)
        return rows
