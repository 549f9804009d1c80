"""Rows that hold long arrays, kept from filling an executor's memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Jobs started inside exchange about ``size`` bytes at a time with Python, one row at least; then the old setting returns."""
    before = spark.conf.get(BYTES)
    spark.conf.set(BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(BYTES, before)


def write_long_rows(table: DataFrame, folder: str, rows: int = 4) -> None:
    """Store rows with long arrays as Parquet; readers unpack ``rows`` of them at once, since no row group has more."""
    table.write.option("parquet.block.row.count.limit", rows).parquet(folder)
