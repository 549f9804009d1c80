"""Read the tables of a tables folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as _dt

from playpulse.functions.columns import utc_date_from_millis
from playpulse.schemas import TABLE_SCHEMAS

_EPOCH = _dt.date(1970, 1, 1)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table; the schema is fixed, never inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events with their UTC day added as ``date``."""
    return with_date(read_table(spark, tables_dir, "raw_events"))


def with_date(events: DataFrame) -> DataFrame:
    """Add ``date``, the UTC day of ``timestamp_ms``, unless the frame already carries it."""
    if "date" in events.columns:
        return events
    return events.withColumn("date", utc_date_from_millis("timestamp_ms"))


def day_range(start, end) -> tuple:
    """Normalise an inclusive range of days given as text or dates."""
    import datetime as dt

    def as_date(v):
        return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))

    return as_date(start), as_date(end)


def in_days(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose UTC day lies in an inclusive range (either bound may be open).

    The range is stated on ``date`` (which prunes the partitions of a landed
    table) and, when the frame still has ``timestamp_ms``, also as the
    equivalent millisecond bounds, which reach the Parquet scan as pushed
    filters and skip row groups of raw files.
    """
    from playpulse.functions.columns import MILLIS_PER_DAY

    cond = F.lit(True)
    if start is not None:
        a = day_range(start, start)[0]
        cond = cond & (F.col("date") >= F.lit(a))
        if "timestamp_ms" in df.columns:
            cond = cond & (F.col("timestamp_ms") >= F.lit((a - _EPOCH).days * MILLIS_PER_DAY))
    if end is not None:
        b = day_range(end, end)[0]
        cond = cond & (F.col("date") <= F.lit(b))
        if "timestamp_ms" in df.columns:
            cond = cond & (F.col("timestamp_ms") < F.lit(((b - _EPOCH).days + 1) * MILLIS_PER_DAY))
    return with_date(df).where(cond)


def day_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day of an inclusive range, as column ``date``."""
    a, b = day_range(start, end)
    return spark.range(1).select(F.explode(F.sequence(F.lit(a), F.lit(b))).alias("date"))
