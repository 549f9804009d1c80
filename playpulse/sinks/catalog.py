"""Session-catalog handles on partitioned parquet folders.

Plain parquet folders have no DELETE, so clearing one day of a stored table is
a static ``INSERT OVERWRITE ... PARTITION`` through an external table that
points at the folder. Spark then removes that partition's files itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_name_for(path: str) -> str:
    return "playpulse_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def register_partitioned(spark: SparkSession, path: str, schema: StructType, partition_col: str) -> str:
    """An external parquet table over ``path``, partitioned by ``partition_col``; returns its name."""
    name = table_name_for(path)
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({_quote(partition_col)}) LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")
    return name


def register_table(spark: SparkSession, folder: str, rows: DataFrame) -> str:
    """Write rows to a new folder and register it as an external table; returns its name."""
    name = table_name_for(folder)
    rows.write.parquet(folder)
    spark.catalog.createTable(name, path=folder, source="parquet", schema=rows.schema)
    return name


def clear_partitions(spark: SparkSession, table: str, schema: StructType, partition_col: str, values) -> None:
    """Empty the named partitions with static overwrites of no rows."""
    data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote(f.name)}"
                          for f in schema.fields if f.name != partition_col)
    for value in values:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({_quote(partition_col)} = DATE'{value.isoformat()}') "
                  f"SELECT {data_cols} WHERE false")


def replace_table(spark: SparkSession, table: str, rows: DataFrame, folder: str) -> None:
    """Make ``rows``, which may come from the table itself, its whole content.

    They are written to ``folder``, a new one, before the table is pointed to it.
    A job that stops on the way leaves the table as it was, and can be run again
    with another folder. The earlier files stay where they are.
    """
    rows.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {table}")
