"""Export the long-format metrics to a relational table, one all-or-nothing transaction per day.

Rows are first staged into a table of their own with Spark's JDBC writer
(executors write in parallel), then each day is merged into the target in a
single transaction issued from the Spark driver over JDBC. The merge is an
upsert on ``(date, metric_name)``, so a retried day changes nothing more.
Days whose rows do not fit the target (a name over 128 characters or a value
of 10^12 or more) are not written and are returned.

This needs a database reachable from every executor; it is not exercised by
the test suite, which starts no database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.operators.longform import MAX_METRIC_NAME, MAX_METRIC_VALUE

# Upsert of one staged day into the target; PostgreSQL syntax.
MERGE_DAY_SQL = (
    'INSERT INTO {target} ("date", "metric_name", "metric_value", "computed_at") '
    'SELECT "date", "metric_name", "metric_value", "computed_at" FROM {staging} WHERE "date" = ? '
    'ON CONFLICT ("date", "metric_name") DO UPDATE SET "metric_value" = EXCLUDED."metric_value", '
    '"computed_at" = EXCLUDED."computed_at"'
)


def rejected_days(long_doubles: DataFrame) -> DataFrame:
    """Days with at least one row that does not fit the export table."""
    bad = (F.char_length("metric_name") > MAX_METRIC_NAME) | (F.abs("metric_value") >= float(MAX_METRIC_VALUE))
    return long_doubles.where(bad).select("date").distinct()


def export_metrics_jdbc(spark: SparkSession, long_doubles: DataFrame, computed_at, url: str, target: str,
                        properties: dict, staging: str | None = None) -> list:
    """Stage and merge the exportable days; returns the rejected days."""
    from playpulse.functions.columns import metric_decimal

    rejected = rejected_days(long_doubles)
    rows = (long_doubles.join(rejected, "date", "left_anti")
            .select("date", "metric_name", metric_decimal("metric_value").alias("metric_value"),
                    computed_at.alias("computed_at")))
    staging = staging or f"{target}_staging"
    rows.write.mode("overwrite").jdbc(url, staging, properties=properties)
    days = sorted(r[0] for r in spark.read.jdbc(url, staging, properties=properties)
                  .select("date").distinct().collect())
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        statement = conn.prepareStatement(MERGE_DAY_SQL.format(target=target, staging=staging))
        for day in days:
            statement.setDate(1, jvm.java.sql.Date.valueOf(day.isoformat()))
            statement.executeUpdate()
            conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return sorted(r[0] for r in rejected.collect())
