"""Event times and offsets at the edges of what can be stored."""

from playpulse.functions.columns import utc_date_from_millis, whole_second_from_millis


def test_instants_outside_the_calendar_have_no_date(spark):
    rows = spark.createDataFrame([(9_000_000_000_000_000_000,), (-9_000_000_000_000_000_000,), (-1,), (253_402_300_799_999,)], "ms long")
    got = rows.select(utc_date_from_millis("ms").cast("string").alias("day"), whole_second_from_millis("ms").cast("string").alias("at")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), ("1969-12-31", "1969-12-31 23:59:59"), ("9999-12-31", "9999-12-31 23:59:59")]
