"""Incremental refresh: batch-by-batch application equals a full recomputation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playpulse import queries
from playpulse.functions.columns import utc_date_of_timestamp
from playpulse.operators import incremental, metrics, ranking, retention
from playpulse.plans.incremental import (IncrementalRefresh, land_ingest_day_batches, read_batches,
                                         refresh_incremental, top_movies_after)
from playpulse.session import new_run_dir
from playpulse.sinks.batch_table import BatchTable
from tests.conftest import assert_same_rows, duck
from tests.events_fixture import EDGE_EVENTS, LATE_EVENT, ms, rows
from playpulse.schemas import RAW_EVENTS

UTC = dt.timezone.utc
D = dt.date


def batches_frame(spark):
    """Edge events land over three days; the late search of user d lands last."""
    first = rows(EDGE_EVENTS[:4], dt.datetime(2026, 3, 2, 1, tzinfo=UTC))
    second = rows(EDGE_EVENTS[4:], dt.datetime(2026, 3, 9, 12, tzinfo=UTC))
    third = rows([LATE_EVENT, ("e10", "e", "m3", "VIEW_STARTED", ms(2026, 3, 9, 10), 0)],
                 dt.datetime(2026, 3, 10, 8, tzinfo=UTC))
    return spark.createDataFrame(first + second + third, RAW_EVENTS)


def stored(metrics, table):
    return sorted(map(tuple, metrics.read(table).drop("computed_at").collect()), key=str)


TABLES = ("day_metrics", "top_movies_daily", "retention_cohorts", "user_first_day", "daily_metrics")


def assert_equals_full_recompute(refresh, events):
    assert_same_rows(refresh.read("day_metrics"), [r.asDict() for r in metrics.day_metrics(events).collect()])
    assert_same_rows(refresh.read("top_movies_daily"), [r.asDict() for r in ranking.top_movies_daily(events).collect()])
    assert_same_rows(refresh.read("retention_cohorts"),
                     [r.asDict() for r in retention.retention_cohorts(events).collect()])


def test_incremental_equals_full_recompute(spark):
    events = batches_frame(spark)
    refresh = refresh_incremental(spark, events, new_run_dir(spark, "test-incremental"))
    assert_equals_full_recompute(refresh, events)
    assert D(2026, 3, 2) not in {r["cohort_date"] for r in refresh.read("retention_cohorts").collect()}
    first_days = {r["user_id"]: (r["cohort_date"], r["moves"]) for r in refresh.read("user_first_day").collect()}
    assert first_days["d"] == (D(2026, 3, 1), 1) and first_days["a"] == (D(2026, 3, 1), 0)
    # Long metrics are merged, never deleted: the emptied cohort keeps its earlier rows.
    names = {(r["date"], r["metric_name"]) for r in refresh.read("daily_metrics").collect()}
    assert (D(2026, 3, 1), "retention_D1") in names


@pytest.fixture(scope="module")
def undisturbed(spark):
    """The tables after all batches applied without a failure."""
    refresh = refresh_incremental(spark, batches_frame(spark), new_run_dir(spark, "test-undisturbed"))
    return {t: stored(refresh, t) for t in TABLES}


@pytest.mark.parametrize("table", ["user_first_day", "daily_metrics", "retention_cohorts", "day_metrics",
                                   "top_movies_daily", "movie_days", "user_days"])
def test_a_batch_that_failed_at_a_write_can_be_replayed(spark, monkeypatch, undisturbed, table):
    root = new_run_dir(spark, "test-replay")
    *early, last = land_ingest_day_batches(batches_frame(spark), root + "/batches")
    refresh = IncrementalRefresh(spark, root + "/metrics")
    refresh.apply_batches(read_batches(spark, root + "/batches", early[0], early[-1]), early[0], early[-1])
    write = BatchTable.write

    def fail_at_table(log, rows):
        if log.path.endswith("/" + table):
            raise OSError("executor lost")
        write(log, rows)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(BatchTable, "write", fail_at_table)
        refresh.apply_batches(read_batches(spark, root + "/batches", last, last), last, last)
    again = IncrementalRefresh(spark, root + "/metrics")
    assert all(map(again.is_applied, early)) and not again.is_applied(last)
    # The replay may cover more batches than the run that failed.
    again.apply_batches(read_batches(spark, root + "/batches", early[-1], last), early[-1], last)
    assert {t: stored(again, t) for t in TABLES} == undisturbed


def test_batch_by_batch_equals_all_at_once(spark, undisturbed):
    root = new_run_dir(spark, "test-single")
    refresh = IncrementalRefresh(spark, root + "/metrics")
    for batch in land_ingest_day_batches(batches_frame(spark), root + "/batches"):
        refresh.apply_batches(read_batches(spark, root + "/batches", batch, batch), batch, batch)
    assert {t: stored(refresh, t) for t in TABLES} == undisturbed


def test_a_batch_reads_only_the_days_it_affects(spark, undisturbed):
    refresh = refresh_incremental(spark, batches_frame(spark), new_run_dir(spark, "test-pruned"))
    days = refresh.user_days.read(last="2026-03-10").where(F.col("date").isin([D(2026, 3, 9)]))
    assert len(days.inputFiles()) > 1
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "date" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_events_without_a_calendar_day_count_nowhere(spark):
    landed = dt.datetime(2026, 3, 10, tzinfo=UTC)
    odd = spark.createDataFrame(rows([("x", "z", "m", "VIEW_STARTED", 9 * 10 ** 18, 0)], landed), RAW_EVENTS)
    events = batches_frame(spark)
    refresh = refresh_incremental(spark, events.unionByName(odd), new_run_dir(spark, "test-no-day"))
    assert_equals_full_recompute(refresh, events)


def test_first_day_history_equals_sequential_updates(spark, tables_root):
    ev = queries._events(spark, f"{tables_root}/odd")
    closed = {r["user_id"]: (r["cohort_date"], r["moves"]) for r in
              incremental.first_day_history(ev, utc_date_of_timestamp("ingested_at")).collect()}
    tagged = ev.withColumn("b", utc_date_of_timestamp("ingested_at"))
    days = sorted(r[0] for r in tagged.select("b").distinct().collect())
    known = spark.createDataFrame([], "user_id string, cohort_date date, moves int")
    # Apply a handful of coarse batches in order and compare the final table.
    step = max(1, len(days) // 5)
    for i in range(0, len(days), step):
        chunk = tagged.where(F.col("b").isin(days[i:i + step]))
        changes = incremental.cohort_changes(known.select("user_id", "cohort_date"), chunk)
        known = spark.createDataFrame(incremental.apply_first_days(known, changes).collect(), known.schema)
    seq = {r["user_id"]: r["cohort_date"] for r in known.collect()}
    assert seq == {u: c for u, (c, _) in closed.items()}


def test_affected_days_matches_duckdb(spark, tables_root):
    tables = f"{tables_root}/odd"
    assert_same_rows(queries.affected_days(spark, tables),
                     duck(tables).execute(incremental.AFFECTED_DAYS_SQL).fetchdf().to_dict("records"))


def test_ranking_after_each_batch_compares_few_totals(spark):
    # Batch b shows movies 0 to 39 of one day; all but the last ten of them get no more views after that.
    seen = [(f"{b:02}", D(2026, 3, 1), f"m{b if m < 30 else 0:02}-{m:02}", 1 + m % 7) for b in range(12) for m in range(40)]
    views = spark.createDataFrame(seen, "batch string, date date, movie_id string, views long")
    ranked = top_movies_after(views.select("batch", "date").distinct(), views, k=3)
    want = []
    for last in range(12):
        total = Counter()
        for batch, _, movie, n in seen:
            total[movie] += n * (int(batch) <= last)
        want += [(f"{last:02}", movie, n) for movie, n in sorted(total.items(), key=lambda x: (-x[1], x[0]))[:3]]
    assert sorted(map(tuple, ranked.select("batch", "movie_id", "views").collect())) == sorted(want)
    # The totals are cut to the best before the join with the batches, and once more after it.
    assert ranked._jdf.queryExecution().optimizedPlan().toString().count("WindowGroupLimit") == 2
