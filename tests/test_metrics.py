"""Daily metrics, rankings and retention: hand-checked cases and DuckDB statements."""

from __future__ import annotations

import datetime as dt

import pytest

from playpulse import queries
from playpulse.operators import metrics, ranking, retention
from tests.conftest import assert_same_rows, duck
from tests.events_fixture import EDGE_EVENTS, LATE_EVENT, frame

D = dt.date


def by_date(df, key="date"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_day_metrics_edge_cases(spark):
    got = by_date(metrics.day_metrics(frame(spark, EDGE_EVENTS)))
    assert set(got) == {D(2026, 3, 1), D(2026, 3, 2), D(2026, 3, 8), D(2026, 3, 9)}
    d1 = got[D(2026, 3, 1)]
    assert (d1["processed_records"], d1["dau"], d1["avg_view_time"], d1["view_started"], d1["view_finished"],
            d1["conversion"]) == (4, 3, 0.0, 3, 0, 0.0)
    d2 = got[D(2026, 3, 2)]
    assert (d2["processed_records"], d2["dau"], d2["avg_view_time"], d2["view_started"], d2["view_finished"],
            d2["conversion"]) == (3, 2, 150.5, 1, 2, 2.0)


def test_day_metrics_range_fills_empty_days(spark):
    got = by_date(metrics.day_metrics(frame(spark, EDGE_EVENTS), (D(2026, 3, 2), D(2026, 3, 4))))
    assert sorted(got) == [D(2026, 3, 2), D(2026, 3, 3), D(2026, 3, 4)]
    empty = got[D(2026, 3, 3)]
    assert (empty["dau"], empty["avg_view_time"], empty["view_started"], empty["view_finished"],
            empty["conversion"], empty["processed_records"]) == (0, 0.0, 0, 0, 0.0, 0)


def test_top_movies_ties_break_by_movie_id(spark):
    got = [(r["date"], r["movie_id"], r["views"]) for r in
           ranking.top_movies_daily(frame(spark, EDGE_EVENTS)).orderBy("date", "movie_id").collect()]
    assert got == [(D(2026, 3, 1), "m1", 1), (D(2026, 3, 1), "m2", 2), (D(2026, 3, 2), "m1", 1)]


def test_top_movies_keeps_k_per_day(spark):
    events = [(f"x{i}", f"u{i}", f"m{i % 13:02d}", "VIEW_STARTED", 1772400000000 + i, 0) for i in range(60)]
    top = ranking.top_movies_daily(frame(spark, events), k=10).collect()
    assert len(top) == 10
    ranked = sorted(top, key=lambda r: (-r["views"], r["movie_id"]))
    assert [r["movie_id"] for r in ranked][:8] == [f"m{i:02d}" for i in range(8)]


def test_retention_edge_cases_and_late_event(spark):
    got = {(r["cohort_date"], r["days_since"]): (r["returning_users"], r["cohort_size"]) for r in
           retention.retention_cohorts(frame(spark, EDGE_EVENTS)).collect()}
    assert got == {(D(2026, 3, 1), 0): (3, 3), (D(2026, 3, 1), 1): (1, 3), (D(2026, 3, 1), 7): (1, 3),
                   (D(2026, 3, 2), 0): (1, 1)}
    late = {(r["cohort_date"], r["days_since"]): (r["returning_users"], r["cohort_size"]) for r in
            retention.retention_cohorts(frame(spark, EDGE_EVENTS + [LATE_EVENT])).collect()}
    assert late == {(D(2026, 3, 1), 0): (4, 4), (D(2026, 3, 1), 1): (2, 4), (D(2026, 3, 1), 7): (1, 4)}


def test_retention_laws(spark, tables_root):
    ret = queries.retention_cohorts(spark, f"{tables_root}/odd").collect()
    assert all(r["retention"] == 1.0 for r in ret if r["days_since"] == 0)
    assert all(r["returning_users"] <= r["cohort_size"] for r in ret)
    sizes = queries.cohort_sizes(spark, f"{tables_root}/odd").collect()
    users = queries.user_cohorts(spark, f"{tables_root}/odd").count()
    assert sum(r["cohort_size"] for r in sizes) == users


def test_retention_range_never_filters_before_first_day(spark, tables_root):
    full = {(r["cohort_date"], r["days_since"]): r["returning_users"] for r in
            queries.retention_cohorts(spark, f"{tables_root}/sf0.001").collect()}
    rng = (D(2026, 3, 1), D(2026, 3, 7))
    ranged = {(r["cohort_date"], r["days_since"]): r["returning_users"] for r in
              queries.retention_cohorts(spark, f"{tables_root}/sf0.001", rng).collect()}
    assert ranged == {k: v for k, v in full.items() if rng[0] <= k[0] <= rng[1]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("daily_active_users", metrics.DAILY_ACTIVE_USERS_SQL),
    ("avg_view_time", metrics.AVG_VIEW_TIME_SQL),
    ("view_counts", metrics.VIEW_COUNTS_SQL),
    ("view_conversion", metrics.VIEW_CONVERSION_SQL),
    ("processed_records", metrics.PROCESSED_RECORDS_SQL),
    ("day_metrics", metrics.DAY_METRICS_SQL),
    ("movie_views", ranking.MOVIE_VIEWS_SQL),
    ("top_movies_daily", ranking.TOP_MOVIES_DAILY_SQL),
    ("user_cohorts", retention.USER_COHORTS_SQL),
    ("cohort_sizes", retention.COHORT_SIZES_SQL),
    ("cohort_activity", retention.COHORT_ACTIVITY_SQL),
    ("attach_cohort_size", retention.ATTACH_COHORT_SIZE_SQL),
    ("retention_cohorts", retention.RETENTION_COHORTS_SQL),
])
def test_matches_duckdb(spark, tables_root, scale, name, sql):
    tables = f"{tables_root}/{scale}"
    df = getattr(queries, name)(spark, tables)
    assert_same_rows(df, duck(tables).execute(sql).fetchdf().to_dict("records"))


def test_approx_dau_within_bounds(spark, tables_root):
    tables = f"{tables_root}/odd"
    exact = {r["date"]: r["dau"] for r in queries.daily_active_users(spark, tables).collect()}
    approx = {r["date"]: r["dau_estimate"] for r in queries.approx_daily_active_users(spark, tables).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= max(0.05 * exact[d], 2) for d in exact)
