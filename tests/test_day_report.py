"""Day reports against a brute-force Python computation on generated event sets."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playpulse.operators import metrics, ranking, retention
from playpulse.operators.report import day_report
from tests.events_fixture import frame

DAY0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
# Users that differ only by case or a trailing space are different users.
USERS = ["a", "A", "a ", "b", "c", "d"]
MOVIES = ["", "m1", "M1", "m2", "m3"]
TYPES = ["VIEW_STARTED", "VIEW_FINISHED", "LIKED", "SEARCHED", "view_started"]

event = st.tuples(st.sampled_from(USERS), st.sampled_from(MOVIES), st.sampled_from(TYPES),
                  st.integers(0, 12 * 24 * 60), st.integers(0, 500))


def brute_force(events):
    by_day = defaultdict(list)
    for u, m, t, minute, p in events:
        day = (DAY0 + dt.timedelta(minutes=minute)).date()
        by_day[day].append((u, m, t, p))
    first = {}
    for u, m, t, minute, p in events:
        day = (DAY0 + dt.timedelta(minutes=minute)).date()
        first[u] = min(first.get(u, day), day)
    active = defaultdict(set)
    for u, m, t, minute, p in events:
        active[(DAY0 + dt.timedelta(minutes=minute)).date()].add(u)
    out = {}
    for day, rows in by_day.items():
        started = sum(1 for r in rows if r[2] == "VIEW_STARTED")
        finished = [r[3] for r in rows if r[2] == "VIEW_FINISHED"]
        views = Counter(r[1] for r in rows if r[2] == "VIEW_STARTED" and r[1] != "")
        top = sorted(views.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        cohort = {u for u, d in first.items() if d == day}
        curve = {}
        for k in range(8):
            back = len(cohort & active.get(day + dt.timedelta(days=k), set()))
            if back:
                curve[k] = (len(cohort), back, back / len(cohort))
        out[day] = (len({r[0] for r in rows}), (sum(finished) / len(finished)) if finished else 0.0, started,
                    len(finished), (len(finished) / started) if started else 0.0, len(rows), top, curve)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=60))
def test_day_report_matches_brute_force(spark, events):
    rows = [(f"e{i}", u, m, t, int((DAY0 + dt.timedelta(minutes=minute)).timestamp() * 1000), p)
            for i, (u, m, t, minute, p) in enumerate(events)]
    rows += rows[:3]  # repeated rows count again
    df = frame(spark, rows)
    expected = brute_force([(u, m, t, minute, p) for (u, m, t, minute, p) in events]
                           + [(u, m, t, minute, p) for (u, m, t, minute, p) in events[:3]])
    report = day_report(metrics.day_metrics(df), ranking.top_movies_daily(df), retention.retention_cohorts(df))
    got = {}
    for r in report.collect():
        got[r["date"]] = (r["dau"], round(r["avg_view_time"], 9), r["view_started"], r["view_finished"],
                          round(r["conversion"], 9), r["processed_records"],
                          [(m["movie_id"], m["views"]) for m in r["top_movies"]],
                          {k: (v["cohort_size"], v["returning_users"], round(v["retention"], 9))
                           for k, v in r["retention"].items()})
    exp = {d: (v[0], round(v[1], 9), v[2], v[3], round(v[4], 9), v[5], v[6],
               {k: (a, b, round(c, 9)) for k, (a, b, c) in v[7].items()}) for d, v in expected.items()}
    assert got == exp
