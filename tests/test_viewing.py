"""Peak load, playing time, drop-off and audience growth on hand-made events and against counts per millisecond."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from playpulse import queries
from playpulse.operators import viewing
from playpulse.schemas import RAW_EVENTS
from tests.conftest import assert_same_rows, duck
from tests.events_fixture import frame, ms, rows

D = dt.date
CASES = [("peak_concurrent_sessions", viewing.PEAK_CONCURRENT_SESSIONS_SQL), ("movie_play_time", viewing.MOVIE_PLAY_TIME_SQL),
         ("movie_dropoff", viewing.MOVIE_DROPOFF_SQL), ("audience_growth", viewing.AUDIENCE_GROWTH_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb_statement(spark, tables_root, scale, name, sql):
    tables = f"{tables_root}/{scale}"
    assert_same_rows(getattr(queries, name)(spark, tables), duck(tables).execute(sql).fetchdf().to_dict("records"))


def view(user, kind, at, movie="m", position=0):
    return ("e", user, movie, f"VIEW_{kind}", at, position)


def test_peak_equals_a_count_per_millisecond(spark):
    # A few milliseconds on both sides of midnight.
    draw, midnight = random.Random(2), ms(2026, 3, 2)
    events = [view(f"u{draw.randrange(12)}", draw.choice(["STARTED", "PAUSED", "RESUMED", "FINISHED"]), midnight + draw.randrange(-40, 40))
              for _ in range(90)]
    playing = Counter()
    for user in {e[1] for e in events}:
        times = sorted({e[4] for e in events if e[1] == user})
        for a, b in zip(times, times[1:]):
            if any(e[1] == user and e[4] == a and e[3] in ("VIEW_STARTED", "VIEW_RESUMED") for e in events):
                playing.update(range(a, b))
    expected = []
    for day, span in ((D(2026, 3, 1), range(midnight - 40, midnight)), (D(2026, 3, 2), range(midnight, midnight + 40))):
        top = max(span, key=lambda t: (playing[t], -t))
        expected.append((day, playing[top], top))
    got = viewing.peak_concurrent_sessions(frame(spark, events + events[:9])).selectExpr(
        "date", "peak_sessions", "unix_millis(peak_at)").collect()
    assert sorted(map(tuple, got)) == expected


def test_sessions_over_midnight_and_clock_errors(spark):
    day = 86_400_000
    start = ms(2026, 3, 1, 23)
    events = [view("a", "STARTED", start), view("a", "FINISHED", start + 2 * 3_600_000),  # plays over midnight
              view("b", "STARTED", start), view("b", "FINISHED", start + day + 1),         # over a day: a clock error
              view("c", "STARTED", ms(2026, 3, 5)), view("c", "FINISHED", ms(2026, 3, 6)),  # a whole day, to the last moment
              view("d", "STARTED", start)]                                                # never ends
    got = viewing.peak_concurrent_sessions(frame(spark, events)).selectExpr("date", "peak_sessions", "unix_millis(peak_at)").collect()
    assert sorted(map(tuple, got)) == [(D(2026, 3, 1), 1, start), (D(2026, 3, 2), 1, ms(2026, 3, 2)), (D(2026, 3, 5), 1, ms(2026, 3, 5))]


def test_play_time_is_divided_at_the_end_of_a_month(spark):
    events = [view("a", "STARTED", ms(2026, 3, 31, 23)), view("a", "PAUSED", ms(2026, 4, 1, 2)), view("a", "RESUMED", ms(2026, 4, 1, 5)),
              view("a", "FINISHED", ms(2026, 4, 1, 6)), view("b", "STARTED", ms(2026, 4, 30, 23)), view("b", "FINISHED", ms(2026, 5, 1))]
    hour = 3_600_000
    assert sorted(map(tuple, viewing.movie_play_time(frame(spark, events)).collect())) == [
        (D(2026, 3, 1), "m", hour, 1), (D(2026, 4, 1), "m", 4 * hour, 2)]


def test_dropoff_counts_from_the_end(spark):
    events = [view("a", "STARTED", 1, position=-5), view("b", "PAUSED", 1, position=299), view("c", "FINISHED", 1, position=300),
              view("c", "PAUSED", 2, position=20), view("d", "PAUSED", 1, position=3600), view("d", "LIKED", 1, movie="")]
    got = viewing.movie_dropoff(frame(spark, events + events)).collect()
    assert sorted(map(tuple, got)) == [("m", 0, 2, 0, 4, 1.0), ("m", 5, 1, 1, 2, 0.5), ("m", 60, 1, 0, 1, 0.25)]


def test_audience_adds_up(spark):
    seen = {"a": [1, 8, 16], "b": [3], "c": [16]}
    events = [("e", user, "", "SEARCHED", ms(2026, 3, day), 0) for user, days in seen.items() for day in days]
    got = sorted(map(tuple, viewing.audience_growth(frame(spark, events)).collect()))
    assert [row[0].day for row in got] == list(range(1, 17))
    changes = {row[0].day: row[1:] for row in got if any(row[2:])}
    assert changes == {1: (1, 1, 0, 0), 3: (2, 1, 0, 0), 10: (1, 0, 0, 1), 15: (0, 0, 0, 1), 16: (2, 1, 1, 0)}


def test_no_events_give_no_rows(spark):
    none = spark.createDataFrame(rows([]), RAW_EVENTS)
    for name, _ in CASES:
        assert getattr(viewing, name)(none).collect() == []
