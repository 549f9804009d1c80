"""Small hand-built event sets with the edge cases the metrics must get right."""

from __future__ import annotations

import datetime as dt

from playpulse.schemas import RAW_EVENTS

UTC = dt.timezone.utc


def ms(y, mo, d, h=0, mi=0, s=0, milli=0) -> int:
    return int(dt.datetime(y, mo, d, h, mi, s, milli * 1000, tzinfo=UTC).timestamp() * 1000)


LANDED = dt.datetime(2026, 3, 10, tzinfo=UTC)

# (event_id, user, movie, type, time_ms, progress)
EDGE_EVENTS = [
    ("e1", "a", "m1", "VIEW_STARTED", ms(2026, 3, 1, 23, 59, 59, 999), 0),   # last millisecond of a day
    ("e2", "a", "m1", "VIEW_FINISHED", ms(2026, 3, 2), 100),                 # session crosses midnight
    ("e3", "b", "m2", "VIEW_STARTED", ms(2026, 3, 1, 10), 0),                # duplicated below
    ("e3", "b", "m2", "VIEW_STARTED", ms(2026, 3, 1, 10), 0),                # duplicates are counted
    ("e4", "c", "", "SEARCHED", ms(2026, 3, 1, 11), 0),                      # a search counts as activity
    ("e5", "b", "", "SEARCHED", ms(2026, 3, 8, 9), 0),                       # day 7 is included
    ("e6", "c", "m1", "LIKED", ms(2026, 3, 9, 9), 0),                        # day 8 is excluded
    ("e7", "d", "m1", "VIEW_STARTED", ms(2026, 3, 2, 8), 0),                 # one-user cohort
    ("e8", "d", "m1", "VIEW_FINISHED", ms(2026, 3, 2, 9), 201),              # conversion above 1
]

LATE_EVENT = ("e9", "d", "", "SEARCHED", ms(2026, 3, 1, 12), 0)


def rows(events, landed=LANDED):
    return [(e, u, m, t, ts, "TV", "" if t == "SEARCHED" else f"s-{u}", p, landed) for e, u, m, t, ts, p in events]


def frame(spark, events, landed=LANDED):
    return spark.createDataFrame(rows(events, landed), RAW_EVENTS)
