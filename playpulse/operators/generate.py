"""Expand session seeds into demo playback events.

Each seed becomes one viewing session of five events on one device; a seed
with ``gap_days`` also returns that many days later with a search. Ids and
devices are derived from the seed by hashing, so runs repeat exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.schemas import DEVICE_TYPES

# The session script: event type, minutes after the start, reported position.
SESSION_SCRIPT = (
    ("VIEW_STARTED", 0, 0),
    ("VIEW_PAUSED", 10, 600),
    ("VIEW_RESUMED", 15, 650),
    ("VIEW_FINISHED", 55, 3000),
    ("LIKED", 57, 0),
)
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_DAY = 86_400_000
SEED_COLUMNS = ("user_id", "movie_id", "session_id", "start", "gap_days")


def _seed_key() -> Column:
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SEED_COLUMNS],
                       F.col("copy").cast("string"))


# Copies of one seed re-expanded by one task; more are spread over tasks.
COPIES_PER_TASK = 100_000


def number_copies(seeds: DataFrame) -> DataFrame:
    """One row per seed row, with ``copy`` numbering identical seeds 1..n.

    Identical seeds are counted with a map-side aggregate, so a seed repeated
    a million times is one row before the shuffle. It is re-expanded in
    ranges of ``COPIES_PER_TASK`` copies that are shuffled apart first, so
    no single task regenerates a hot seed's copies alone.
    """
    counted = seeds.groupBy(*SEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    ranges = counted.select(*SEED_COLUMNS, "copies", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / F.lit(COPIES_PER_TASK)).cast("bigint"))).alias("part"))
    spread = ranges.repartition("user_id", "session_id", "part")
    first = F.col("part") * F.lit(COPIES_PER_TASK) + 1
    last = F.least(F.col("copies"), (F.col("part") + 1) * F.lit(COPIES_PER_TASK))
    return spread.select(*SEED_COLUMNS, F.explode(F.sequence(first, last)).alias("copy"))


def _device(salt: str) -> Column:
    devices = F.array(*[F.lit(d) for d in DEVICE_TYPES])
    index = F.pmod(F.xxhash64(F.lit(salt), _seed_key()), F.lit(len(DEVICE_TYPES))).cast("int")
    return F.element_at(devices, index + 1)


def _event_id(kind: str) -> Column:
    h = F.sha2(F.concat(F.lit("playpulse-demo:" + kind + "\u0001"), _seed_key()), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _session_events(numbered: DataFrame) -> DataFrame:
    start_ms = F.unix_millis("start")
    steps = F.array(*[F.struct(F.lit(t).alias("event_type"), F.lit(m).alias("minutes"), F.lit(p).alias("progress"))
                      for t, m, p in SESSION_SCRIPT])
    return (numbered
            .withColumn("device_type", _device("session"))
            .select("*", F.inline(steps))
            .select(
                _event_id_for_step().alias("event_id"),
                "user_id", "movie_id", "event_type",
                (start_ms + F.col("minutes") * F.lit(MILLIS_PER_MINUTE)).alias("timestamp_ms"),
                "device_type", "session_id",
                F.col("progress").cast("int").alias("progress_seconds")))


def _event_id_for_step() -> Column:
    h = F.sha2(F.concat(F.lit("playpulse-demo:"), F.col("event_type"), F.lit("\u0001"), _seed_key()), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _return_searches(numbered: DataFrame) -> DataFrame:
    return numbered.where(F.col("gap_days").isNotNull()).select(
        _event_id("return-search").alias("event_id"),
        "user_id",
        F.lit("").alias("movie_id"),
        F.lit("SEARCHED").alias("event_type"),
        (F.unix_millis("start") + F.col("gap_days").cast("bigint") * F.lit(MILLIS_PER_DAY)).alias("timestamp_ms"),
        _device("search").alias("device_type"),
        F.lit("").alias("session_id"),
        F.lit(0).alias("progress_seconds"),
    )


def expand_view_sessions(seeds: DataFrame) -> DataFrame:
    """Five playback events per seed row; repeated seeds expand separately."""
    return _session_events(number_copies(seeds))


def expand_return_visits(seeds: DataFrame) -> DataFrame:
    """For seeds with a gap: the viewing session plus one search ``gap_days`` later."""
    numbered = number_copies(seeds.where(F.col("gap_days").isNotNull()))
    return _session_events(numbered).unionByName(_return_searches(numbered))


def demo_events(seeds: DataFrame) -> DataFrame:
    """Every seed's session, plus the return search of seeds with a gap."""
    numbered = number_copies(seeds)
    return _session_events(numbered).unionByName(_return_searches(numbered))
