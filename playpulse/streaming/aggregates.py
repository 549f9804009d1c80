"""Streaming aggregates kept current as events arrive, late ones included.

Running counts are kept in the state store and emitted whenever they change, as
an append-only change log in a parquet table. Counts only grow, so a key's
current value is its largest logged value; readers take that.
Each day is split into ``SALTS`` parts by a hash of the event, so one hot day,
type or movie is counted by many tasks; readers add the parts back up. The
state of a part holds the counts of all its types or movies: a micro-batch costs
one call of Python per part, however many movies there are.
Distinct users are kept exact by remembering each (day, user) pair once.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from playpulse.functions.columns import utc_date_from_millis
from playpulse.operators.ranking import rank_movies

SALTS = 16


def _salt() -> "F.Column":
    return F.pmod(F.xxhash64("event_id", "user_id", "timestamp_ms", "session_id"), F.lit(SALTS)).cast("int")


def _running_counts(events: DataFrame, name: str, value: str) -> DataFrame:
    """Change log of the running number of rows per day, ``name`` and salt, in the column ``value``."""
    def count(key, batches, state):
        new = Counter()
        for pdf in batches:
            new.update(pdf[name].tolist())
        total = dict(zip(*state.get)) if state.exists else {}
        total |= {k: total.get(k, 0) + n for k, n in new.items()}
        state.update((list(total), list(total.values())))
        yield pd.DataFrame({"date": key[0], name: list(new), "salt": key[1], value: [total[k] for k in new]})

    return events.select("date", name, _salt().alias("salt")).groupBy("date", "salt").applyInPandasWithState(
        count, f"date date, {name} string, salt int, {value} long", "names array<string>, counts array<long>", "append",
        GroupStateTimeout.NoTimeout)


def _with_date(events: DataFrame) -> DataFrame:
    return events if "date" in events.columns else events.withColumn("date", utc_date_from_millis("timestamp_ms"))


def running_event_counts(events: DataFrame) -> DataFrame:
    """Change log of the running number of events per (UTC day, event type)."""
    return _running_counts(_with_date(events), "event_type", "events")


def current_event_counts(log: DataFrame) -> DataFrame:
    per_salt = log.groupBy("date", "event_type", "salt").agg(F.max("events").alias("events"))
    return per_salt.groupBy("date", "event_type").agg(F.sum("events").alias("events"))


def running_movie_views(events: DataFrame) -> DataFrame:
    """Change log of the running number of view starts per (UTC day, movie)."""
    starts = (F.col("event_type") == F.lit("VIEW_STARTED")) & (F.col("movie_id") != F.lit(""))
    return _running_counts(_with_date(events).where(starts), "movie_id", "views")


def current_top_movies(log: DataFrame, k: int = 10) -> DataFrame:
    """Each day's top ``k`` from the current view counts; a movie that fell out is gone."""
    per_salt = log.groupBy("date", "movie_id", "salt").agg(F.max("views").alias("views"))
    current = per_salt.groupBy("date", "movie_id").agg(F.sum("views").alias("views"))
    return rank_movies(current, k).select("date", "movie_id", "views")


def daily_user_pairs(events: DataFrame) -> DataFrame:
    """Each (UTC day, user) the first time it is seen; exact, whatever the lateness."""
    return _with_date(events).select("date", "user_id").dropDuplicates(["date", "user_id"])


def current_daily_active_users(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))


def start_log(df: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(path)
