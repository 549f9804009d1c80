"""Demo generator: the demo scenario's expected metrics and the generator's laws."""

from __future__ import annotations

import datetime as dt

from playpulse import queries
from playpulse.operators import metrics, ranking, retention
from playpulse.operators.generate import demo_events, expand_view_sessions
from playpulse.schemas import SESSION_SEEDS

UTC = dt.timezone.utc
T = dt.datetime(2026, 4, 28, 12, 0, tzinfo=UTC)


def demo_seeds():
    seeds = [(f"user_{i}", "movie_123", f"sess_{i}", T - dt.timedelta(minutes=60) + dt.timedelta(minutes=10 * i), None)
             for i in range(10)]
    seeds += [(f"retention_d1_user_{i}", "movie_retention", f"ret_d1_sess_{i}", T - dt.timedelta(days=1), 1)
              for i in range(3)]
    seeds += [(f"retention_d7_user_{i}", "movie_retention", f"ret_d7_sess_{i}", T - dt.timedelta(days=7), 7)
              for i in range(2)]
    return seeds


def test_demo_scenario(spark):
    events = demo_events(spark.createDataFrame(demo_seeds(), SESSION_SEEDS))
    assert events.count() == 80
    dm = {r["date"]: r for r in metrics.day_metrics(events).collect()}
    assert {d: (r["processed_records"], r["dau"], r["avg_view_time"], r["view_started"], r["view_finished"],
                r["conversion"]) for d, r in dm.items()} == {
        dt.date(2026, 4, 21): (10, 2, 3000.0, 2, 2, 1.0),
        dt.date(2026, 4, 27): (15, 3, 3000.0, 3, 3, 1.0),
        dt.date(2026, 4, 28): (55, 15, 3000.0, 10, 10, 1.0),
    }
    top = {(r["date"], r["movie_id"]): r["views"] for r in ranking.top_movies_daily(events).collect()}
    assert top == {(dt.date(2026, 4, 21), "movie_retention"): 2, (dt.date(2026, 4, 27), "movie_retention"): 3,
                   (dt.date(2026, 4, 28), "movie_123"): 10}
    ret = {(r["cohort_date"], r["days_since"]): (r["returning_users"], r["cohort_size"])
           for r in retention.retention_cohorts(events).collect()}
    assert ret == {(dt.date(2026, 4, 21), 0): (2, 2), (dt.date(2026, 4, 21), 7): (2, 2),
                   (dt.date(2026, 4, 27), 0): (3, 3), (dt.date(2026, 4, 27), 1): (3, 3),
                   (dt.date(2026, 4, 28), 0): (10, 10)}


def test_one_device_per_session(spark, tables_root):
    from pyspark.sql import functions as F
    seeds = queries.read_table(spark, f"{tables_root}/odd", "session_seeds")
    single = seeds.groupBy("user_id", "movie_id", "session_id").count().where("count = 1").drop("count")
    sessions = expand_view_sessions(seeds).join(single, ["user_id", "movie_id", "session_id"])
    per = sessions.groupBy("user_id", "movie_id", "session_id").agg(
        F.count_distinct("device_type").alias("devices"), F.count(F.lit(1)).alias("events"))
    assert per.where("devices <> 1 or events <> 5").count() == 0
    assert per.count() > 0


def test_hot_seed_copies_are_spread_and_numbered(spark, monkeypatch):
    from playpulse.operators import generate
    monkeypatch.setattr(generate, "COPIES_PER_TASK", 1000)
    seed = ("hot_user", "m1", "s1", T, None)
    seeds = spark.createDataFrame([seed] * 2500 + [("u2", "m2", "s2", T, 3)], SESSION_SEEDS)
    numbered = generate.number_copies(seeds)
    copies = sorted(r["copy"] for r in numbered.where("user_id = 'hot_user'").collect())
    assert copies == list(range(1, 2501))
    events = generate.expand_view_sessions(seeds)
    assert events.count() == 5 * 2501 and events.select("event_id").distinct().count() == 5 * 2501
