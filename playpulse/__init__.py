"""Spark-native analytics for video playback events.

The package validates and normalises playback events, lands them in a
date-partitioned fact table, and computes daily metrics, movie rankings and
cohort retention, with repeatable refreshes and a long-format export table.

Layout:
    functions/  column expressions shared by every operator
    sources/    readers and decoders (tables, request bodies, topic messages)
    operators/  DataFrame -> DataFrame transformations, no I/O
    sinks/      writers (fact table, stored aggregates, topic folders, JDBC)
    plans/      batch jobs that compose operators with sources and sinks
    streaming/  Structured Streaming jobs
    queries.py  one function per named query, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
