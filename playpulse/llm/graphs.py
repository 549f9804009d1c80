"""Connected components and sums over trees by repeated joins, and running sums of large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each node of ``links``: (``node``, ``component``), the smallest node that it can reach.

    Alternates two steps until nothing changes: every node passes the smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    steps grows with the logarithm of the longest chain. A node with many links
    is only aggregated and joined, never gathered in one task. Each step is
    written to the shared checkpoint folder, so a lost executor costs one step.
    Self-links and nulls are ignored; without links the result is empty.
    """
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where("high > low").distinct().checkpoint())
    before = None
    while before != (before := _print(edges)):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low"), F.col("high")))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.col("m").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        edges = (large.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("m").alias("low")), F.struct(F.col("low").alias("high"), F.col("m").alias("low")))))
            .select("col.*").where("high > low").distinct().checkpoint())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        edges.select(F.col("low"), F.col("low")).distinct())


def _print(edges: DataFrame) -> tuple:
    """A count and a sum of hashes, equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def subtree_sums(tree: DataFrame, node: str, parent: str, values: list[str]) -> DataFrame:
    """For each node of a forest: ``values`` added up over the node and everything below it.

    Every step adds what hangs ``n`` levels below a node and doubles ``n``, so
    the number of steps grows with the logarithm of the depth.
    """
    rows = tree.select(node, F.col(parent).alias("above"), *values).checkpoint()
    while not (moving := rows.where("above IS NOT NULL")).isEmpty():
        below = moving.groupBy(F.col("above").alias(node)).agg(*[F.sum(v).alias(f"{v} below") for v in values])
        jump = rows.select(F.col(node).alias("above"), F.col("above").alias("next"))
        rows = rows.join(jump, "above", "left").join(below, node, "left").select(
            node, F.col("next").alias("above"),
            *[(F.col(v) + F.coalesce(f"{v} below", F.lit(0))).alias(v) for v in values]).checkpoint()
    return rows.drop("above")


def running_sums(rows: DataFrame, group: str, place: Column, values: list[str], block: int = 4096) -> DataFrame:
    """``values`` replaced by their running sums within each group, in the order of the whole number ``place``.

    A group is summed in blocks of ``block`` places, so a large one is spread over many tasks.
    """
    rows = rows.withColumns({"_place": place, "_block": F.floor(place / block)})
    here = Window.partitionBy(group, "_block").orderBy("_place")
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "_block").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = blocks.withColumns({f"_{v}": F.sum(f"_{v}").over(earlier) for v in values}).where(f"_{values[0]} IS NOT NULL")
    summed = rows.withColumns({v: F.sum(v).over(here) for v in values}).join(before, [group, "_block"], "left")
    return summed.withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).drop(
        "_place", "_block", *[f"_{v}" for v in values])
