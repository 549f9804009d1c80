"""A trie of conversations that reuse the first turns of others, built from composable fingerprints.

A sequence of turns has the fingerprint t1*r + t2*r^2 + ... modulo a prime,
where t is the hash of a turn. Fingerprints compose: a sequence followed by
another has the sum of both, the second shifted by the length of the first. So
the fingerprints of a rebuilt conversation follow from those of two stored
ones, and no rebuilt text is ever made.

Equal fingerprints are not taken on trust. Turns with equal hashes are compared
as texts, and conversations that meet in a node must share the hash of its
last turn. With the same test one level up, that proves whole sequences equal. If
a test fails, everything is hashed anew with another seed.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.graphs import running_sums, subtree_sums

PRIME = (1 << 61) - 1
LANES = (0, 1)  # two fingerprints side by side, with a base each
NODE = ["depth", "f0", "f1"]


class Shift:
    """Multiplies fingerprints by powers of one base per lane, which moves them to later or earlier turns."""

    def __init__(self, seed: int):
        self.bases = [random.Random(f"{seed} {lane}").randrange(1 << 60, PRIME) for lane in LANES]

    def __call__(self, lane: int, value: Column, turns: Column) -> Column:
        base = self.bases[lane]

        @F.arrow_udf("long")
        def shifted(values: pa.Array, by: pa.Array) -> pa.Array:
            pairs = zip(values.to_pylist(), by.to_pylist(), strict=True)
            return pa.array([None if v is None or n is None else v * pow(base, n, PRIME) % PRIME for v, n in pairs],
                            pa.int64())

        return shifted(value, turns.cast("long"))


def modulo(total: Column) -> Column:
    return F.pmod(total, F.lit(PRIME).cast("decimal(38,0)")).cast("long")


def wide(value: Column | str) -> Column:
    """A fingerprint as a number whose sums don't overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def hash_turns(talks: DataFrame, seed: int) -> DataFrame | None:
    """Turns with hashes ``t0`` and ``t1``; none if two different turns share both."""
    turns = talks.withColumns({f"t{k}": F.pmod(F.xxhash64(F.lit(f"{seed} {k}"), "role", "text"), F.lit(PRIME))
                               for k in LANES})
    turn = F.struct("role", "text")
    clash = turns.groupBy("t0", "t1").agg(F.min(turn).alias("a"), F.max(turn).alias("b")).where("a != b")
    return turns if clash.isEmpty() else None


def number_turns(turns: DataFrame, shift: Shift) -> DataFrame:
    """Every turn's ``place`` in its conversation, from 1, and the fingerprints ``w0`` and ``w1`` up to it.

    Turns are sorted in slices of about equal size, so a long conversation is
    spread over several. Each slice is summed up alone. A slice continues one
    conversation at most, so the table of what came before it has one row per slice.
    """
    ordered = turns.repartitionByRange("conv_id", "turn", "role", "text").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    at = F.monotonically_increasing_id()
    rows = ordered.select("conv_id", at.alias("at"), F.length("text").alias("size"), "t0", "t1").checkpoint()
    here = Window.partitionBy("conv_id", "slice").orderBy("at")
    rows = rows.withColumn("slice", F.shiftright("at", 33)).withColumn("place", F.row_number().over(here))
    terms = rows.withColumns({f"w{k}": shift(k, F.col(f"t{k}"), F.col("place")) for k in LANES})
    rows = terms.withColumns({f"w{k}": modulo(F.sum(wide(f"w{k}")).over(here)) for k in LANES}).checkpoint()
    earlier = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "slice").agg(F.max("place").alias("n"),
                                                 *[F.max_by(f"w{k}", "place").alias(f"w{k}") for k in LANES])
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = parts.withColumns({f"w{k}": shift(k, F.col(f"w{k}"), F.col("before")) for k in LANES})
    parts = parts.withColumns({f"b{k}": modulo(F.sum(wide(f"w{k}")).over(earlier)) for k in LANES})
    starts = parts.where("before > 0").select("conv_id", "slice", "before", "b0", "b1")
    joined = rows.join(F.broadcast(starts), ["conv_id", "slice"], "left")
    moved = {f"w{k}": F.when(F.col("before").isNull(), F.col(f"w{k}")).otherwise(
        modulo(wide(f"b{k}") + wide(shift(k, F.col(f"w{k}"), F.col("before"))))) for k in LANES}
    return joined.withColumns(moved).select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "size", "t0", "t1", "w0", "w1")


def rebuild(turns: DataFrame, shift: Shift, head: Column, kept: Column, most: int) -> DataFrame:
    """Per rebuilt conversation and ``depth``: size and hashes of the turn there, and the fingerprints up to it.

    ``last`` marks the end of a conversation. Depth 0 has no turn.
    """
    turn = F.struct("place", "size", "t0", "t1", "w0", "w1")
    own = turns.groupBy("conv_id").agg(F.count("*").alias("n"), F.array_sort(
        F.collect_list(F.when(F.col("place") <= most, turn))).alias("own"))
    heads = own.select(F.col("conv_id").alias("head"), F.col("own").alias("first"))
    plan = own.withColumns({"head": head, "kept": kept.cast("int")}).join(heads, "head", "left")
    plan = plan.withColumn("k", F.coalesce(F.least("kept", F.size("first")), F.lit(0)))
    plan = plan.withColumn("length", F.col("k") + F.greatest(F.col("n") - F.col("kept"), F.lit(0)))

    def after(array: str, count: str, lane: int) -> Column:
        return F.coalesce(F.get(array, F.col(count) - 1)[f"w{lane}"], F.lit(0))

    by = F.col("k") - F.col("kept")
    plan = plan.withColumns({f"c{k}": modulo(wide(after("first", "k", k)) - wide(shift(k, after("own", "kept", k), by)))
                             for k in LANES}).checkpoint()
    nothing = F.struct(F.lit(0).alias("place"), F.lit(0).alias("size"), *[F.lit(0).cast("long").alias(c)
                                                                          for c in ("t0", "t1", "w0", "w1")])
    reused = F.when(F.col("k") > 0, F.slice("first", 1, F.greatest("k", F.lit(1)))).otherwise(F.array().cast(
        plan.schema["own"].dataType))
    columns = ["conv_id", "depth", "size", "t0", "t1", "f0", "f1", "last"]
    first = plan.select("conv_id", "length", F.inline(F.concat(F.array(nothing), reused))).select(
        "conv_id", F.col("place").alias("depth"), "size", "t0", "t1", F.col("w0").alias("f0"), F.col("w1").alias("f1"),
        (F.col("place") == F.col("length")).alias("last"))
    rest = turns.join(plan.select("conv_id", "kept", "k", "length", "c0", "c1"), "conv_id").where("place > kept")
    rest = rest.withColumn("depth", F.col("place") + F.col("k") - F.col("kept"))
    rest = rest.withColumns({f"f{k}": modulo(wide(f"c{k}") + wide(shift(k, F.col(f"w{k}"), by))) for k in LANES})
    return first.unionByName(rest.withColumn("last", F.col("depth") == F.col("length")).select(columns))


def hash_ends(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of conversations that end there, ascending and comma-joined.

    The ids of a node pass through one task in order, as the hash needs them, and none is held.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for *here, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if here != node:
                    if state:
                        found.append((*node, state.hexdigest()))
                    node, state = here, hashlib.sha256(str(conv_id).encode())
                else:
                    state.update(b",%d" % conv_id)
            yield rows(found)
        if state:
            yield rows([(*node, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found], pa.schema(
            [("depth", pa.int64()), ("f0", pa.int64()), ("f1", pa.int64()), ("ends_sha256", pa.string())]))

    names = [*NODE, "ends_sha256"]
    return (ends.select(F.col("depth").cast("long"), "f0", "f1", F.col("conv_id").cast("long")).repartition(*NODE)
            .sortWithinPartitions(*NODE, "conv_id").mapInArrow(digest, "depth long, f0 long, f1 long, ends_sha256 string"))


def find_nodes(talks: DataFrame, head: Column, kept: Column, most: int, seed: int) -> DataFrame | None:
    """The nodes with the fingerprints ``p0`` and ``p1`` of their parents; none if different sequences met in one."""
    turns = hash_turns(talks, seed)
    if turns is None:
        return None
    shift = Shift(seed)
    members = rebuild(number_turns(turns, shift).checkpoint(), shift, head, kept, most).checkpoint()
    nodes = members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        *[f(f"t{k}").alias(f"{f.__name__}{k}") for k in LANES for f in (F.min, F.max)])
    nodes = nodes.join(hash_ends(members.where("last")), NODE, "left")
    nodes = nodes.withColumns({f"p{k}": modulo(wide(f"f{k}") - wide(shift(k, F.col(f"min{k}"), F.col("depth"))))
                               for k in LANES}).checkpoint()
    return nodes if nodes.where("min0 != max0 OR min1 != max1").isEmpty() else None


def prefix_trie(talks: DataFrame, head: Column, kept: Column, most: int) -> DataFrame:
    """One row per distinct sequence of first turns of the rebuilt conversations, the empty one included.

    ``talks`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation
    is rebuilt from the first ``kept`` turns (``most`` at most) of the conversation
    ``head`` and its own turns after as many; both are columns over ``conv_id``.

    A node is named by its smallest conversation and its ``depth``. It counts its
    conversations, its children and the leaves below it (itself if it has no
    child). ``saved_tokens`` adds up the characters that its subtree stores once
    instead of once per conversation.

    Turns without a number come first, and turns that share one are ordered by
    role and text; repeated rows are turns of their own. A null role or text is
    empty. Rows without a conversation are ignored, and an empty table has no nodes.

    Each conversation names one chain of nodes at most, from where it leaves
    smaller ones to its end. Sums over subtrees are therefore taken over the
    tree of chains first and then along each chain.
    """
    empty = F.lit("")
    talks = talks.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", F.coalesce(
        "role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    nodes = next(found for seed in itertools.count() if (found := find_nodes(talks, head, kept, most, seed)) is not None)

    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), *[F.min_by(f"p{k}", "depth").alias(f"p{k}") for k in LANES],
        F.sum((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    above = nodes.select(F.col("conv_id").alias("up"), F.col("depth").alias("at"), F.col("f0").alias("p0"), F.col("f1").alias("p1"))
    chains = chains.withColumn("at", F.col("top") - 1).join(above, ["at", "p0", "p1"], "left").checkpoint()
    joints = chains.where("up IS NOT NULL").select(F.col("up").alias("conv_id"), F.col("at").alias("bottom")).distinct()
    leaves = chains.join(joints.withColumn("leaf", F.lit(0)), ["conv_id", "bottom"], "left").withColumn(
        "leaf", F.coalesce("leaf", F.lit(1)).cast("long")).select("conv_id", "up", "at", "top", "bottom", "leaf", "saved").checkpoint()
    totals = subtree_sums(leaves, "conv_id", "up", ["leaf", "saved"])
    branches = leaves.select("conv_id", "up", "at").where("up IS NOT NULL").join(totals, "conv_id").groupBy(
        F.col("up").alias("conv_id"), F.col("at").alias("depth")).agg(
        F.count("*").alias("branches"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))

    none = F.lit(0).cast("long")
    rows = nodes.join(branches, ["conv_id", "depth"], "left").join(
        leaves.select("conv_id", "up", "top", "bottom"), "conv_id")
    goes_on = F.col("depth") < F.col("bottom")
    rows = rows.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("up")).alias("parent_conv_id"), "n_convs",
        (F.coalesce("branches", none) + goes_on.cast("long")).alias("n_children"),
        F.when(F.col("branches").isNull() & ~goes_on, 1).otherwise(F.coalesce("leaf", none)).alias("n_leaves"),
        (F.coalesce("saved", none) + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(empty, 256)).alias("ends_sha256"))
    return running_sums(rows, "conv_id", -F.col("depth"), ["n_leaves", "saved_tokens"])
