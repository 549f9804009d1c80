"""Near-duplicate groups by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.graphs import components

BITS = 64


def fingerprint_text(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' 64-bit hashes.

    Words are runs without ASCII white space, A to Z in lower case. A text
    shorter than a shingle counts as one shingle, and one without words is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_text(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def close_pairs(prints: DataFrame, distance: int, spare: int = 2) -> DataFrame:
    """Pairs (``a``, ``b``) of ``first`` values whose distinct ``fingerprint`` values differ in ``distance`` bits or fewer.

    The fingerprint is cut into ``distance + spare`` blocks. Differing bits
    touch ``distance`` blocks at most, so every close pair agrees on some
    ``spare`` blocks, and pairs are joined on each choice of that many. More
    spare blocks give longer keys, and so fewer chance meetings. The bit
    distance is part of the join condition: only true pairs leave the join.
    """
    count = distance + spare
    edges = [BITS * k // count for k in range(count + 1)]
    masks = [sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen) for chosen in combinations(range(count), spare)]
    keys = F.explode(F.array([F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(
        F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("block")) for k, mask in enumerate(masks)]))
    keyed = prints.select("first", "fingerprint", keys.alias("key")).select("first", "fingerprint", "key.*")
    left, right = keyed.alias("l"), keyed.alias("r")
    near = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= distance
    return (left.join(right, (F.col("l.choice") == F.col("r.choice")) & (F.col("l.block") == F.col("r.block"))
                      & (F.col("l.fingerprint") < F.col("r.fingerprint")) & near)
            .select(F.col("l.first").alias("a"), F.col("r.first").alias("b")))


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document its ``fingerprint`` and ``component_id``, the smallest key among all it is linked to.

    Documents are linked when their fingerprints differ in ``distance`` bits or
    fewer. Equal fingerprints are merged before pairs are sought, so a group of
    copies counts once however large it is. Null and empty texts share
    fingerprint 0. A row without a key keeps its fingerprint and joins the
    component of that fingerprint; repeated rows each get a row.
    """
    prints = docs.select(F.col(key), fingerprints(F.col(text), shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    groups = components(close_pairs(distinct.where("first is not null"), distance))
    named = (distinct.join(groups, F.col("first") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest key stays.

    Rows without a key can't be told apart and stay. Of rows that repeat a key
    one stays.
    """
    groups = near_duplicates(docs.where(F.col(key).isNotNull()), distance, shingle, key, text)
    firsts = groups.where(F.col(key) == F.col("component_id")).select(key).distinct()
    kept = docs.join(firsts, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(docs.where(F.col(key).isNull()))
