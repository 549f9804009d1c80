"""Passages of evaluation sets in training documents, found by spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.joins import broadcast_up_to

# Which of ten words in a row a hash covers. A changed word under a gap of one
# of the masks leaves that mask's hash intact.
MASKS = ("1110010111", "1101101101", "1011110011")


def word_hashes(text: Column) -> Column:
    """One hash per word: runs of letters and digits in lower case; none for a null text."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(table: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """A row per window and mask for a table with an array ``words``; adds the window's place ``at`` and its ``seed``."""
    span = len(masks[0])
    at = F.explode(F.sequence(F.lit(0), F.size("words") - span))
    hashes = F.array(*[F.xxhash64(F.lit(k), *[F.get("words", F.col("at") + i) for i, on in enumerate(mask) if on == "1"])
                       for k, mask in enumerate(masks)])
    return table.where(F.size("words") >= span).select("*", at.alias("at")).select("*", F.explode(hashes).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text", masks: tuple[str, ...] = MASKS, overlap: int = 13, agree: float = 0.8,
               broadcast_rows: int = 500_000) -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage, substitutions allowed.

    Windows of both sides meet where a mask gives equal hashes. Around each
    meeting, the item is laid over the document word by word. The pair counts
    if among some ``overlap`` words in a row (the whole item, if shorter) a
    share of ``agree`` is equal. Columns: the two keys, ``start`` (the place in
    the document, in words, where the item's first word falls) and
    ``equal_words`` of the best overlay.

    Items shorter than a mask have no seeds and can't be found, nor can null or
    empty texts. Repeated rows give one pair. The item seeds are broadcast up to
    ``broadcast_rows`` rows, and joined by a shuffle beyond.
    """
    items = benchmark.select(F.col(item).alias("item"), word_hashes(F.col(item_text)).alias("words"))
    known = seeds(items, masks).select("seed", "item", F.col("at").alias("item_at"), F.col("words").alias("item_words"))
    windows = seeds(docs.select(F.col(key).alias("doc"), word_hashes(F.col(text)).alias("words")), masks)
    start = F.col("at") - F.col("item_at")
    first = F.greatest(start, F.lit(0))
    laid = F.slice("words", first + 1, F.size("item_words") + F.least(start, F.lit(0)))
    overlays = (windows.join(broadcast_up_to(known, broadcast_rows), "seed")
                .select("doc", "item", start.alias("start"), laid.alias("laid"), "item_words")
                .dropDuplicates(["doc", "item", "start"]))
    equal = F.transform("laid", lambda w, k: (w == F.get("item_words", k - F.least("start", F.lit(0)))).cast("int"))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda a, b: a + b)
    length = F.least(F.lit(overlap), F.size("item_words"))
    dense = F.exists(F.sequence(F.lit(1), F.greatest(F.size("equal") - length + 1, F.lit(1))),
                     lambda s: total(F.slice("equal", s, length)) >= F.ceil(length * agree))
    best = (overlays.withColumn("equal", equal).where(dense)
            .groupBy("doc", "item").agg(F.max(F.struct(total("equal").alias("equal_words"), -F.col("start"))).alias("best")))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item), (-F.col("best")["col2"]).alias("start"),
                       F.col("best")["equal_words"].alias("equal_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark."""
    return docs.join(find_leaks(docs, benchmark, key, text).select(key).distinct(), key, "left_anti")
