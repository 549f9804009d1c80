"""Phrases whose words occur together more often than chance, mined level by level from stored relations.

The relation of length k lists where frequent phrases of k words occur. Joining
it with itself on neighbouring places of the same piece gives all candidates of
k + 1 words, since a frequent phrase begins and ends with frequent ones. They
are first counted by short hashes, which are cheap to shuffle. Only occurrences
whose hash is frequent go into the next relation, and that is counted by its words.

A relation is stored in runs: one row holds the occurrences of a batch of
documents, sorted by place, with a gap in the numbering between pieces. Both
sides of the join are then the same sorted run, and the merge is one pass over it.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches, write_long_rows
from playpulse.session import new_run_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"
# Upper case becomes lower case, tabs become spaces, and all breaks become full stops.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + BREAKS, bytes(range(97, 123)) + b" " + b"." * len(BREAKS))
RUN = 1 << 17  # occurrences a run is closed after
REMEMBERED = 1 << 16  # words of a language whose ids a task remembers
COUNTED = 1 << 17  # different words after which a task hands on its counts
SLOTS = 1 << 26  # bits of the filter that tells frequent groups
HASHES = 1 << 48  # values of the hashes that phrases are first counted by


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in order, with a full stop wherever a piece ends."""
    return text.translate(PLAIN).replace(b".", b" . ").split(b" ")


def texts_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of each document; a piece ends with its text."""
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            yield lang.as_py(), words_of(text.as_py() + b".")


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs per language: ``lang``, ``word``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for lang, words in texts_by_lang(batches):
            counts.setdefault(lang, Counter()).update(words)
            if sum(map(len, counts.values())) > COUNTED:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            del found[b"."], found[b""]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(
                list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())], ["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def slots(ids: np.ndarray, count: int) -> np.ndarray:
    """Places of groups among ``count``, a power of two; each column holds the word ids of one group."""
    mixed = np.zeros(ids.shape[1], dtype=np.uint64)
    for row in ids:
        mixed = (mixed ^ row.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed & np.uint64(count - 1)


def slot_filter(found: DataFrame) -> np.ndarray:
    """A bit map of ``SLOTS`` bits with a bit set for each ``slot`` of ``found``.

    It has the same size however many there are. A group that is not frequent
    may pass by chance; it is counted by its words later, and dropped then.
    """
    place = F.col("slot").bitwiseAND(F.lit(SLOTS - 1))
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    filled = found.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bits).alias("bits")).toArrow()
    table = np.zeros(SLOTS >> 6, dtype=np.int64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint8)


def word_slots(words: DataFrame) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = slots(batch.column(0).to_numpy()[None, :], HASHES)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["slot"])

    return words.select("w0").mapInArrow(place, "slot long")


def frequent(ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = slots(ids, 8 * len(table))
    return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def run_row(places: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """A run as one row: the steps from place to place, and the ids word by word."""
    columns = [pa.array([np.diff(places, prepend=0).astype(np.int32)]), *[pa.array([row]) for row in ids]]
    return pa.RecordBatch.from_arrays(columns, ["steps", *[f"w{k}" for k in range(len(ids))]])


def schema(size: int) -> str:
    return ", ".join(["steps array<int>", *[f"w{k} array<long>" for k in range(size)]])


def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            steps, *ids = (column[k].values.to_numpy() for column in batch.columns)
            yield np.cumsum(steps, dtype=np.int64), np.array(ids)


def list_words(texts: DataFrame, table: np.ndarray, salt: str) -> DataFrame:
    """The first relation: occurrences of frequent words."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found = {}, []
        for lang, words in texts_by_lang(batches):
            known = ids.setdefault(lang, WordIds(salt + lang))
            found.extend(map(known.__getitem__, words))
            if len(found) > RUN:
                yield run(found)
                found = []
        yield run(found)

    def run(found: list[int]) -> pa.RecordBatch:
        ids = np.array(found, dtype=np.int64)
        ids = ids[ids != EMPTY]
        kept = np.flatnonzero(ids != BREAK)
        kept = kept[frequent(ids[None, kept], shared.value)]
        return run_row(kept, ids[None, kept])

    return texts.mapInArrow(list_runs, schema(1))


BREAK, EMPTY = 0, 1  # stand for the end of a piece and for the nothing between two spaces


class WordIds(dict):
    """Ids of the words of one language, remembered up to a bound."""

    def __init__(self, prefix: str):
        super().__init__()
        self.prefix = prefix.encode() + b"\0"

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        if word in (b"", b"."):
            found = BREAK if word else EMPTY
        else:
            found = xxhash.xxh64_intdigest(self.prefix + word, 42)
            found -= found >> 63 << 64
        self[word] = found
        return found


def extend(places: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join a run with itself: two phrases at neighbouring places make one that is a word longer."""
    at = np.flatnonzero(np.diff(places) == 1)
    return places[at], np.concatenate([ids[:, at], ids[-1:, at + 1]])


def frequent_slots(relation: DataFrame, least: int) -> DataFrame:
    """Hashes that phrases one word longer than those of ``relation`` have ``least`` times or more, all phrases of a hash together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, ids in read_runs(batches):
            found, n = np.unique(slots(extend(places, ids)[1], HASHES), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["slot", "n"])

    counted = relation.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least)


def count_groups(relation: DataFrame, size: int) -> DataFrame:
    """How often each phrase of ``relation`` occurs, by its ``size`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in read_runs(batches):
            order = np.lexsort(found)
            found = found[:, order]
            first = np.flatnonzero(np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))) if len(order) else order
            n = np.diff(np.append(first, len(order)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, found[:, first]), pa.array(n)], [*names, "n"])

    names = [f"w{k}" for k in range(size)]
    return relation.mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(names).agg(F.sum("n").alias("n"))


def next_relation(relation: DataFrame, size: int, table: np.ndarray) -> DataFrame:
    """Occurrences of the phrases of ``size`` words that ``table`` lets pass, from the relation one word shorter."""
    shared = relation.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, ids in read_runs(batches):
            places, ids = extend(places, ids)
            kept = frequent(ids, shared.value)
            yield run_row(places[kept], ids[:, kept])

    return relation.mapInArrow(keep, schema(size))


def name_words(words: DataFrame, least: int) -> tuple[DataFrame, str]:
    """The frequent words with 64-bit ids that no other word shares, and the salt that the ids are made with."""
    for salt in map(str, itertools.count()):
        named = words.withColumn("id", F.xxhash64(F.concat(F.lit(salt), "lang", F.lit("\0"), "word")))
        shared = named.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("n")).where("words > 1")
        if shared.where(F.col("n") >= least).isEmpty() and named.where(F.col("id").isin(BREAK, EMPTY)).isEmpty():
            return named.where(F.col("n") >= least), salt


def frequent_phrases(spark: SparkSession, docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases that occur ``least`` times or more, as arrays of word ids; the frequent words; all words.

    Every count and every relation is a table in a folder of this run.
    """
    folder = new_run_dir(spark, "phrases")

    def stored(table: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            if "steps" in table.columns:
                write_long_rows(table, f"{folder}/{name}")
            else:
                table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = stored(count_words(texts), "words")
    named, salt = name_words(words, least)
    groups = [stored(named.select(F.col("id").alias("w0"), "n", "lang", "word"), "groups1")]
    relation = stored(list_words(texts, slot_filter(word_slots(groups[0])), salt), "places1")
    for size in range(2, longest + 1):
        with small_batches(spark):
            table = slot_filter(frequent_slots(relation, least))
        relation = stored(next_relation(relation, size, table), f"places{size}")
        groups.append(stored(count_groups(relation, size).where(F.col("n") >= least), f"groups{size}"))
    phrases = [g.select(F.array(*[f"w{k}" for k in range(size)]).alias("ids"), "n") for size, g in enumerate(groups, 1)]
    every = phrases[0]
    for longer in phrases[1:]:
        every = every.unionAll(longer)
    return every, groups[0], words


def slices(ids: str, shortest: int):
    """All shorter parts of a phrase with ``shortest`` words or more."""
    size = F.size(ids)
    return F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda k: F.slice(ids, k, n))))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than chance their words meet.

    ``docs`` has ``lang`` and ``text``. Words lie between spaces or tabs, in
    lower case for A to Z, and phrases of 2 to ``longest`` words never reach
    over punctuation or line ends. A phrase that occurs ``a`` times is cut where
    its parts, found ``l`` and ``r`` times, explain it best: its score is the
    least of 1000 * a * n / (l * r), rounded down, with ``n`` words in the
    language. Phrases that only occur inside a longer one are left out. Ties go
    to the more frequent phrase, then to the first in byte order.

    A null text is empty, a null language is ``und``, repeated rows count again,
    and other columns play no part. Without frequent phrases the result is empty.
    """
    every, frequent_words, words = frequent_phrases(spark, docs, least, longest)
    size = F.size("ids")
    candidates = every.where(size > 1).withColumnRenamed("n", "a")
    inside = every.where(size > 2).select(F.explode(slices("ids", 2)).alias("ids"), "n").groupBy("ids").agg(F.max("n").alias("a"))
    kept = candidates.join(inside, ["ids", "a"], "left_anti")

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    names = frequent_words.select(F.col("w0").alias("id"), "lang", "word")
    spelt = (kept.select("ids", "a", F.posexplode("ids").alias("k", "id")).join(names, "id").groupBy("ids", "a", "lang")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    cuts = spelt.join(totals, "lang").select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("ids", F.lit(1), F.col("k")), "right": F.slice("ids", F.col("k") + 1, size - F.col("k"))})
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(every.select(F.col("ids").alias(part), F.col("n").alias(count)), part)
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    above, below = (1000 * wide("a") * wide("n")).cast("decimal(38,0)"), (wide("l") * wide("r")).cast("decimal(38,0)")
    cuts = cuts.withColumn("score", F.call_function("div", above, below))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
