"""Cross-entropy difference: how much better a target model predicts a document than a background model.

Both models are interpolated bigram models over all words of the corpus, with
the same smoothing; only their texts differ. The score is the mean over a
document's words of the target's loss minus the background's, so low scores
mark documents that resemble the target.

Documents are taken in runs of a few megabytes. A run sends each of its
different words and word pairs once, with its own counts. Ranges of hashes are
added up across all runs, and every run gets back what the others counted, in
the order in which it asked. It then scores its documents by exact counts of
the whole corpus, though no task holds more than one run or one range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches, write_long_rows
from playpulse.session import new_run_dir

RUN = 3 << 21  # bytes of text after which a run is closed
RANGE = 1 << 22  # bytes of text for each range of hashes
COUNTS = ["all", "target", "all_last", "target_last"]  # of all texts and the target's; the latter two at the end of a text
START = 0  # stands before the first word of a text


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words between white space: their number per text, a hash per different word, and for every word the place of its hash.

    Hashes of words are odd, those of pairs even.
    """
    split = pc.utf8_split_whitespace(pa.array([(text or "").lower().strip() or None for text in texts], pa.large_string()))
    words = pc.list_flatten(split).dictionary_encode()
    different = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(word) | 1 for word in different), np.uint64, len(different))
    sizes = pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False)
    return sizes.astype(np.int64), hashes, words.indices.to_numpy()


def in_order(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order and the place of each value among them; only the different ones are sorted."""
    places, found = pd.factorize(values)
    order = np.argsort(found)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return found[order], ranks[places]


@dataclass(frozen=True)
class Counted:
    """The words of a run. ``keys`` are its different words and pairs in order, ``counts`` has a row for each of ``COUNTS``.

    ``pair``, ``word`` and ``before`` give for every word the places of its keys.
    """

    keys: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    pair: np.ndarray
    word: np.ndarray
    before: np.ndarray

    @staticmethod
    def of(texts: list[str | None], target: list[bool]) -> Counted:
        sizes, hashes, words = tokens(texts)
        n, ends = len(words), np.cumsum(sizes)[sizes > 0]
        firsts = ends - sizes[sizes > 0]
        ids = hashes[words]
        before = np.roll(ids, 1)
        before[firsts] = START
        pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ ids
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        pairs = (pairs ^ (pairs >> np.uint64(32))) & ~np.uint64(1)
        keys, found = in_order(np.concatenate([pairs, hashes, np.full(min(len(ends), 1), START, dtype=np.uint64)]))
        start = found[n + len(hashes):]
        at = np.concatenate([found[:n], found[n:][words], np.repeat(start, len(ends))])
        good = np.repeat(np.array(target, dtype=bool), sizes)
        every = np.concatenate([good, good, good[firsts]])
        last = at[n:2 * n][ends - 1]
        counts = [np.bincount(own, minlength=len(keys)) for own in (at, at[every], last, last[good[ends - 1]])]
        places = np.roll(at[n:2 * n], 1)
        places[firsts] = start
        return Counted(keys, np.array(counts), sizes, at[:n], at[n:2 * n], places)


def runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[int, pa.Table]]:
    """Numbered runs of a task's documents, closed after ``most`` bytes; the same documents always give the same runs."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        start = 0
        for end, length in enumerate(pc.binary_length(batch["text"]).fill_null(0).to_pylist(), 1):
            size += length
            if size > most:
                yield number, pa.Table.from_batches([*held, batch.slice(start, end - start)])
                held, size, number, start = [], 0, number + 1, end
        held.append(batch.slice(start))
    if held:
        yield number, pa.Table.from_batches(held)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def ask(texts: DataFrame, ranges: int) -> DataFrame:
    """The keys and counts of every run, a row for each range of hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // ranges for k in range(ranges)], dtype=np.uint64)
        for number, run in runs(batches, RUN):
            own = Counted.of(run["text"].to_pylist(), run["good"].to_pylist())
            cuts = np.append(np.searchsorted(own.keys, edges), len(own.keys))
            held = np.flatnonzero(np.diff(cuts))
            offsets = np.append(cuts[held], len(own.keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(held), pa.array(np.full(len(held), number)), lists(own.keys.view(np.int64), offsets),
                 *[lists(row.astype(np.int32), offsets) for row in own.counts]], ["range", "run", "keys", *COUNTS])

    return texts.mapInArrow(count, f"range long, run long, keys array<long>, {', '.join(f'{c} array<int>' for c in COUNTS)}")


def answer(asked: DataFrame) -> DataFrame:
    """For each row of ``asked`` what the other runs count.

    One row of a range also has its number of different words, of all words and
    of the target's, the others have zeros there.
    """
    def add_up(rows: pa.Table) -> pa.Table:
        keys = flat(rows["keys"])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        repeats = np.diff(np.append(first, len(keys)))
        offsets = np.append(0, np.cumsum(pc.list_value_length(rows["keys"]).to_numpy()))
        is_word = keys[first] & 1 == 1
        elsewhere, sizes = [], [is_word.sum()]
        for name in COUNTS:
            own = flat(rows[name]).astype(np.int64)
            sums = np.add.reduceat(own[order], first)
            others = np.empty_like(own)
            others[order] = np.repeat(sums, repeats)
            elsewhere.append(lists(others - own, offsets))
            sizes.append(sums[is_word].sum())
        once = [pa.array(np.append(n, np.zeros(rows.num_rows - 1, dtype=np.int64))) for n in sizes[:3]]
        return pa.Table.from_arrays([rows["range"], rows["run"], *elsewhere, *once], names)

    names = ["range", "run", *COUNTS, "words", "n_all", "n_target"]
    return asked.groupBy("range").applyInArrow(
        add_up, ", ".join(f"{c} {'array<long>' if c in COUNTS else 'long'}" for c in names))


def score_documents(docs: DataFrame, target: Column, key: str = "doc_id", text: str = "text", weight: float = 5.0) -> DataFrame:
    """Per document (key, ``n_words``, ``loss_difference``), by models of the same documents.

    All documents train the background, those for which ``target`` is true also
    the target model. The target's counts are scaled to the size of the
    background's; ``weight`` is that of the single words in each context.

    The documents are read twice and must come in the same order both times, as
    those of stored tables do. The difference of a text without words is null.
    Repeated rows are scored each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.coalesce(target, F.lit(False)).alias("good"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = new_run_dir(spark, "counts")
    with small_batches(spark):
        write_long_rows(answer(ask(texts, size // RANGE + 1)), f"{folder}/answers", rows=16)
    answers = spark.read.parquet(f"{folder}/answers")
    words, total, good = (n or 0 for n in answers.agg(F.sum("words"), F.sum("n_all"), F.sum("n_target")).first())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, rows in runs(batches, RUN):
            yield from rows.append_column("run", pa.array(np.full(rows.num_rows, run))).to_batches()

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        own = Counted.of(rows["text"].to_pylist(), rows["good"].to_pylist())
        found = found.sort_by("range")
        counts = dict(zip(COUNTS, own.counts + np.array([flat(found[c]) for c in COUNTS], dtype=np.int64), strict=True))

        def losses(side: str, scale: float) -> np.ndarray:
            n = counts[side] * scale
            single = (n[own.word] + 1) / (total + words + 1)
            context = n[own.before] - counts[f"{side}_last"][own.before] * scale
            return np.log(context + weight) - np.log(n[own.pair] + single * weight)

        differences = losses("target", total / max(good, 1)) - losses("all", 1.0)
        sums = np.bincount(np.repeat(np.arange(len(own.sizes)), own.sizes), differences, len(own.sizes))
        return pa.Table.from_arrays([rows["key"], pa.array(own.sizes), pa.array(
            sums / np.maximum(own.sizes, 1), mask=own.sizes == 0)], [key, "n_words", "loss_difference"])

    kind = texts.schema["key"].dataType.simpleString()
    numbered = texts.mapInArrow(number, f"key {kind}, good boolean, text string, run long")
    scores = numbered.groupBy("run").cogroup(answers.select("run", "range", *COUNTS).groupBy("run")).applyInArrow(
        score, f"`{key}` {kind}, n_words long, loss_difference double")
    with small_batches(spark):
        scores.write.parquet(f"{folder}/scores")
    return spark.read.schema(scores.schema).parquet(f"{folder}/scores")
