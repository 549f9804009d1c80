"""Quality rules as a short-circuit cascade.

Each rule rejects a document for one reason. Which documents pass does not
depend on the order of the rules, but the cost does: a document leaves the
cascade at the first rule that rejects it. ``plan_cascade`` runs every rule on
a sample, measures what it costs and what it rejects, and orders the rules by
rejections per second among the documents that earlier rules leave over.
``score_quality`` then applies that order to all documents.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
WINDOW = 5


class Document:
    """One text with the measures that rules share, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = self.text.encode()
        self.words = self.raw.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, WHITE_SPACE)))

    @cached_property
    def symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_ids(self) -> np.ndarray:
        ids: dict[bytes, int] = {}
        return np.array([ids.setdefault(w, len(ids)) for w in self.words], dtype=np.int64)

    @cached_property
    def repeated_words(self) -> int:
        """Words that lie in a five-word window which occurs twice or more."""
        return repeated_words(self.word_ids, WINDOW)


def repeated_words(ids: np.ndarray, window: int) -> int:
    """Positions covered by windows of ``window`` ids that occur more than once; exact, without hashing."""
    n = len(ids) - window + 1
    if n < 2:
        return 0
    keys, size = ids[:n], int(ids.max()) + 1
    for k in range(1, window):
        if int(keys.max()) > (2**62) // size:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * size + ids[k:k + n]
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[where] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Document], bool]


def _shouting(doc: Document) -> bool:
    upper = sum(map(str.isupper, doc.text))
    return 2 * upper > doc.word_chars


def _few_distinct(doc: Document) -> bool:
    return len(doc.words) >= 50 and len(set(doc.words)) * 10 < len(doc.words)


def _few_letters(doc: Document) -> bool:
    return 10 * sum(map(str.isalpha, doc.text)) < 7 * doc.word_chars


RULES = (
    Rule("symbols", lambda d: 10 * d.symbols > len(d.words)),
    Rule("repeated_lines", lambda d: 10 * d.repeated_lines > 3 * len(d.lines)),
    Rule("word_length", lambda d: not 2 * len(d.words) <= d.word_chars <= 20 * len(d.words)),
    Rule("exclamation", lambda d: 5 * d.raw.count(b"!") > len(d.words)),
    Rule("shouting", _shouting),
    Rule("few_distinct_words", _few_distinct),
    Rule("few_letters", _few_letters),
)


def plan_cascade(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 sample_rows: int = 2000, seed: int = 7) -> list[str]:
    """Rule names in the order in which they reject most per second.

    Costs and rejections come from a random sample of about ``sample_rows``
    documents. Only one row per combination of rejecting rules comes back.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, seconds = [], np.zeros(len(rules))
            for value in batch.column(0).to_pylist():
                doc, mask = Document(value), 0
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    mask |= rule.rejects(doc) << k
                    seconds[k] += time.perf_counter() - began
                masks.append(mask)
            found, counts = np.unique(np.array(masks, dtype=np.int64), return_counts=True)
            costs = [seconds.tolist()] + [[0.0] * len(rules)] * (len(found) - 1)
            yield pa.RecordBatch.from_pydict({"mask": found, "n": counts, "costs": costs[:len(found)]})

    total = docs.count()
    sample = docs.select(F.col(text)).sample(min(1.0, sample_rows / max(total, 1)), seed=seed)
    seen = (sample.mapInArrow(measure, "mask long, n long, costs array<double>").groupBy("mask")
            .agg(F.sum("n").alias("n"), *[F.sum(F.col("costs")[k]).alias(f"c{k}") for k in range(len(rules))])
            .collect())
    return order_rules([r.name for r in rules], {r["mask"]: r["n"] for r in seen},
                       [sum(r[f"c{k}"] for r in seen) for k in range(len(rules))])


def order_rules(names: list[str], outcomes: dict[int, int], costs: list[float]) -> list[str]:
    """Greedy order: next comes the rule with most rejections per cost among rows still in the cascade.

    ``outcomes`` counts sample rows by the bit mask of rules that reject them.
    Ties go to the cheaper rule, then to the one listed first.
    """
    left, order = set(range(len(names))), []
    while left:
        gain = {k: sum(n for mask, n in outcomes.items() if mask >> k & 1) for k in left}
        best = min(left, key=lambda k: (-gain[k] / max(costs[k], 1e-9), costs[k], k))
        order.append(names[best])
        left.remove(best)
        outcomes = {mask: n for mask, n in outcomes.items() if not mask >> best & 1}
    return order


def score_quality(docs: DataFrame, order: list[str] | None = None, key: str = "doc_id", text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its measures, whether it is kept, and the rule that rejected it.

    A document first fails the base check if it has under ten words or if over
    a fifth of its words lie in repeated five-word windows; such documents skip
    the cascade. A null text counts as empty, so it fails the base check.
    Repeated rows each get a row, and other columns of ``docs`` play no part.
    """
    by_name = {rule.name: rule for rule in rules}
    cascade = [by_name[name] for name in order or plan_cascade(docs, text, rules)]

    def verdict(value: str | None) -> tuple:
        doc = Document(value)
        n = len(doc.words)
        failed = n < 10 or 100 * doc.repeated_words > 20 * n
        by = "base" if failed else next((rule.name for rule in cascade if rule.rejects(doc)), None)
        return n, doc.word_chars, doc.symbols, doc.repeated_lines, doc.repeated_words, failed, by is None, by

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                columns = zip(*map(verdict, rows.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names)

    names = [key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "rejected_by"]
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
    picked = docs.select(F.col(key), F.col(text))
    schema = (f"`{key}` {picked.schema[0].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
              "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, rejected_by string")
    return picked.mapInArrow(judge, schema)
