"""Toxicity by the nearest labelled examples.

``fit`` learns from a bounded sample of labelled documents: which word stems
point to toxic texts, and example vectors over those stems. Every text is then
scored on its own by ``Model.nearest``: the exact nearest examples by TF-IDF
cosine, found through an inverted index with block maxima, vote by distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
SHORT, LONG = 4, 8  # letters of the shortest and the longest stem of a word


def stems(text: str | None, heads: set[str] | None = None) -> list[str]:
    """The first letters of each word in lower case, in all lengths: insults keep a root whatever their ending.

    With ``heads``, only words whose shortest stem is among them.
    """
    words = WORD.findall((text or "").lower())
    if heads is not None:
        words = [w for w in words if w[:SHORT] in heads]
    return [w[:k] for w in words for k in range(SHORT, max(SHORT, min(len(w), LONG)) + 1)]


def sketch(text: str | None) -> int:
    """The smallest hash of three words in a row; near copies mostly share it."""
    words = (text or "").lower().encode().split()
    return min((xxhash.xxh64_intdigest(b" ".join(run)) for run in zip(words, words[1:], words[2:])), default=0) >> 1


@dataclass(frozen=True)
class Index:
    """Inverted index of unit vectors, its postings cut into blocks of examples.

    ``postings[b, t]`` has term ``t``'s weights in the examples of block ``b``,
    and ``most[t, b]`` is the largest of them.
    """

    postings: np.ndarray
    most: np.ndarray

    @staticmethod
    def build(vectors: list[dict[int, float]], terms: int, size: int = 64) -> Index:
        postings = np.zeros((-(-len(vectors) // size), terms, size), dtype=np.float32)
        for k, vector in enumerate(vectors):
            postings[k // size, list(vector), k % size] = list(vector.values())
        return Index(postings, postings.max(axis=2, initial=0).T)

    def search(self, vector: dict[int, float], k: int, skip: int = -1) -> list[tuple[float, int]]:
        """The exact ``k`` largest (cosine, example), ties to the lower example; those without a common term don't count.

        Blocks are visited by falling upper bound, until no block left can
        change the result.
        """
        if not vector or not len(self.postings):
            return []
        terms, weights, size = list(vector), np.array(list(vector.values()), dtype=np.float32), self.postings.shape[2]
        bounds = weights @ self.most[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            least = best[-1][0] - 1e-5 if len(best) == k else 0
            if bounds[block] <= max(least, 0):
                break
            found = weights @ self.postings[block, terms]
            near = [(float(found[i]), block * size + i) for i in np.flatnonzero(found > least).tolist() if block * size + i != skip]
            if near:
                best = sorted(best + near, key=lambda x: (-round(x[0], 5), x[1]))[:k]
        return best


@dataclass(frozen=True)
class Model:
    terms: dict[str, int]
    heads: set[str]
    idf: np.ndarray
    index: Index
    keys: list
    labels: list[int]
    steps: list[tuple[float, float]]  # votes and the share of toxic texts found there, both rising
    rest: float  # the share of toxic texts among those without any term
    k: int = 15

    def vector(self, text: str | None) -> dict[int, float]:
        return weigh(Counter(t for s in stems(text, self.heads) if (t := self.terms.get(s)) is not None), self.idf)

    def score(self, text: str | None) -> tuple[float, list]:
        """The calibrated score of a text, and the keys of the examples that it rests on."""
        near = self.index.search(self.vector(text), self.k)
        if not near:
            return self.rest, []
        votes, shares = zip(*self.steps, strict=True)
        return float(np.interp(vote(near, self.labels), votes, shares)), [self.keys[i] for _, i in near]


def weigh(counts: dict[int, int], idf: np.ndarray) -> dict[int, float]:
    """TF-IDF weights of unit length."""
    weights = {t: (1 + np.log(n)) * idf[t] for t, n in counts.items()}
    length = np.sqrt(sum(w * w for w in weights.values()))
    return {t: float(w / length) for t, w in weights.items()}


def vote(near: list[tuple[float, int]], labels: list[int]) -> float:
    """The share of toxic examples, each weighted by the inverse of its cosine distance."""
    weights = [1 / (1.05 - cosine) for cosine, _ in near]
    return sum(w * labels[i] for w, (_, i) in zip(weights, near, strict=True)) / sum(weights)


def calibrate(votes: list[float], labels: list[int], bins: int = 20) -> list[tuple[float, float]]:
    """Rising steps from votes to shares of toxic texts: bins of equal width, merged where they would fall."""
    steps: list[list[float]] = []
    order = sorted(zip(votes, labels, strict=True))
    for b in range(bins):
        own = [(v, y) for v, y in order if b == min(int(v * bins), bins - 1)]
        if own:
            steps.append([sum(v for v, _ in own), sum(y for _, y in own), len(own)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    return [(v / n, y / n) for v, y, n in steps] or [(0.0, 0.0), (1.0, 1.0)]


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        labelled: int = 40_000, examples: int = 4096, most_terms: int = 2048, k: int = 15) -> Model:
    """Learn from up to ``labelled`` labelled documents, drawn by a hash of their key.

    Of near copies one teaches, else their chance words would look telling.
    Terms are the stems that at least five toxic samples hold and that occur
    almost only in toxic ones, ``most_terms`` at most. Their document frequencies
    come from all documents. Up to ``examples`` samples with a term are indexed,
    and each votes on the others to calibrate the scores. Without labels every
    text scores 0. Rows with a null key or label teach nothing.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("key"), "key").limit(labelled))
    @F.pandas_udf("long")
    def sketched(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(t) for t in texts], dtype="int64")

    sample = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key")
              .withColumn("sketch", sketched("text")).dropDuplicates(["sketch"]).checkpoint())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            toxic: Counter = Counter()
            for value, y in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                own = set(stems(value))
                seen.update(own)
                if y:
                    toxic.update(own)
            yield pa.RecordBatch.from_pydict({"stem": list(seen), "n": list(seen.values()), "toxic": [toxic[s] for s in seen]})

    counts = sample.select("text", "label").mapInArrow(count, "stem string, n long, toxic long")
    marks = (counts.groupBy("stem").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where("toxic >= 5 and toxic > 0.9 * n").orderBy(F.desc("toxic"), "stem").limit(most_terms).collect())
    terms = {r.stem: i for i, r in enumerate(marks)}
    heads = {stem[:SHORT] for stem in terms}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(len(terms), dtype=np.int64), 0
        for batch in batches:
            for value in batch["text"].to_pylist():
                held[[terms[s] for s in terms.keys() & set(stems(value, heads))]] += 1
            total += batch.num_rows
        yield pa.RecordBatch.from_pydict({"held": [held], "total": [total]})

    parts = docs.select(F.col(text).alias("text")).mapInArrow(spread, "held array<long>, total long")
    sums = parts.select("total", F.posexplode("held").alias("term", "n")).groupBy("term").agg(F.sum("n"), F.sum("total"))
    idf = np.ones(len(terms))
    for term, n, total in sums.collect():
        idf[term] = np.log((1 + total) / (1 + n)) + 1e-6

    @F.pandas_udf("map<int,int>")
    def held(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: dict(Counter(terms[s] for s in stems(t, heads) if s in terms)), na_action=None)

    rows = sample.select("key", "label", held("text").alias("counts")).collect()
    known = sorted((r for r in rows if r.counts), key=lambda r: (r.label, max(r.counts, key=r.counts.get), r.key))
    if len(known) > examples:
        known = [known[i * len(known) // examples] for i in range(examples)]
    vectors, marked = [weigh(r.counts, idf) for r in known], [r.label for r in known]
    index = Index.build(vectors, len(terms))
    votes = [(vote(near, marked), y) for i, (v, y) in enumerate(zip(vectors, marked, strict=True))
             if (near := index.search(v, k, skip=i))]
    without = [r.label for r in rows if not r.counts]
    return Model(terms, heads, idf, index, [r.key for r in known], marked,
                 calibrate([v for v, _ in votes], [y for _, y in votes]), sum(without) / max(len(without), 1), k)


def scores(model: Model, text: Column) -> Column:
    """A struct per text: ``score`` from 0 to 1, and ``evidence``, the keys of its nearest examples.

    Null and empty texts have no words, and score as texts without any term do.
    """
    @F.pandas_udf("score double, evidence array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "evidence"])

    return of(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with a score under one half, all columns as they were."""
    return docs.where(scores(fit(docs, labels, key, text), F.col(text))["score"] < 0.5)
