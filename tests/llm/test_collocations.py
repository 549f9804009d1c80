"""Phrases against counts of every phrase of every piece."""

import random
import re
from collections import Counter

from playpulse.llm import collocations, queries

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def model(rows, least, longest=5, top=2000):
    """(lang, rank) -> the other columns, from plain counts."""
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    often = {p: n for p, n in count.items() if n >= least}
    hidden = {(p[0], *p[i:j]) for p, n in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and n >= count[(p[0], *p[i:j])]}
    found = {}
    for (lang, *words), a in often.items():
        if len(words) > 1 and (lang, *words) not in hidden:
            cuts = [(1000 * a * total[lang] // (l * r), k, l, r) for k in range(1, len(words))
                    for l, r in [(count[(lang, *words[:k])], count[(lang, *words[k:])])]]
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank): (phrase.decode(), -a, l, r, total[lang], -score) for lang, phrases in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1)}


def mined(result):
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return {(r.lang, r.rank): tuple(r)[2:] for r in result.collect()}


def test_phrases_of_the_stored_documents(spark, tables_root):
    path = f"{tables_root}/sf0.01"
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("lang", "text").collect()]
    expected = model(rows, 100)
    assert len(expected) > 50 and mined(queries.frequent_collocations(spark, path)) == expected


def test_phrases_of_odd_texts(spark, monkeypatch):
    # Made-up texts over few words, with odd spaces, breaks of all kinds, and one very long text.
    draw = random.Random(11)
    words = ["a", "B", "é", "É", "c\x1cd", "\xa0", "x" * 70, "0"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", ". ", "\n", "\x0b", " ", " "]) for _ in range(n))
    rows = [(draw.choice(["en", None, "und", ""]), draw.choice([None, "", " . ", text(40)])) for _ in range(200)]
    rows += [("en", text(20_000)), *rows[:9]]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, word int").repartition(3)
    monkeypatch.setattr(collocations, "RUN", 5000)
    monkeypatch.setattr(collocations, "COUNTED", 3)
    for top in (7, 2000):
        assert mined(collocations.collocations(spark, docs, least=12, top=top)) == model(rows, 12, top=top)


def test_a_crowded_filter_changes_nothing(spark, monkeypatch):
    rows = [("en", "one two three four five six. two three, four five")] * 6 + [("en", "six one two. seven eight nine ten")]
    monkeypatch.setattr(collocations, "SLOTS", 64)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert mined(collocations.collocations(spark, docs, least=6)) == model(rows, 6)


def test_nothing_frequent(spark):
    docs = spark.createDataFrame([("en", "a b"), (None, None)], "lang string, text string")
    assert mined(collocations.collocations(spark, docs)) == {} == mined(collocations.collocations(spark, docs.limit(0)))
