"""Quality measures, fingerprints and groups against plain Python models."""

import re

import pytest
import xxhash

from playpulse.llm import graphs, quality, simhash
from tests.llm.conftest import frame

# Texts made up for the tests.
ODD = [None, "", " \n\t", "one", "Two words", "a b c d e " * 3, "# # #", "x y é", "same line\nsame line\n\n", "w " * 30000]


def model_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = {}
    for w in windows:
        often[w] = often.get(w, 0) + 1
    covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_measures_equal_model(spark, documents):
    texts = ODD + list(documents.values())
    rows = quality.score_quality(frame(spark, texts, kept="clash")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == model_measures(texts[r.doc_id])
        assert not (r.base_failed and r.kept) and r.kept == (r.rejected_by is None)


def test_verdict_does_not_depend_on_order(spark, documents):
    docs, names = frame(spark, documents.values()), [r.name for r in quality.RULES]
    verdicts = [{r.doc_id: r.kept for r in quality.score_quality(docs, order).collect()} for order in (names, names[::-1])]
    assert verdicts[0] == verdicts[1]


def test_order_weighs_rejections_left_against_cost():
    # Rule b rejects most but is dear; c rejects only what a already has.
    outcomes = {0b000: 50, 0b101: 20, 0b010: 25, 0b001: 5}
    assert quality.order_rules(["a", "b", "c"], outcomes, [1.0, 5.0, 1.0]) == ["a", "b", "c"]
    assert quality.order_rules(["a", "b", "c"], {0: 3}, [3.0, 1.0, 2.0]) == ["b", "c", "a"]


def test_rules_agree_with_labels(spark, tables_root):
    tables = f"{tables_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null")
    judged = quality.score_quality(spark.read.parquet(f"{tables}/documents.parquet")).join(labels, "doc_id")
    rows = judged.selectExpr(
        "quality", "int(kept) kept").groupBy("quality").avg("kept").collect()
    share = {r[0]: r[1] for r in rows}
    assert share[1] > 0.95 and share[0] < 0.1


def model_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def model_groups(prints, distance):
    group = {k: k for k in prints}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: root(k) for k in prints}


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_groups_equal_all_pairs(spark, documents, distance):
    texts = ODD + list(documents.values())[:400]
    prints = {k: model_fingerprint(t) for k, t in enumerate(texts)}
    expected = model_groups(prints, distance)
    rows = simhash.near_duplicates(frame(spark, texts, component="clash"), distance).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x"), (2, "A B c  d", "y"), (3, "other words here now", "z"), (3, "other words here now", "z"),
            (None, "a b c d", "n"), (None, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (0, "a b c d"), (1, "a b c d"), (3, "other words here now")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 200), (200, 300), (None, 5)]
    got = {r.node: r.component for r in graphs.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}, 200: 200, 300: 200}
