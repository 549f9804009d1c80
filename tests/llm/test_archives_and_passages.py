"""Web archives, benchmark leaks, shared passages and the whole pipeline."""

import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from playpulse.llm import decontamination, queries, web_archive
from tests.llm.conftest import frame


def test_pages_come_back_from_the_archive(spark, tmp_path):
    long = "<p>é</p>" * 200
    # Made-up pages; some hold the archive's own separators.
    html = [long, long, "short", "short", None, "a\r\n\r\nWARC/1.1\r\n\r\n" + long, "ends so\r\n", "\r\n\r\n", long, long + "\r"]
    urls = ["http://b.example/x", "HTTP://www.b.example:80/x#top", "https://a.example", None, "", "x\ny", "u", "v", "http://b.example/x", "w"]
    spark.createDataFrame([(k, u, h) for k, (u, h) in enumerate(zip(urls, html, strict=True))],
                          "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.archived_pages(spark, str(tmp_path)).orderBy("place").collect()
    assert sorted(r.page_id for r in rows) == list(range(len(html)))
    for r in rows:
        payload = (html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 8) if r.page_id in (0, 1) else ("response", None))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys)
    assert [r.page_id for r in rows if r.url_key == "example,b)/x"] == [0, 1, 8]


def test_merge_of_runs():
    rng = random.Random(3)
    for n in range(8):
        runs = [sorted(rng.choices(range(50), k=rng.randrange(12))) for _ in range(n)]
        assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_leaks_are_found_despite_changed_words(spark):
    rng = random.Random(4)
    items = [words(rng, 30), words(rng, 14), words(rng, 5)]
    changed = [w if k % 9 else "other" for k, w in enumerate(items[0])]
    texts = [words(rng, 50) + items[0] + words(rng, 9), changed, items[1][:13], items[0][:9], words(rng, 400), [], items[2], items[0] * 2]
    docs = frame(spark, [" ".join(t).upper() for t in texts] + [None], item="clash", seed=1, words="w")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    leaks = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(leaks) == {(0, 0), (1, 0), (2, 1), (7, 0)}
    assert (leaks[0, 0].start, leaks[0, 0].equal_words, leaks[1, 0].equal_words) == (50, 30, 26)
    by_shuffle = decontamination.find_leaks(docs, benchmark, broadcast_rows=0)
    assert {(r.doc_id, r.item_id) for r in by_shuffle.collect()} == set(leaks)
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.count() == 5 and set(kept.columns) == set(docs.columns)


def test_known_leaks_in_documents(spark, tables_root):
    """Every document that holds a benchmark text word for word is reported."""
    tables = f"{tables_root}/sf0.1"
    docs, items = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    held = {r.doc_id for r in docs.join(F.broadcast(items.select(F.col("text").alias("item"))), F.expr("contains(text, item)")).select(
        "doc_id").collect()}
    found = {r.doc_id for r in queries.benchmark_leaks(spark, tables).collect()}
    assert held and held <= found


def test_pipeline_keeps_clean_documents(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert set(docs.columns) == set(columns), name
    assert 0.5 * before < docs.count() < before
    done = corpus_pipeline.run(spark, tables)
    assert done.count() == docs.count() and done.where("not lossless").count() == 0
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0
