"""Named queries over a folder of document tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm import (collocations, decontamination, language_model, personal_data, prefix_trie, quality, secrets,
                           sentencepiece, simhash, spans, token_counts, toxicity, web_archive)
from playpulse.llm.joins import broadcast_up_to
from playpulse.session import checkpoint_root, new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality.score_quality(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (two bits, three-word shingles)."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), distance=2, shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern matches, and all spans."""
    found = secrets.scan_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[spans.count(F.col("base"), k).alias(f"n_{kind}")
                                    for k, kind in enumerate(secrets.KINDS[:3])],
                        F.sha2(spans.written(F.col("base"), secrets.KINDS), 256).alias("base_sha256"),
                        spans.written(F.col("secrets"), secrets.KINDS).alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the pattern matches, all spans and their scores."""
    kinds, found = personal_data.KINDS, F.col("personal_data")
    docs = personal_data.scan_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter(found, lambda s: s["kind"] < 4)
    return docs.select("doc_id", *[spans.count(found, k).alias(f"n_{kind}") for k, kind in enumerate(kinds[:4])],
                       F.sha2(spans.written(base, kinds), 256).alias("base_sha256"),
                       spans.written(found, kinds).alias("spans"), found["score"].alias("scores"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the size of the overlap."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.scores(model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.evidence")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document with a tenth of the merges dropped.

    The vocabulary is the 32k BPE model in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.encode_documents(_table(spark, tables_dir, "documents"), model)


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-entropy difference of every document between texts labelled as good and all texts."""
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return language_model.score_documents(docs.join(broadcast_up_to(good, 2_000_000), "doc_id", "left"), F.col("good"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list the captures in one global order.

    Pages come without a time of capture; their ids, which follow the crawl, stand in as seconds.
    """
    folder = new_run_dir(spark, "archive")
    records = web_archive.plan_records(_table(spark, tables_dir, "pages"))
    web_archive.write_archive(records, folder, F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    return web_archive.merge_histories(web_archive.read_archive(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "place")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 2048 tokens.

    The vocabulary is the 49k word BPE in the folder that TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), model, limit=2048)


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each with up to five first turns of the conversation at the start of its hundred."""
    conv = F.col("conv_id")
    return prefix_trie.prefix_trie(_table(spark, tables_dir, "conversations"), head=conv - conv % 100,
                                   kept=F.crc32(conv.cast("string")) % 6, most=5)


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to five words that occur at least a hundred times."""
    return collocations.collocations(spark, _table(spark, tables_dir, "documents"), least=100, longest=5, top=2000)
