"""From raw documents to training data: five stages, each reading what the one before kept.

``run`` writes every stage as a table in the shared folder, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playpulse.llm import decontamination, secrets, sentencepiece, simhash, toxicity
from playpulse.session import checkpoint_root, new_run_dir


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled examples mark as toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits or fewer."""
    checkpoint_root(spark)
    return simhash.drop_near_duplicates(docs, distance=2, shingle=3)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials and other secrets in the texts; all documents stay."""
    return secrets.mask_secrets(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts with a tenth of the merges dropped; the model lies in the folder TOKENIZER_DIR names."""
    return sentencepiece.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unseen),
    ("secrets", mask_secrets),
    ("SentencePiece", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the encoded documents."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
