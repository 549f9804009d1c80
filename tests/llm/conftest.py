import pytest


@pytest.fixture(scope="session")
def documents(spark, tables_root):
    """Texts of the small documents table by id."""
    rows = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in rows}


def frame(spark, texts, **more):
    """A documents table from texts, ids counting from 0; ``more`` adds constant columns."""
    from pyspark.sql import functions as F
    rows = list(enumerate(texts))
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({k: F.lit(v) for k, v in more.items()})
