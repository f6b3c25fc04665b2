"""A corpus pipeline: from raw documents to the token ids of a clean corpus.

``STAGES`` lists (name, function).  Each function takes (spark, docs,
tables_dir) and returns the documents it keeps, unchanged and with all their
columns (only secrets are cut out of texts); the last one returns token ids.  ``run`` writes each stage's result to
the shared working folder and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import bpe, decontamination, near_duplicates, quality, secrets
from stockcast.llm.queries import table, tokenizer_json
from stockcast.llm.stored import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs, quality.fit(docs, table(spark, tables_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document."""
    return bpe.encode(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
