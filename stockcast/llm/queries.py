"""Corpus jobs over the tables of one folder.

Each function takes (spark, tables_dir), applies one operator with production
settings to a whole table and returns one row per document.  Digests (SHA-256,
CRC-32) stand for long results such as token ids, so that two runs can be
compared without moving the results themselves.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import (bpe, decontamination, language, near_duplicates, personal_data, quality, ranked_search, secrets, sharding,
                           token_counts, token_files, vector_codes, vector_search)
from stockcast.session import work_dir

#: The id that ends each document in token files.
END_ID = 2


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer's description; the folder defaults to the
    one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-level BPE ids of every document and the text they decode to."""
    tokens = bpe.round_trip(table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, written to files of equal-length
    sequences and read back from them."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), folder, END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("packed") / 4).cast("long").alias("n_tokens"), F.crc32("packed").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents")
    return quality.judge(docs, quality.fit(docs, table(spark, tables_dir, "labels")))


def _joined(spans):
    """``kind:start:end`` of every span, comma-joined in their order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _counted(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and all spans."""
    spans = F.col("spans")
    return secrets.scan(table(spark, tables_dir, "documents")).select(
        "doc_id", *(_counted(spans, k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled
    ones; ``held_out`` marks the rest, on which accuracy can be measured."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify(docs, language.count_contexts(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = sharding.assign_shards(table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles; the one with
    the smallest id is kept."""
    return near_duplicates.find_near_duplicates(table(spark, tables_dir, "documents"), length=4).select(
        "doc_id", "n_shingles", "component_id", "kept")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed forms and all spans."""
    docs, spans = table(spark, tables_dir, "documents"), F.col("spans")
    known = F.filter(spans, lambda s: s["known"])
    return personal_data.find_personal_data(docs, personal_data.learn_field(docs)).select(
        "doc_id", *(_counted(known, k).alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(spans).alias("spans"))


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The content of a sentencepiece model's file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of vocabulary pieces in every document."""
    docs = table(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, token_counts.learn_scores(docs, piece_model("piece_bpe_32k.model")))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by their terms."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all vectors and how far each is from its vector."""
    return vector_codes.compress(table(spark, tables_dir, "embeddings"))
