"""Whole jobs over a folder of tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.llm import archives, full_sequences, licenses, mixing, packing, passages, personal_data, quality
from windrose.llm.near_duplicates import near_duplicates
from windrose.llm.near_vectors import near_vectors
from windrose.llm.top_products import top_products
from windrose.session import scratch_path
from windrose.sources.tables import table_path

#: Chance of the best grade from which a document is kept.
KEPT_FROM = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence text, or state one on a line of their own."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.known_digests(spark))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain finds, and all spans.

    Spans are written as ``kind:start:end``, joined by commas.
    """
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in personal_data.KINDS]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{kind}") for n, kind in zip(counts, personal_data.KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written to compressed archives and read back: size, digest and kind of each record."""
    path = scratch_path(spark, "archives")
    archives.write_archives(_table(spark, data_dir, "pages"), path)
    return archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth embedding."""
    return top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain on large ones."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document, and whether it is kept."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train_grades(docs, quality.ratings_from_labels(labels))
    return quality.grade_documents(docs, model).select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_readable"), F.col("at_least")[1].alias("p_good"),
        (F.col("at_least")[1] >= KEPT_FROM).alias("kept"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def fully_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as are found, only long ones cut."""
    return full_sequences.pack_fully(_table(spark, data_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 per cent or more."""
    return near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
