"""From raw documents to packed training sequences, in stages that are each stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrose.llm import jobs, mixing, packing, personal_data, quality
from windrose.llm.near_duplicates import near_duplicates
from windrose.session import scratch_path
from windrose.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model finds to be junk or toxic."""
    ratings = quality.ratings_from_labels(spark.read.parquet(table_path(data_dir, "labels")))
    model = quality.train_grades(docs, ratings)
    return quality.select_documents(docs, model, jobs.KEPT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents without an id belong to no group and stay. Of rows that are the same in
    every column, one stays.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicates(named).where("kept").select("doc_id").distinct()
    named = named.join(kept, "doc_id", "left_semi").select(*docs.columns)
    return named.distinct().union(docs.where("doc_id is null").distinct())


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring the text lengths up to date."""
    masked = personal_data.mask_personal_data(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), length))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens, with the token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each one returns."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
