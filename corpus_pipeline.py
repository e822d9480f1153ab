"""From raw documents to packed training sequences.

Each stage takes (spark, docs, snapshot_dir) and returns a DataFrame. `run`
writes what a stage returns to the shared folder, and the next one reads it. All
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontaminate import find_passages
from marketlens.llm.near_duplicates import keep_one_of_each
from marketlens.llm.packing import pack
from marketlens.llm.quality import quality_model, quality_score
from marketlens.llm.repeats import remove_repeats
from marketlens.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Documents that the quality model rates at 0.7 or more.

    Where no label belongs to a document there is nothing to learn from, and all
    documents stay.
    """
    model = quality_model(docs, spark.read.parquet(f"{snapshot_dir}/labels.parquet"))
    if not model.weights.any():
        return docs
    return docs.where(quality_score(F.col("text"), model) >= 0.7)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Texts without 50-word passages of earlier documents; those with nothing left go."""
    left = remove_repeats(docs)
    left = left.where("repeats.n_removed = 0 OR repeats.n_removed < repeats.n_words")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        left = left.withColumn("n_chars", F.when(F.col("repeats.n_removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Documents of which less than a twentieth consists of benchmark passages."""
    found = find_passages(docs, spark.read.parquet(f"{snapshot_dir}/benchmark.parquet"))
    return found.where("NOT benchmark_overlap.contaminated").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, snapshot_dir: str) -> DataFrame:
    """Token sequences of 1024 with their documents."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of a snapshot."""
    docs = spark.read.parquet(f"{snapshot_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, snapshot_dir), f"pipeline_{name}")
    return docs
