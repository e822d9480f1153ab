"""Ready-made jobs over a snapshot folder: each takes (spark, snapshot_dir) and
returns one row per document, page, piece or query."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.decontaminate import find_passages
from marketlens.llm.divergence import source_divergence
from marketlens.llm.fingerprints import stability
from marketlens.llm.infill import fill_in_middle, restore
from marketlens.llm.labelled import in_fold
from marketlens.llm.licenses import find_licenses
from marketlens.llm.main_text import main_text, main_text_model
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.neighbours import nearest
from marketlens.llm.packing import pack
from marketlens.llm.quality import quality_model, quality_score
from marketlens.llm.repeats import remove_repeats
from marketlens.llm.toxicity import toxicity_model, toxicity_score
from marketlens.llm.warc import read_archives, write_archives
from marketlens.session import work_dir


def _table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot_dir}/{name}.parquet")


def document_quality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, snapshot_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = quality_model(documents, _table(spark, snapshot_dir, "labels"), ~held_out)
    return (documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_toxicity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents = _table(spark, snapshot_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = toxicity_model(documents, _table(spark, snapshot_dir, "labels"), ~held_out)
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def packed_sequences(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every document tokenised and packed into sequences of 1024 tokens."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(_table(spark, snapshot_dir, "documents"), ranks_file)


def archived_pages(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every page written to web archives and read back, equal payloads stored once."""
    pages = _table(spark, snapshot_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    folder = f"{work_dir(spark, 'archives')}/{uuid.uuid4().hex}"
    write_archives(pages, folder)
    return read_archives(spark, folder, payloads=False).select(
        F.expr("try_cast(replace(record_id, 'urn:page:') AS bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.replace("refers_to", F.lit("urn:page:")).cast("long").alias("refers_to"), "problem")


def benchmark_contamination(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How much of every document consists of 13-word passages of benchmark items."""
    found = find_passages(_table(spark, snapshot_dir, "documents").select("doc_id", "text"),
                          _table(spark, snapshot_dir, "benchmark"))
    found = found.select("doc_id", "benchmark_overlap.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_licenses(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Licence statements of every document."""
    found = find_licenses(_table(spark, snapshot_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def document_components(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    found = near_duplicates(_table(spark, snapshot_dir, "documents"), width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def documents_without_repeats(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    left = remove_repeats(_table(spark, snapshot_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(_table(spark, snapshot_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, snapshot_dir, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html"), main_text_model()).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def infill_examples(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with checksums of the example and of the text restored from it."""
    made = fill_in_middle(_table(spark, snapshot_dir, "documents").select("doc_id", "text")).select("doc_id", "infill.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restore(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def source_words(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(_table(spark, snapshot_dir, "documents").select("lang", "source", "text"))


def document_fingerprints(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Fingerprints of every document, and how alike they stay when half the text is replaced."""
    return stability(_table(spark, snapshot_dir, "documents").select("doc_id", "text"))
