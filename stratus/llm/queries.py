"""One function per report over a folder of Parquet tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.language import identify_languages
from stratus.llm.licences import find_licences
from stratus.llm.packing import pack_documents
from stratus.llm.pages import extract_main_text
from stratus.llm.pieces import encode_and_decode
from stratus.llm.quality import quality_verdicts
from stratus.llm.search import rank_documents
from stratus.llm.set_join import similar_text_groups
from stratus.llm.tables import read_table
from stratus.llm.toxicity import score_toxicity
from stratus.llm.urls import judge_urls
from stratus.llm.vectors import similar_vectors


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 90 % of shared three-word shingles, with their group's smallest id."""
    groups = similar_text_groups(read_table(spark, folder, "documents"), "doc_id", "text", 3, 90)
    return groups.select(
        F.col("id").alias("doc_id"), F.col("n_shingles").cast("long"), F.col("component").alias("component_id")
    )


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count of every document and digests of its ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), "doc_id", "text")
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line figures of every document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    found = identify_languages(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the offsets of toxic words."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumnRenamed("id", "doc_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words dealt over training sequences of 2,048 words."""
    return pack_documents(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document is or names."""
    return find_licences(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95, with their group's smallest id."""
    found = similar_vectors(read_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark text."""
    found = rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
