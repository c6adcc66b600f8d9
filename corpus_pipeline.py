"""From raw documents to training sequences: filter, reduce near copies, pack.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder), where
``folder`` holds the Parquet tables, and returns the documents that go on; the
last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.packing import pack_documents
from stratus.llm.quality import quality_verdicts, without_lines
from stratus.llm.set_join import similar_text_groups
from stratus.llm.tables import read_table, store, store_by_key
from stratus.llm.toxicity import score_toxicity


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines from the others.

    Every row is judged by its own text, whatever its id.
    """
    judged = quality_verdicts(docs, with_row=True)
    # The condition always holds, but keeps the optimizer from pushing the filter down
    # into the figures, where it would repeat their expressions many times over.
    kept = F.when(F.spark_partition_id() >= 0, F.col("kept"))
    left = judged.select("row", F.col("removed_lines").alias("lines"), kept.alias("kept")).where("kept")
    text = without_lines(F.col("row.text"), F.col("lines"))
    changed = {"text": text.alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return left.select(*[changed.get(c, F.col("row").getField(c).alias(c)) for c in docs.columns])


def civil_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents predicted to be toxic, each row by its own text."""
    return score_toxicity(docs, read_table(spark, folder, "labels"), with_row=True).where("predicted = 0").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that of the smallest id, of each group of near copies.

    Rows are told apart by a stored key of their own, as ids may be null or repeated.  They
    are stored by that key, so that whole texts are dealt out once and not for every join.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*docs.columns).alias("row"))
    rows = store_by_key(rows, "rows", "place")
    groups = similar_text_groups(rows.select("place", "row.text"), "place", "text", 5, 80)
    groups = groups.join(rows.select(F.col("place").alias("id"), "row.doc_id"), "id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")).alias("first")
    firsts = store(groups.groupBy("component").agg(first).select(F.col("first.id").alias("place")), "first-rows")
    return rows.join(firsts, "place", "left_semi").select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 words."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near copies", distinct_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
