"""Language prediction on held-out documents and on odd rows."""

from pyspark.sql import functions as F

from stratus.llm.language import identify_languages
from stratus.llm.tables import read_table


def test_held_out_documents_are_recognised(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    found = identify_languages(docs).join(docs.withColumnRenamed("doc_id", "id"), "id").where("held_out and lang is not null")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right >= 0.98 * total


def test_odd_rows(spark):
    rows = [(i, "the cat sat on the mat" if i % 2 else "der Hund lief durch den Wald", "en" if i % 2 else "de") for i in range(40)]
    rows += [(50, None, "en"), (51, "", None), (52, "½ ² 12 !?", "de"), (None, "The CAT", None), (53, "the hunde", None), (53, "the hunde", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    found = identify_languages(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.id: (r.lang_pred, r.held_out) for r in found}
    assert [by_id[i][0] for i in (50, 51, 52, None, 1, 2)] == ["und", "und", "und", "en", "en", "de"] and by_id[None][1]
    assert all(0 <= r.score <= 1 for r in found)
    assert identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
