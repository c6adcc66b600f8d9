"""The whole pipeline on a small table and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from stratus.llm.tables import read_table, store


def test_each_stage_narrows_the_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = store(stage(spark, docs, folder), "stage")
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= before
        assert left.join(docs, "doc_id", "left_anti").isEmpty()
        docs, before = left, left.count()
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_rows_that_share_an_id_follow_their_own_text(spark, data_root):
    folder = f"{data_root}/sf0.01"
    good = [" ".join(f"{w}{i}" for i in range(80)) for w in "ab"]
    rows = [(None, good[0]), (None, "too short"), (7, good[1]), (7, "short as well")]
    docs = spark.createDataFrame([(*r, "en", "a", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(r.text for r in corpus_pipeline.good_documents(spark, docs, folder).collect()) == good

    docs = read_table(spark, folder, "documents")
    both = docs.union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    left = corpus_pipeline.civil_documents(spark, both, folder).collect()
    unnamed = sorted(r.text or "" for r in left if r.doc_id is None)
    assert unnamed == sorted(r.text or "" for r in left if r.doc_id is not None)
    assert 0 < len(unnamed) < docs.count()


def test_odd_documents(spark, data_root):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (None, text + " x y", None, None, None), (3, None, "en", "a", 0), (4, "", "en", "a", 0)]
    other = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows += [(None, other("p"), "en", "a", 1)] * 3 + [(7, other("q"), "en", "a", 1), (7, other("r"), "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    assert sorted((r.doc_id or 0) for r in docs.collect()) == [0, 1, 7, 7]


def test_whole_texts_stay_where_they_are_stored(spark, data_root):
    """Choosing the rows to keep moves their keys, not their texts, even if Spark may not broadcast."""
    folder, limit = f"{data_root}/sf0.001", "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        left = corpus_pipeline.distinct_documents(spark, read_table(spark, folder, "documents"), folder)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set(limit, before)
