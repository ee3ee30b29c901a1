import os

from pyspark.sql import functions as F

import corpus_pipeline
from voltlake.llm.queries import table


def test_stages_keep_clean_documents_and_catch_the_rest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = table(spark, folder, "documents")
    leaks = table(spark, folder, "benchmark").select("text").limit(1).collect()[0].text
    long = " ".join(f"and the word number {i} of the text" for i in range(60))
    #: Documents made up for the test: no language, a copy, a near copy, a leaked passage, a clean one, nothing.
    added = [(9001, "12 34 .. 56", None, "s"), (9002, long, "en", None), (9003, long, "en", "s"),
             (9004, long.replace("number 7 ", "number "), None, "s"),
             (9005, f"Before it the thing was said. {leaks} And the rest of it followed.", "en", "s"),
             (9006, "This is the only text of its kind that the other ones have not had.", None, "s"), (None, None, None, None)]
    rows = spark.createDataFrame([(*r, 0) for r in added], "doc_id long, text string, lang string, source string, n_chars long")
    docs = given.unionByName(rows)
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, folder).cache()
        assert 0 < docs.count() <= before, name
        if name != "tokens":
            assert docs.columns == given.columns
    found = {r.doc_id: r for r in docs.collect()}
    assert {i for i in found if i is None or i > 9000} == {9002, 9006}
    assert found[9006].lang == "en"
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in found.values())


def test_run_writes_every_stage(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 50


def test_columns_of_the_user_survive_all_filters(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    own = {"SCORE": 1, "lang_pred": 2, "n_lines": 3, "leaks": 4, "token_ids": 5, "a b": 6}
    given = table(spark, folder, "documents").withColumns({c: F.lit(v) for c, v in own.items()})
    docs = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == given.columns
    assert [tuple(r) for r in docs.select(*[f"`{c}`" for c in own]).distinct().collect()] == [tuple(own.values())]
    assert corpus_pipeline.tokenize(spark, docs, folder).count() > 50


def test_unlabelled_and_empty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = table(spark, folder, "documents")
    unlabelled = given.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, folder).count() == given.count()
    docs = given.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
