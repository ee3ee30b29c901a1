import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltlake.llm import language_id, ngrams, quality, queries


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.createDataFrame([(i,) for i in [None, -4, *range(60)]], "doc_id long")
    for doc_id, held in rows.select("doc_id", ngrams.in_fold(F.col("doc_id"), 4, 2)).collect():
        assert held == (doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2)


def test_frequencies_count_every_document(spark):
    rows = [("a", "ab"), ("a", "b"), ("a", None), (None, "ab"), ("b", "")]
    found = ngrams.document_frequencies(spark.createDataFrame(rows, "kind string, text string").repartition(3), "kind")
    single = int(np.flatnonzero(ngrams.counts("b"))[0])
    assert {k: (n, f[single]) for k, (n, f) in found.items()} == {"a": (3, 2), None: (1, 1), "b": (1, 0)}


def test_quality_of_documents_it_never_saw(spark, folder):
    found = queries.quality_scores(spark, folder)
    labels = queries.table(spark, folder, "labels")
    judged = found.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int"))
    assert judged.agg(F.avg(judged[0])).first()[0] > 0.93
    assert found.count() == queries.table(spark, folder, "documents").count()


def test_language_of_documents_it_never_saw(spark, folder):
    found = queries.languages(spark, folder)
    truth = queries.table(spark, folder, "documents").where("lang is not null").select("doc_id", "lang")
    judged = found.where("held_out").join(truth, "doc_id").select((F.col("lang_pred") == F.col("lang")).cast("int"))
    assert judged.agg(F.avg(judged[0])).first()[0] > 0.98


#: Texts made up for the test.
ODD = [(1, None), (2, ""), (3, " 12 ½ ² .. !?"), (4, "x" * 200_000), (None, "the and the"), (4, "twice")]


def test_odd_texts_get_defined_results(spark):
    docs = spark.createDataFrame([(*r, "kept", "other") for r in ODD], "doc_id long, text string, lang string, score string")
    learn = [("the cat and the dog", "en"), ("le chat et la souris", "fr"), (None, "en"), ("no language", None)] * 10
    model = language_id.fit(spark.createDataFrame(learn, "text string, lang string"))
    rows = language_id.add_languages(docs, model).collect()
    assert [r.lang_pred for r in rows if r.doc_id in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == len(ODD)
    assert next(r.lang_pred for r in rows if r.doc_id is None) == "en"

    marks = [("fine words here", 1), ("#### $$$$ ####", 0), ("more fine words", 1), (None, 0), ("unmarked", None)] * 10
    judge = quality.fit(spark.createDataFrame(marks, "text string, quality int"))
    assert judge.score("fine words") > 0.5 > judge.score("$$$ ###")
    assert all(0 <= r.score <= 1 for r in quality.add_scores(docs, judge).collect())


def test_nothing_or_one_label_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, quality int, lang string")
    assert quality.fit(empty).score("any") == 0.5
    assert language_id.fit(empty).predict("any") == ("und", 0.0)
    one = spark.createDataFrame([("text", 1, "en")], "text string, quality int, lang string")
    assert quality.fit(one).score("any") > 0.99
    assert language_id.fit(one).predict("any") == ("en", 1.0)


def test_the_sample_takes_copies_one_by_one_and_is_never_empty(spark):
    copies = spark.range(2000).selectExpr("id as doc_id", "'the same text' as text", "'en' as lang")
    assert 400 < len(ngrams.sample(copies, "lang", 500, 2000)) < 600
    with pytest.raises(ValueError):  # the counts speak of far more rows than there are
        ngrams.sample(copies, "lang", 500, 1e18)
    assert len(ngrams.sample(copies, "lang", 500, 20)) == 2000
