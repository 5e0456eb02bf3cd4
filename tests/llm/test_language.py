"""Held-out accuracy on the corpus, and defined results for odd texts."""

import pytest
from pyspark.sql import functions as F

from bibliotheca.llm import jobs
from bibliotheca.llm.language import fit_languages, identify_language
from tests.helpers import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    right = (jobs.language_report(spark, folder).where("held_out").join(docs, "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right > 0.97


def test_odd_texts(make_docs):
    # invented sentences
    known = [(1, "the cat and the dog", "en"), (2, "el gato y el perro", "es"), (3, None, "es"), (4, "no label")]
    model = fit_languages(make_docs(known))
    rows = [(1, "the dogs"), (1, "the dogs"), (2, "GATOS"), (3, None), (4, ""), (5, "12 !? ²"), (6, "日本")]
    docs = make_docs(rows).withColumn("score", F.lit("clashes"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert got[1][0] == "en" and got[2][0] == "es" and got[6][0] in ("en", "es")
    assert got[3] == got[4] == got[5] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in got.values())


def test_words_beyond_the_model_count_against_the_score(make_docs):
    # invented sentences; the sign for one half stands in the learned text
    model = fit_languages(make_docs([(1, "½ the cat and the dog", "en"), (2, "el gato y el perro", "es")]))
    docs = make_docs([(1, "½ ½"), (2, "საქართველო ქალაქი"), (3, "the cat 日本")])
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert got[1] == ("und", 0.0) and got[2][1] == 0.0 and got[3] == ("en", pytest.approx(2 / 3))


def test_nothing_to_learn_from(make_docs):
    model = fit_languages(make_docs([(1, "words", None)]))
    assert [tuple(r)[-2:] for r in identify_language(make_docs([(1, "words")]), model).collect()] == [("und", 0.0)]
    assert identify_language(make_docs([]), model).count() == 0


def test_copies_of_a_text_count_once(make_docs):
    rows = [(i, f"alpha beta {chr(97 + i)}{chr(97 + i)}", "en") for i in range(5)]
    once, often = (fit_languages(make_docs(r)) for r in (rows, rows + rows[:1] * 300))
    assert (once.words, once.runs) == (often.words, often.runs) and (once.scores == often.scores).all()


def test_other_columns_stay_exact(spark):
    docs = spark.createDataFrame([(2**53 + 1, "one two three", "en"), (None, "un deux trois", "fr")], "n long, text string, lang string").coalesce(1)
    found = identify_language(docs, fit_languages(docs)).collect()
    assert {(r.n, r.lang_pred) for r in found} == {(2**53 + 1, "en"), (None, "fr")}
