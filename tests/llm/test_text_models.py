"""Language and quality models: accuracy on held-out documents, and odd texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunereach.llm import jobs, language_id, quality
from tunereach.llm.boosted_trees import fit


def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_languages(spark):
    truth = spark.read.parquet(f"{root()}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, root()).join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 200 and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


@pytest.mark.parametrize("left_out", ["en", "es"])
def test_long_texts_in_an_untaught_latin_language_go(spark, left_out):
    documents = spark.read.parquet(f"{root()}/documents.parquet").filter(f"length(text) >= {language_id.LONG}")
    held_out = language_id.held_out(F.col("doc_id"), 3, 1)
    prototypes = language_id.learn_prototypes(documents.filter(~held_out & (F.col("lang") != left_out)))
    asked = documents.filter(held_out)
    untaught, taught = F.count_if(F.col("lang") == left_out), F.count_if(F.col("lang") != left_out)
    before = asked.agg(untaught, taught).first()
    after = language_id.keep_known_languages(asked, prototypes).agg(untaught, taught).first()
    assert before[0] > 20 and after[0] <= 0.05 * before[0] and after[1] >= 0.97 * before[1]


def test_odd_texts_have_no_language(spark, documents):
    taught = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("x", None), (None, "fr")],
                                   "text string, lang string")
    prototypes = language_id.learn_prototypes(taught)
    assert list(prototypes) == ["de", "en"]
    docs = documents([(1, None), (2, ""), (3, "12 %&"), (4, "THE DOG AND A CAT"), (5, "漢字かな" * 80)])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(docs, prototypes).collect()}
    assert [found[k] for k in (1, 2, 3)] == [("und", 0.0)] * 3
    assert found[4][0] == "en" and 0 < found[4][1] <= 1
    kept = language_id.keep_known_languages(docs, prototypes)
    assert [r["doc_id"] for r in kept.collect()] == [4] and kept.columns == docs.columns
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_large_table(spark):
    rows = spark.range(60_000).selectExpr("concat('word ', id) as text", "if(id % 3000 = 0, concat('rare', id), 'common') as lang")
    assert len(language_id.learn_prototypes(rows)) == 21


def test_documents_stay_when_no_language_was_learned(spark, documents):
    docs = documents([(1, None), (2, "some words"), (3, "漢字かな" * 80)])
    prototypes = language_id.learn_prototypes(docs.withColumn("lang", F.lit(None).cast("string")))
    assert prototypes == {} and language_id.keep_known_languages(docs, prototypes).count() == 3


def test_held_out_quality(spark):
    labels = spark.read.parquet(f"{root()}/labels.parquet")
    rows = jobs.document_quality(spark, root()).join(labels, "doc_id").filter("held_out").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == k] for k in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) >= 0.95


def test_quality_of_odd_texts_and_without_labels(spark, documents):
    labelled = spark.createDataFrame([("fine words here", 1), ("%%% $$$", 0), (None, 0), ("unlabelled", None), ("odd", 7)],
                                     "text string, quality int")
    rows = quality.score_quality(documents([(1, None), (2, ""), (3, "some words")]), quality.learn_quality(labelled)).collect()
    assert len(rows) == 3 and all(0 <= r["score"] <= 1 for r in rows)
    untaught = quality.learn_quality(labelled.filter(F.lit(False)))
    assert [r["score"] for r in quality.score_quality(documents([(1, "text")]), untaught).collect()] == [0.5]


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(4).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    trees = fit(rows[:1500], labels[:1500])
    assert ((trees.score(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95
