"""Accuracy on labelled documents that the classifier hasn't seen, and odd texts."""

import random

from footfall.llm import jobs
from footfall.llm.quality_classifier import fit, score_quality


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = jobs.quality_scores(spark, folder).where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id")
    rows = [(r.quality, r.predicted) for r in scores.collect()]
    good = [p for q, p in rows if q == 1]
    bad = [p for q, p in rows if q == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad) and bad


def test_wording_counts(spark):
    """Texts of the same shapes that differ only in their words (all made up for the test)."""
    rng = random.Random(1)
    words = {1: "river stone winter valley north bridge farmer".split(), 0: "casino bonus jackpot winner click prize cheap".split()}
    rows = [(k, " ".join(rng.sample(words[k % 2], 5)), k % 2) for k in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = score_quality(df.where("doc_id >= 40"), fit(df.where("doc_id < 40"))).collect()
    assert all((r.score >= 0.5) == (r.doc.label == 1) for r in scored)


def test_odd_texts_and_columns(spark):
    labelled = spark.createDataFrame([("plain words here", 1), ("MORE!! NOISE!!", 0), ("good plain text", 1), ("BAD!! TEXT!!", 0)], "text string, label int")
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "other words", "c"), (3, "other words", "c"), (4, "LOUD!! " * 30_000, "d")],
                                 "doc_id long, text string, score string")
    found = sorted((r.doc.doc_id, r.doc.score, round(r.score, 3)) for r in score_quality(docs, fit(labelled), neighbours=2).collect())
    assert found == [(1, "a", 0), (2, "b", 0), (3, "c", 1), (3, "c", 1), (4, "d", 0)]
    assert {r.score for r in score_quality(docs, fit(labelled.where("false"))).collect()} == {0}
    assert score_quality(docs.where("false"), fit(labelled)).count() == 0
