"""Quality and shape of the learned jobs: classifier, regression and topics."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirelake.plans import learning
from hirelake.schema import LEVELS


@pytest.fixture(scope="module")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.1"


def test_level_classifier_cross_validation_beats_rule(spark, sf01):
    folds = learning.level_cross_validation(spark, sf01, folds=5, seed=7).collect()
    assert len(folds) == 5
    model = sum(r.model_correct for r in folds)
    rule = sum(r.rule_correct for r in folds)
    assert model >= rule


def test_level_classifier_scores_every_listing(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    first = learning.level_classifier(spark, sf001, seed=7, model_path=path)
    rows = first.collect()
    listings = learning.current_enriched(spark, sf001).select("listing_id").distinct().count()
    assert len(rows) == listings == len({r.listing_id for r in rows})
    assert all(r.predicted_level in LEVELS for r in rows)
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)
    assert os.path.isdir(path)
    again = {r.listing_id: r.predicted_level for r in learning.level_classifier(spark, sf001, seed=7, model_path=path).collect()}
    assert again == {r.listing_id: r.predicted_level for r in rows}


def test_salary_model_beats_level_mean(spark, sf01):
    report = learning.salary_model_report(spark, sf01).first()
    assert report.n_test > 0
    assert report.model_mae <= 0.9 * report.level_mean_mae


def test_salary_regression_predicts_every_listing(spark, sf001):
    rows = learning.salary_regression(spark, sf001).collect()
    listings = learning.current_enriched(spark, sf001).select("listing_id").distinct().count()
    assert len(rows) == listings == len({r.listing_id for r in rows})
    assert all(r.predicted_salary > 0 for r in rows)


def test_description_topics_label_every_posting(spark, sf001):
    df = learning.description_topics(spark, sf001, k=4)
    rows = df.collect()
    postings = learning.enriched_postings(spark, sf001).count()
    assert len(rows) == postings
    assert {r.topic for r in rows} <= set(range(4))
    assert all(0.0 <= r.topic_weight <= 1.0 and len(r.topic_words) == 5 for r in rows)
    assert df.where(F.col("topic").isNull()).count() == 0


def test_salary_features_are_derived_once_for_all_fits(spark, sf001):
    files = learning._salary_inputs(spark, sf001).inputFiles()
    assert files and not any("raw_postings" in f for f in files)


def test_vocabulary_is_counted_without_holding_texts(spark):
    texts = ["all red red red blue", "all blue green rare", "all green blue red", "all", None, "all green other"]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    assert learning._vocabulary(df, "body", 9) == ["red", "blue", "green"]
    assert learning._vocabulary(df, "body", 1) == ["red"]
    assert learning._vocabulary(df.limit(1), "body", 9) == []
    assert not spark.sparkContext._jsc.getPersistentRDDs()
