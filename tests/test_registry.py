"""Saved models: scoring without training, named gaps, and releases that failing probes block."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mailrisk.operators import models as ML
from mailrisk.plans import training_jobs
from mailrisk.session import new_work_path, path_exists


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def gate(spark, *passed):
    rows = [(i, "made_up", 40.0, 50.0, ok) for i, ok in enumerate(passed)]
    return spark.createDataFrame(rows, "case_id long, suite string, bound double, risk_score double, passed boolean")


def test_text_scores_follow_from_weights_and_coefficients(spark):
    table = spark.createDataFrame([("bank", 3, [1.5, 1.0]), ("bank alert", 2, [2.0, -1.0]), ("hello", 7, [-1.0, 0.5])], "term string, df long, coefficients array<double>")
    model = ML.TextModel(table, 9, [0.25, -0.5], [(-1.2, 0.1)])
    texts = {1: "Bank alert! bank ALERT, hello", 2: "", 3: None, 4: "nothing known", 5: "hello hello hello"}
    found = {r.email_id: r for r in model.score(spark.createDataFrame(texts.items(), "email_id long, text string")).collect()}
    assert set(found) == set(texts)
    known = {r.term: (r.df, r.coefficients) for r in table.collect()}
    for doc, terms in {1: ["bank", "alert", "bank", "alert", "hello", "bank alert", "alert bank", "bank alert", "alert hello"], 2: [], 3: [], 4: [], 5: ["hello"] * 3}.items():
        raw = {t: (1 + math.log(n)) * (math.log(10 / (1 + known[t][0])) + 1) for t, n in Counter(terms).items() if t in known}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        margins = [sum(x * known[t][1][k] for t, x in raw.items()) / norm + b for k, b in enumerate([0.25, -0.5])]
        assert found[doc].raw_score == pytest.approx(1 / (1 + math.exp(-margins[0])), abs=1e-12)
        assert found[doc].score == pytest.approx(1 / (1 + math.exp(-1.2 * margins[1] + 0.1)), abs=1e-12)


def test_text_scoring_runs_no_python(spark):
    table = spark.createDataFrame([("bank", 3, [1.5, 1.0])], "term string, df long, coefficients array<double>")
    scored = ML.TextModel(table, 9, [0.0, 0.0], [(-1.0, 0.0)]).score(spark.range(3).select(F.col("id").alias("email_id"), F.lit("bank").alias("text")))
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()


def test_url_model_keeps_its_features_and_depth(spark, small):
    model = training_jobs.training(spark, small).url
    path = new_work_path(spark, "test-url")
    model.save(path)
    again = ML.UrlModel.load(spark, path)
    assert again.order == ML.URL_VECTOR_ORDER and again.depth == ML.URL_DEPTH and path_exists(spark, os.path.join(path, "params"))
