"""The text model's fit on a few texts that are made up for the tests."""

import random

import numpy as np
import pytest

from mailrisk.operators import linear, sampling, terms
from mailrisk.operators import models as ML


def test_models_of_all_folds_share_their_steps(spark):
    draw = random.Random(3)
    texts = [(i, " ".join(draw.choices([f"word{k}" for k in range(i % 2 * 20, i % 2 * 20 + 60)], k=30)), i % 2) for i in range(200)]
    docs = spark.createDataFrame(texts, "email_id long, text string, label int")
    last_job = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=0)
    before = last_job()
    model = ML.fit_text_model(docs, sampling.stratified_folds(docs))
    spark.range(1).count()
    assert last_job() - before < 250
    scores = {r.email_id: r.score for r in model.score(docs).collect()}
    assert sum((scores[i] > 0.5) == (label == 1) for i, _, label in texts) > 190


def test_each_model_is_at_its_least_loss(spark):
    draw = np.random.default_rng(5)
    x = draw.random((60, 4)) * (draw.random((60, 4)) < 0.6)
    x[7] = 0
    label, fold = (x[:, 0] + draw.random(60) > 1).astype(int), np.arange(60) % 5
    rows = [(int(f), int(y), [int(i) for i in np.flatnonzero(r)] or None, [float(v) for v in r[r > 0]] or None) for f, y, r in zip(fold, label, x)]
    table = linear.packed(spark.createDataFrame(rows, "fold int, label int, idx array<int>, weight array<double>"))
    counts = np.zeros((5, 2))
    np.add.at(counts, (fold, label), 1)
    found = linear.fit_balanced(table, np.ones(4), counts, [-1, 2], 5.0)
    for k, held in enumerate([-1, 2]):
        a, y = x[fold != held], label[fold != held]
        worth = len(y) / (2 * np.bincount(y)[y])
        pull = 5 * worth * (1 / (1 + np.exp(-a @ found[:-1, k] - found[-1, k])) - y)
        assert [*(a.T @ pull + found[:-1, k]), pull.sum()] == pytest.approx([0] * 5, abs=0.05)
    margins = linear.held_out_margins(table, np.repeat(found[:, :1], 5, 1)).collect()
    assert sorted(r.margin for r in margins) == pytest.approx(sorted(x @ found[:-1, 0] + found[-1, 0]))


def test_terms_that_go_together_need_few_steps(spark, monkeypatch):
    # Made-up rows in which each term's weight hardly differs from that of its neighbours.
    draw = np.random.default_rng(7)
    x = np.cumsum(draw.normal(size=(3000, 60)), 1) / 20
    label = (x @ draw.normal(size=60) + draw.normal(size=3000) > 0).astype(int)
    rows = [(i % 5, int(y), [*range(60)], r.tolist()) for i, (y, r) in enumerate(zip(label, x))]
    table = linear.packed(spark.createDataFrame(rows, "fold int, label int, idx array<int>, weight array<double>").coalesce(2)).localCheckpoint()
    counts, losses, slopes = np.zeros((5, 2)), [], linear.slopes
    np.add.at(counts, (np.arange(3000) % 5, label), 1)
    monkeypatch.setattr(linear, "slopes", lambda *given: losses.append(slopes(*given)) or losses[-1])
    linear.fit_balanced(table, (x * x).sum(0), counts, [-1], 5.0)
    assert len(losses) < 30


def test_rows_of_one_class_need_no_steps():
    counts = np.array([[0.0, 3.0], [0.0, 2.0]])
    assert linear.fit_balanced(None, np.ones(2), counts, [-1, 0], 1.0).tolist() == [[0, 0], [0, 0], [np.inf, np.inf]]


def test_texts_are_shuffled_instead_of_their_terms(spark):
    docs = spark.createDataFrame([(1, "red fox red fox"), (2, None), (1, "fox")], "email_id long, text string")
    counted = terms.text_ngrams(docs)
    assert {tuple(r) for r in counted.collect()} == {(1, "red", 2), (1, "fox", 3), (1, "red fox", 2), (1, "fox red", 1)}
    above_terms = terms.text_ngrams(docs)._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "HashAggregate" in above_terms and "Exchange" not in above_terms
