"""Evaluation operators against brute force, with ties and boundary scores."""

import random

import pytest
from pyspark.sql import functions as F

from mailrisk.operators import calibration, metrics as M


def pairs_df(spark, rows):
    return spark.createDataFrame(rows, "model STRING, label INT, score DOUBLE")


def brute_auc(rows):
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    if not pos or not neg:
        return None
    w = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return w / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(7)
    rows = [("m1", y, float(round(min(1.0, max(0.0, rnd.gauss(0.3 + 0.4 * y, 0.2))), 2))) for y in [rnd.randint(0, 1) for _ in range(400)]]
    rows += [("m2", 1, 0.35), ("m2", 0, 0.35), ("m2", 1, 0.6), ("m2", 0, 0.2), ("m2", 0, 0.6001)]
    rows += [("one_class", 1, 0.5), ("one_class", 1, 0.7)]
    return rows


def test_exact_auc_matches_brute_force(spark, sample):
    out = {r.model: r for r in M.roc_auc(pairs_df(spark, sample)).collect()}
    for model in ("m1", "m2", "one_class"):
        expected = brute_auc([r for r in sample if r[0] == model])
        got = out[model].auc
        assert (got is None and expected is None) or got == pytest.approx(expected, abs=1e-12)


def test_auc_is_invariant_to_increasing_transform(spark, sample):
    df = pairs_df(spark, sample)
    a = {r.model: r.auc for r in M.roc_auc(df).collect()}
    b = {r.model: r.auc for r in M.roc_auc(df.withColumn("score", F.exp(F.col("score") * 3))).collect()}
    assert a["m1"] == pytest.approx(b["m1"]) and a["m2"] == pytest.approx(b["m2"])


def test_histogram_auc_close_to_exact(spark, sample):
    df = pairs_df(spark, sample)
    exact = {r.model: r.auc for r in M.roc_auc(df).collect()}
    approx = {r.model: r.auc for r in M.histogram_auc(df).collect()}
    assert approx["m1"] == pytest.approx(exact["m1"], rel=0.01)


def test_threshold_metrics_boundaries_count_positive(spark, sample):
    df = pairs_df(spark, [r for r in sample if r[0] == "m2"])
    out = {r.threshold: r for r in M.threshold_metrics(df).collect()}
    r = out[0.35]
    # scores >= 0.35: 0.35 (pos), 0.35 (neg), 0.6 (pos), 0.6001 (neg)
    assert r.n == 5 and r.precision == pytest.approx(0.5) and r.recall == pytest.approx(1.0)
    assert out[0.6].recall == pytest.approx(0.5)


def test_confusion_matrix_is_zero_filled(spark):
    df = pairs_df(spark, [("m", 1, 0.9), ("m", 1, 0.8)])
    cells = {(r.actual, r.predicted): r.n for r in M.confusion_matrix(df, F.lit(0.5)).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_classification_report_zero_division(spark):
    df = pairs_df(spark, [("m", 1, 0.9), ("m", 1, 0.1)])
    rows = {r.row_name: r for r in M.classification_report(df, F.lit(0.5)).collect()}
    assert rows["0"].precision == 0.0 and rows["0"].support == 0 and rows["1"].recall == 0.5
    assert rows["weighted avg"].support == 2


def test_recall_threshold_search(spark, sample):
    rows = [r for r in sample if r[0] == "m1"]
    out = M.recall_threshold(pairs_df(spark, rows)).first()
    pos = [s for _, y, s in rows if y == 1]
    best = max(t for t in {s for _, _, s in rows} if sum(s >= t for s in pos) >= 0.95 * len(pos))
    assert out.threshold == best


def test_isotonic_fit_is_monotone_and_mean_preserving(spark, sample):
    df = pairs_df(spark, [r for r in sample if r[0] == "m1"])
    fit = calibration.isotonic_fit(df).orderBy("score").collect()
    values = [r.fitted for r in fit]
    assert all(a <= b + 1e-12 for a, b in zip(values, values[1:]))
    mean_label = sum(y for m, y, _ in sample if m == "m1") / sum(1 for m, _, _ in sample if m == "m1")
    weighted = sum(r.fitted * r.n for r in fit) / sum(r.n for r in fit)
    assert weighted == pytest.approx(mean_label, abs=1e-9)


def test_platt_fit_orders_scores(spark, sample):
    df = pairs_df(spark, [r for r in sample if r[0] in ("m1", "one_class")])
    out = {r.model: r for r in calibration.platt_fit(df).collect()}
    assert "one_class" not in out and out["m1"].a < 0 and out["m1"].log_loss > 0
