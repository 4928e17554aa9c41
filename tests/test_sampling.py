"""Splits, folds, weights and samples: exact quotas and independence from partitioning."""

import math

import pytest

from pyspark.sql import functions as F

from mailrisk.operators import sampling


def corpus(spark, n_pos=137, n_neg=311):
    rows = [(i, 1, f"t{i}") for i in range(n_pos)] + [(10_000 + i, 0, f"u{i}") for i in range(n_neg)]
    return spark.createDataFrame(rows, "email_id BIGINT, label INT, text STRING")


def test_split_quotas_are_exact(spark):
    split = sampling.stratified_split(corpus(spark))
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label, n in ((1, 137), (0, 311)):
        held = math.ceil(0.2 * n)
        meta_test = math.ceil(0.3 * held)
        assert counts[(label, "meta_test")] == meta_test
        assert counts[(label, "meta_train")] == held - meta_test
        assert counts[(label, "train")] == n - held


def test_split_does_not_depend_on_partitioning(spark):
    a = {r.email_id: r.split for r in sampling.stratified_split(corpus(spark)).collect()}
    b = {r.email_id: r.split for r in sampling.stratified_split(corpus(spark).repartition(7)).collect()}
    assert a == b


def test_folds_are_even_per_label(spark):
    folds = sampling.stratified_folds(corpus(spark))
    for r in folds.groupBy("label", "fold").count().collect():
        n = 137 if r.label == 1 else 311
        assert r["count"] in (n // 5, -(-n // 5))


def test_class_weights_sum_to_rows(spark):
    rows = corpus(spark)
    w = {r.label: r.weight for r in sampling.class_weights(rows).collect()}
    assert w[1] * 137 + w[0] * 311 == pytest.approx(448)
    assert sampling.with_weights(rows).agg(F.sum("weight")).first()[0] == pytest.approx(448)


def test_balanced_sample_sizes(spark):
    s = sampling.balanced_sample(corpus(spark), size=200)
    counts = {r.label: r["count"] for r in s.groupBy("label").count().collect()}
    assert counts == {1: 100, 0: 100}
    small = sampling.balanced_sample(corpus(spark, 3, 50), size=2000)
    assert {r.label: r["count"] for r in small.groupBy("label").count().collect()} == {1: 3, 0: 26}
