"""The three cascade models, trained and applied with Spark ML.

* Text model (stage 1): TF-IDF terms, class-balanced L2 logistic regression
  (C = 5), calibrated by five-fold sigmoid (Platt) calibration.
* URL model: class-balanced 100-tree random forest on the nine URL values of
  mail that has links.
* Meta model: the twelve-value meta vector standardised inside each fold,
  class-balanced logistic regression (C = 1), five-fold isotonic calibration.

Regularisation strength C maps to Spark's ``regParam = 1 / (C * sum of weights)``
with ``standardization=False``. Fits are distributed jobs, of Spark ML or, for the text model, of
``linear``; only slopes, coefficients and a few calibration numbers reach the driver.
"""

from __future__ import annotations

import json
import os
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.operators import linear, sampling, terms
from mailrisk.operators.links import URL_VECTOR_ORDER
from mailrisk.session import new_work_path

TEXT_C = 5.0
META_C = 1.0
FOLDS = 5
URL_TREES = 100
URL_DEPTH = 12
SEED = 42

# Order of the twelve meta features.
META_FEATURES = (
    "stage1_score", "url_score", "urgency_score", "credential_request",
    "fin_bank_alert", "fin_payment_request", "fin_invoice", "generic_greeting",
    "threatening_language", "package_delivery_context", "text_length", "html_ratio",
)


def _sigmoid(z):
    return 1 / (1 + F.exp(-z))


def _phish_probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


def _logreg(c: float, total_weight: float, features: str = "features", label: str = "label") -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features, labelCol=label, weightCol="weight", regParam=1.0 / (c * max(total_weight, 1.0)),
        elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-6,
    )


def _fit_balanced(rows: DataFrame, c: float, features: str = "features") -> LogisticRegressionModel:
    weighted = sampling.with_weights(rows)
    total = weighted.agg(F.sum("weight")).first()[0] or 0.0
    return _logreg(c, total, features).fit(weighted)


def platt_params(margins: DataFrame) -> tuple:
    """(A, B) of p = 1 / (1 + exp(A m + B)) by maximum likelihood with smoothed targets."""
    counts = margins.agg(F.count_if(F.col("label") == 1).alias("np"), F.count_if(F.col("label") == 0).alias("nn")).first()
    tp = (counts.np + 1.0) / (counts.np + 2.0)
    tn = 1.0 / (counts.nn + 2.0)
    t = F.when(F.col("label") == 1, F.lit(tp)).otherwise(F.lit(tn))
    rows = margins.select(F.col("margin"), F.expr("stack(2, 1.0D, 1.0D, 0.0D, 0.0D) AS (y, side)"), t.alias("t"))
    rows = rows.select(array_to_vector(F.array("margin")).alias("features"), "y",
                       F.when(F.col("side") == 1.0, F.col("t")).otherwise(1 - F.col("t")).alias("weight"))
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight", regParam=0.0,
                            standardization=False, maxIter=200, tol=1e-10)
    fit = lr.fit(rows.where(F.col("weight") > 0))
    return -float(fit.coefficients[0]), -float(fit.intercept)


class TextModel:
    """Stage 1: a linear model over weighted terms, with five calibrated fold models beside it.

    ``weights`` holds term, df and one coefficient per model, the uncalibrated one first. It has
    ``terms.MAX_TERMS`` rows at most, so scoring joins it by broadcast.
    """

    def __init__(self, weights: DataFrame, n_docs: int, intercepts: list, platt: list):
        self.weights, self.n_docs, self.intercepts, self.platt = weights, n_docs, intercepts, platt

    def weigh(self, docs: DataFrame) -> DataFrame:
        """(email_id, term, raw, coefficients) for each distinct term of each text, null where the model lacks it.

        One shuffle by document serves the counts here and any sums by document. A text without terms has one row.
        """
        found = docs.select("email_id", "text").repartition("email_id").select("email_id", F.explode_outer(F.expr(terms.term_array_sql("text", terms.english_stop_words()))).alias("term"))
        counted = found.groupBy("email_id", "term").agg(F.count(F.lit(1)).alias("tf"))
        return counted.join(F.broadcast(self.weights), "term", "left").withColumn("raw", terms.raw_weight(F.lit(self.n_docs)))

    def reasons(self, docs: DataFrame, most: int = 5) -> DataFrame:
        """(email_id, raw_score, terms, contributions): the terms that raise the uncalibrated score of each text most."""
        part = self.weigh(docs).select("email_id", "term", "raw", (F.col("raw") * F.col("coefficients")[0]).alias("part"))
        sums = part.groupBy("email_id").agg(
            F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"), F.sum("part").alias("total"),
            F.collect_list(F.when(F.col("part") > 0, F.struct((-F.col("part")).alias("down"), "term"))).alias("raising"))
        margin = F.coalesce(F.col("total") / F.col("norm"), F.lit(0.0)) + F.lit(self.intercepts[0])
        top = F.slice(F.array_sort("raising"), 1, most)
        return sums.select("email_id", _sigmoid(margin).alias("raw_score"), F.transform(top, lambda t: t["term"]).alias("terms"),
                           F.transform(top, lambda t: -t["down"] / F.col("norm")).alias("contributions"))

    def score(self, docs: DataFrame) -> DataFrame:
        """(email_id, raw_score, score): uncalibrated and calibrated phishing probability of each text."""
        weighed = self.weigh(docs)
        sums = weighed.groupBy("email_id").agg(
            F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"), *(F.sum(F.col("raw") * F.col("coefficients")[k]).alias(f"sum{k}") for k in range(len(self.intercepts))))
        margins = [F.coalesce(F.col(f"sum{k}") / F.col("norm"), F.lit(0.0)) + F.lit(b) for k, b in enumerate(self.intercepts)]
        calibrated = [1 / (1 + F.exp(F.lit(a) * m + F.lit(b))) for m, (a, b) in zip(margins[1:], self.platt)]
        raw = _sigmoid(margins[0])
        return sums.select("email_id", raw.alias("raw_score"), (reduce(add, calibrated) / len(calibrated) if calibrated else raw).alias("score"))

    def save(self, path: str) -> None:
        self.weights.coalesce(1).write.parquet(os.path.join(path, "terms"))
        _save_params(self.weights.sparkSession, path, {"n_docs": self.n_docs, "intercepts": self.intercepts, "platt": self.platt})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TextModel":
        p = _load_params(spark, path)
        return TextModel(spark.read.parquet(os.path.join(path, "terms")), p["n_docs"], p["intercepts"], p["platt"])


def _save_params(spark: SparkSession, path: str, params: dict) -> None:
    spark.createDataFrame([(json.dumps(params),)], "value STRING").coalesce(1).write.text(os.path.join(path, "params"))


def _load_params(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(os.path.join(path, "params")).first().value)


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and reread them, in as few partitions as their size allows."""
    path = new_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fit_text_model(train: DataFrame, folds: DataFrame, c: float = TEXT_C) -> TextModel:
    """Fit stage 1 on training rows (email_id, text, label) with their calibration folds."""
    ngrams = _stored(terms.text_ngrams(train), "terms")
    return fit_terms(ngrams, terms.term_counts(ngrams), folds, c)


def fit_terms(ngrams: DataFrame, counts: DataFrame, folds: DataFrame, c: float = TEXT_C, calibrated: bool = True) -> TextModel:
    """Fit stage 1 on the rows of ``folds`` (email_id, label, fold), from term counts of each and of all of them.

    ``ngrams`` may hold other rows too. Without calibration only the uncalibrated model is fitted.
    """
    vocab = _stored(terms.top_terms(counts), "vocabulary")
    folds = _stored(folds.select("email_id", "label", "fold"), "folds")
    sizes = np.zeros((FOLDS, 2))
    for r in folds.groupBy("fold", "label").count().collect():
        sizes[r["fold"], r["label"]] = r["count"]
    n_docs = int(sizes.sum())
    weights = terms.tfidf_weights(ngrams, vocab, n_docs).groupBy("email_id").agg(F.collect_list(F.struct("idx", "weight")).alias("p"))
    rows = folds.join(weights, "email_id", "left").select("fold", "label", F.col("p.idx").alias("idx"), F.col("p.weight").alias("weight"))
    rows = _stored(linear.packed(rows), "term-vectors")
    # Each task sends slopes for all terms in every step, so there are no more than cores, and fewer for few rows.
    rows = rows.coalesce(max(1, min(vocab.sparkSession.sparkContext.defaultParallelism, rows.count() // 2)))
    # Weights of a text have squares that add up to 1.
    df = np.array([r.df for r in vocab.select("idx", "df").orderBy("idx").collect()], float)
    squares = df * (np.log((1 + n_docs) / (1 + df)) + 1) ** 2
    models = linear.fit_balanced(rows, n_docs * squares / max(squares.sum(), 1), sizes, [-1, *range(FOLDS * calibrated)], c)
    platt = []
    if calibrated:
        margins = _stored(linear.held_out_margins(rows, models[:, 1:]), "margins")
        platt = _in_parallel(lambda k: platt_params(margins.where(F.col("fold") == k)), range(FOLDS))
    coefficients = vocab.sparkSession.createDataFrame([(i, row) for i, row in enumerate(models[:-1].tolist())], "idx INT, coefficients ARRAY<DOUBLE>")
    return TextModel(vocab.join(coefficients, "idx").select("term", "df", "coefficients"), n_docs, models[-1].tolist(), platt)


def _in_parallel(fn, items, workers: int = FOLDS + 1):
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


class UrlModel:
    """Random forest over the nine URL values; 0 for mail without links."""

    def __init__(self, forest: RandomForestClassificationModel, order: tuple = URL_VECTOR_ORDER):
        self.forest, self.order = forest, tuple(order)

    @property
    def depth(self) -> int:
        """Largest depth that its trees were allowed."""
        return self.forest.getOrDefault("maxDepth")

    def score(self, feats: DataFrame, key: str = "email_id") -> DataFrame:
        """(key, url_score) for rows carrying the URL feature columns and has_url."""
        vec = F.array(*[F.col(c).cast("double") for c in self.order])
        rows = feats.select(key, "has_url", array_to_vector(vec).alias("features"))
        out = self.forest.transform(rows)
        return out.select(key, F.when(F.col("has_url"), _phish_probability()).otherwise(F.lit(0.0)).alias("url_score"))

    def importances(self, spark: SparkSession) -> DataFrame:
        imp = self.forest.featureImportances.toArray().tolist() if self.forest.getNumTrees > 0 else [0.0] * 9
        rows = sorted(zip(self.order, imp), key=lambda r: (-r[1], r[0]))
        return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(rows)], "feature STRING, importance DOUBLE, rank INT")

    def save(self, path: str) -> None:
        self.forest.write().save(os.path.join(path, "forest"))
        _save_params(SparkSession.getActiveSession(), path, {"features": list(self.order), "depth": self.depth})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "UrlModel":
        return UrlModel(RandomForestClassificationModel.load(os.path.join(path, "forest")), _load_params(spark, path)["features"])


def fit_url_model(train: DataFrame, trees: int = URL_TREES, depth: int = URL_DEPTH, seed: int = SEED) -> UrlModel:
    """Fit the forest on training rows with links (URL feature columns and label)."""
    rows = train.where(F.col("has_url"))
    vec = F.array(*[F.col(c).cast("double") for c in URL_VECTOR_ORDER])
    data = sampling.with_weights(rows.select("email_id", "label", array_to_vector(vec).alias("features")))
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="sqrt", seed=seed, maxBins=64,
    )
    return UrlModel(rf.fit(data))


def meta_vector():
    """Array<double> of the twelve meta features from their columns."""
    fin = F.col("financial_context")
    values = {
        "fin_bank_alert": (fin == "bank_alert").cast("double"),
        "fin_payment_request": (fin == "payment_request").cast("double"),
        "fin_invoice": (fin == "invoice").cast("double"),
    }
    return F.array(*[values.get(c, F.col(c).cast("double")) for c in META_FEATURES])


class MetaModel:
    """Five (scaler, logistic regression, isotonic map) triples; the score is their mean."""

    def __init__(self, folds: list):
        self.folds = folds  # [(means, stds, LogisticRegressionModel, IsotonicRegressionModel)]

    @staticmethod
    def _scaled(rows: DataFrame, means, stds) -> DataFrame:
        z = [
            F.when(F.lit(s) > 0, (F.col("meta")[i] - F.lit(m)) / F.lit(s)).otherwise(F.lit(0.0))
            for i, (m, s) in enumerate(zip(means, stds))
        ]
        return rows.withColumn("features", array_to_vector(F.array(*z)))

    def score(self, rows: DataFrame, key: str = "email_id") -> DataFrame:
        """(key, score) from a ``meta`` array<double> column; all folds in one pass."""
        out = rows.select(key, "meta")
        for i, (means, stds, lr, iso) in enumerate(self.folds):
            z = [
                F.when(F.lit(s) > 0, (F.col("meta")[j] - F.lit(m)) / F.lit(s)).otherwise(F.lit(0.0))
                for j, (m, s) in enumerate(zip(means, stds))
            ]
            out = out.withColumn(f"f{i}", array_to_vector(F.array(*z)))
            lr_i = lr.copy().setFeaturesCol(f"f{i}").setRawPredictionCol(f"raw{i}").setProbabilityCol(f"prob{i}")
            out = lr_i.setPredictionCol(f"pred{i}").transform(out).withColumn(f"x{i}", _phish_probability(f"prob{i}"))
            out = iso.copy().setFeaturesCol(f"x{i}").setPredictionCol(f"s{i}").transform(out)
        n = len(self.folds)
        return out.select(key, (sum(F.col(f"s{i}") for i in range(n)) / n).alias("score"))

    def save(self, path: str) -> None:
        params = []
        for i, (means, stds, lr, iso) in enumerate(self.folds):
            lr.write().overwrite().save(os.path.join(path, f"lr{i}"))
            iso.write().overwrite().save(os.path.join(path, f"iso{i}"))
            params.append({"means": list(means), "stds": list(stds)})
        _save_params(SparkSession.getActiveSession(), path, {"features": list(META_FEATURES), "folds": params})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "MetaModel":
        meta = _load_params(spark, path)
        folds = []
        for i, p in enumerate(meta["folds"]):
            lr = LogisticRegressionModel.load(os.path.join(path, f"lr{i}"))
            iso = IsotonicRegressionModel.load(os.path.join(path, f"iso{i}"))
            folds.append((p["means"], p["stds"], lr, iso))
        return MetaModel(folds)


def standardize_stats(rows: DataFrame, n: int = len(META_FEATURES)) -> tuple:
    """Means and population standard deviations of the ``meta`` array's positions."""
    aggs = []
    for i in range(n):
        aggs += [F.avg(F.col("meta")[i]).alias(f"m{i}"), F.stddev_pop(F.col("meta")[i]).alias(f"s{i}")]
    r = rows.agg(*aggs).first()
    return [float(r[f"m{i}"] or 0.0) for i in range(n)], [float(r[f"s{i}"] or 0.0) for i in range(n)]


def fit_meta_model(train: DataFrame, folds: DataFrame, c: float = META_C) -> MetaModel:
    """Fit the meta model on rows (email_id, label, meta) with their calibration folds."""
    rows = train.select("email_id", "label", "meta").join(folds.select("email_id", "fold"), "email_id")
    rows = _stored(rows, "meta-folds")

    def fold_fit(k):
        fit_rows = rows.where(F.col("fold") != k)
        held = rows.where(F.col("fold") == k)
        means, stds = standardize_stats(fit_rows)
        lr = _fit_balanced(MetaModel._scaled(fit_rows, means, stds), c)
        p = lr.transform(MetaModel._scaled(held, means, stds)).select(_phish_probability().alias("x"), F.col("label").cast("double"))
        iso = IsotonicRegression(featuresCol="x", labelCol="label", isotonic=True).fit(p)
        return (means, stds, lr, iso)

    return MetaModel(_in_parallel(fold_fit, list(range(FOLDS))))


def meta_coefficients(train: DataFrame, c: float = META_C) -> list:
    """(feature, coefficient) of one uncalibrated balanced fit on standardised rows."""
    rows = train.select("email_id", "label", "meta")
    means, stds = standardize_stats(rows)
    lr = _fit_balanced(MetaModel._scaled(rows, means, stds), c)
    return list(zip(META_FEATURES, [float(x) for x in lr.coefficients.toArray()]))
