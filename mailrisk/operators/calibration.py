"""Calibration maps from score to phishing probability, fitted with Spark ML.

Both fits first aggregate pairs to one row per (model, distinct score), so the
solvers see at most one weighted point per score. Each model is a separate
distributed fit; the number of models is small and known from the data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _models(pairs: DataFrame) -> list:
    return sorted(r.model for r in pairs.select("model").distinct().collect())


def isotonic_fit(pairs: DataFrame) -> DataFrame:
    """Per model and distinct score: pair count and the least-squares non-decreasing fit."""
    points = pairs.groupBy("model", "score").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("y"))
    vec = VectorAssembler(inputCols=["score"], outputCol="features")
    out = None
    for model in _models(pairs):
        data = vec.transform(points.where(F.col("model") == model)).withColumn("w", F.col("n").cast("double"))
        fit = IsotonicRegression(featuresCol="features", labelCol="y", weightCol="w", isotonic=True).fit(data)
        scored = fit.transform(data).select("model", "score", F.col("n").cast("long"), F.col("prediction").alias("fitted"))
        out = scored if out is None else out.unionByName(scored)
    if out is None:
        return points.select("model", "score", F.col("n").cast("long"), F.col("y").alias("fitted")).limit(0)
    return out


def platt_fit(pairs: DataFrame) -> DataFrame:
    """Per model with both classes: A, B of p = 1 / (1 + exp(A s + B)) and the mean log loss.

    Smoothed targets t+ = (N+ + 1) / (N+ + 2) and t- = 1 / (N- + 2) are fitted by
    maximum likelihood: each score contributes a weighted positive and a weighted
    negative row to an unregularised logistic regression.
    """
    counts = pairs.groupBy("model").agg(
        F.count_if(F.col("label") == 1).alias("np"), F.count_if(F.col("label") == 0).alias("nn")
    )
    points = pairs.groupBy("model", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).join(counts, "model")
    tp = (F.col("np") + 1) / (F.col("np") + 2)
    tn = 1 / (F.col("nn") + 2)
    soft = points.withColumn("w1", F.col("pos") * tp + F.col("neg") * tn).withColumn(
        "w0", F.col("pos") * (1 - tp) + F.col("neg") * (1 - tn)
    )
    rows = soft.select(
        "model", "score", F.expr("stack(2, 1.0D, w1, 0.0D, w0) AS (y, w)")
    ).where(F.col("w") > 0)
    vec = VectorAssembler(inputCols=["score"], outputCol="features")
    results = []
    both = counts.where((F.col("np") > 0) & (F.col("nn") > 0)).select("model").collect()
    for r in sorted(both, key=lambda r: r.model):
        data = vec.transform(rows.where(F.col("model") == r.model))
        lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", regParam=0.0,
                                standardization=False, maxIter=200, tol=1e-10)
        fit = lr.fit(data)
        results.append((r.model, -float(fit.coefficients[0]), -float(fit.intercept)))
    spark = pairs.sparkSession
    ab = spark.createDataFrame(results, "model STRING, a DOUBLE, b DOUBLE")
    z = F.col("a") * F.col("score") + F.col("b")
    p = 1 / (1 + F.exp(z))
    t = F.when(F.col("label") == 1, tp).otherwise(tn)
    eps = F.lit(1e-15)
    loss = -(t * F.log(F.greatest(p, eps)) + (1 - t) * F.log(F.greatest(1 - p, eps)))
    return (
        pairs.join(counts, "model").join(ab, "model")
        .groupBy("model").agg(F.first("a").alias("a"), F.first("b").alias("b"), F.avg(loss).alias("log_loss"))
    )
