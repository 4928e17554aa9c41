"""Score-log jobs: current scores, verdicts, reasons, drift and model evaluation.

The score log holds what deployed models wrote for landed mail. Evaluation
pairs each mail's current score with its mapped label.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import labels as lab
from mailrisk.functions import signals as S
from mailrisk.functions.times import utc_month
from mailrisk.operators import cascade as K
from mailrisk.operators import links as L
from mailrisk.operators import metrics as M
from mailrisk.plans.link_jobs import brands_of, landed_texts, rules_of
from mailrisk.session import new_work_path
from mailrisk.sources import read_table

log = logging.getLogger("mailrisk")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_scores(read_table(spark, folder, "verdict_log"))


def mail_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed mail id: mapped label and source file."""
    mail = read_table(spark, folder, "mail_raw").select("msg_id", "source_file", "label").distinct()
    return mail.select("msg_id", "source_file", lab.label_from_number(F.col("label")).alias("label"))


def pairs(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    return M.scored_pairs(latest(spark, folder), mail_labels(spark, folder), extra)


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The current score of each mail per model; superseded rescorings dropped."""
    return latest(spark, folder)


def verdict_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict band and 0 to 100 risk of each current score."""
    cur = latest(spark, folder).where(F.col("score").isNotNull())
    return cur.select("msg_id", "model", K.verdict(F.col("score")).alias("verdict"), K.risk_score(F.col("score")).alias("risk_score"))


def stage1_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Route mail past the guards by its first-stage score: below 0.20 it leaves as legitimate."""
    guarded = K.with_guard(landed_texts(spark, folder), "text").where(F.col("guard") == "pass").select("msg_id").distinct()
    s1 = latest(spark, folder).where((F.col("model") == "stage1_v3") & F.col("score").isNotNull()).select("msg_id", "score")
    rows = guarded.join(s1, "msg_id")
    out = K.with_route(rows, F.col("score"))
    return out.select("msg_id", "route", "stage1_score", "verdict", "risk_score")


def explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered reasons for each mail with a current cascade score that passed the guards.

    Mail without a current cascade score is dropped before any signal work.
    """
    from mailrisk.plans.link_jobs import composed_mail

    s2 = latest(spark, folder).where((F.col("model") == "cascade_v2") & F.col("score").isNotNull()).select("msg_id", "score")
    mail = K.with_guard(composed_mail(spark, folder).join(s2, "msg_id"), "text").where(F.col("guard") == "pass")
    mail = S.with_text_features(mail, "raw")
    cols = ["score", *S.TEXT_FEATURE_COLUMNS]
    feats = L.url_features(mail, ["msg_id"], "text", rules_of(spark, folder), brands_of(spark, folder), carry=cols)
    return feats.select("msg_id", K.explanations(F.col("score")).alias("reasons"))


def score_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Score level and verdict mix per model and month."""
    cur = latest(spark, folder).where(F.col("score").isNotNull())
    v = K.verdict(F.col("score"))
    return cur.groupBy("model", utc_month("scored_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.when(v == "phishing", 1.0).otherwise(0.0)).alias("phishing_share"),
        F.avg(F.when(v == "suspect", 1.0).otherwise(0.0)).alias("suspect_share"),
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled confusion cells per model at its reporting threshold."""
    return M.confusion_matrix(pairs(spark, folder), K.report_threshold(F.col("model")))


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per model at 0.35, 0.50 and 0.60."""
    return M.threshold_metrics(pairs(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with averages."""
    return M.classification_report(pairs(spark, folder), K.report_threshold(F.col("model")))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of each model's current scores."""
    return M.roc_auc(pairs(spark, folder))


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score and recall at 0.35 per model, also written as a JSON report."""
    out = M.brier(pairs(spark, folder)).select("model", "n", "brier", "recall_at_035")
    report = {r.model: {"n": r.n, "brier": round(r.brier, 4), "recall_at_035": round(r.recall_at_035, 4)} for r in out.collect()}
    write_json_report(spark, "calibration_report", report)
    return out


def write_json_report(spark: SparkSession, name: str, report: dict) -> str:
    """Write a small report (a few numbers per model) as one JSON document."""
    path = new_work_path(spark, name)
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value STRING").coalesce(1).write.text(path)
    log.info("%s written to %s", name, path)
    return path


def metrics_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each model per landed source file, with AUC."""
    p = pairs(spark, folder, extra=("source_file",))
    c = M.confusion_counts(p, ["model", "source_file"], K.report_threshold(F.col("model")))
    auc = M.roc_auc(p, ["model", "source_file"]).select("model", "source_file", "auc")
    return c.select("model", "source_file", *M.metric_columns()).join(auc, ["model", "source_file"], "left")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement, score gap and AUC of the two deployed models on mail both scored."""
    cur = latest(spark, folder).where(F.col("score").isNotNull())
    s1 = cur.where(F.col("model") == "stage1_v3").select("msg_id", F.col("score").alias("s1"))
    s2 = cur.where(F.col("model") == "cascade_v2").select("msg_id", F.col("score").alias("s2"))
    both = s1.join(s2, "msg_id").join(mail_labels(spark, folder).select("msg_id", "label"), "msg_id", "left")
    summary = both.agg(
        F.count(F.lit(1)).alias("n_both"),
        F.avg(F.when((F.col("s1") >= 0.35) == (F.col("s2") >= 0.50), 1.0).otherwise(0.0)).alias("agreement"),
        F.avg(F.abs(F.col("s1") - F.col("s2"))).alias("mean_abs_diff"),
    )
    labelled = both.where(F.col("label").isNotNull())
    long = labelled.select("label", F.expr("stack(2, 'stage1', s1, 'cascade', s2) AS (model, score)"))
    auc = M.roc_auc(long).groupBy().pivot("model", ["stage1", "cascade"]).agg(F.first("auc"))
    auc = auc.select(F.lit(1).alias("_k"), F.col("stage1").alias("auc_stage1"), F.col("cascade").alias("auc_cascade"))
    return summary.withColumn("_k", F.lit(1)).join(auc, "_k", "left").select(
        F.col("n_both").cast("long"),
        F.coalesce(F.col("agreement"), F.lit(0.0)).alias("agreement"),
        "mean_abs_diff",
        "auc_stage1",
        "auc_cascade",
    )


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per model from a fixed 10,000-bin score histogram."""
    return M.histogram_auc(pairs(spark, folder))


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate score percentiles per model (rank error far below 1%)."""
    cur = latest(spark, folder).where(F.col("score").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = cur.groupBy("model").agg(F.percentile_approx("score", qs, 10000).alias("v"))
    return agg.select("model", F.posexplode("v").alias("i", "score")).select(
        "model", F.element_at(qs, F.col("i") + 1).alias("q"), "score"
    )


def recall_threshold_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, the highest score threshold that keeps phishing recall at 0.95 or more."""
    return M.recall_threshold(pairs(spark, folder))


def isotonic_calibration_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares non-decreasing map from score to phishing probability, per model."""
    from mailrisk.operators import calibration

    return calibration.isotonic_fit(pairs(spark, folder))


def platt_calibration_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Maximum-likelihood sigmoid map from score to phishing probability, per model."""
    from mailrisk.operators import calibration

    return calibration.platt_fit(pairs(spark, folder))
