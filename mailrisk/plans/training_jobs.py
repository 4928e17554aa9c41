"""Training jobs: split, folds, weights, term features and the three cascade models.

The corpus and its split are written once per input folder and reread by every
training job; fitted models are saved under the shared work folder and kept for
the life of the process, so scoring jobs load them instead of retraining.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.operators import corpus as C
from mailrisk.operators import links as L
from mailrisk.operators import metrics as M
from mailrisk.operators import models as ML
from mailrisk.operators import sampling, terms
from mailrisk.operators.registry import ModelRegistry
from mailrisk.operators.training import CascadeTraining
from mailrisk.plans.link_jobs import brands_of, rules_of
from mailrisk.plans.score_jobs import write_json_report
from mailrisk.session import new_work_path
from mailrisk.sources import read_table
from mailrisk.sources.tables import table_state

log = logging.getLogger("mailrisk")

_STATE: dict = {}


def _key(spark: SparkSession, folder: str, what: str) -> tuple:
    # Landed mail or a changed reference table gives a new key, so nothing stale is served.
    return (spark.sparkContext.applicationId, what, *(table_state(spark, folder, name) for name in ("mail_raw", "brand_list", "suffix_rules")))


def _cached(spark: SparkSession, folder: str, what: str, build):
    key = _key(spark, folder, what)
    if key not in _STATE:
        _STATE[key] = build()
    return _STATE[key]


def training(spark: SparkSession, folder: str) -> CascadeTraining:
    """The training run over the corpus of the landed mail; its tables and models are made once."""
    def build():
        corpus = C.build_corpus(spark, read_table(spark, folder, "mail_raw"))
        return CascadeTraining(spark, corpus, rules_of(spark, folder), brands_of(spark, folder))
    return _cached(spark, folder, "training", build)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each corpus row's split: train, meta_train or meta_test, stratified by label."""
    return training(spark, folder).split


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five calibration folds over the training rows, even per label."""
    return sampling.stratified_folds(training(spark, folder).split.where(F.col("split") == "train"))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the training rows."""
    return sampling.class_weights(training(spark, folder).split.where(F.col("split") == "train"))


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded, class-balanced sample of up to 2,000 corpus rows."""
    from mailrisk.plans.corpus_jobs import corpus_from_mail

    return sampling.balanced_sample(corpus_from_mail(spark, folder))


def text_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram and bigram counts of every corpus text."""
    from mailrisk.plans.corpus_jobs import corpus_from_mail

    return terms.text_ngrams(corpus_from_mail(spark, folder))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Terms in at least two corpus texts, the 50,000 most frequent."""
    return terms.vocabulary(text_ngrams(spark, folder))


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sublinear TF-IDF weights of each corpus text's vocabulary terms, L2-normalised."""
    from mailrisk.plans.corpus_jobs import corpus_from_mail

    corpus = corpus_from_mail(spark, folder)
    ngrams = terms.text_ngrams(corpus)
    vocab = terms.vocabulary(ngrams)
    return terms.tfidf_weights(ngrams, vocab, corpus.count()).select("email_id", "term", "weight")


STANDARDIZED = (
    "urgency_score", "credential_request", "generic_greeting", "threatening_language",
    "package_delivery_context", "text_length", "html_ratio",
)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Wording signals centred and scaled (population deviation), one row per mail and feature."""
    from mailrisk.plans.signal_jobs import text_features

    tf = text_features(spark, folder)
    long = tf.select("msg_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in STANDARDIZED
    ])).alias("f")).select("msg_id", "f.feature", "f.x")
    stats = long.groupBy("feature").agg(F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"))
    return long.join(F.broadcast(stats), "feature").select(
        "msg_id", "feature",
        F.when(F.col("sd") > 0, (F.col("x") - F.col("mu")) / F.col("sd")).otherwise(F.lit(0.0)).alias("z"),
    )


def url_training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-value URL vector of every corpus row with a link."""
    feats = training(spark, folder).url_features.where(F.col("has_url"))
    return feats.select("email_id", "label", L.url_vector().alias("features"))


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct texts and duplicate ratio of labelled landed mail, estimated in bounded memory."""
    from mailrisk.plans.corpus_jobs import labelled_landed_rows

    rows = labelled_landed_rows(spark, folder)
    agg = rows.agg(F.count(F.lit(1)).alias("total"), F.approx_count_distinct("text", 0.005).alias("distinct_est"))
    return agg.select(
        "total", F.col("distinct_est").cast("long"),
        F.when(F.col("total") > 0, (F.col("total") - F.col("distinct_est")) / F.col("total")).otherwise(F.lit(0.0)).alias("dup_ratio_est"),
    )


def train_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, calibrate, save and evaluate stage 1; held-out rows with raw and calibrated scores."""
    scores = training(spark, folder).text_scores
    raw = scores.select("label", F.lit("raw").alias("model"), F.col("raw_score").alias("score"))
    cal = scores.select("label", F.lit("calibrated").alias("model"), "score")
    both = raw.unionByName(cal)
    cm = M.confusion_counts(cal, ["model"], F.lit(0.35)).first()
    metrics = {r.model: {"brier": round(r.brier, 4), "recall_at_035": round(r.recall_at_035, 4)} for r in M.brier(both).collect()}
    tm = M.threshold_metrics(cal, (0.35,)).first()
    auc = M.roc_auc(cal).first()
    report = {
        "confusion_matrix": [[cm.tn, cm.fp], [cm.fn, cm.tp]],
        "accuracy": round(tm.accuracy, 4), "precision": round(tm.precision, 4), "recall": round(tm.recall, 4), "f1": round(tm.f1, 4),
        "auc": round(auc.auc, 4) if auc.auc is not None else None,
        "before_calibration": metrics.get("raw"), "after_calibration": metrics.get("calibrated"),
    }
    write_json_report(spark, "text_model_metrics", report)
    return scores.select("email_id", "label", "raw_score", "score")


def calibrate_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold sigmoid-calibrated stage-1 probabilities of the held-out rows."""
    return training(spark, folder).text_scores.select("email_id", "label", "score")


# Probe links for the URL model: an official brand page and a lookalike login link.
URL_PROBES = (("legit_probe", "https://www.paydexa.com/help/1"), ("phish_probe", "http://payd3xa-secure.tk/login?redirect=verify"))


def train_url_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and evaluate the URL forest; held-out rows with links and their scores."""
    model = training(spark, folder).url
    feats = training(spark, folder).url_features
    held = feats.where((F.col("split") != "train") & F.col("has_url"))
    scored = model.score(held).join(held.select("email_id", "label"), "email_id").select("email_id", "label", F.col("url_score").alias("score"))
    ev = scored.withColumn("model", F.lit("url"))
    tm = M.threshold_metrics(ev, (0.50,)).first()
    auc = M.roc_auc(ev).first()
    probes = spark.createDataFrame([(i, name, u) for i, (name, u) in enumerate(URL_PROBES)], "email_id BIGINT, probe STRING, text STRING")
    pf = L.url_features(probes, ["email_id"], "text", rules_of(spark, folder), brands_of(spark, folder), carry=("probe",))
    probe_scores = {r.probe: round(r.url_score, 4) for r in model.score(pf).join(pf.select("email_id", "probe"), "email_id").collect()}
    n_no_url = feats.where(~F.col("has_url")).count()
    report = {
        "auc": round(auc.auc, 4) if auc.auc is not None else None,
        "precision": round(tm.precision, 4), "recall": round(tm.recall, 4),
        "importances": {r.feature: round(r.importance, 4) for r in model.importances(spark).collect()},
        "probes": probe_scores, "rows_without_url": n_no_url, "feature_order": list(model.order), "depth": model.depth,
    }
    write_json_report(spark, "url_model_metrics", report)
    return scored


def url_score(spark: SparkSession, folder: str) -> DataFrame:
    """URL-model score of every landed mail: 0 without a link."""
    from mailrisk.plans.link_jobs import url_features

    feats = url_features(spark, folder)
    return training(spark, folder).url.score(feats, key="msg_id").join(feats.select("msg_id", "has_url"), "msg_id").select(
        "msg_id", "has_url", "url_score"
    )


def url_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The URL forest's feature importances, largest first."""
    return training(spark, folder).url.importances(spark)


def meta_features(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve-value meta vector of each held-out corpus row."""
    return training(spark, folder).meta_rows.select("email_id", "label", "split", F.col("meta").alias("features"))


def train_meta_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and evaluate the meta model; its score on the meta_test rows."""
    test = training(spark, folder).meta_rows.where(F.col("split") == "meta_test")
    scored = training(spark, folder).meta.score(test).join(test.select("email_id", "label"), "email_id")
    ev = scored.withColumn("model", F.lit("meta"))
    tm = M.threshold_metrics(ev, (0.50,)).first()
    auc = M.roc_auc(ev).first()
    coefs = meta_coefficients(spark, folder).collect()
    report = {
        "auc": round(auc.auc, 4) if auc.auc is not None else None,
        "precision": round(tm.precision, 4), "recall": round(tm.recall, 4),
        "coefficients": {r.feature: round(r.coefficient, 4) for r in coefs}, "feature_order": list(ML.META_FEATURES),
    }
    write_json_report(spark, "meta_model_metrics", report)
    return scored.select("email_id", "label", "score")


def meta_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised coefficients of one uncalibrated meta fit, by absolute size."""
    def build():
        train = training(spark, folder).meta_rows.where(F.col("split") == "meta_train")
        return ML.meta_coefficients(train)
    coefs = _cached(spark, folder, "meta_coefficients", build)
    ranked = sorted(coefs, key=lambda r: (-abs(r[1]), r[0]))
    return spark.createDataFrame([(n, c, i + 1) for i, (n, c) in enumerate(ranked)], "feature STRING, coefficient DOUBLE, rank INT")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the three models and compare their scores on the meta_test rows."""
    run = training(spark, folder)
    registry = ModelRegistry(spark, new_work_path(spark, "roundtrip"))
    again = registry.load(registry.save(run.models))
    test = run.split.where(F.col("split") == "meta_test").select("email_id")
    rows = {"text": run.corpus.join(test, "email_id"), "url": run.url_features.join(test, "email_id").where("has_url"), "meta": run.meta_rows.join(test, "email_id")}
    scores = lambda model, name: model.score(rows[name]).withColumnRenamed("url_score", "score")
    out = [(name, *_diff(scores(a, name), scores(b, name))) for name, a, b in zip(rows, run.models, again)]
    return spark.createDataFrame(out, "model_name STRING, n_scored BIGINT, max_abs_diff DOUBLE")


def _diff(a: DataFrame, b: DataFrame) -> tuple:
    j = a.select("email_id", F.col("score").alias("a")).join(b.select("email_id", F.col("score").alias("b")), "email_id")
    r = j.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("a") - F.col("b"))).alias("d")).first()
    return int(r.n), float(r.d or 0.0)
