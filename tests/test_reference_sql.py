"""Jobs compared with the packaged DuckDB reference SQL on the sf0.01 tables."""

import math

import pytest

from mailrisk.plans import score_jobs, signal_jobs

JOBS = {
    "latest_scores": score_jobs.latest_scores,
    "verdict_bands": score_jobs.verdict_bands,
    "confusion_matrix": score_jobs.confusion_matrix,
    "threshold_metrics": score_jobs.threshold_metrics,
    "roc_auc": score_jobs.roc_auc,
    "score_drift_monthly": score_jobs.score_drift_monthly,
    "urgency_score": signal_jobs.urgency_score,
    "html_ratio": signal_jobs.html_ratio,
    "credential_request": signal_jobs.credential_request,
    "generic_greeting": signal_jobs.generic_greeting,
    "threatening_language": signal_jobs.threatening_language,
    "delivery_context": signal_jobs.delivery_context,
    "financial_context": signal_jobs.financial_context,
    "calibration_report": score_jobs.calibration_report,
    "classification_report": score_jobs.classification_report,
    "model_comparison": score_jobs.model_comparison,
}


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows_of(records):
    return sorted((tuple(normalise(x) for x in r) for r in records), key=repr)


def test_month_and_hour_buckets_are_utc_in_any_session_zone(spark):
    import datetime as dt

    from mailrisk.functions.times import utc_hour, utc_month

    ts = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t TIMESTAMP")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = df.select(utc_month("t").alias("m"), utc_hour("t").alias("h")).first()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert r.m == "2024-01"
        assert r.h.replace(tzinfo=None) == dt.datetime(2024, 1, 31, 23, 0)
        assert df.select(utc_hour("t").alias("h")).first().h.replace(tzinfo=None) == dt.datetime(2024, 1, 31, 23, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
