"""Cascade decision rules: guards, bands, routing and ordered reasons."""

from pyspark.sql import functions as F

from mailrisk.operators import cascade as K


def test_guards(spark):
    df = spark.createDataFrame([("",), ("bonjour",), ("http://a.com",), ("three words here",)], "text STRING")
    out = [(r.guard, r.v) for r in K.with_guard(df, "text").select("guard", K.guard_verdict(F.col("guard")).alias("v")).collect()]
    assert out == [("empty_text", "legitimate"), ("insufficient_content", "undetermined"), ("pass", None), ("pass", None)]


def test_verdict_bands_and_route(spark):
    df = spark.createDataFrame([(0.35,), (0.6,), (0.6001,), (0.2,), (0.19,)], "p DOUBLE")
    out = K.with_route(df, F.col("p")).select("route", K.verdict(F.col("p")).alias("v"), "stage1_score").collect()
    assert [r.v for r in out] == ["legitimate", "suspect", "phishing", "legitimate", "legitimate"]
    assert [r.route for r in out] == ["continue", "continue", "continue", "continue", "screened_out"]
    assert out[2].stage1_score == 60.0


def _row(**kw):
    base = dict(max_tld_risk_score=0.0, has_ip_url=False, domain_typosquatting_score=0.0, has_auth_keyword_in_path=False,
                has_redirect_keyword=False, has_url=False, legitimate_domain_ratio=0.0, credential_request=False,
                threatening_language=False, urgency_score=0.0, financial_context="none", package_delivery_context=False,
                generic_greeting=False, url_text_mismatch=False, score=0.1)
    base.update(kw)
    return base


def reasons(spark, rows):
    df = spark.createDataFrame(rows)
    return [r.e for r in df.select(K.explanations(F.col("score")).alias("e")).collect()]


def test_explanations_order_and_fallbacks(spark):
    out = reasons(spark, [
        _row(max_tld_risk_score=1.0, has_auth_keyword_in_path=True, has_url=True, domain_typosquatting_score=0.8),
        _row(credential_request=True, urgency_score=0.333, financial_context="bank_alert"),
        _row(legitimate_domain_ratio=1.0, has_url=True),
        _row(score=0.5),
        _row(financial_context="bank_alert", has_url=True),
        _row(package_delivery_context=True, financial_context="payment_request", has_ip_url=True, has_url=True),
    ])
    assert out[0] == ["lookalike_domain", "risky_tld_login"]
    assert out[1] == ["credential_pressure", "bank_alert_credentials"]
    assert out[2] == ["known_domains"]
    assert out[3] == ["text_model_only"]
    assert out[4] == ["bank_alert_unofficial_link"]
    assert out[5] == ["ip_link", "parcel_payment"]
