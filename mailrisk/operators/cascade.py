"""Cascade decision rules: content guards, first-stage routing, verdict bands, reasons.

All rules are column expressions, so a scored table gets its verdicts and reasons
in the same projection that produced its scores. Reasons never change a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.functions import urls as U

# The first stage lets mail below this probability leave as legitimate.
SCREEN_THRESHOLD = 0.20
# Verdict bands on the final probability (strictly above).
PHISHING_ABOVE = 0.60
SUSPECT_ABOVE = 0.35
# Reporting thresholds of the deployed models.
STAGE1_REPORT_THRESHOLD = 0.35
DEFAULT_REPORT_THRESHOLD = 0.50
LOOKALIKE_MIN = 0.72
OFFICIAL_MIN = 0.5


def with_guard(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``guard``: empty_text, insufficient_content (under 3 words, no link) or pass."""
    t = F.coalesce(F.col(text_col), F.lit(""))
    words = F.expr(f"size(filter(split(coalesce(`{text_col}`, ''), ' ', -1), w -> w <> ''))")
    has_link = F.size(U.extract_urls(t)) > 0
    guard = (
        F.when(t == "", F.lit("empty_text"))
        .when((words < 3) & ~has_link, F.lit("insufficient_content"))
        .otherwise(F.lit("pass"))
    )
    return df.withColumn("guard", guard)


def guard_verdict(guard: Column) -> Column:
    return F.when(guard == "empty_text", F.lit("legitimate")).when(guard == "insufficient_content", F.lit("undetermined"))


def guard_risk(guard: Column) -> Column:
    return F.when(guard != "pass", F.lit(0.0))


def risk_score(p: Column) -> Column:
    """Probability as a 0 to 100 risk, one decimal."""
    return F.round(p * 100, 1)


def verdict(p: Column) -> Column:
    """phishing above 0.60, suspect above 0.35, else legitimate, on the unrounded value."""
    return (
        F.when(p > PHISHING_ABOVE, F.lit("phishing"))
        .when(p > SUSPECT_ABOVE, F.lit("suspect"))
        .otherwise(F.lit("legitimate"))
    )


def with_route(df: DataFrame, p: Column) -> DataFrame:
    """First-stage routing: below 0.20 the mail leaves as legitimate with its risk; else it continues."""
    s1 = risk_score(p)
    screened = p < SCREEN_THRESHOLD
    return (
        df.withColumn("route", F.when(screened, F.lit("screened_out")).otherwise(F.lit("continue")))
        .withColumn("stage1_score", s1)
        .withColumn("verdict", F.when(screened, F.lit("legitimate")))
        .withColumn("risk_score", F.when(screened, s1))
    )


def report_threshold(model: Column) -> Column:
    return F.when(model == "stage1_v3", F.lit(STAGE1_REPORT_THRESHOLD)).otherwise(F.lit(DEFAULT_REPORT_THRESHOLD))


def explanations(score: Column) -> Column:
    """Ordered reason codes from URL and wording signals; never empty.

    Expects the ten URL fields and the eight wording signals as columns.
    """
    tld = F.col("max_tld_risk_score") > 0
    ip = F.col("has_ip_url")
    typo = F.col("domain_typosquatting_score") >= LOOKALIKE_MIN
    auth = F.col("has_auth_keyword_in_path")
    redirect = F.col("has_redirect_keyword")
    has_url = F.col("has_url")
    official = F.col("legitimate_domain_ratio") >= OFFICIAL_MIN
    risky = tld | ip | typo
    cred = F.col("credential_request")
    threat = F.col("threatening_language")
    urgent = F.col("urgency_score") > 0
    fin = F.col("financial_context")
    bank = fin == "bank_alert"
    pay = fin == "payment_request"
    delivery = F.col("package_delivery_context")
    greeting = F.col("generic_greeting")
    rules = [
        ("lookalike_domain", typo),
        ("risky_tld_login", tld & auth),
        ("risky_tld", tld & ~auth),
        ("ip_link", ip),
        ("redirect_to_login", redirect & auth),
        ("anchor_mismatch", F.col("url_text_mismatch")),
        ("credential_pressure", cred & (urgent | threat)),
        ("bank_alert_credentials", bank & cred),
        ("bank_alert_unofficial_link", bank & ~cred & has_url & ~official),
        ("parcel_payment", delivery & pay & (risky | (has_url & ~official))),
        ("generic_greeting_action", greeting & (cred | threat)),
    ]
    fired = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    fallback = (
        F.when(score < SUSPECT_ABOVE, F.when(official, F.lit("known_domains")).otherwise(F.lit("no_signal")))
        .otherwise(F.lit("text_model_only"))
    )
    return F.when(F.size(fired) > 0, fired).otherwise(F.array(fallback))
