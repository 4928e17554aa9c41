"""Wording-signal jobs and the first content guards of the cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import lexicons
from mailrisk.functions import signals as S
from mailrisk.operators import cascade as K
from mailrisk.operators import corpus as C
from mailrisk.operators import links as L
from mailrisk.plans.link_jobs import brands_of, landed_texts, rules_of
from mailrisk.sources import read_table


def raw_mail(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Every landed row with the raw, uncut text and its lower-case form.

    Rows that share an id are copies. Jobs drop them once only the signals are left, so texts are never shuffled.
    """
    mail = read_table(spark, folder, "mail_raw").select("msg_id", "subject", "body", *extra)
    from mailrisk.functions.text import raw_text

    return mail.withColumn("raw", raw_text(F.col("subject"), F.col("body"))).withColumn("low", F.lower("raw"))


def urgency_score(spark: SparkSession, folder: str) -> DataFrame:
    """Urgency phrase hits and the capped urgency score."""
    m = raw_mail(spark, folder).withColumn("hits", S.phrase_hits(F.col("low"), lexicons.URGENCY).cast("int"))
    return m.select("msg_id", "hits", S.urgency_from_hits(F.col("hits")).alias("urgency")).distinct()


def credential_request(spark: SparkSession, folder: str) -> DataFrame:
    """Mail asking for passwords, identity checks or other credentials."""
    return raw_mail(spark, folder).select("msg_id", S.any_phrase(F.col("low"), lexicons.CREDENTIAL).alias("credential_request")).distinct()


def financial_context(spark: SparkSession, folder: str) -> DataFrame:
    """Financial bucket of each mail, highest risk first."""
    return raw_mail(spark, folder).select("msg_id", S.financial_context(F.col("low")).alias("financial_context")).distinct()


def generic_greeting(spark: SparkSession, folder: str) -> DataFrame:
    """Mail with an impersonal greeting."""
    return raw_mail(spark, folder).select("msg_id", S.any_phrase(F.col("low"), lexicons.GENERIC_GREETING).alias("generic_greeting")).distinct()


def threatening_language(spark: SparkSession, folder: str) -> DataFrame:
    """Mail threatening suspension, closure, deletion or legal action."""
    return raw_mail(spark, folder).select("msg_id", S.any_phrase(F.col("low"), lexicons.THREAT).alias("threatening")).distinct()


def delivery_context(spark: SparkSession, folder: str) -> DataFrame:
    """Mail about parcels, deliveries, tracking or customs."""
    return raw_mail(spark, folder).select("msg_id", S.any_phrase(F.col("low"), lexicons.DELIVERY).alias("delivery")).distinct()


def html_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Raw length, characters inside tags and their share."""
    from mailrisk.functions.text import tag_chars

    m = raw_mail(spark, folder)
    return m.select(
        "msg_id",
        F.length("raw").cast("int").alias("text_length"),
        tag_chars(F.col("raw")).cast("int").alias("tag_chars"),
        S.html_ratio(F.col("raw")).alias("html_ratio"),
    ).distinct()


def text_features(spark: SparkSession, folder: str) -> DataFrame:
    """All eight wording signals of each mail in one pass."""
    m = S.with_text_features(raw_mail(spark, folder), "raw")
    return m.select("msg_id", *[F.col(c) for c in S.TEXT_FEATURE_COLUMNS]).distinct().withColumn(
        "text_length", F.col("text_length").cast("int")
    )


def content_guards(spark: SparkSession, folder: str) -> DataFrame:
    """Guard verdicts for mail with no usable content."""
    m = K.with_guard(landed_texts(spark, folder), "text")
    return m.select("msg_id", "guard", K.guard_verdict(F.col("guard")).alias("verdict"), K.guard_risk(F.col("guard")).alias("risk_score")).distinct()


def risky_sources_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: mail asking for credentials under pressure, or linking to an abused TLD."""
    mail = C.with_composed(
        C.landed_mail(read_table(spark, folder, "mail_raw"), "msg_id", "source_file", "subject", "body")
    )
    mail = S.with_text_features(mail, "raw")
    pressure = F.col("credential_request") & ((F.col("urgency_score") > 0) | F.col("threatening_language"))
    mail = mail.withColumn("pressure", pressure)
    feats = L.url_features(mail, ["msg_id"], "text", rules_of(spark, folder), brands_of(spark, folder), carry=("source_file", "pressure"))
    risky = F.col("max_tld_risk_score") == 1.0
    return feats.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_mails"),
        F.count_if(F.col("pressure")).alias("n_pressure"),
        F.count_if(risky).alias("n_risky_tld"),
        F.count_if(F.col("pressure") | risky).alias("n_either"),
    )
