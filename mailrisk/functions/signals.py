"""Wording signals of a mail, as built-in expressions over its raw text.

Every signal reads the raw, uncleaned text (subject, a space, body) lower-cased,
and looks for lexicon phrases as plain substrings. Each phrase test is unrolled
into its own ``contains`` so the whole feature set compiles into one codegen stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.functions import lexicons
from mailrisk.functions.text import tag_chars


def phrase_hits(low: Column, phrases) -> Column:
    """How many list entries occur in ``low``; a repeated entry counts each time."""
    return reduce(lambda a, b: a + b, [F.when(low.contains(p), 1).otherwise(0) for p in phrases])


def any_phrase(low: Column, phrases) -> Column:
    return reduce(lambda a, b: a | b, [low.contains(p) for p in phrases])


def urgency_from_hits(hits: Column) -> Column:
    return F.round(F.least(F.lit(1.0), hits / F.lit(3.0)), 3)


def financial_context(low: Column) -> Column:
    expr = None
    for name, phrases in lexicons.FINANCIAL_BUCKETS:
        cond = any_phrase(low, phrases)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("none"))


def html_ratio(raw: Column) -> Column:
    n = F.length(raw)
    return F.when(n > 0, F.round(tag_chars(raw) / n, 3)).otherwise(F.lit(0.0))


TEXT_FEATURE_COLUMNS = (
    "urgency_score",
    "credential_request",
    "financial_context",
    "generic_greeting",
    "threatening_language",
    "package_delivery_context",
    "text_length",
    "html_ratio",
)


def with_text_features(df: DataFrame, raw_col: str) -> DataFrame:
    """Add the eight wording signals computed from ``raw_col``."""
    raw = F.coalesce(F.col(raw_col), F.lit(""))
    out = df.withColumn("_tf_low", F.lower(raw))
    low = F.col("_tf_low")
    return out.select(
        "*",
        urgency_from_hits(phrase_hits(low, lexicons.URGENCY)).alias("urgency_score"),
        any_phrase(low, lexicons.CREDENTIAL).alias("credential_request"),
        financial_context(low).alias("financial_context"),
        any_phrase(low, lexicons.GENERIC_GREETING).alias("generic_greeting"),
        any_phrase(low, lexicons.THREAT).alias("threatening_language"),
        any_phrase(low, lexicons.DELIVERY).alias("package_delivery_context"),
        F.length(raw).alias("text_length"),
        html_ratio(raw).alias("html_ratio"),
    ).drop("_tf_low")
