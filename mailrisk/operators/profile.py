"""Corpus profiling: class counts, quality profile, solidity score and lexicon bias.

Profiles aggregate in two levels: first by (group, text), which map-side partial
aggregation shrinks to one row per text per task, then by group. That gives exact
duplicate counts without a separate ``count(distinct)`` pass and keeps a hot text
from landing in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import lexicons
from mailrisk.functions.sql import lit


def class_counts(corpus: DataFrame) -> DataFrame:
    """Rows by class per source, plus a total row whose source is null."""
    return corpus.rollup("source").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == 1).alias("phishing"),
        F.count_if(F.col("label") == 0).alias("legitimate"),
    )


def profile(rows: DataFrame, group_cols=()) -> DataFrame:
    """Class shares, mean length, duplicate and empty counts per group (or overall).

    ``rows`` has ``text`` and ``label`` (0/1). With no rows the overall profile is
    one row of zeros.
    """
    keys = list(group_cols)
    per_text = rows.groupBy(*keys, "text").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("n1"),
        F.count_if(F.col("label") == 0).alias("n0"),
    )
    length = F.length("text")
    agg = per_text.groupBy(*keys).agg(
        F.sum("n").alias("total"),
        F.sum("n1").alias("n_phish"),
        F.sum("n0").alias("n_legit"),
        F.sum(F.col("n") * length).alias("len_sum"),
        F.count(F.lit(1)).alias("n_texts"),
        F.sum(F.when(F.col("text") == "", F.col("n")).otherwise(0)).alias("n_empty"),
    )
    total = F.coalesce(F.col("total"), F.lit(0)).cast("long")

    def share(c: Column) -> Column:
        return F.when(total > 0, c / total).otherwise(F.lit(0.0))

    n_dup = (total - F.coalesce(F.col("n_texts"), F.lit(0))).cast("long")
    return agg.select(
        *keys,
        total.alias("total"),
        F.coalesce(F.col("n_phish"), F.lit(0)).cast("long").alias("n_phish"),
        F.coalesce(F.col("n_legit"), F.lit(0)).cast("long").alias("n_legit"),
        (share(F.col("n_phish")) * 100).alias("pct_phish"),
        (share(F.col("n_legit")) * 100).alias("pct_legit"),
        share(F.col("len_sum")).cast("double").alias("avg_len"),
        n_dup.alias("n_dup"),
        share(n_dup).alias("dup_ratio"),
        F.coalesce(F.col("n_empty"), F.lit(0)).cast("long").alias("n_empty"),
        share(F.col("n_empty")).alias("empty_ratio"),
    )


def _steps(value: Column, steps) -> Column:
    out = None
    for threshold, points in steps:
        out = F.when(value >= threshold, F.lit(float(points))) if out is None else out.when(value >= threshold, F.lit(float(points)))
    return out.otherwise(F.lit(0.0))


# Size points by row count, and length points by mean length, largest step first.
SIZE_STEPS = ((10000, 30), (5000, 25), (2000, 18), (500, 10), (100, 4))
LENGTH_STEPS = ((200, 10), (100, 7), (50, 4), (20, 2))
# Bands by total score, highest first.
BANDS = ((80, "solid"), (60, "usable"), (40, "fragile"))


def solidity_columns(p: DataFrame) -> list:
    """Sub-scores, total and band as columns over a profile's columns."""
    size = _steps(F.col("total"), SIZE_STEPS)
    balance = F.round(25 * F.greatest(F.lit(0.0), 1 - F.abs(F.col("pct_phish") - 50) / 50), 1)
    dups = F.round(20 * F.greatest(F.lit(0.0), 1 - F.col("dup_ratio")), 1)
    empties = F.round(15 * F.greatest(F.lit(0.0), 1 - F.col("empty_ratio")), 1)
    length = _steps(F.col("avg_len"), LENGTH_STEPS)
    total = F.bround(size + balance + dups + empties + length, 0).cast("int")
    band = None
    for threshold, name in BANDS:
        band = F.when(total >= threshold, F.lit(name)) if band is None else band.when(total >= threshold, F.lit(name))
    band = band.otherwise(F.lit("insufficient"))
    return [
        size.alias("size_score"),
        balance.alias("balance_score"),
        dups.alias("duplicates_score"),
        empties.alias("empties_score"),
        length.alias("length_score"),
        total.alias("total_score"),
        band.alias("band"),
    ]


def solidity(p: DataFrame) -> DataFrame:
    return p.select(*solidity_columns(p))


def lexicon_phrases(spark: SparkSession) -> DataFrame:
    """(lexicon, phrase) for the eight lexicons, each entry once per lexicon."""
    rows = [(name, p) for name, phrases in lexicons.LEXICONS for p in dict.fromkeys(phrases)]
    return spark.createDataFrame(rows, "lexicon STRING, phrase STRING")


def signal_bias(spark: SparkSession, corpus: DataFrame) -> DataFrame:
    """Per lexicon phrase, corpus rows containing it by label and the phishing share."""
    phrases = lexicon_phrases(spark)
    pairs = [(n, p) for n, ps in lexicons.LEXICONS for p in dict.fromkeys(ps)]
    # One array of the phrases each text contains; each test is its own
    # expression over the lower-cased text column, so nothing is re-evaluated.
    found = "array_compact(array(" + ", ".join(
        f"CASE WHEN contains(low, {lit(p)}) THEN named_struct('lexicon', {lit(n)}, 'phrase', {lit(p)}) END" for n, p in pairs
    ) + "))"
    hits = (
        corpus.select("label", F.lower(F.col("text")).alias("low"))
        .select("label", F.explode(F.expr(found)).alias("e"))
        .groupBy("e.lexicon", "e.phrase")
        .agg(F.count_if(F.col("label") == 0).alias("n_legit"), F.count_if(F.col("label") == 1).alias("n_phish"))
    )
    out = phrases.join(hits, ["lexicon", "phrase"], "left")
    n_legit = F.coalesce(F.col("n_legit"), F.lit(0)).cast("long")
    n_phish = F.coalesce(F.col("n_phish"), F.lit(0)).cast("long")
    return out.select(
        "lexicon",
        "phrase",
        n_legit.alias("n_legit"),
        n_phish.alias("n_phish"),
        F.when(n_legit + n_phish > 0, n_phish / (n_legit + n_phish)).alias("phish_share"),
    )
