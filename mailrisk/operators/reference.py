"""Small fixed reference tables: brands and public-suffix rules.

They are dimension tables of bounded size (tens to a few thousand rows) that do
not grow with the mail. They are read once per job, checked against a row cap,
and shipped to the executors inside the plan as hashed ``IN`` sets, the same
thing a broadcast join would do but without the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.functions.urls import SuffixRules

MAX_BRANDS = 10_000
MAX_SUFFIX_RULES = 100_000


def _bounded_collect(df: DataFrame, cap: int, what: str):
    rows = df.limit(cap + 1).collect()
    if len(rows) > cap:
        raise ValueError(f"{what} holds more than {cap} rows; it is meant to be a small reference table")
    return rows


def load_brands(brand_list: DataFrame) -> tuple:
    """Distinct lower-case brand labels, sorted."""
    rows = _bounded_collect(
        brand_list.select(F.lower(F.trim("brand")).alias("b")).where("b IS NOT NULL AND b <> ''").distinct(),
        MAX_BRANDS,
        "brand_list",
    )
    return tuple(sorted(r.b for r in rows))


def load_brand_hosts(brand_list: DataFrame) -> dict:
    rows = _bounded_collect(brand_list.select("brand", "home_host", "market"), MAX_BRANDS, "brand_list")
    return {r.brand: (r.home_host, r.market) for r in rows}


def load_suffix_rules(suffix_rules: DataFrame, section: str = "ICANN") -> SuffixRules:
    """Rules of one section (ICANN by default), split into exact, wildcard and exception sets."""
    rows = _bounded_collect(
        suffix_rules.where(F.col("section") == section).select("rule"), MAX_SUFFIX_RULES, "suffix_rules"
    )
    return SuffixRules.from_rules(r.rule for r in rows if r.rule)
