"""URL filter rules, indexed by their rarest literal token; built-in Spark functions only.

A rule is a regular expression over host and path, with the literal tokens that every
match must contain. The tokens of a URL fetch the rules filed under them, and only those are tried.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.storage import Workspace

SCHEMA = "rule string, verdict string, pattern string, weight int, tokens array<string>"

# Words in host names that mark unwanted sites.
SPAM_WORDS = ("adult", "betting", "casino", "escort", "gambling", "malware", "payday", "phishing", "pills", "poker", "porn", "replica", "spam", "torrent", "viagra", "warez", "xxx")


def tokens_of(text: str) -> list[str]:
    return [token for token in re.split("[^0-9a-z]+", text) if token]


def site_rule(verdict: str, host: str, path: str = "/") -> tuple:
    """Match a host and its subdomains where the URL's path starts with ``path``."""
    whole = path if re.search("[^0-9A-Za-z]$", path) else re.sub("[0-9A-Za-z]+$", "", path)
    return host + path, verdict, rf"^([^/]*\.)?\Q{host}{path}\E", 1000 + len(host + path), tokens_of(f"{host}{whole}".lower())


def word_rule(verdict: str, word: str) -> tuple:
    """Match hosts with this word between dots and hyphens. Any site rule outweighs it."""
    return None, verdict, rf"^([^/]*[^0-9a-z/])?\Q{word}\E([^0-9a-z]|$)", len(word), [word]


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rules, SCHEMA)


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, with A-Z as a-z; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the column url of every row: page_id, host, path, rule and verdict.

    The matching rule of the largest weight decides, then the one that blocks, then the
    first by name. URLs that no rule matches, among them null and malformed ones, get
    ``default`` and a null rule. Rows with null or repeated page_ids are judged like others.
    """
    space = Workspace(pages.sparkSession, "url-filters")
    sites = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    distinct = space.store(sites.select("host", "path").distinct())
    tokens = F.array_distinct(F.split(F.lower(F.concat("host", "path")), "[^0-9a-z]+"))
    found = distinct.select("host", "path", F.explode(F.array_union(tokens, F.array(F.lit("")))).alias("token"))
    filed = rules.select("*", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))).alias("token"))
    counts = found.join(filed.select("token").distinct(), "token").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    index = space.store(filed.join(counts, "token", "left").groupBy("rule", "verdict", "pattern", "weight").agg(rarest))
    matches = found.join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
    rank = F.struct("weight", (F.col("verdict") == "block").alias("blocks"), "rule")
    best = space.store(matches.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best")))
    out = space.store(sites.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
    space.clear(out)
    return out
