"""Link analytics over mail: one row per link occurrence, lookalike scoring, roll-ups.

Per-link work (components, public-suffix split, flags) is a narrow projection
after ``posexplode``: rows of one mail stay in the task that read the mail, so
the roll-up to one row per mail needs no shuffle beyond the one that already
de-duplicated mail ids. The only Python is the lookalike similarity, which runs
once per distinct domain label in an Arrow-batched UDF; its result is a small
table joined back by domain.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.functions import similarity
from mailrisk.functions.sql import Stages
from mailrisk.functions import urls as U
from mailrisk.functions.similarity import LOOKALIKE_THRESHOLD, best_lookalike
from mailrisk.functions.text import ATTRIBUTES, WHITESPACE_CLASS, decode_entities, with_visible_text
from mailrisk.session import materialize


LINK_FIELDS = (
    "url", "normalized", "host", "path", "query", "path_query", "malformed",
    "subdomain", "domain", "suffix", "registered_domain",
    "is_ip", "last_tld", "tld_risk", "depth", "has_redirect", "has_auth",
)


def link_stages(urls_sql: str, rules: U.SuffixRules) -> Stages:
    """Every per-link signal of an array of link strings, as one array of structs."""
    st = Stages(f"transform({urls_sql}, u -> named_struct('url', u))", ["url"])
    U.host_stages(st, "url", strip=True)
    U.domain_stages(st, rules)
    U.flag_stage(st)
    return st.keep(LINK_FIELDS)


def link_rows(mail: DataFrame, text_col: str, key_cols, rules: U.SuffixRules) -> DataFrame:
    """One row per link in ``text_col``: key columns, pos, url and every per-link signal.

    Links are parsed per mail inside one array expression and exploded last, so a
    later filter on any link field stays above the explode.
    """
    keys = list(key_cols)
    st = link_stages(U.extract_urls_sql(f"`{text_col}`"), rules)
    rows = mail.select(*keys, F.posexplode(F.expr(st.array)).alias("pos", "_l"))
    return rows.select(*keys, F.col("pos").cast("int").alias("pos"), *[F.col("_l")[f].alias(f) for f in LINK_FIELDS])


def lookalike_scores(domains: DataFrame, brands: tuple, domain_col: str = "domain") -> DataFrame:
    """(domain, score, best_brand) for each distinct non-empty domain of ``domains``."""
    brand_list = tuple(sorted(brands))
    brand_set = frozenset(brand_list)
    similarity.ship_by_value()

    @F.pandas_udf("score double, best_brand string")
    def score(labels: pd.Series) -> pd.DataFrame:
        results = [best_lookalike(x, brand_list, brand_set) if x else (None, None) for x in labels]
        return pd.DataFrame({"score": [r[0] for r in results], "best_brand": [r[1] for r in results]})

    # Empty and null labels are dropped on the UDF's output: a filter on the
    # derived domain itself would be pushed down and inlined into the link parser.
    distinct = domains.select(F.col(domain_col).alias("domain")).distinct()
    # The similarity search is CPU-bound Python: spread distinct labels over all
    # task slots rather than the few partitions their small size would get.
    slots = domains.sparkSession.sparkContext.defaultParallelism
    scored = distinct.repartition(slots, "domain").select("domain", score("domain").alias("s"))
    return scored.where(F.col("s.score").isNotNull()).select("domain", "s.score", "s.best_brand")


def with_lookalike(links: DataFrame, lookalikes: DataFrame) -> DataFrame:
    """Add ``typo`` (lookalike score, 0 when none) and ``best_brand`` to link rows.

    Only domains with a positive score are joined; that table is small in
    practice, and adaptive execution turns the join into a broadcast when its
    measured size allows, with a shuffle join beyond that.
    """
    hits = lookalikes.where("score > 0").select(F.col("domain").alias("_ld"), "score", "best_brand")
    out = links.join(hits, links["domain"] == hits["_ld"], "left").drop("_ld")
    return out.withColumn("typo", F.when(~F.col("malformed"), F.coalesce(F.col("score"), F.lit(0.0)))).drop("score")


def heavy_hitters(rows: DataFrame, column: str, support: float) -> DataFrame:
    """Values that ``support`` of all rows hold or more, with counts that are too high by less than a tenth of that.

    One pass in bounded memory: each task keeps a sketch of frequent values, and the sketches are merged.
    """
    # The sketch errs by at most 3.5 rows in as many as it has counters.
    counters, most = int(50 / support), int(2 / support)
    found = rows.agg(F.expr(f"approx_top_k(`{column}`, {most}, {counters})").alias("top"), F.count("*").alias("n"))
    return found.select("n", F.inline("top").alias("item", "est_count")).where(F.col("est_count") >= support * F.col("n")).select("item", "est_count")


def known_link(brands: tuple):
    """A non-malformed link whose domain is a brand on an ordinary top-level domain."""
    return (~F.col("malformed")) & F.col("domain").isin(*brands) & F.col("last_tld").isin(*U.COMMON_TLDS)


# Anchors: group 1 holds the attributes, 2 the inner HTML, 3 the end tag. An anchor that never ends is matched
# too, with an empty group 3, so that no part of the text is read again for each anchor in it.
ANCHOR_PATTERN = rf"(?is)<a\b({ATTRIBUTES})(?:>(.*?)(</a\s*+>|\z)|\z)"
# The value of href among the attributes: group 2, 3 or 4.
HREF_PATTERN = (
    r"""(?is)\A(?:[^=h]++|h(?!(?<=\bh)ref\s*+=)|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
    r"""href\s*+=\s*+("([^"]*+)"|'([^']*+)'|([^\s"'>]++))"""
)


def anchor_mismatch_rows(df: DataFrame, key_cols, html_col: str, rules: U.SuffixRules) -> DataFrame:
    """Per row with '<a' in ``html_col``: true when an anchor's text names another registered domain."""
    keys = list(key_cols)
    src = df.select(*keys, F.col(html_col).alias("_h")).where(F.lower(F.col("_h")).contains("<a"))
    pat = F.lit(ANCHOR_PATTERN)
    anchors = src.select(*keys, F.arrays_zip(*(F.regexp_extract_all("_h", pat, k).alias(name) for k, name in ((1, "attributes"), (2, "inner"), (3, "end")))).alias("a"))
    exploded = anchors.select(*keys, F.explode(F.filter("a", lambda a: a["end"] != "")).alias("a"))
    href = F.concat(*(F.regexp_extract("a.attributes", HREF_PATTERN, k) for k in (2, 3, 4)))
    exploded = exploded.select(*keys, href.alias("_href_raw"), F.col("a.inner").alias("inner"))
    exploded = exploded.withColumn("href", decode_entities("_href_raw")).drop("_href_raw")
    exploded = with_visible_text(exploded, "inner", "_inner_text")
    edges = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
    exploded = exploded.withColumn("anchor", F.regexp_replace(F.col("_inner_text"), edges, "")).drop("inner", "_inner_text")
    exploded = U.with_host(exploded, "href", "href_host")
    exploded = U.with_domain_parts(exploded, "href_host", rules, prefix="h_")
    # Filters on derived domain columns would be pushed down and inlined by the
    # optimizer; the conditions are applied inside the aggregate instead.
    tokens = exploded.select(
        *keys,
        F.coalesce(F.col("h_registered_domain"), F.lit("")).alias("href_dom"),
        F.explode(
            F.when(F.col("anchor").contains("."), F.split(F.col("anchor"), f"[/{WHITESPACE_CLASS}]+", -1)).otherwise(
                F.array().cast("array<string>")
            )
        ).alias("tok"),
    )
    tokens = U.with_host(tokens, "tok", "tok_host")
    tokens = U.with_domain_parts(tokens, "tok_host", rules, prefix="t_")
    tok_dom = F.coalesce(F.col("t_registered_domain"), F.lit(""))
    differs = F.col("tok").contains(".") & (F.col("href_dom") != "") & (tok_dom != "") & (tok_dom != F.col("href_dom"))
    flagged = tokens.groupBy(*keys).agg(F.bool_or(differs).alias("mismatch"))
    base = src.select(*keys)
    return base.join(flagged, keys, "left").select(*keys, F.coalesce(F.col("mismatch"), F.lit(False)).alias("mismatch"))


URL_FEATURE_COLUMNS = (
    "has_url",
    "url_count",
    "max_tld_risk_score",
    "has_ip_url",
    "max_subdomain_depth",
    "has_redirect_keyword",
    "has_auth_keyword_in_path",
    "domain_typosquatting_score",
    "url_text_mismatch",
    "legitimate_domain_ratio",
)

# Order of the nine values of the URL model's vector.
URL_VECTOR_ORDER = (
    "url_count",
    "max_tld_risk_score",
    "has_ip_url",
    "max_subdomain_depth",
    "has_redirect_keyword",
    "has_auth_keyword_in_path",
    "domain_typosquatting_score",
    "url_text_mismatch",
    "legitimate_domain_ratio",
)


def url_features(
    mail: DataFrame,
    key_cols,
    text_col: str,
    rules: U.SuffixRules,
    brands: tuple,
    lookalikes: DataFrame | None = None,
    carry=(),
) -> DataFrame:
    """Roll each row's links up to the ten URL fields; rows without links get zeros.

    ``carry`` names per-row columns passed through unchanged. The anchor rule is
    applied to ``text_col`` itself, so after cleaning it is normally false.
    """
    keys = list(key_cols)
    carry = list(carry)
    # The cleaned text feeds three branches (links, lookalikes, anchors): it is
    # computed once and cut from its lineage instead of being re-cleaned per branch.
    base = materialize(mail.select(*keys, *carry, text_col))
    # Parsed links feed both the lookalike candidates and the roll-up; parse once.
    links = materialize(link_rows(base, text_col, keys, rules))
    if lookalikes is None:
        lookalikes = lookalike_scores(links.select("domain"), brands)
    links = with_lookalike(links, lookalikes)
    ok = ~F.col("malformed")
    agg = links.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("url_count"),
        F.max(F.when(ok, F.col("tld_risk"))).alias("max_tld_risk_score"),
        F.bool_or(F.when(ok, F.col("is_ip"))).alias("has_ip_url"),
        F.max(F.when(ok, F.col("depth"))).alias("max_subdomain_depth"),
        F.bool_or(F.when(ok, F.col("has_redirect"))).alias("has_redirect_keyword"),
        F.bool_or(F.when(ok, F.col("has_auth"))).alias("has_auth_keyword_in_path"),
        F.max(F.when(ok, F.col("typo"))).alias("domain_typosquatting_score"),
        F.count_if(known_link(brands)).alias("legit_hits"),
    )
    mism = anchor_mismatch_rows(base, keys, text_col, rules)
    out = base.select(*keys, *carry).join(agg, keys, "left").join(mism, keys, "left")
    n = F.coalesce(F.col("url_count"), F.lit(0)).cast("int")
    return out.select(
        *keys,
        *carry,
        (n > 0).alias("has_url"),
        n.alias("url_count"),
        F.coalesce(F.col("max_tld_risk_score"), F.lit(0.0)).alias("max_tld_risk_score"),
        F.coalesce(F.col("has_ip_url"), F.lit(False)).alias("has_ip_url"),
        F.coalesce(F.col("max_subdomain_depth"), F.lit(0)).cast("int").alias("max_subdomain_depth"),
        F.coalesce(F.col("has_redirect_keyword"), F.lit(False)).alias("has_redirect_keyword"),
        F.coalesce(F.col("has_auth_keyword_in_path"), F.lit(False)).alias("has_auth_keyword_in_path"),
        F.coalesce(F.col("domain_typosquatting_score"), F.lit(0.0)).alias("domain_typosquatting_score"),
        F.coalesce(F.col("mismatch"), F.lit(False)).alias("url_text_mismatch"),
        F.when(n > 0, F.round(F.coalesce(F.col("legit_hits"), F.lit(0)) / n, 3)).otherwise(F.lit(0.0)).alias(
            "legitimate_domain_ratio"
        ),
    )


def url_vector(prefix: str = ""):
    """Array<double> of the nine URL values in model order."""
    return F.array(*[F.col(prefix + c).cast("double") for c in URL_VECTOR_ORDER])
