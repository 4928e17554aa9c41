"""Link parsing expressions: extraction, components, public-suffix split and flags.

The parser is written with regexes rather than ``parse_url``: hostile mail holds
links with pipes, underscores and unbalanced brackets, which ``parse_url`` rejects.
Hosts are lower-cased. Suffix rules and brand names arrive as small Python sets
(collected from their reference tables with a size check) and become hashed
``IN`` tests, so per-row link work is a narrow projection with no join.

The per-link computation is a chain of struct stages (see ``sql.Stages``) built
as SQL text, which keeps both the plan and its construction small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.functions.sql import Stages, any_contains, in_list, lit
from mailrisk.functions.text import NON_WHITESPACE_RUN

# A link: http or https, '://', then non-space characters; or 'www.' then
# non-space characters. Any letter case.
URL_PATTERN = f"(?i)https?://{NON_WHITESPACE_RUN}|www\\.{NON_WHITESPACE_RUN}"

# Characters stripped from the end of a link, repeatedly.
TRAILING_PUNCTUATION = ".,);]>\"'"
TRAILING_PATTERN = r"[.,);\]>\"']+$"

# Top-level domains that are frequently abused.
RISKY_TLDS = ("tk", "ml", "ga", "cf", "gq", "xyz", "top", "click", "download", "work", "party")

# Ordinary top-level domains, for the known-domain share.
COMMON_TLDS = (
    "com", "org", "net", "edu", "gov", "io", "co", "fr", "de", "uk", "us",
    "ca", "es", "it", "nl", "be", "ch", "eu",
)

# Path-or-query markers of a redirect.
REDIRECT_KEYWORDS = ("redirect", "url=", "link=", "goto=", "return=", "next=")

# Path-or-query markers of a login, verification or account page.
AUTH_KEYWORDS = (
    "login", "log-in", "signin", "sign-in", "verify", "secure",
    "account", "password", "credential", "confirm", "update",
)

SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_IPV4_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_IPV4_PART}\.{_IPV4_PART}\.{_IPV4_PART}\.{_IPV4_PART}$"
FOUR_NUMBERS_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"
DOT_PATTERN = r"\."


@dataclass(frozen=True)
class SuffixRules:
    """Public-suffix rules split by kind: exact, wildcard bases ('*.X' gives X), exceptions."""

    exact: tuple
    wildcard: tuple
    exception: tuple

    @staticmethod
    def from_rules(rules) -> "SuffixRules":
        exact, wild, exc = set(), set(), set()
        for rule in rules:
            r = rule.strip().lower()
            if not r:
                continue
            if r.startswith("!"):
                exc.add(r[1:])
            elif r.startswith("*."):
                wild.add(r[2:])
            else:
                exact.add(r)
        return SuffixRules(tuple(sorted(exact)), tuple(sorted(wild)), tuple(sorted(exc)))


def extract_urls(text: Column) -> Column:
    """Array of every link-like run, in order, repeats kept."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(URL_PATTERN), 0)


def extract_urls_sql(text_sql: str) -> str:
    return f"regexp_extract_all(coalesce({text_sql}, ''), {lit(URL_PATTERN)}, 0)"


def strip_trailing(url: Column) -> Column:
    return F.regexp_replace(url, TRAILING_PATTERN, "")


def host_stages(st: Stages, url_field: str = "url", strip: bool = True) -> Stages:
    """Stages that turn a link string into normalized, host, path, query and malformed."""
    st.add(lambda f: {"_stripped": f"regexp_replace({f(url_field)}, {lit(TRAILING_PATTERN)}, '')" if strip else f(url_field)})
    st.add(lambda f: {"normalized": f"CASE WHEN contains({f('_stripped')}, '://') THEN {f('_stripped')} "
                                    f"ELSE concat('http://', {f('_stripped')}) END"})
    st.add(lambda f: {"_scheme": f"regexp_extract({f('normalized')}, {lit(SCHEME_PATTERN)}, 0)"})
    st.add(lambda f: {"_rest": f"CASE WHEN {f('_scheme')} <> '' THEN substring({f('normalized')}, length({f('_scheme')}) + 1) "
                               f"ELSE {f('normalized')} END"})
    st.add(lambda f: {
        "_auth": f"CASE WHEN startswith({f('_rest')}, '//') THEN regexp_extract({f('_rest')}, {lit('^//([^/?#]*)')}, 1) ELSE '' END",
        "_after": f"CASE WHEN startswith({f('_rest')}, '//') THEN regexp_replace({f('_rest')}, {lit('^//[^/?#]*')}, '') "
                  f"ELSE {f('_rest')} END",
    })
    st.add(lambda f: {
        "malformed": f"((contains({f('_auth')}, '[') AND NOT contains({f('_auth')}, ']')) OR "
                     f"(contains({f('_auth')}, ']') AND NOT contains({f('_auth')}, '[')))",
        "_info": f"substring_index({f('_auth')}, '@', -1)",
        "_body": f"regexp_extract({f('_after')}, {lit('(?s)^([^#]*)')}, 1)",
    })
    bracketed = lit(r"\[([^\]]*)")
    query_pattern = lit(r"(?s)^[^?]*\?(.*)$")
    st.add(lambda f: {
        "host": f"CASE WHEN {f('malformed')} THEN CAST(NULL AS STRING) ELSE lower(CASE WHEN contains({f('_info')}, '[') "
                f"THEN regexp_extract({f('_info')}, {bracketed}, 1) ELSE substring_index({f('_info')}, ':', 1) END) END",
        "path": f"CASE WHEN {f('malformed')} THEN CAST(NULL AS STRING) ELSE regexp_extract({f('_body')}, {lit('(?s)^([^?]*)')}, 1) END",
        "query": f"CASE WHEN {f('malformed')} THEN CAST(NULL AS STRING) WHEN contains({f('_body')}, '?') "
                 f"THEN regexp_extract({f('_body')}, {query_pattern}, 1) ELSE '' END",
    })
    st.add(lambda f: {"path_query": f"lower(concat({f('path')}, '?', {f('query')}))"})
    return st


def suffix_matches_sql(labels: str, rules: SuffixRules) -> str:
    """Per candidate length k (1..n): whether the rightmost k labels match a rule or an exception."""
    def tail(k):
        return f"array_join(slice({labels}, size({labels}) - ({k}) + 1, {k}), '.')"

    rule = f"({in_list(tail('k'), rules.exact)} OR (k >= 2 AND {in_list(tail('k - 1'), rules.wildcard)}))"
    exc = in_list(tail("k"), rules.exception)
    return f"transform(sequence(1, size({labels})), k -> named_struct('k', k, 'rule', {rule}, 'exception', {exc}))"


def domain_stages(st: Stages, rules: SuffixRules, host_field: str = "host") -> Stages:
    """Stages that split a lower-case host into subdomain, domain, suffix, registered_domain.

    The matching rule with most labels wins ('*' matches one label); a matching
    exception rule wins outright and its suffix drops its leftmost label. With no
    rule the suffix is '' and the domain is the last label. Four dot-separated
    numbers are an address: the domain is the whole host. A host equal to a
    suffix has domain ''.
    """
    st.add(lambda f: {"_labels": f"split({f(host_field)}, {lit(DOT_PATTERN)}, -1)"})
    st.add(lambda f: {"_matches": f"CASE WHEN {f(host_field)} IS NOT NULL THEN {suffix_matches_sql(f('_labels'), rules)} END"})
    st.add(lambda f: {
        "_k": f"coalesce(array_max(transform(filter({f('_matches')}, x -> x.exception), x -> x.k)) - 1, "
              f"array_max(transform(filter({f('_matches')}, x -> x.rule), x -> x.k)), 0)",
        "_n": f"size({f('_labels')})",
        "_address": f"({f(host_field)} RLIKE {lit(FOUR_NUMBERS_PATTERN)})",
    })

    def parts(f):
        h, labels, k, n, addr = f(host_field), f("_labels"), f("_k"), f("_n"), f("_address")
        suffix = f"CASE WHEN {k} > 0 THEN array_join(slice({labels}, {n} - {k} + 1, {k}), '.') ELSE '' END"
        domain = f"CASE WHEN {n} - {k} >= 1 THEN element_at({labels}, greatest({n} - {k}, 1)) ELSE '' END"
        sub = f"CASE WHEN {n} - {k} >= 2 THEN array_join(slice({labels}, 1, greatest({n} - {k} - 1, 1)), '.') ELSE '' END"
        return {
            "suffix": f"CASE WHEN {h} IS NULL THEN CAST(NULL AS STRING) WHEN {addr} THEN '' ELSE {suffix} END",
            "domain": f"CASE WHEN {h} IS NULL THEN CAST(NULL AS STRING) WHEN {addr} THEN {h} ELSE {domain} END",
            "subdomain": f"CASE WHEN {h} IS NULL THEN CAST(NULL AS STRING) WHEN {addr} THEN '' ELSE {sub} END",
        }

    st.add(parts)
    st.add(lambda f: {"registered_domain": f"CASE WHEN {f(host_field)} IS NULL THEN CAST(NULL AS STRING) "
                                           f"WHEN {f('domain')} <> '' AND {f('suffix')} <> '' "
                                           f"THEN concat({f('domain')}, '.', {f('suffix')}) ELSE '' END"})
    return st


def last_label_sql(suffix: str) -> str:
    return f"CASE WHEN {suffix} = '' THEN '' ELSE substring_index({suffix}, '.', -1) END"


def subdomain_depth_sql(sub: str) -> str:
    """Subdomain labels, leaving out empty labels and every 'www'."""
    return f"size(filter(split({sub}, {lit(DOT_PATTERN)}, -1), x -> x <> '' AND x <> 'www'))"


def flag_stage(st: Stages) -> Stages:
    """Per-link flags: raw address, abused TLD, subdomain depth, redirect and login markers."""
    def flags(f):
        ok = f"NOT {f('malformed')}"
        last = last_label_sql(f("suffix"))
        return {
            "is_ip": f"CASE WHEN {ok} THEN ({f('host')} RLIKE {lit(IPV4_PATTERN)}) END",
            "last_tld": f"CASE WHEN {ok} THEN {last} END",
            "tld_risk": f"CASE WHEN {ok} THEN CASE WHEN {in_list(last, RISKY_TLDS)} THEN 1.0D ELSE 0.0D END END",
            "depth": f"CASE WHEN {ok} THEN {subdomain_depth_sql(f('subdomain'))} END",
            "has_redirect": f"CASE WHEN {ok} THEN {any_contains(f('path_query'), REDIRECT_KEYWORDS)} END",
            "has_auth": f"CASE WHEN {ok} THEN {any_contains(f('path_query'), AUTH_KEYWORDS)} END",
        }

    return st.add(flags)


def _single(col_name: str, field: str) -> Stages:
    return Stages(f"array(named_struct({lit(field)}, `{col_name}`))", [field])


def with_url_components(df: DataFrame, url_col: str, prefix: str = "") -> DataFrame:
    """Add normalized, host, path, query, path_query and malformed for ``url_col``.

    The scheme is a leading run of scheme characters up to the first ':'; the
    authority follows a '//' right after it, up to '/', '?' or '#'. A malformed
    authority (unbalanced brackets) nulls host, path and query.
    """
    wanted = ["normalized", "host", "path", "query", "path_query", "malformed"]
    st = host_stages(_single(url_col, "url")).keep(wanted)
    out = df.withColumn("_uc", F.expr(f"element_at({st.array}, 1)"))
    return out.select("*", *[F.col("_uc")[w].alias(prefix + w) for w in wanted]).drop("_uc")


def with_host(df: DataFrame, url_col: str, dst: str, strip: bool = False) -> DataFrame:
    """Add ``dst``: the lower-cased host of the link string in ``url_col`` (null if malformed).

    'http://' is added unless '://' occurs; trailing punctuation is removed first
    only when ``strip`` is set.
    """
    st = host_stages(_single(url_col, "url"), strip=strip).keep(["host"])
    return df.withColumn(dst, F.expr(f"element_at({st.array}, 1).host"))


def with_domain_parts(df: DataFrame, host_col: str, rules: SuffixRules, prefix: str = "") -> DataFrame:
    """Add subdomain, domain, suffix and registered_domain columns for a lower-case host."""
    wanted = ["subdomain", "domain", "suffix", "registered_domain"]
    st = domain_stages(_single(host_col, "host"), rules).keep(wanted)
    out = df.withColumn("_dp", F.expr(f"element_at({st.array}, 1)"))
    return out.select("*", *[F.col("_dp")[w].alias(prefix + w) for w in wanted]).drop("_dp")


def is_ip(host: Column) -> Column:
    """Four dot-separated decimal parts, each 0 to 255 (leading zeros allowed)."""
    return host.rlike(IPV4_PATTERN)


def any_keyword(c: Column, keywords) -> Column:
    out = None
    for k in keywords:
        t = c.contains(k)
        out = t if out is None else (out | t)
    return out
