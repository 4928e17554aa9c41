"""Text cleaning expressions: HTML to visible text, white space, composition.

``clean_text`` is the light, non-destructive cleaning used everywhere: the visible
text of HTML (only when the text holds both '<' and '>'), every run of white space
collapsed to one space, ends trimmed. Case, accents, digits, punctuation and URLs
are kept because they carry signal.
"""

from __future__ import annotations

import html.entities
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.functions.sql import lit

# Characters that count as white space: Python's str.isspace() set, spelled out
# because Java's \s is ASCII-only and misses U+001C..U+001F.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
NON_WHITESPACE_RUN = f"[^{WHITESPACE_CLASS}]+"

# The attributes of a tag. Possessive, so that neither a long tag nor an unclosed one backtracks.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""

# Markup that contributes no visible text, matched left to right like an HTML
# tokenizer: comments, script and style elements with their content,
# declarations, processing instructions, then start and end tags. An attribute
# value quoted right after '=' may hold '>'; a stray quote elsewhere in a tag is
# an ordinary character. A '<' that opens none of these stays text.
MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<(script|style)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\z)"
    r"|<![^>]*>"
    r"|<\?[^>]*>"
    rf"|</?[a-z]{ATTRIBUTES}>"
)

# The text up to the first tag that never ends. What such a tag begins is text, and reading on behind it
# would look for its end once more at each further '<'.
COMPLETE_PATTERN = rf"(?is)\A(?:[^<]++|{MARKUP_PATTERN.removeprefix('(?is)')}|<(?![a-z!?]|/[a-z]))*+"

# Names that HTML also accepts without the closing ';', longest first.
OPEN_NAMES = sorted((name for name in html.entities.html5 if not name.endswith(";")), key=len, reverse=True)

# A character reference: decimal or hexadecimal (the closing ';' may be missing,
# as HTML allows), or named.
CHAR_REF_PATTERN = rf"&(#[0-9]{{1,7}};?|#[xX][0-9a-fA-F]{{1,6}};?|[A-Za-z][A-Za-z0-9]{{1,31}};|{'|'.join(OPEN_NAMES)})"

# Numbers 128 to 159 stand for the characters of Windows-1252; five of them have none there.
WINDOWS_1252 = "".join(bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160))

# Characters of one raw tag, as counted by the HTML share of a mail.
TAG_PATTERN = r"<[^>]+>"

COMPOSE_LIMIT = 20000


@lru_cache(maxsize=1)
def _entity_map_sql() -> str:
    # All named references of HTML 5 in one string literal, which keeps the plan small.
    pairs = (f"{name[:-1]}\x02{text}" for name, text in html.entities.html5.items() if name.endswith(";"))
    return f"str_to_map({lit(chr(1).join(pairs))}, {lit(chr(1))}, {lit(chr(2))})"


def decode_entities_sql(x: str) -> str:
    """SQL that decodes named, decimal and hexadecimal character references in ``x``."""
    code = (
        "CASE WHEN startswith(r, '#x') OR startswith(r, '#X') THEN try_cast(conv(rtrim(';', substring(r, 3)), 16, 10) AS BIGINT) "
        "ELSE try_cast(rtrim(';', substring(r, 2)) AS BIGINT) END"
    )
    valid = "(c BETWEEN 1 AND 1114111 AND NOT c BETWEEN 55296 AND 57343)"
    char = f"CASE WHEN c BETWEEN 128 AND 159 THEN substring({lit(WINDOWS_1252)}, int(c) - 127, 1) WHEN {valid} THEN decode(unhex(lpad(hex(c), 8, '0')), 'UTF-32') ELSE {lit(chr(0xFFFD))} END"
    numeric = f"element_at(transform(array({code}), c -> {char}), 1)"
    # Of an unknown name, the longest known beginning counts, and the rest is text.
    known = f"regexp_extract(r, {lit('^(?:' + '|'.join(OPEN_NAMES) + ')')}, 0)"
    begun = f"element_at(transform(array({known}), k -> try_element_at({_entity_map_sql()}, k) || substring(r, length(k) + 1)), 1)"
    named = f"coalesce(try_element_at({_entity_map_sql()}, rtrim(';', r)), {begun}, concat('&', r))"
    ref = lit(CHAR_REF_PATTERN)
    decoded = f"transform(regexp_extract_all({x}, {ref}, 1), r -> CASE WHEN startswith(r, '#') THEN {numeric} ELSE {named} END)"
    joined = f"array_join(zip_with(split({x}, {ref}, -1), {decoded}, (p, d) -> concat(coalesce(p, ''), coalesce(d, ''))), '')"
    return f"CASE WHEN contains({x}, '&') THEN {joined} ELSE {x} END"


def decode_entities(c: Column) -> Column:
    """Decode named, decimal and hexadecimal character references (use on a plain column)."""
    return F.expr(decode_entities_sql(_sql_name(c)))


def _sql_name(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("decode_entities expects a column name")


def has_markup(c: Column) -> Column:
    return c.contains("<") & c.contains(">")


def strip_markup(c: Column) -> Column:
    """Replace every markup span by a space, so tags never glue words together.

    A tag that never ends stays as text, with all that follows it up to a comment that never ends.
    """
    parts = F.array(F.struct(c.alias("all"), F.regexp_extract(c, COMPLETE_PATTERN, 0).alias("complete")))
    rest = lambda x: F.regexp_replace(F.substring(x["all"], F.length(x["complete"]) + 1, F.length(x["all"])), "(?s)<!--.*+", " ")
    return F.transform(parts, lambda x: F.concat(F.regexp_replace(x["complete"], MARKUP_PATTERN, " "), rest(x)))[0]


def with_visible_text(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst`` = visible_text(``src``) in stages, so the markup regex runs once per row."""
    c = F.col(src)
    out = df.withColumn("_vt_markup", has_markup(c)).withColumn("_vt_stripped", F.when(F.col("_vt_markup"), strip_markup(c)))
    out = out.withColumn(dst, F.when(F.col("_vt_markup"), F.expr(decode_entities_sql("_vt_stripped"))).otherwise(c))
    return out.drop("_vt_markup", "_vt_stripped")


def collapse_whitespace(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def with_clean_text(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst`` = clean_text(``src``) in stages, so each regex runs once per row."""
    raw = F.coalesce(F.col(src), F.lit(""))
    return (
        df.withColumn("_ct_raw", raw)
        .withColumn("_ct_markup", has_markup(F.col("_ct_raw")))
        .withColumn("_ct_stripped", F.when(F.col("_ct_markup"), strip_markup(F.col("_ct_raw"))))
        .withColumn(
            "_ct_visible",
            F.when(F.col("_ct_markup"), F.expr(decode_entities_sql("_ct_stripped"))).otherwise(F.col("_ct_raw")),
        )
        # The cleaned text leaves through a one-element explode: a later filter on it
        # (such as text <> '') then stays above the generator instead of being pushed
        # down and re-running the cleaning regexes inside the filter.
        .select("*", F.explode(F.array(collapse_whitespace(F.col("_ct_visible")))).alias(dst))
        .drop("_ct_raw", "_ct_markup", "_ct_stripped", "_ct_visible")
    )


def raw_text(subject: Column, body: Column) -> Column:
    """Subject and body joined by one space; null parts count as ''."""
    return F.concat(F.coalesce(subject, F.lit("")), F.lit(" "), F.coalesce(body, F.lit("")))


def cut(c: Column, limit: int = COMPOSE_LIMIT) -> Column:
    """First ``limit`` code points."""
    return F.substring(c, 1, limit)


def tag_chars(raw: Column) -> Column:
    """Number of characters inside raw tags. None begins behind the last '>', where each '<' would be read to the end."""
    rest = F.length(F.substring_index(raw, ">", -1))
    return F.length(raw) - F.length(F.regexp_replace(F.substring(raw, F.lit(1), F.length(raw) - rest), TAG_PATTERN, "")) - rest
