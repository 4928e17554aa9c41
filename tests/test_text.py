"""Cleaning: HTML to visible text, white space, composition; checked against a parser-based version."""

import html
import re
import time
from html.parser import HTMLParser

from pyspark.sql import functions as F

from mailrisk.functions.text import has_markup, tag_chars, with_clean_text, with_visible_text
from mailrisk.functions.urls import SuffixRules
from mailrisk.operators.links import anchor_mismatch_rows
from mailrisk.plans import corpus_jobs


class _Visible(HTMLParser):
    """Brute-force visible text: data outside script/style, comments and declarations."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)


def visible(text):
    if text is None or "<" not in text or ">" not in text:
        return text
    p = _Visible()
    p.feed(text)
    p.close()
    return " ".join(p.parts)


def squash(s):
    return re.sub(r"\s+", " ", s or "").strip()


def clean(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, t STRING")
    return [r.c for r in with_clean_text(df, "t", "c").orderBy("i").collect()]


def test_clean_text_edge_cases(spark):
    out = clean(spark, [None, "", "  a \t b\r\n c  ", "a &amp; b", "<b>hi</b>there", "x y z\x1cw", "<p>caf&eacute; &#233; &#x4e2d;</p>"])
    assert out == ["", "", "a b c", "a &amp; b", "hi there", "x y z w", "café é 中"]


def test_markup_removal_keeps_text_and_drops_script_style_comments(spark):
    html = "<html><head><style>p {x: '</p>'}</style><script>var t = '<b>';</script></head><!-- c --><p>A</p><p>B &lt;x&gt;</p></html>"
    assert clean(spark, [html]) == ["A B <x>"]


def test_lone_angle_bracket_is_text(spark):
    assert clean(spark, ["a < b and c > d"]) == ["a < b and c > d"]


def test_visible_text_matches_parser_on_landed_bodies(spark, sf001):
    rows = corpus_jobs.strip_html(spark, sf001).collect()
    from mailrisk.sources import read_table

    bodies = {r.msg_id: r.body for r in read_table(spark, sf001, "mail_raw").select("msg_id", "body").distinct().collect()}
    assert rows
    for r in rows:
        assert r.has_markup == ("<" in bodies[r.msg_id] and ">" in bodies[r.msg_id])
        assert squash(r.visible) == squash(visible(bodies[r.msg_id])), r.msg_id


def test_clean_is_idempotent_and_has_no_double_spaces(spark, sf001):
    df = corpus_jobs.clean_text(spark, sf001)
    twice = with_clean_text(df, "text", "again")
    bad = twice.where((F.col("again") != F.col("text")) | F.col("text").contains("  ") | (F.col("text") != F.trim("text")))
    assert bad.count() == 0


def test_compose_cuts_before_cleaning(spark):
    from mailrisk.operators.corpus import with_composed

    body = "<b>" + "x" * 19990 + "</b> http://late.example.com"
    df = spark.createDataFrame([("s", body)], "subject STRING, body STRING")
    r = with_composed(df).select("text", F.length("raw").alias("n")).first()
    assert "late.example.com" not in r.text and r.n > 20000


def test_has_markup_flag(spark):
    df = spark.createDataFrame([("<a",), ("a>",), ("<a>",)], "t STRING")
    assert [r.m for r in df.select(has_markup(F.col("t")).alias("m")).collect()] == [False, False, True]


def test_visible_text_helper(spark):
    df = spark.createDataFrame([("<i>x</i>y",)], "t STRING")
    assert squash(with_visible_text(df, "t", "v").first().v) == "x y"


def test_hostile_tags_neither_crash_nor_hang(spark):
    rows = [(1, "<a " + "x" * 18000 + ">shown"), (2, "<a " + "k='v' " * 400 + "shown")]  # made up for the test
    out = {r.id: r.text for r in with_clean_text(spark.createDataFrame(rows, "id int, raw string"), "raw", "text").collect()}
    assert out[1] == "shown" and out[2].endswith("shown")


def test_all_character_references_are_decoded(spark):
    # Made up for the test: references of every kind, some of them malformed.
    body = "<p>it&apos;s&nbsp &check; &#146;x&#x80; &amp &copy2 &nosuch; &bsol;</p>"
    row = with_visible_text(spark.createDataFrame([(body,)], "body STRING"), "body", "out").first()
    assert row.out.strip() == "it's\xa0 ✓ ’x€ & \xa92 &nosuch; \\"


def test_a_megabyte_of_unclosed_markup_ends_within_seconds(spark):
    # Made up for the test: each of these was once read to the end from every '<' in it.
    bodies = {name: "<b>x</b>" + part * (1_000_000 // len(part)) for name, part in {
        "brackets": "<", "anchors": "<a ", "comments": "<!--", "quoted": '<a x=">"', "opened": "<a href=x>", "scripts": "<script ", "half": "<a href='"}.items()}
    mail = spark.createDataFrame(bodies.items(), "name string, body string")
    began = time.time()
    visible = {r.name: r.v for r in with_visible_text(mail, "body", "v").collect()}
    inside = {r.name: r.n for r in mail.select("name", tag_chars(F.col("body")).alias("n")).collect()}
    flags = anchor_mismatch_rows(mail, ["name"], "body", SuffixRules(("com",), (), ())).collect()
    assert time.time() - began < 30
    assert inside["brackets"] == inside["anchors"] == 7 and inside["opened"] == 7 + 1_000_000
    assert visible["brackets"].strip().endswith("<<<") and visible["anchors"].strip().endswith("<a") and visible["comments"].split() == ["x"]
    assert {r.mismatch for r in flags} == {False}


def test_a_tag_that_never_ends_stays_text(spark):
    rows = ["<b>x</b> a < b <a href=http://e", "<i>y</i><!-- <b>", "<i>z</i> <a k <!-- hidden"]
    assert clean(spark, rows) == ["x a < b <a href=http://e", "y", "z <a k"]


def test_an_unknown_reference_counts_by_its_longest_known_beginning(spark):
    texts = ["&notit;", "a&ampx;b", "&notin;", "&nothing; &zzz; &copyright;", "&not", "&no;"]
    assert clean(spark, [f"<b>{text}</b>" for text in texts]) == [html.unescape(text) for text in texts]
