"""Link parsing, public-suffix split, flags, lookalikes and the per-mail roll-up."""

import pytest


from mailrisk.functions import urls as U
from mailrisk.operators import links as L

RULES = U.SuffixRules.from_rules([
    "com", "net", "org", "fr", "tk", "ml", "us", "io", "uk", "co.uk", "ck", "*.ck", "!www.ck", "jp", "*.kawasaki.jp", "!city.kawasaki.jp",
])
# Brand labels made up for the tests, plus a few ordinary words.
BRANDS = tuple(sorted(["amazon", "paypal", "chronopost", "github", "zoom", "stripe", "icloud", "google"]))


def link_table(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id BIGINT, text STRING")
    return L.link_rows(df, "text", ["msg_id"], RULES).orderBy("msg_id", "pos").collect()


def roll_up(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_id BIGINT, text STRING")
    return L.url_features(df, ["msg_id"], "text", RULES, BRANDS).orderBy("msg_id").collect()


def test_extraction_order_repeats_and_case(spark):
    rows = link_table(spark, ["see HTTP://A.com/x, then www.b.co.uk). and www.b.co.uk again"])
    assert [r.url for r in rows] == ["HTTP://A.com/x,", "www.b.co.uk).", "www.b.co.uk"]
    assert [r.host for r in rows] == ["a.com", "www.b.co.uk", "www.b.co.uk"]
    assert [r.domain for r in rows] == ["a", "b", "b"] and rows[1].suffix == "co.uk"


def test_components_and_keywords(spark):
    r = link_table(spark, ["http://amaz0n-secure.tk/login?redirect=verify"])[0]
    assert (r.host, r.path, r.query, r.path_query) == ("amaz0n-secure.tk", "/login", "redirect=verify", "/login?redirect=verify")
    assert r.tld_risk == 1.0 and r.has_auth and r.has_redirect and not r.is_ip


def test_fragment_and_host_are_not_searched(spark):
    r = link_table(spark, ["http://login.example.com/#verify"])[0]
    assert r.has_auth is False and r.has_redirect is False


def test_ip_hosts(spark):
    rows = link_table(spark, ["http://192.168.0.5/account/verify http://256.1.1.1/ http://010.0.0.1/"])
    assert [r.is_ip for r in rows] == [True, False, True]
    assert rows[0].domain == "192.168.0.5" and rows[0].suffix == "" and rows[0].registered_domain == ""


def test_subdomain_depth_ignores_every_www(spark):
    r = link_table(spark, ["http://www.a.www.b.example.com/"])[0]
    assert r.subdomain == "www.a.www.b" and r.depth == 2


def test_wildcard_and_exception_rules(spark):
    rows = link_table(spark, ["http://a.b.foo.ck/ http://www.ck/ http://x.city.kawasaki.jp/ http://y.z.kawasaki.jp/"])
    assert [(r.domain, r.suffix) for r in rows] == [("b", "foo.ck"), ("www", "ck"), ("city", "kawasaki.jp"), ("y", "z.kawasaki.jp")]


def test_unknown_suffix_and_no_scheme_host(spark):
    rows = link_table(spark, ["http://intranet.local/x www.a.com/?u=http://b"])
    assert (rows[0].domain, rows[0].suffix, rows[0].subdomain) == ("local", "", "intranet")
    assert rows[1].host == "" and rows[1].path == "www.a.com/"


def test_malformed_brackets(spark):
    r = link_table(spark, ["http://[::1/x"])[0]
    assert r.malformed and r.host is None and r.is_ip is None


def test_safe_and_phishing_roll_up(spark):
    safe, phish, none, parcel = roll_up(spark, [
        "see https://www.amazon.fr/a https://github.com/x https://zoom.us/j https://stripe.com/p",
        "click http://amaz0n-secure.tk/login?redirect=verify now",
        "Meeting notes for Thursday, no link here.",
        "Votre colis arrive, suivi sur www.chronopost.fr",
    ])
    assert safe.has_url and safe.url_count == 4 and safe.max_tld_risk_score <= 0.3 and safe.domain_typosquatting_score == 0
    assert safe.legitimate_domain_ratio == 1.0
    assert phish.max_tld_risk_score == 1.0 and phish.has_auth_keyword_in_path and phish.has_redirect_keyword
    assert phish.domain_typosquatting_score >= 0.7
    assert not none.has_url and none.url_count == 0 and none.legitimate_domain_ratio == 0.0
    assert parcel.max_tld_risk_score == 0 and parcel.legitimate_domain_ratio == 1.0


def test_anchor_mismatch_raw_and_cleaned(spark):
    df = spark.createDataFrame(
        [(1, '<a href="http://example.net">example.com</a>'), (2, '<a href="http://www.a.com/x">a.com/x</a>'), (3, "<a href='http://x.com'>no dots</a>")],
        "msg_id BIGINT, body STRING",
    )
    out = {r.msg_id: r.mismatch for r in L.anchor_mismatch_rows(df, ["msg_id"], "body", RULES).collect()}
    assert out == {1: True, 2: False, 3: False}


def test_roll_up_counts_malformed_links(spark):
    r = roll_up(spark, ["bad http://[oops and good http://a.tk/"])[0]
    assert r.url_count == 2 and r.max_tld_risk_score == 1.0 and r.legitimate_domain_ratio == 0.0
