"""Corpus building on small made-up rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from mailrisk.functions import labels as lab
from mailrisk.operators import corpus as C
from mailrisk.operators import profile as P

MAIL_SCHEMA = "msg_id BIGINT, source_file STRING, subject STRING, body STRING, label INT"


def mail(spark, rows):
    return spark.createDataFrame(rows, MAIL_SCHEMA)


def test_label_words_and_numbers(spark):
    df = spark.createDataFrame([(" Spam ",), ("ham",), ("2",), ("unknown",), (None,)], "w STRING")
    assert [r.l for r in df.select(lab.label_from_word(F.col("w")).alias("l")).collect()] == [1, 0, None, None, None]
    nums = spark.createDataFrame([(2,), (-1,), (0,), (None,)], "n INT")
    assert [r.l for r in nums.select(lab.label_from_number(F.col("n")).alias("l")).collect()] == [1, 0, 0, None]


def test_pick_column_by_priority_ignoring_case():
    assert lab.pick_column(["Email Type", "BODY", "Text"], lab.TEXT_CANDIDATES) == "Text"
    assert lab.pick_column(["Email Type", "target"], lab.LABEL_CANDIDATES) == "Email Type"
    assert lab.pick_column(["x"], lab.LABEL_CANDIDATES) is None


def test_csv_rows_drop_invalid_and_keep_copies(spark):
    rows = mail(spark, [
        (1, "a.csv", "Hi", "same text", 0),
        (1, "a.csv", "Hi", "same text", 0),   # re-landed copy
        (2, "b.csv", "Hi", "same text", 1),   # same text, other label
        (3, "b.csv", None, None, 1),          # empty after composing -> ' ' -> ''
        (4, "b.csv", "x", "y", None),         # null label
        (5, "f.csv", "s", "z", 2),
    ])
    out = {r.email_id: r for r in C.csv_corpus_rows(rows).collect()}
    assert set(out) == {1, 2, 5} and out[5].label == 1 and out[1].text == "Hi same text"
    q = {r.msg_id: r.reason for r in C.quarantined_rows(rows).collect()}
    assert q == {3: "empty_text", 4: "null_label"}


def test_dedup_keeps_smallest_id_and_its_label(spark):
    rows = mail(spark, [(7, "a", "", "t", 1), (3, "b", "", "t", 0), (9, "a", "", "u", 1)])
    out = {r.text: (r.email_id, r.source, r.label) for r in C.dedup_corpus(C.csv_corpus_rows(rows)).collect()}
    assert out == {"t": (3, "b", 0), "u": (9, "a", 1)}


def test_dedup_keep_first_by_rank_then_id(spark):
    rows = spark.createDataFrame(
        [("hub_lines", 1, 3, "x", 1), ("mail_feed", 50, 2, "x", 0), ("mail_feed", 40, 2, "x", 1)],
        "origin STRING, record_id BIGINT, source_rank INT, text STRING, label INT",
    )
    r = C.dedup_keep_first(rows).first()
    assert (r.origin, r.record_id, r.label, r.copies) == ("mail_feed", 40, 1, 3)
    c = C.duplicate_label_conflicts(rows).first()
    assert (c.n_rows, c.n_phish, c.n_legit, c.kept_label) == (3, 2, 1, 1)


def test_hub_json_types_and_quarantine(spark):
    # Made-up payloads covering each JSON label type and broken lines.
    payloads = [
        (1, '{"text": "a b c", "label": true}'), (2, '{"text": "d", "label": 2}'), (3, '{"text": "e", "label": "2"}'),
        (4, '{"text": "caf\\u00e9", "label": " legitimate "}'), (5, '{"text": null, "label": 1}'), (6, '{"text": "x", "lab'),
        (7, '[1, 2]'), (8, '{"text": "y"}'), (9, '{"text": 5, "label": 0}'),
    ]
    hub = spark.createDataFrame(payloads, "line_no BIGINT, payload STRING")
    out = {r.line_no: (r.text, r.label) for r in C.json_corpus_rows(hub).collect()}
    assert out == {1: ("a b c", 1), 2: ("d", 1), 4: ("café", 0)}
    valid = {r.line_no: r.valid for r in C.json_corpus_rows(hub, keep_invalid=True).collect()}
    assert valid[6] is False and valid[7] is False and valid[1] is True


def test_normalized_rows_by_column_names(spark):
    feed = spark.createDataFrame([(1, "Hello there", "Phishing Email"), (2, "nan", "Safe Email"), (3, "x", "unknown")],
                                 "row_index BIGINT, email_text STRING, target STRING")
    out = {r.record_id: (r.text, r.label) for r in C.normalized_rows(feed, "mail_feed", "row_index").collect()}
    assert out == {1: ("Hello there", 1), 2: ("nan", 0)}
    assert C.normalized_rows(feed.drop("target"), "x", "row_index") is None


def test_build_corpus_round_trip_and_counts(spark):
    rows = mail(spark, [(1, "a.csv", "Multi\nline", "body, with \"quotes\"", 1), (2, "b.csv", "", "other", 0)])
    corpus = C.build_corpus(spark, rows)
    assert sorted((r.email_id, r.text) for r in corpus.collect()) == [(1, 'Multi line body, with "quotes"'), (2, "other")]
    counts = {r.source: (r.total, r.phishing, r.legitimate) for r in P.class_counts(corpus).collect()}
    assert counts == {"a.csv": (1, 1, 0), "b.csv": (1, 0, 1), None: (2, 1, 1)}


def test_profile_and_solidity_of_empty_input(spark):
    empty = spark.createDataFrame([], "text STRING, label INT")
    prof = P.profile(empty).first()
    assert prof.total == 0 and prof.avg_len == 0.0 and prof.dup_ratio == 0.0
    s = P.solidity(P.profile(empty)).first()
    assert (s.size_score, s.balance_score, s.duplicates_score, s.empties_score, s.length_score) == (0, 0, 20, 15, 0)
    assert s.total_score == 35 and s.band == "insufficient"


@pytest.mark.parametrize("n,phish,expected_band", [(12000, 6000, "solid"), (600, 590, "fragile")])
def test_solidity_bands(spark, n, phish, expected_band):
    rows = [(f"text number {i} " + "x" * 250, 1 if i < phish else 0) for i in range(n)]
    df = spark.createDataFrame(rows, "text STRING, label INT")
    assert P.solidity(P.profile(df)).first().band == expected_band


def test_hub_line_report(spark):
    # Made-up payloads: one kept, one without label, one broken.
    hub = spark.createDataFrame([(1, '{"text": "a", "label": 1}'), (2, '{"text": "b"}'), (3, '{"text":')], "line_no BIGINT, payload STRING")
    r = C.hub_line_report(hub).first()
    assert (r.read, r.kept, r.quarantined, r.dropped) == (3, 1, 1, 1)
    assert [x.line_no for x in C.quarantined_hub_lines(hub).collect()] == [3]
