"""Counts of small tables, made up for the tests, against filters that run one after the other."""

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from mailrisk.llm import filter_audit
from mailrisk.llm.storage import Workspace

LONG = " ".join(f"w{i}" for i in range(220))
ROWS = [
    (1, LONG, "en"), (2, LONG, "fr"), (3, LONG, None), (4, LONG + " $", "en"), (5, "same " * 210, "en"), (6, "SHOUT " * 300, "en"), (7, None, "fr"), (8, "", ""), (9, "A b", None),
    (10, "A b", "en"), (None, "A b", "en"), (None, None, "en"), (11, " ".join("x" * 400), "de"), (12, "Éa " * 250, "de"), (12, "Éa " * 250, "de"), (14, LONG.upper() + "|", "en"), (15, LONG.upper() + "|", "fr"),
]
LABELS = [(1, 1, 0), (2, 1, None), (4, 0, 1), (5, None, 1), (6, 0, 0), (6, 1, 0), (10, 1, 1), (15, 1, 1), (99, 1, 1), (None, 1, 1)]


def fails(rows, doc, text):
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
    copy = doc is not None and any(other is not None and other < doc and (t or "") == text for other, t, _ in rows)
    return {name for name, failed in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), copy)) if failed}


def audit(rows, labels):
    docs = [(lang or "", fails(rows, doc, text), any(d == doc is not None and q == 1 for d, q, _ in labels), any(d == doc is not None and t == 1 for d, _, t in labels)) for doc, text, lang in rows]
    out, sums = {}, {}
    for order in permutations("ABCDE"):
        left = docs
        for step, name in enumerate(order, 1):
            gone, left = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
            for part in {d[0] for d in docs}:
                own = [d for d in gone if d[0] == part]
                failing = [d for d in docs if d[0] == part and name in d[1]]
                sums[part, name] = sums.get((part, name), 0) + len(own)
                out[part, "".join(order), step] = [sum(d[0] == part for d in left), len(own), len(failing) - len(own), sum(d[1] == {name} for d in failing), sum(d[2] for d in own), sum(d[3] for d in own)]
    return {key: (*value, sums[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


@pytest.mark.parametrize("buckets", [1 << 16, 1])
def test_every_order_of_filters(spark, monkeypatch, buckets):
    monkeypatch.setattr(filter_audit, "MOST_BUCKETS", buckets)
    rows = ROWS + [(i, f"text {i % 90}", "en") for i in range(100, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("words", F.lit("clash")).withColumn("n", F.lit(1))
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(filter_audit.failed_filters(docs, Workspace(spark, "test-audit")), labels).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == audit(rows, LABELS)
    assert len(found) == 600 * 4


def test_full_bloom_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "CELLS", 4)
    docs = spark.createDataFrame([(i, f"text {i % 70}", "en") for i in range(100)], "doc_id long, text string, lang string")
    failed = {r.doc_id: r.failed for r in filter_audit.failed_filters(docs, Workspace(spark, "test-audit")).collect()}
    assert failed == {i: 1 if i < 70 else 17 for i in range(100)}


def test_no_documents(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failed_filters(docs, Workspace(spark, "test-audit")), labels).count() == 0
