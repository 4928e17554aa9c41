"""Rearranged texts, made up for the tests, against plain string operations."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mailrisk.llm import middle
from mailrisk.session import new_work_path

TEXTS = {1: "a\nb\nc", 2: "one line", 3: "\n\n\n", 4: None, 5: "", 6: "holds <S> itself\nx", 7: "é\nüü\r\n日本語\n" * 5, 8: "ends <P\n<S\n>", None: "no\nid", 9: "long line " * 50 + "\n" + "x\ny" * 40}


def expected(doc, text):
    text = text or ""
    lines = re.findall("[^\n]*\n|[^\n]+", text)
    digits = sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    prefix, inner, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(inner), f"<S>{suffix}<P>{prefix}<M>{inner}"
    return len(lines), "psm", len(prefix), len(inner), f"<P>{prefix}<S>{suffix}<M>{inner}"


@pytest.mark.parametrize("size", [1, 3, 64, 1 << 18])
def test_rearranged_texts(spark, monkeypatch, size):
    monkeypatch.setattr(middle, "FRAME_BYTES", size)
    rows = [*TEXTS.items(), *((i, "w\nv w\n" * (i % 9) + "é" * (i % 3)) for i in range(100, 160)), (2, "one line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("frames", F.lit("clash"))
    moved = middle.rearrange(middle.store_frames(docs, new_work_path(spark, "test-frames"))).cache()
    texts = {r.doc_id: tuple(r)[1:] for r in middle.read_texts(moved).collect()}
    assert texts == {doc: expected(doc, text) for doc, text in rows}
    assert {form for _, form, *_ in texts.values()} == {"plain", "psm", "spm"}
    checks = middle.digests(moved).collect()
    assert len(checks) == len(rows)
    for row in checks:
        original = dict(rows)[row.doc_id] or ""
        assert row.output_sha256 == sha256(texts[row.doc_id][-1].encode()).hexdigest()
        assert row.restored_sha256 == sha256(original.encode()).hexdigest()


def test_share_of_cut_texts(spark):
    docs = spark.createDataFrame([(i, "a\nb\n") for i in range(400)], "doc_id long, text string")
    frames = middle.store_frames(docs, new_work_path(spark, "test-frames"))
    forms = {r.form: r["count"] for r in middle.rearrange(frames, percent=50, suffix_first=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 150 < forms["psm"] < 250
    assert middle.digests(middle.rearrange(frames.limit(0))).count() == 0
