"""Scores of small texts, made up for the tests, against a plain recursive context tree."""

import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from mailrisk.llm import language_model
from mailrisk.llm.language_model import DEPTH

ROWS = [
    (1, "The cat sat on the mat. The cat sat.", True), (2, "the dog\tsat  on\nthe log", True), (3, "A new zebra sat on the mat", False), (4, None, False),
    (5, "", True), (6, "Été à la mer, été!", True), (7, "zz\0zz \x0b q", False), (None, "the cat", None), (8, "the cat", False), (8, "the cat", False), (9, "no " * 3000, True),
]


def read(text: str | None) -> tuple[list[str], bytes]:
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return words, " ".join(words).replace("\0", "\xff").encode("latin-1" if "\0" in (text or "") else "utf-8") + b"\0"


class Tree:
    """Every decision of every context in plain dictionaries."""

    def __init__(self, texts: list[bytes]):
        self.counts, self.longer = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, node, bit in self.decisions(text):
                for d in range(DEPTH + 1):
                    self.counts[context[DEPTH - d:], node][bit] += 1
                    if d < DEPTH:
                        self.longer[context[DEPTH - d:], node].add(context[DEPTH - d - 1:])
        self.mixed = lru_cache(None)(self.mixed)

    @staticmethod
    def decisions(text: bytes):
        data = bytes(DEPTH) + text
        for at in range(DEPTH, len(data)):
            bits = f"{data[at]:08b}"
            for k, bit in enumerate(bits):
                yield data[at - DEPTH:at], bits[:k], int(bit)

    def own(self, context, node):
        zeros, ones = self.counts[context, node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def below(self, context, node):
        return sum(self.mixed(longer, node) for longer in self.longer[context, node])

    def mixed(self, context, node):
        own = self.own(context, node)
        if len(context) == DEPTH:
            return own
        high, low = sorted((own, self.below(context, node)), reverse=True)
        return high + math.log1p(math.exp(low - high)) - math.log(2)

    def one(self, context, node, d=0):
        short = context[DEPTH - d:]
        if (short, node) not in self.counts:
            return None
        zeros, ones = self.counts[short, node]
        own = (ones + 0.5) / (zeros + ones + 1)
        longer = self.one(context, node, d + 1) if d < DEPTH else None
        if longer is None:
            return own
        share = 1 / (1 + math.exp(min(700, self.below(short, node) - self.own(short, node))))
        return share * own + (1 - share) * longer

    def score(self, text: bytes) -> float:
        total = 0.0
        for context, node, bit in self.decisions(text):
            one = self.one(context, node)
            one = 0.5 if one is None else one
            total += math.log10(one if bit else 1 - one)
        return total


@pytest.mark.parametrize("rows", [ROWS, [row for row in ROWS if not row[2]]])
def test_scores_equal_a_plain_context_tree(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, block boolean").withColumn("word", F.lit("clash"))
    found = language_model.score_texts(docs, F.col("block")).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    tree = Tree([read(text)[1] for _, text, training in rows if training])
    tokens = Counter(word for _, text, training in rows if training for word in [*read(text)[0], None])
    texts = {i: read(text) for i, text, _ in rows}
    for row in found:
        words, data = texts[row.doc_id]
        words = [*words, None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in tokens for w in words), tokens.total())
        assert row.base_score == pytest.approx(sum(math.log10((tokens[w] + 0.5) / (tokens.total() + 0.5 * (len(tokens) + 1))) for w in words))
        assert row.score == pytest.approx(tree.score(data), rel=1e-6)
        assert row.bits_per_byte == pytest.approx(-row.score * math.log2(10) / len(data))


def test_no_texts_give_no_scores(spark):
    assert language_model.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_blocks_share_one_model(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text number {i % 7} of many") for i in range(300)], "doc_id long, text string").coalesce(2)
    whole = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 200).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100)
    monkeypatch.setattr(language_model, "PART_BYTES", 50)
    assert {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 200).collect()} == pytest.approx(whole)
