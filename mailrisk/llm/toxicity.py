"""Toxicity scores from a weighted lexicon, matched after undoing simple disguises.

The lexicon holds word beginnings, so that inflected forms match. Its weights are
log-odds learned from labelled documents; a logistic curve over matched weight per
length turns them into a score.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.storage import Workspace
from mailrisk.llm.words import slices

# Letters of other scripts that look like Latin ones, then digits and signs that stand for letters.
HOMOGLYPHS = dict(zip("аеорсухіѕјԁкмтнвгαορνικτ", "aeopcyxisjdkmthbraopvikt"))
SUBSTITUTES = dict(zip("013457@$", "oieastas"))
PUNCTUATION = dict.fromkeys("\t\n\x0b\x0c\r!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»¿¡“”‘’…", " ")
FOLD = str.maketrans(PUNCTUATION | HOMOGLYPHS | SUBSTITUTES)

# Phrases in which an otherwise abusive word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "idiot proof", "pond scum", "soap scum")

PREFIXES = range(4, 13)


def fold(text: str) -> str:
    """Lower-case ``text``, undo look-alike letters, and put one blank for each mark around words."""
    return f" {text.lower().translate(FOLD)} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word beginning, and the curve's bias and slopes for density and total weight."""

    weights: dict[str, float]
    curve: tuple[float, float, float] = (-4.0, 4.0, 1.0)
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)


def matcher(model: ToxicityModel) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in model.weights.items():
        automaton.add_word(f" {term}", (len(term), weight, False))
    for phrase in model.exceptions:
        automaton.add_word(f" {phrase}", (len(phrase), 0.0, True))
    automaton.add_word("\0", (0, 0.0, False))
    automaton.make_automaton()
    return automaton


def matched_weight(automaton: ahocorasick.Automaton, text: str) -> float:
    """Total weight of the words matched, each by its longest term, outside exception phrases."""
    best: dict[int, tuple[int, float]] = {}
    spared = []
    for end, (length, weight, harmless) in automaton.iter(text):
        start = end - length
        if harmless:
            spared.append((start, end))
        elif length > best.get(start, (0, 0.0))[0]:
            best[start] = (length, weight)
    spared.sort()
    starts, reach = [a for a, _ in spared], list(accumulate((b for _, b in spared), max))
    # The spans that begin no later than a match cover it if one of them reaches that far.
    covered = lambda start: (at := bisect_right(starts, start)) > 0 and reach[at - 1] >= start
    return sum(weight for start, (_, weight) in best.items() if not covered(start))


def features(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Columns for the curve: one, weight per hundred characters, and the weight itself, both damped."""
    return np.stack([np.ones(len(weight)), np.log1p(100 * weight / np.maximum(length, 20)), np.log1p(weight)], 1)


def score_batch(texts: list[str | None], automaton: ahocorasick.Automaton, model: ToxicityModel) -> tuple[np.ndarray, ...]:
    """Matched weight, length and score of each text."""
    weight = np.array([matched_weight(automaton, fold(t)) if t else 0.0 for t in texts], np.float64)
    length = np.array([len(t or "") for t in texts], np.int64)
    return weight, length, 1 / (1 + np.exp(-features(weight, length) @ np.array(model.curve)))


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: doc_id, weight, length, score from 0 to 1.

    Whole texts are matched. Null and empty texts match nothing and get the score of
    a clean text; rows with a null or repeated doc_id are scored like any other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = matcher(model)
        for batch in batches:
            for part in slices(batch, "text"):
                columns = map(pa.array, score_batch(part["text"].to_pylist(), automaton, model))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "weight", "length", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, weight double, length long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``documents``, all columns, whose text scores below ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = matcher(model)
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(score_batch(part["text"].to_pylist(), automaton, model)[2] < least))

    return documents.mapInArrow(run, documents.schema)


def beginnings(text: str) -> set[str]:
    return {word[:k] for word in set(fold(text).split()) for k in PREFIXES if len(word) >= k}


def term_counts(texts: DataFrame, terms: frozenset[str] | None = None) -> DataFrame:
    """Count the documents that hold each word beginning, or each of ``terms``: term, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                counts: Counter = Counter()
                for text in part["text"].to_pylist():
                    counts.update(beginnings(text or "") if terms is None else beginnings(text or "") & terms)
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

    return texts.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_weights(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, least: float = 3.0) -> dict[str, float]:
    """Log-odds of terms for toxic text, less one standard error; only those of ``least`` or more.

    Of nested beginnings with nearly the same documents, the longest stays.
    """
    longer = Counter()
    for term, n in toxic.items():
        longer[term[:-1]] = max(longer[term[:-1]], n)
    out = {}
    for term, n in toxic.items():
        other = clean.get(term, 0)
        odds = math.log((n + 0.5) / (n_toxic + 1)) - math.log((other + 0.5) / (n_clean + 1)) - math.sqrt(1 / (n + 0.5) + 1 / (other + 0.5))
        if odds >= least and longer[term] < 0.95 * n:
            out[term] = odds
    return out


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, both classes weighing the same."""
    w = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (w * (p - y)) + penalty * 0.01 * beta
        hessian = (x * (w * p * (1 - p))[:, None]).T @ x + penalty * 0.01 * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def train(documents: DataFrame, labels: DataFrame, most: int = 4000, share: float = 0.02) -> ToxicityModel:
    """Learn the lexicon and the curve from ``labels`` (doc_id, toxic).

    At most ``most`` toxic and twice as many clean documents are used, picked by a
    hash of their ids. A term needs three toxic documents and a ``share`` of them, so that
    the rare words of a copied document don't count as abuse. Without labelled toxic documents the lexicon is empty and no text is toxic.
    """
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = known.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(most).union(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(2 * most))
    space = Workspace(documents.sparkSession, "toxicity")
    sample = space.store(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic"))
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    enough = max(3, round(share * n_toxic))
    toxic = {row.term: row.n for row in term_counts(sample.where("toxic = 1")).where(F.col("n") >= enough).collect()}
    clean = {row.term: row.n for row in term_counts(sample.where("toxic = 0"), frozenset(toxic)).collect()}
    model = ToxicityModel(learn_weights(toxic, clean, n_toxic, n_clean))
    if not model.weights:
        space.clear()
        return model
    seen = score_texts(sample, model).join(F.broadcast(picked), "doc_id").select("weight", "length", "toxic").toPandas()
    space.clear()
    return ToxicityModel(model.weights, fit_curve(features(seen.weight.to_numpy(), seen.length.to_numpy()), seen.toxic.to_numpy(float)))
