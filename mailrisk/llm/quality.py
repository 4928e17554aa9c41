"""Text quality, learned from trusted good texts and unlabelled text.

The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning: labelled good texts are the positives, web text of any kind is unlabelled,
and the estimated share of good texts in it corrects for the good ones among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.words import WORD_KINDS, fingerprint, locate, slices

# Kinds of bytes: blank, lower case, upper case, digit, ending or pausing mark, other sign, beyond ASCII, newline.
BYTE_KINDS = np.full(256, 5)
BYTE_KINDS[[9, 11, 12, 13, 32]] = 0
BYTE_KINDS[ord("a"):ord("z") + 1] = 1
BYTE_KINDS[ord("A"):ord("Z") + 1] = 2
BYTE_KINDS[ord("0"):ord("9") + 1] = 3
BYTE_KINDS[list(b".,;:?'\"-()")] = 4
BYTE_KINDS[128:] = 6
BYTE_KINDS[10] = 7
N_FEATURES = 13


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of byte kinds, word lengths, repetition and size of each text; all zero for an empty one."""
    data, starts, ends, bounds = locate(texts, WORD_KINDS)
    n = len(texts)
    size = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    of_text = np.repeat(np.arange(n), size)
    kinds = np.bincount(of_text * 8 + BYTE_KINDS[data], minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
    words, counts = fingerprint(data, starts, ends), np.diff(bounds)
    owner = np.repeat(np.arange(n), counts)
    share = lambda which: np.bincount(owner[which], minlength=n) / np.maximum(counts, 1)
    order = np.lexsort((words, owner))
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    signs = BYTE_KINDS[data[ends - 1]] == 5
    length = np.bincount(owner, ends - starts, minlength=n) / np.maximum(counts, 1)
    return np.column_stack([kinds, np.bincount(owner[order], repeated, minlength=n) / np.sqrt(np.maximum(counts, 1)) / 10,
                            share(same), share(signs), length / 10, np.log1p(counts) / 10])


def classify(x: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    hidden = np.tanh((x - model["mean"]) / model["scale"] @ model["w1"] + model["b1"])
    return hidden @ model["w2"] + model["b2"]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 1500, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)) with logistic loss.

    When the second part turns negative, the step goes the other way, which keeps a
    flexible model from fitting the positives by heart.
    """
    random = np.random.default_rng(5)
    scale = unlabelled.std(0)
    model = {"mean": unlabelled.mean(0), "scale": np.where(scale > 1e-9, scale, 1.0)}
    weights = {"w1": random.normal(0, 0.3, (positive.shape[1], hidden)), "b1": np.zeros(hidden), "w2": random.normal(0, 0.3, hidden), "b2": np.zeros(1)}
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    for step in range(1, steps + 1):
        p = positive[random.integers(0, len(positive), 1024)]
        u = unlabelled[random.integers(0, len(unlabelled), 2048)]
        x = (np.concatenate([p, u]) - model["mean"]) / model["scale"]
        layer = np.tanh(x @ weights["w1"] + weights["b1"])
        out = layer @ weights["w2"] + weights["b2"]
        as_negative = np.logaddexp(0, out)
        negative_risk = as_negative[len(p):].mean() - prior * as_negative[:len(p)].mean()
        towards = sigmoid(out)
        to_negative = np.concatenate([-prior * towards[:len(p)] / len(p), towards[len(p):] / len(u)])
        to_positive = np.concatenate([prior * (towards[:len(p)] - 1) / len(p), np.zeros(len(u))])
        slope = to_positive + to_negative if negative_risk >= 0 else -to_negative
        back = np.outer(slope, weights["w2"]) * (1 - layer**2)
        slopes = {"w1": x.T @ back, "b1": back.sum(0), "w2": layer.T @ slope, "b2": slope.sum(keepdims=True)}
        for k, w in weights.items():
            first, second = moments[k] = (0.9 * moments[k][0] + 0.1 * slopes[k], 0.999 * moments[k][1] + 0.001 * slopes[k] ** 2)
            w -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8) + 1e-3 * w)
    return model | weights


def features_of(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(list(text_features(part["text"])), pa.list_(pa.float64()))], ["doc_id", "features"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


def train(documents: DataFrame, labels: DataFrame, most: int = 10_000) -> dict[str, np.ndarray] | None:
    """Learn from the good documents of ``labels`` (doc_id, quality) and unlabelled documents.

    At most ``most`` positives and twice as many unlabelled documents are used, picked by
    a hash of their ids. The class prior is the share of good ones among the labelled
    documents. Returns None if no label says that a text is good, or if there are no such texts.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    good = known.where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(most).select("doc_id", F.lit(True).alias("good"))
    anything = documents.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(7))).limit(2 * most)
    picked = good.union(anything.select("doc_id", F.lit(False)))
    ids = picked.groupBy("doc_id").agg(F.collect_set("good").alias("uses"))
    chosen = documents.select("doc_id", "text").join(F.broadcast(ids.select("doc_id")), "doc_id")
    rows = features_of(chosen).join(F.broadcast(ids), "doc_id").select("features", F.explode("uses").alias("good")).toPandas()
    if rows.empty:
        return None
    x, is_good = np.array(rows.features.tolist()), rows.good.to_numpy(bool)
    order = np.lexsort(x.T)
    x, is_good = x[order], is_good[order]
    return fit(x[is_good], x[~is_good], min(prior, 0.99)) if is_good.any() else None


def score_texts(documents: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """Score every whole text: doc_id and score, the chance from 0 to 1 that it is good.

    Null texts count as empty, and empty texts are scored by their features like others.
    Without a model every score is 0.5. Null and repeated doc_ids are scored like others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = sigmoid(classify(text_features(part["text"]), model)) if model else np.full(part.num_rows, 0.5)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(score)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
