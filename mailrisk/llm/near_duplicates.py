"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Documents with equal shingle sets form a class, and one of each class is compared.
Classes that share all minima of a band are candidates; those whose signatures agree
well enough form clusters, within which the full sets decide. Components of the
confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.components import connected_components, link_within
from mailrisk.llm.storage import Workspace
from mailrisk.llm.words import distinct_per_text, mix, shingle_fingerprints, slices, word_fingerprints

# A pair at similarity 0.75 shares no band with probability (1 - 0.75^5)^40 = 0.00002.
BANDS, ROWS = 40, 5
_random = np.random.default_rng(31)
MULTIPLIERS = _random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_text(*shingle_fingerprints(*word_fingerprints(texts), width))


def minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash over each set, none of which may be empty: sets by hashes."""
    out = np.empty((len(bounds) - 1, len(MULTIPLIERS)), np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    for k, (a, b) in enumerate(zip(MULTIPLIERS, OFFSETS)):
        out[:, k] = np.minimum.reduceat(low * a + b, bounds[:-1])
    return out


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, two checksums of its set, a hash per band and a signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                values, bounds = shingle_sets(part["text"], width)
                n = np.diff(bounds)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
                checks = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                filled = np.flatnonzero(n)
                bands, signatures = [None] * len(n), [None] * len(n)
                if len(filled):
                    low = minima(values, np.append(bounds[filled], bounds[-1]))
                    keys = np.zeros((len(filled), BANDS), np.uint64)
                    for r in range(ROWS):
                        keys = mix(keys + low[:, r::ROWS].astype(np.uint64) + np.uint64(r + 1))
                    keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    marks = mix(low.astype(np.uint64)).astype(np.uint8)
                    for at, key, mark in zip(filled, keys, marks):
                        bands[at], signatures[at] = key, mark.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), pa.array(checks[0]), pa.array(checks[1]), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                    ["doc_id", "n_shingles", "check1", "check2", "bands", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, check1 long, check2 long, bands array<long>, signature binary")


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """Each document's sorted shingle fingerprints as bytes: node, content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                values, bounds = shingle_sets(part["text"], width)
                sets = [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["node", "content"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "node long, content binary")


def alike_signatures(least: float) -> Callable:
    """Compare signatures: linked if a share of at least ``least`` of the minima agrees."""
    def linked(content: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        marks = np.frombuffer(b"".join(content), np.uint8).reshape(len(content), -1)
        return lambda at, others: (marks[others] == marks[at]).mean(1) >= least

    return linked


def similar_sets(percent: int) -> Callable:
    """Compare full sets: linked if the intersection is at least ``percent`` hundredths of the union."""
    def linked(content: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(c) // 8 for c in content])
        values, items = np.unique(np.frombuffer(b"".join(content), np.uint64), return_inverse=True)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(len(values), np.int32)
        kept = {"members": np.arange(len(content)), "items": items, "starts": bounds[:-1]}

        def compare(at: int, others: np.ndarray) -> np.ndarray:
            if not len(others):
                return np.zeros(0, bool)
            if 2 * len(others) < len(kept["members"]):
                kept["members"] = others
                kept["items"] = np.concatenate([items[bounds[i]:bounds[i + 1]] for i in others])
                kept["starts"] = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
            own = items[bounds[at]:bounds[at + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[kept["items"]], kept["starts"])[np.searchsorted(kept["members"], others)]
            marked[own] = 0
            return 100 * shared >= percent * (sizes[others] + sizes[at] - shared)

        return compare

    return linked


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` of their union or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.
    A text of fewer words is one shingle. Texts without words have no shingle and no
    links, and so do rows with a null doc_id, whose component is null.
    Rows that repeat a doc_id appear as often as they are given.
    """
    space = Workspace(documents.sparkSession, "near-duplicates")
    marked = space.store(fingerprints(documents, width))
    key = ["n_shingles", "check1", "check2"]
    classes = space.store(marked.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("node")))
    heads = marked.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    heads = space.store(heads.select(F.col("doc_id").alias("node"), "bands", F.col("signature").alias("content")))
    buckets = heads.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("check")).where("n > 1")
    shared = space.store(shared.groupBy("n", "check").agg(F.min("band").alias("band")).select("band"))
    members = buckets.join(shared, "band").select(F.col("band").alias("group"), "node")
    close = link_within(members, heads.select("node", "content"), alike_signatures(percent / 100 - 0.17), space)
    clusters = connected_components(close, space).select(F.col("component").alias("group"), "node")
    chosen = documents.select("doc_id", "text").join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = link_within(clusters, full_sets(chosen, width), similar_sets(percent), space)
    found = connected_components(links, space)
    named = space.store(classes.join(found, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id")))
    out = marked.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    out = space.store(out)
    space.clear(out)
    return out
