"""Near-duplicate embeddings by product quantisation.

A coarse k-means divides the vectors into inverted lists. Within a list, a vector is
stored as codes of its residual, one per subspace. Each vector probes its nearest lists:
distances to the coded vectors come from lookup tables, and pairs that may be close enough
are confirmed by their exact cosine. The quantisation error of a vector is known, so the
lookup never rules out a pair wrongly; only lists that are not probed can cost recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.components import connected_components, forest, sorted_groups
from mailrisk.llm.storage import Workspace


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1))


def k_means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centres = x[np.random.default_rng(3).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(x, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Centres of the lists, and for each subspace the codebook of residuals."""

    lists: np.ndarray
    books: list[np.ndarray]

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.books), axis=1)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and how far each lies from what its codes say."""
        parts = self.parts(residuals)
        codes = np.stack([squared_distances(p, book).argmin(1) for p, book in zip(parts, self.books)], 1)
        error = sum(((p - book[c]) ** 2).sum(1) for p, book, c in zip(parts, self.books, codes.T))
        return codes.astype(np.uint8), np.sqrt(error)

    def distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from each residual to each coded one, by tables."""
        return np.sqrt(sum(squared_distances(p, book)[:, c] for p, book, c in zip(self.parts(residuals), self.books, codes.T)))


def fit(sample: np.ndarray, lists: int, subspaces: int = 8) -> Quantiser:
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = k_means(unit, lists)
    residuals = unit - centres[squared_distances(unit, centres).argmin(1)]
    return Quantiser(centres, [k_means(part, 256) for part in np.array_split(residuals, min(subspaces, unit.shape[1]), axis=1)])


def probe(classes: DataFrame, quantiser: Quantiser, probes: int) -> DataFrame:
    """A row for each vector and list that it probes. Its own list is the first of ``near``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.float64)
            unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
            near = np.argsort(squared_distances(unit, quantiser.lists), axis=1, kind="stable")[:, :probes]
            codes, error = quantiser.encode(unit - quantiser.lists[near[:, 0]])
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["n"], pa.array([v.tobytes() for v in raw], pa.binary()), pa.array(list(near.astype(np.int32)), pa.list_(pa.int32())), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                ["node", "n", "vector", "near", "codes", "error"])

    return classes.select("node", "n", "vector").mapInArrow(run, "node long, n long, vector binary, near array<int>, codes binary, error double")


def search(tasks: DataFrame, quantiser: Quantiser, least: float) -> DataFrame:
    """Compare the queries of each task with its members: links a, b, and n_links found for a where b is null.

    A pair may meet in the lists of both its vectors. It then counts in the list of the lower number.
    """
    reach = np.sqrt(2 - 2 * least) + 1e-6

    def compare(group: pa.Table) -> Iterator[pa.RecordBatch]:
        here = group["list"][0].as_py()
        queries, members = (group.filter(pa.compute.equal(group["query"], side)) for side in (True, False))
        if not queries.num_rows or not members.num_rows:
            return
        matrix = lambda rows, name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(rows.num_rows, -1)
        q, m = matrix(queries, "vector", np.float64), matrix(members, "vector", np.float64)
        q_norm, m_norm = np.linalg.norm(q, axis=1), np.linalg.norm(m, axis=1)
        codes, error = matrix(members, "codes", np.uint8), members["error"].to_numpy()
        q_id, m_id, q_n, m_n = (rows[name].to_numpy() for name in ("node", "n") for rows in (queries, members))
        home = np.array([near[0] for near in queries["near"].to_pylist()])
        probed = np.zeros((members.num_rows, len(quantiser.lists)), bool)
        for at, near in enumerate(members["near"].to_pylist()):
            probed[at, near] = True
        q_links, m_links = np.zeros(len(q), np.int64), np.zeros(len(m), np.int64)
        for start in range(0, len(q), 256):
            part = slice(start, start + 256)
            close = quantiser.distances(q[part] / q_norm[part, None] - quantiser.lists[here], codes) <= reach + error
            x, y = np.nonzero(close)
            x += start
            once = np.where(home[x] == here, q_id[x] < m_id[y], ~probed[y, home[x]] | (here < home[x]))
            x, y = x[once], y[once]
            linked = np.concatenate([np.zeros(0, bool), *(
                np.einsum("ij,ij->i", q[x[k:k + 65536]], m[y[k:k + 65536]]) / (q_norm[x[k:k + 65536]] * m_norm[y[k:k + 65536]]) >= least for k in range(0, len(x), 65536))])
            x, y = x[linked], y[linked]
            np.add.at(q_links, x, m_n[y])
            np.add.at(m_links, y, q_n[x])
            a, b = forest(q_id[x], m_id[y])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.zeros(len(a), np.int64))], ["a", "b", "n_links"])
        ids, links = np.concatenate([q_id, m_id]), np.concatenate([q_links, m_links])
        ids, links = ids[links > 0], links[links > 0]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(links)], ["a", "b", "n_links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            yield from compare(group)

    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long, n_links long")


def link_classes(classes: DataFrame, space: Workspace, least: float, probes: int, most_sample: int, block: int) -> DataFrame:
    """Embedding, links and component of distinct vectors of one dimension; ``classes`` has vector, node and n."""
    total = classes.count()
    sample = np.array([row.vector for row in classes.orderBy(F.xxhash64("node")).limit(most_sample).select("vector").collect()], np.float64)
    quantiser = fit(sample, max(1, min(round(total**0.5), len(sample) // 20)))
    probes = min(probes, len(quantiser.lists))
    placed = space.store(probe(classes.repartition(F.col("node")), quantiser, probes))
    entries = placed.withColumn("list", F.explode("near")).withColumn("home", F.col("near")[0] == F.col("list"))
    blocks = entries.groupBy("list").agg(F.ceil(F.count("*") / block).alias("query_blocks"), F.ceil(F.greatest(F.count_if("home"), F.lit(1)) / block).alias("member_blocks"))
    entries = entries.join(F.broadcast(blocks), "list")
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    own = lambda name: F.pmod(F.xxhash64("node"), F.col(name))
    queries = entries.withColumn("i", own("query_blocks")).withColumn("j", every("member_blocks")).withColumn("query", F.lit(True))
    members = entries.where("home").withColumn("j", own("member_blocks")).withColumn("i", every("query_blocks")).withColumn("query", F.lit(False))
    tasks = queries.unionByName(members).select(F.xxhash64("list", "i", "j").alias("task"), "list", "query", "node", "n", "vector", "near", "codes", "error")
    found = space.store(search(tasks, quantiser, least))
    components = connected_components(found.where("b is not null").select("a", "b"), space)
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("links"))
    return space.store(classes.join(links, "node", "left").join(components, "node", "left").select(
        F.col("vector").alias("embedding"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "node").alias("component")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, probes: int = 16, most_sample: int = 20_000, block: int = 2048) -> DataFrame:
    """Link vectors whose cosine is at least ``least``: vec_id, n_links and component_id.

    ``vectors`` has vec_id and embedding. n_links counts the other vectors linked directly,
    component_id is the smallest vec_id reachable. Vectors that are null, zero or with null or non-finite
    components link with nothing. Those of one dimension are compared with each other, and equal ones once.
    The quantiser is fitted on at most ``most_sample`` distinct vectors; all are indexed. A list of more than
    ``block`` vectors is compared block by block, in tasks of their own.
    """
    spark = vectors.sparkSession
    space = Workspace(spark, "near-vectors")
    valid = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)")
    known = vectors.where("vec_id is not null").where(valid).select("vec_id", F.col("embedding").alias("vector"))
    classes = space.store(known.groupBy("vector").agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("n")))
    sizes = sorted(row["size"] for row in classes.select(F.size("vector").alias("size")).distinct().collect())
    if not sizes:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"))
    named = reduce(DataFrame.union, [link_classes(classes.where(F.size("vector") == size), space, least, probes, most_sample, block) for size in sizes])
    out = vectors.select("vec_id", "embedding").join(named, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).cast("long").alias("component_id"))
    out = space.store(out)
    space.clear(out)
    return out
