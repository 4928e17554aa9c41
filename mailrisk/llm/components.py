"""Connected components of links, and links within groups that may be very large."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.storage import Workspace

PIVOTS = 16
LINKS_PER_TASK = 1 << 18


def checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the links a-b connect: from each node to the smallest that it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while (label[x] != label[y]).any():
        low = np.minimum(label[x], label[y])
        for side in (x, y):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def shorten(links: DataFrame) -> DataFrame:
    """Replace the links of each task by stars around the smallest node that they reach: high, low.

    A task takes ``LINKS_PER_TASK`` links or so at a time, however many there are in all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append((batch["a"].to_numpy(), batch["b"].to_numpy()))
                n += batch.num_rows
            if n >= LINKS_PER_TASK or batch is None and n:
                high, low = forest(*map(np.concatenate, zip(*held)))
                yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])
                held, n = [], 0

    tasks = -(-links.count() // LINKS_PER_TASK)
    return links.select(F.col("a").cast("long"), F.col("b").cast("long")).coalesce(max(1, tasks)).mapInArrow(run, "high long, low long")


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """Smallest reachable node of each linked node, itself included: node, component.

    ``links`` is a stored table with integer columns a and b. Tasks first shorten the links they read.
    Then a large star ties the larger neighbours of a node to the smallest of all its
    neighbours, and a small star does so with the smaller ones. They alternate until every
    node hangs on the smallest of its component.
    """
    pairs = space.store(shorten(links.where("a != b")).distinct())
    before = checksum(pairs)
    while True:
        least = space.store(pairs.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least")))
        large = space.store(pairs.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low")).distinct())
        heads = large.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("n"))
        if checksum(large) == before and heads.where("n > 1").isEmpty():
            return large.select(F.col("high").alias("node"), F.col("low").alias("component")).union(large.select("low", "low").distinct())
        ties = large.join(heads.where("n > 1"), "high").where("low > least").select("low", "least")
        pairs = space.store(heads.select("high", F.col("least").alias("low")).union(ties).distinct())
        before = checksum(pairs)


def spanning_links(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``linked`` connects among items 0 to ``size`` - 1.

    ``linked(i, others)`` says which of the others link to i. An item is compared only
    with those not reached yet, so that a group in which all are alike takes one step.
    """
    waiting, frontier, out = np.arange(size), [], []
    while len(waiting):
        if frontier:
            at = frontier.pop()
        else:
            at, waiting = int(waiting[0]), waiting[1:]
        hit = linked(at, waiting)
        found = waiting[hit]
        out += [(at, int(other)) for other in found]
        frontier += found.tolist()
        waiting = waiting[~hit]
    return out


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables with the rows of one key each, from batches sorted by that key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[0][key][0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def compare_groups(rows: DataFrame, linked: Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Spanning links a, b between the nodes of each group; rows: task, node, content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            nodes, at = np.unique(group["node"].to_numpy(), return_index=True)
            content = group["content"].take(pa.array(at)).to_pylist()
            links = np.array(spanning_links(len(nodes), linked(content)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["a", "b"])

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def link_within(members: DataFrame, contents: DataFrame, linked: Callable, space: Workspace, most_rows: int = 4096, most_bytes: int = 16 << 20) -> DataFrame:
    """Links a, b that connect all linked nodes of each group, as a table.

    ``members`` holds group and node, ``contents`` node and content, one row per node.
    Groups beyond ``most_rows`` nodes or ``most_bytes`` are cut into blocks, each compared in
    a task of its own together with a few pivots of the whole group. Nodes that this leaves
    apart from their group's largest part are then compared with every block, in blocks themselves.
    """
    return link_rows(space.store(members.join(contents, "node").select("group", "node", "content")), linked, space, most_rows, most_bytes)


def link_rows(filled: DataFrame, linked: Callable, space: Workspace, most_rows: int = 4096, most_bytes: int = 16 << 20) -> DataFrame:
    """``link_within`` for a stored table of group, node and content."""
    sizes = space.store(filled.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.length("content")).alias("bytes")).select(
        "group", "n", F.greatest(F.ceil(F.col("n") / most_rows), F.ceil(F.col("bytes") / most_bytes)).alias("blocks")).where("blocks > 1"))
    if sizes.isEmpty():
        return space.store(compare_groups(filled.select(F.col("group").alias("task"), "node", "content"), linked))

    def task(*parts: Column | str) -> Column:
        return F.xxhash64("group", *parts).alias("task")

    placed = space.store(filled.join(sizes, "group", "left").select(
        "group", "node", "content", F.coalesce("n", F.lit(1)).alias("n"), F.coalesce("blocks", F.lit(1)).alias("blocks")).withColumn("block", F.pmod(F.xxhash64("node"), "blocks")))
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), "n") < PIVOTS)
    spread = placed.withColumn("block", F.explode(F.when(pivot, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("block"))))
    first = space.store(compare_groups(spread.select(task("block"), "node", "content"), linked))
    found = connected_components(first, space)
    parts = space.store(placed.where("blocks > 1").join(found, "node", "left").select("group", "node", "content", "blocks", "block", F.coalesce("component", "node").alias("part")))
    counted = parts.groupBy("group", "part").agg(F.count("*").alias("k"))
    main = counted.groupBy("group").agg(F.max_by("part", F.struct("k", "part")).alias("main"), F.sum("k").alias("n"), F.max("k").alias("most"))
    main = space.store(main.where("most < n").select("group", "main", F.ceil((F.col("n") - F.col("most")) / most_rows).alias("loose_blocks")))
    rest = space.store(parts.join(main, "group"))
    if rest.isEmpty():
        return first
    everyone = rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("loose_blocks") - 1)))
    loose = rest.where("part != main").withColumn("other", F.pmod(F.xxhash64("node", F.lit(2)), "loose_blocks")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    crossed = everyone.unionByName(loose).select(task("block", "other"), "node", "content")
    return space.store(first.union(compare_groups(crossed, linked)))
