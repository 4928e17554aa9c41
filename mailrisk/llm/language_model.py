"""How likely texts are under a model of the corpus, by context-tree weighting over bytes.

Each byte is split into eight binary decisions. For every context of up to ``DEPTH``
preceding bytes and every decision, the training texts give two counts and from them a
Krichevsky-Trofimov estimate. The estimate of a context is mixed with those of the longer
ones, weighted by how well each of both predicted the training texts. Where a context
was never seen, the next shorter one decides alone.

All counts are kept, so the model grows with the corpus and is never held in one place. A task
weighs contexts with the same ``NEAR`` + 1 nearest bytes at a time, and tables hold the shorter ones.
Texts are stored in blocks. A block asks for the values of its distinct byte sequences and
words, and a join brings them back to it; then its texts are scored.

A byte sequence is one number: the preceding bytes, the nearest first, and then the byte itself.
A word is a negative number, its fingerprint.
A node is a decision in a context: its bytes, and then a 1 with the bits that the byte begins with.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.storage import Workspace
from mailrisk.llm.words import slices, word_fingerprints

DEPTH = 5
NEAR = 2
END = bytes(DEPTH)
END_WORD = -1
BLOCK_BYTES = 32 << 20
PART_BYTES = 1 << 20
# A-Z count as a-z. A zero byte ends a text; within one it becomes 255, which UTF-8 never uses.
READ_AS = bytes.maketrans(f"{ascii_uppercase}\0".encode(), ascii_lowercase.encode() + b"\xff")
LEVEL = "node long, zeros double, ones double, mixed double, share double"
LEVEL_NAMES = [column.split()[0] for column in LEVEL.split(", ")]
SHORTER = "((node >> 16) << 8) | (node & 255)"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte sequence of each byte and of the end of each text, and the text that it is from.

    As in counts of words, white space only separates: each run of it is one blank, and none at the ends.
    """
    parts = [b" ".join(text.translate(READ_AS).split()) for text in pa.compute.fill_null(texts, "").cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(END + END.join(parts) + END, np.uint8)
    out = data[DEPTH:].astype(np.int64)
    for back in range(1, DEPTH + 1):
        out |= data[DEPTH - back:len(data) - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    lengths = np.array([len(part) for part in parts], np.int64)
    ends = np.cumsum(lengths + DEPTH) - DEPTH
    wanted = np.ones(len(out), bool)
    for behind in range(1, DEPTH):
        wanted[ends + behind] = False
    return out[wanted], np.repeat(np.arange(len(parts)), lengths + 1)


def totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int64)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words and the end of each text, and the text that each is from."""
    words, bounds = word_fingerprints(texts)
    order = np.arange(len(texts))
    return np.concatenate([words.view(np.int64) | np.int64(-1 << 63), np.full(len(texts), END_WORD)]), np.concatenate([np.repeat(order, np.diff(bounds)), order])


def text_keys(texts: pa.Array, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct byte sequences and words of some texts, with their counts in the training texts."""
    codes, owner = sequences(texts)
    marked, n = np.unique(codes << 1 | training[owner], return_counts=True)
    words, owner = tokens(texts)
    return totals([marked >> 1, words], [n * (marked & 1), training[owner]])


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the texts of a task so that about ``BLOCK_BYTES`` share a block."""
    block, held = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(part.num_rows, block))], [*part.schema.names, "block"])
            held += part["text"].nbytes
            if held >= BLOCK_BYTES:
                block, held = block + 1, 0


def block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the texts of each block are made of: block, key, and n in the training texts."""
    def found(block: int, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        if parts:
            keys, counts = totals(*map(list, zip(*parts)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(keys), pa.array(counts)], ["block", "key", "n"])

    block, parts = -1, []
    for batch in batches:
        for part in slices(batch, "text", PART_BYTES):
            blocks = part["block"].to_numpy()
            for start, end in zip(at := [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)], at[1:]):
                if blocks[start] != block:
                    yield from found(block, parts)
                    block, parts = int(blocks[start]), []
                piece = part.slice(start, end - start)
                parts.append(text_keys(piece["text"], piece["training"].to_numpy(zero_copy_only=False).astype(np.int64)))
    yield from found(block, parts)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0: Stirling's series at x + 8, and down from there."""
    y = x + 8
    rise = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - rise


def own_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of all training decisions at a node by its own estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix the own estimate with what longer contexts gave: its logarithm, and the own share in it."""
    own = own_estimate(zeros, ones)
    return np.logaddexp(own, longer) - np.log(2), 1 / (1 + np.exp(np.minimum(longer - own, 700)))


def shorter(nodes: np.ndarray) -> np.ndarray:
    """The same decisions in contexts without the farthest byte."""
    return nodes >> 16 << 8 | nodes & 255


class Level(NamedTuple):
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    mixed: np.ndarray
    share: np.ndarray


def subtree(codes: np.ndarray, counts: np.ndarray) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Nodes from the longest contexts to those of ``NEAR`` + 1 bytes, and each sequence's eight nodes and bits."""
    context, byte, bit = codes[:, None] >> 8, codes[:, None] & 255, np.arange(8)
    bits, n = byte >> 7 - bit & 1, counts[:, None]
    nodes, at = np.unique(context << 8 | 1 << bit | byte >> 8 - bit, return_inverse=True)
    at = at.reshape(bits.shape)
    zeros, ones = (np.bincount(at.ravel(), (n * side).ravel(), len(nodes)) for side in (1 - bits, bits))
    levels = [Level(nodes, zeros, ones, own_estimate(zeros, ones), np.ones(len(nodes)))]
    for _ in range(DEPTH - NEAR - 1):
        last = levels[-1]
        nodes, up = np.unique(shorter(last.nodes), return_inverse=True)
        zeros, ones, longer = (np.bincount(up, column, len(nodes)) for column in last[1:4])
        levels.append(Level(nodes, zeros, ones, *weigh(zeros, ones, longer)))
    return levels, at, bits


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables with all rows of one or more values of near, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        near = batch["near"].to_numpy()
        starts = np.flatnonzero(np.diff(near, prepend=held[-1]["near"][-1].as_py() if held else ~near[:1]))
        if len(starts):
            if held or starts[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, int(starts[-1]))])
            held, batch = [], batch.slice(int(starts[-1]))
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def near_root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What contexts of ``NEAR`` bytes have to know of the longer ones."""
    for group in whole_groups(batches):
        last = subtree(group["key"].to_numpy(), group["n"].to_numpy())[0][-1]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shorter(last.nodes), *last[1:4])], ["node", "zeros", "ones", "longer"])


def weigh_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, zeros, ones, longer = (column.to_numpy() for column in batch)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, zeros, ones, *weigh(zeros, ones, longer))], LEVEL_NAMES)


def log_probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decimal logarithm of the probability of each sequence's byte after its context: key, value.

    Before the sequences with the same ``NEAR`` bytes come their nodes at that length, with near = -1.
    """
    above = None
    for group in whole_groups(batches):
        here = group.filter(pa.compute.less(group["near"], 0)).select(["root", "key", "total", "rest", "one"])
        above = here if above is None else pa.concat_tables([above, here])
        order = np.argsort(above["key"].to_numpy())
        nodes, total, rest, one = (above[name].to_numpy()[order] for name in ("key", "total", "rest", "one"))
        above = above.filter(pa.compute.equal(above["root"], group["root"][-1]))
        group = group.filter(pa.compute.greater_equal(group["near"], 0))
        codes = group["key"].to_numpy()
        levels, at, bits = subtree(codes, group["n"].to_numpy())
        for level in reversed(levels):
            up = np.searchsorted(nodes, shorter(level.nodes))
            n = level.zeros + level.ones
            own = (level.ones + 0.5) / (n + 1)
            one = np.where(n > 0, total[up] + rest[up] * own, one[up])
            nodes, total, rest = level.nodes, total[up] + rest[up] * level.share * own, rest[up] * (1 - level.share)
        one = one[at]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(np.log10(np.where(bits == 1, one, 1 - one)).sum(1))], ["key", "value"])


def sequence_values(counts: DataFrame, space: Workspace) -> DataFrame:
    """Decimal logarithm of the probability of each sequence's byte after its context: key, value.

    ``counts`` is a stored table of key and n, the times that training texts have the sequence.
    """
    near = counts.select("key", "n", F.shiftright("key", 8 * (DEPTH - NEAR)).alias("near"))
    nodes = near.repartition("near").sortWithinPartitions("near").mapInArrow(near_root, "node long, zeros double, ones double, longer double")
    levels: list[DataFrame] = []
    for _ in range(NEAR + 1):
        summed = nodes.groupBy("node").agg(*(F.sum(name).alias(name) for name in ("zeros", "ones", "longer")))
        levels.append(space.store(summed.mapInArrow(weigh_rows, LEVEL)))
        nodes = levels[-1].select(F.expr(SHORTER).alias("node"), "zeros", "ones", F.col("mixed").alias("longer"))
    # From the empty context down: what shorter contexts add to the probability of a one, and the weight left for longer ones.
    above = None
    for level in reversed(levels):
        rows = level.withColumn("up", F.expr(SHORTER))
        if above is None:
            rows = rows.select("*", F.lit(0.0).alias("total"), F.lit(1.0).alias("rest"), F.lit(0.5).alias("one"))
        else:
            rows = rows.join(above.withColumnRenamed("node", "up"), "up")
        own = "(ones + 0.5D) / (zeros + ones + 1)"
        above = rows.select("node", F.expr(f"total + rest * share * {own}").alias("total"), F.expr("rest * (1 - share)").alias("rest"),
                            F.expr(f"CASE WHEN zeros + ones > 0 THEN total + rest * {own} ELSE one END").alias("one"))
    root = F.shiftright("key", 8 * (DEPTH + 1 - NEAR)).alias("root")
    rows = near.select(root, "near", "key", "n", *(F.lit(0.0).alias(name) for name in ("total", "rest", "one"))).union(
        above.select(F.shiftright("node", 8), F.lit(-1).cast("long"), "node", F.lit(0).cast("long"), "total", "rest", "one"))
    return rows.repartition("root").sortWithinPartitions("root", "near").mapInArrow(log_probabilities, "key long, value double")


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Logarithms to base 10 of the probability of each text, under this model and under single words.

    ``training`` says which documents the models learn from; null counts as no. One row per row of
    ``documents``: doc_id, n_tokens (words and one end), n_known (tokens that training texts have),
    train_tokens, base_score (of the tokens by their frequencies, with half a count added to each and to
    an unknown one), score (of the bytes and the end) and bits_per_byte. A null text is empty: only its end is scored. Without
    training texts each bit has probability 1/2. Other columns are ignored.
    """
    space = Workspace(documents.sparkSession, "language-model")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(training, F.lit(False)).alias("training"))
    texts = space.store(rows.mapInArrow(in_blocks, "doc_id long, text string, training boolean, block long"), "zstd")
    asked = space.store(texts.select("block", "text", "training").mapInArrow(block_keys, "block long, key long, n long"), "zstd")
    counts = space.store(asked.groupBy("key").agg(F.sum("n").alias("n")))
    n_all, kinds = counts.where("key < 0 and n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequency = F.log10((F.col("n") + 0.5) / (n_all + 0.5 * (kinds + 1)))
    # A known word has its logarithm, an unknown one a positive number instead.
    words = counts.where("key < 0").select("key", F.when(F.col("n") > 0, frequency).otherwise(1.0))
    answers = asked.select("block", "key").join(sequence_values(counts.where("key >= 0"), space).union(words), "key").select("block", "key", "value")
    unknown = np.log10(0.5 / (n_all + 0.5 * (kinds + 1)))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Sum up the values of each text; both tables are of one block."""
        answers = answers.sort_by("key")
        keys, values = answers["key"].to_numpy(), answers["value"].to_numpy()
        out = []
        for batch in texts.select(["doc_id", "text"]).to_batches():
            for part in slices(batch, "text", PART_BYTES):
                n = part.num_rows
                codes, owner = sequences(part["text"])
                lengths = np.bincount(owner, minlength=n)
                # A sequence takes 48 bits, which leaves 15 for the text's number.
                codes = np.sort(codes << 15 | owner)
                starts = np.flatnonzero(np.diff(codes >> 15, prepend=-1))
                logs = np.repeat(values[np.searchsorted(keys, codes[starts] >> 15)], np.diff(starts, append=len(codes)))
                total = np.bincount(codes & (1 << 15) - 1, logs, n)
                words, owner = tokens(part["text"])
                logs = values[np.searchsorted(keys, words)]
                known = logs <= 0
                base = np.bincount(owner, np.where(known, logs, unknown), n)
                columns = [np.bincount(owner, minlength=n), np.bincount(owner, known, n).astype(np.int64), np.full(n, n_all), base, total, -total * np.log2(10) / lengths]
                out.append(pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)], [column.split()[0] for column in SCORES.split(", ")]))
        return pa.Table.from_batches(out)

    return texts.select("doc_id", "text", "block").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
