"""Packing of documents into training sequences by harmonic classes.

The capacity is a power of two, and the classes are its halves: one piece of the
whole capacity fills a sequence, two of a half do, and so on. A document is cut by the binary digits of
its length, so at least half of what is left stays in one piece each time. Every task
fills its own sequences with a fixed number of pieces, without exchanging rows.
Pieces that are left over form shorter sequences, whose lengths are powers of two as well: nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.tokens import worker_tokenizer
from mailrisk.llm.words import slices

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut(length: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, then ever smaller powers of two."""
    rest = length % capacity
    return [capacity] * (length // capacity) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


class Packer:
    """Collects pieces by class and numbers the sequences that they fill."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def seal(self, pieces: list[tuple], length: int) -> None:
        self.rows += [(*piece, self.next_id, at * length) for at, piece in enumerate(pieces)]
        self.next_id += 1

    def add(self, piece: tuple, length: int) -> None:
        group = self.waiting.setdefault(length, [])
        group.append(piece)
        if len(group) * length == self.capacity:
            self.seal(self.waiting.pop(length), length)

    def finish(self) -> None:
        for length, group in self.waiting.items():
            at = 0
            for n in cut(len(group), self.capacity):
                self.seal(group[at:at + n], length)
                at += n
        self.waiting = {}

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 7
        types = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [part.split()[0] for part in SCHEMA.split(", ")])


def pack(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Tokenize every document, put ``end_id`` behind it, and pack all ids into sequences.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. One row
    per piece: doc_id, start and length in the document, ids (little-endian 32-bit), doc_tokens,
    sequence_id, and offset in the sequence. A null or empty text is just ``end_id``; null and
    repeated doc_ids are packed like others.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, bounds = encoder.encode(part["text"])
                for doc, a, b in zip(part["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                    content, at = np.append(ids[a:b], end_id).astype("<u4").tobytes(), 0
                    for n in cut(b - a + 1, capacity):
                        packer.add((doc, at, n, content[4 * at:4 * (at + n)], b - a + 1), n)
                        at += n
                yield packer.batch()
        packer.finish()
        yield packer.batch()
        # Spark keeps the worker for later tasks, which may need this memory elsewhere.
        pa.default_memory_pool().release_unused()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
