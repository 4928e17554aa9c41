"""Rearrange texts for fill-in-the-middle training, from texts kept as seekable compressed frames.

``store_frames`` cuts each text into parts of ``FRAME_BYTES`` and compresses each one by itself.
Beside a part stands how many lines and characters come before it, so that a line is found by
decompressing one part. ``rearrange`` opens only the parts that a cut runs through and moves all
others as they are. ``digests`` reads the parts of a result in order, one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.words import slices

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
FRAME_BYTES = 1 << 18
# Bytes that continue a character of UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))
FRAMES = "doc_id long, n long, marked boolean, lines array<long>, chars array<long>, frames array<binary>"
REARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
DIGESTS = "output_sha256 string, restored_sha256 string"


def count_chars(text: bytes) -> int:
    return len(text.translate(None, CONTINUED))


def compress_text(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[list[int], list[int], list[bytes]]:
    """Lines and characters before each part of a text, and in all; and the compressed parts."""
    lines, chars, frames = [0], [0], []
    for at in range(0, len(text), FRAME_BYTES):
        part = text[at:at + FRAME_BYTES]
        lines.append(lines[-1] + part.count(b"\n"))
        chars.append(chars[-1] + count_chars(part))
        frames.append(compressor.compress(part))
    return lines, chars, frames


def store_frames(documents: DataFrame, path: str) -> DataFrame:
    """Write the texts as compressed frames to a new table at ``path`` and return it.

    Per document: doc_id, n (its lines, the last one also without a line feed), marked (whether a mark
    occurs in it), frames, and the line feeds (lines) and characters (chars) before each frame and in all. A null text is
    empty. Null and repeated doc_ids stay; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].cast(pa.large_binary()).to_pylist()):
                    lines, chars, frames = compress_text(text or b"", compressor)
                    n = lines[-1] + (bool(text) and not text.endswith(b"\n"))
                    rows.append((doc, n, any(mark in (text or b"") for mark in MARKS), lines, chars, frames))
                yield to_batch(rows, FRAMES)

    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FRAMES).write.parquet(path)
    return documents.sparkSession.read.schema(FRAMES).parquet(path)


ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}


def to_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(column.split() for column in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, ARROW[kind]) for column, kind in zip(columns, types)], names)


class Frames:
    """One text's frames, of which those that a cut runs through are opened."""

    def __init__(self, lines: list[int], chars: list[int], frames: list[bytes]):
        self.lines, self.chars, self.frames = lines, chars, frames

    def seek(self, line: int) -> tuple[int, bytes, bytes, int]:
        """Where ``line`` lines end: the frame's number, its bytes before and after, and the characters before."""
        if line == 0:
            return 0, b"", zstandard.decompress(self.frames[0]), 0
        if line > self.lines[-1]:
            return len(self.frames) - 1, zstandard.decompress(self.frames[-1]), b"", self.chars[-1]
        at = int(np.searchsorted(self.lines, line)) - 1
        part = zstandard.decompress(self.frames[at])
        feeds = np.flatnonzero(np.frombuffer(part, np.uint8) == 10)
        cut = int(feeds[line - self.lines[at] - 1]) + 1
        return at, part[:cut], part[cut:], self.chars[at] + count_chars(part[:cut])

    def cut(self, first: int, second: int) -> tuple[list[bytes], list[bytes], list[bytes], int, int]:
        """Frames of the first lines, of those up to ``second`` and of the rest, and the characters of the first two."""
        a, before, after, prefix_chars = self.seek(first)
        b, inner, rest, chars = self.seek(second)
        fresh = lambda part: [zstandard.compress(part)] if part else []
        middle = fresh(after[:len(after) - len(rest)]) if a == b else [*fresh(after), *self.frames[a + 1:b], *fresh(inner)]
        return [*self.frames[:a], *fresh(before)], middle, [*fresh(rest), *self.frames[b + 1:]], prefix_chars, chars - prefix_chars


def hashed(seed: str, group: int) -> Column:
    """Eight hexadecimal digits of a document's hash as a number."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 1 + 8 * group, 8), 16, 10).cast("long")


def rearrange(frames: DataFrame, seed: str = "7", percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut texts into prefix, middle and suffix between lines and move the middle to the end.

    ``percent`` of the texts are cut, and ``suffix_first`` percent of those start with the suffix. Both
    choices and the cuts follow from ``seed`` and doc_id alone. Empty texts and those that hold a
    mark stay plain. ``output`` has the frames of the result in order, each mark in one of its own.
    """
    cuts = [hashed(seed, k) % (F.col("n") + 1) for k in (0, 1)]
    plain = (F.col("n") == 0) | F.col("marked") | (hashed(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(hashed(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [zstandard.compress(mark) for mark in MARKS]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                output, chars = row["frames"], (None, None)
                if row["form"] != "plain":
                    prefix, middle, suffix, *chars = Frames(row["lines"], row["chars"], row["frames"]).cut(row["first"], row["second"])
                    parts = [[marks[0], *prefix], [marks[1], *suffix]]
                    output = [*parts[row["form"] == "spm"], *parts[row["form"] == "psm"], marks[2], *middle]
                rows.append((row["doc_id"], row["n"], row["form"], *chars, output))
            yield to_batch(rows, REARRANGED)

    return frames.select("doc_id", "n", "lines", "chars", "frames", F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"), form.alias("form")).mapInArrow(run, REARRANGED)


def restored(output: list[bytes], form: str) -> Iterable[bytes]:
    """The parts of the original text in order, from a rearranged one and its form."""
    if form == "plain":
        return map(zstandard.decompress, output)
    starts = {part: at for at, frame in enumerate(output) if (part := zstandard.decompress(frame)) in MARKS}
    ends = dict(zip(starts, [*list(starts.values())[1:], len(output)]))
    return (zstandard.decompress(frame) for mark in (PREFIX, MIDDLE, SUFFIX) for frame in output[starts[mark] + 1:ends[mark]])


def digest(parts: Iterable[bytes]) -> str:
    total = sha256()
    for part in parts:
        total.update(part)
    return total.hexdigest()


def digests(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by checksums of it and of the text that is rebuilt from it and the form."""
    schema = REARRANGED.replace("output array<binary>", DIGESTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_batch([(*list(row.values())[:-1], digest(map(zstandard.decompress, row["output"])), digest(restored(row["output"], row["form"]))) for row in batch.to_pylist()], schema)

    return rearranged.mapInArrow(run, schema)


def read_texts(rearranged: DataFrame) -> DataFrame:
    """Replace ``output`` by the text that training reads."""
    schema = REARRANGED.replace("output array<binary>", "text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_batch([(*list(row.values())[:-1], b"".join(map(zstandard.decompress, row["output"])).decode()) for row in batch.to_pylist()], schema)

    return rearranged.mapInArrow(run, schema)
