"""Removal of lines that many documents share, with line counts kept as levelled sorted runs.

Each batch of documents adds one run: the number of documents per line key, sorted
by key. A key that the earlier runs already show as frequent is not counted again.
Once ``fan_in`` runs of one level exist, they are merged into one run of the next.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailrisk.llm.storage import Workspace
from mailrisk.llm.words import slices
from mailrisk.session import _fs, list_names, path_exists

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str) -> bytes:
    """16 bytes that stand for the line without outer blanks, with A-Z taken as a-z."""
    return blake2b(line.strip(BLANKS).encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()


def counted_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Number of documents per line key, partly summed: key, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts: Counter = Counter()
                for text in part["text"].to_pylist():
                    counts.update({line_key(line) for line in (text or "").split("\n") if len(line.strip(BLANKS)) >= min_chars})
                yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["key", "n"])

    return documents.select("text").mapInArrow(run, "key binary, n long")


def keyed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Each line that is long enough to be dropped: doc_id, line, key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(doc, at, line_key(line)) for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())
                        for at, line in enumerate((text or "").split("\n")) if len(line.strip(BLANKS)) >= min_chars]
                docs, lines, keys = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(lines, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "line", "key"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, line long, key binary")


class LineRuns:
    """Line counts under ``path``, in runs named by the first and last batch that they hold.

    Runs appear whole or not at all, and a merged run replaces those that it covers,
    so an interrupted call can be repeated. Adding a batch number twice does nothing.
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int, min_chars: int = 1, fan_in: int = 4):
        self.spark, self.path, self.min_documents, self.min_chars, self.fan_in = spark, path, min_documents, min_chars, fan_in
        self.made: set[tuple[int, int]] = set()

    def live(self) -> list[tuple[int, int]]:
        found = [tuple(map(int, m.groups())) for name in list_names(self.spark, self.path)
                 if (m := re.fullmatch(r"run-(\d+)-(\d+)", name)) and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]
        return sorted(run for run in found if not any(o != run and o[0] <= run[0] and run[1] <= o[1] for o in found))

    def counts(self, runs: list[tuple[int, int]]) -> DataFrame:
        paths = [f"{self.path}/run-{first}-{last}" for first, last in runs]
        rows = self.spark.read.schema("key binary, n long").parquet(*paths) if paths else self.spark.createDataFrame([], "key binary, n long")
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    def write(self, counts: DataFrame, first: int, last: int) -> None:
        counts.sortWithinPartitions("key").write.mode("overwrite").parquet(f"{self.path}/run-{first}-{last}")
        self.made.add((first, last))

    def frequent(self) -> DataFrame:
        """Keys of lines that enough documents hold: key."""
        return self.counts(self.live()).where(F.col("n") >= self.min_documents).select("key")

    def add(self, batch: int, documents: DataFrame) -> None:
        """Count the lines of a new batch of documents, numbered from 0 on."""
        runs = self.live()
        if any(first <= batch <= last for first, last in runs):
            return
        new = counted_lines(documents, self.min_chars).groupBy("key").agg(F.sum("n").alias("n"))
        self.write(new.join(self.frequent(), "key", "left_anti") if runs else new, batch, batch)
        self.compact()

    def compact(self) -> None:
        """Merge neighbouring runs of equal length, as long as ``fan_in`` of them stand last."""
        while len(last := self.live()[-self.fan_in:]) == self.fan_in and len({b - a for a, b in last}) == 1 and last[-1][1] - last[0][0] + 1 == self.fan_in * (last[0][1] - last[0][0] + 1):
            self.write(self.counts(last), last[0][0], last[-1][1])
            for run in self.made & set(last):
                fs, folder = _fs(self.spark, f"{self.path}/run-{run[0]}-{run[1]}")
                fs.delete(folder, True)
                self.made.discard(run)


def drop_lines(documents: DataFrame, frequent: DataFrame, min_chars: int = 1, counts: bool = True) -> DataFrame:
    """Remove from every text all lines whose key is in ``frequent``.

    Returns the columns of ``documents`` with the other lines joined by newlines as text,
    and with ``counts`` also n_lines (before) and n_dropped, in place of columns of these names. A null text counts as one
    empty line and becomes an empty text. Rows with a null doc_id keep their lines. Rows that
    repeat a doc_id must be copies of each other.
    """
    documents = documents.drop("n_lines", "n_dropped") if counts else documents
    found = "dropped lines"
    while found in documents.columns:
        found += "_"
    hits = keyed_lines(documents, min_chars).join(frequent, "key").groupBy("doc_id").agg(F.collect_set("line").alias(found))
    rows = documents.alias("d").join(hits.alias("h"), F.col("d.doc_id") == F.col("h.doc_id"), "left").select("d.*", F.col(f"h.`{found}`"))
    schema = T.StructType([*documents.schema.fields, *(T.StructField(name, T.LongType()) for name in ("n_lines", "n_dropped") if counts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, before, gone = [], [], []
                for text, dropped in zip(part["text"].to_pylist(), part[found].to_pylist()):
                    lines, out = (text or "").split("\n"), set(dropped or ())
                    texts.append("\n".join(line for at, line in enumerate(lines) if at not in out))
                    before.append(len(lines))
                    gone.append(len(out))
                columns = dict(zip(part.schema.names, part.columns)) | {"text": pa.array(texts, pa.string())}
                if counts:
                    columns |= {"n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(gone, pa.int64())}
                yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)

    return rows.mapInArrow(run, schema)


def dedup_lines(documents: DataFrame, path: str, min_documents: int = 10, min_chars: int = 1, batches: int = 4, counts: bool = True) -> DataFrame:
    """Count the lines of all ``documents`` in ``batches`` parts under ``path``, then drop the frequent ones."""
    runs = LineRuns(documents.sparkSession, path, min_documents, min_chars)
    for batch in range(batches):
        runs.add(batch, documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    frequent = Workspace(documents.sparkSession, "frequent-lines").store(runs.frequent())
    return drop_lines(documents, frequent, min_chars, counts)
