"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each batch of changes is one small table of sums. An insert adds a document and its
tokens, a delete takes them away, and a revision does both. As totals are additive, a batch is never read again in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm.tokens import worker_tokenizer
from mailrisk.llm.words import slices
from mailrisk.session import list_names, path_exists

KEYS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_counts(changes: DataFrame, version: str, tokenizer: str) -> DataFrame:
    """Sums for a batch of changes: source, lang, text and sign (1 for inserts, -1 for deletes).

    A revised document is a delete of its old row and an insert of the new one. ``version`` names the
    tokenizer whose file is ``tokenizer``. Null texts have no tokens; null sources and languages have totals of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                n = pa.array(np.diff(encoder.encode(part["text"])[1]))
                rows = pa.table({"source": part["source"], "lang": part["lang"], "documents": part["sign"], "tokens": pa.compute.multiply(n, part["sign"])})
                sums = rows.group_by(["source", "lang"]).aggregate([("documents", "sum"), ("tokens", "sum")])
                yield from sums.select(["source", "lang", "documents_sum", "tokens_sum"]).rename_columns(["source", "lang", "documents", "tokens"]).combine_chunks().to_batches()

    parts = changes.select("source", "lang", "text", F.col("sign").cast("long")).mapInArrow(run, "source string, lang string, documents long, tokens long")
    return parts.groupBy("source", "lang").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).select(
        "source", "lang", F.lit(version).alias("tokenizer"), "documents", "tokens")


class TokenTotals:
    """The batches under ``path``. A batch counts once it is written whole, and only once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch: str, counts: DataFrame) -> bool:
        """Add the sums of a batch; returns False if a batch of this name was committed before."""
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError("batch names consist of letters, digits, _ and -")
        if path_exists(self.spark, f"{self.path}/batch={batch}/_SUCCESS"):
            return False
        counts.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
        return True

    def totals(self) -> DataFrame:
        """Current totals: source, lang, tokenizer, documents, tokens; groups without documents are left out."""
        done = [f"{self.path}/{name}" for name in list_names(self.spark, self.path) if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]
        rows = self.spark.read.schema(SCHEMA).parquet(*done) if done else self.spark.createDataFrame([], SCHEMA)
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 or tokens != 0")
