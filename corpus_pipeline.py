"""Preparation of a training corpus: five stages from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet before the next stage reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm import decontamination, jobs, lines, near_duplicates, packing, toxicity
from mailrisk.session import new_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.5 or more."""
    labels = jobs.table(spark, folder, "labels").where(~jobs.held_out())
    return toxicity.without_toxic(docs, toxicity.train(docs, labels), 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten documents or more have in common; every document stays."""
    kept = lines.dedup_lines(docs, new_work_path(spark, "line-runs"), min_documents=10, min_chars=1, counts=False)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that repeat an id, one stays. Rows without an id belong to no group and all stay.
    """
    found = near_duplicates.near_duplicates(docs)
    kept = docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a ten-word passage of a benchmark item."""
    return decontamination.without_contaminated(docs, jobs.table(spark, folder, "benchmark"), width=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2,048 tokens."""
    return packing.pack(docs, jobs.tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    docs, path = jobs.table(spark, folder, "documents"), new_work_path(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(os.path.join(path, str(at)))
        docs = spark.read.parquet(os.path.join(path, str(at)))
    return docs
