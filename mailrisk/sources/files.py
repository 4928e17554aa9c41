"""Landed files: CSV corpora, JSON records, raw folders and one-message files.

Readers use explicit schemas. CSV corpora hold quoted bodies that span lines, so
they are read with ``multiLine``; such files cannot be split inside, which is why
landed files are converted to Parquet once and every job reads the Parquet.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import labels as lab

log = logging.getLogger("mailrisk")

CSV_MAIL_SCHEMA = "subject STRING, body STRING, label STRING, sender STRING, receiver STRING, urls STRING"
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "mode": "PERMISSIVE"}


def csv_header(spark: SparkSession, path: str) -> list:
    """Column names of a CSV file's header line."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_mail_csv(spark: SparkSession, paths) -> DataFrame | None:
    """Corpus CSV files as (source_file, subject, body, label) rows, quoted multi-line bodies whole.

    A file without a label column, or one that cannot be read, is skipped and
    reported. The header decides which of the known columns a file has.
    """
    parts = []
    for path in paths:
        try:
            cols = csv_header(spark, path)
        except Exception as exc:
            log.warning("skipping unreadable file %s: %s", path, exc)
            continue
        if lab.pick_column(cols, ("label",)) is None:
            log.warning("skipping %s: no label column", path)
            continue
        schema = ", ".join(f"`{c}` STRING" for c in cols)
        df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
        pick = {c.lower(): c for c in cols}
        parts.append(df.select(
            F.lit(os.path.basename(path)).alias("source_file"),
            F.col(f"`{pick['subject']}`").alias("subject") if "subject" in pick else F.lit(None).cast("string").alias("subject"),
            F.col(f"`{pick['body']}`").alias("body") if "body" in pick else F.lit(None).cast("string").alias("body"),
            F.col(f"`{pick['label']}`").alias("label"),
        ))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines as (line_no, payload) strings; parsing is left to the corpus step, which quarantines bad lines."""
    lines = spark.read.text(path).withColumnRenamed("value", "payload")
    return lines.select(F.monotonically_increasing_id().alias("line_no"), "payload")


def read_message_folder(spark: SparkSession, path: str, pattern: str = "*.eml") -> DataFrame:
    """One row per file under ``path``: path, raw bytes and modification time, empty files included.

    Spark's binary-file source reads the files in parallel but lists no row for a
    zero-length file; those come from the file-system listing with empty content.
    """
    import fnmatch
    import datetime as dt

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    rows = files.select(F.col("path").alias("file_path"), "content", F.col("modificationTime").alias("modified_at"))
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if st.getLen() == 0 and fnmatch.fnmatch(name, pattern):
            when = dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, tz=dt.timezone.utc)
            empty.append((str(st.getPath()), bytearray(), when))
    if empty:
        rows = rows.unionByName(spark.createDataFrame(empty, "file_path STRING, content BINARY, modified_at TIMESTAMP"))
    return rows


def scan_folder(spark: SparkSession, folder: str):
    """(name, DataFrame) for every CSV, then every Parquet file of a folder; unreadable files are skipped."""
    out = []
    for ext, reader in ((".csv", lambda p: spark.read.options(**CSV_OPTIONS).csv(p)), (".parquet", spark.read.parquet)):
        for name in sorted(os.listdir(folder)):
            if not name.endswith(ext):
                continue
            path = os.path.join(folder, name)
            try:
                df = reader(path)
                _ = df.columns
            except Exception as exc:
                log.warning("skipping unreadable file %s: %s", path, exc)
                continue
            out.append((name, df))
    return out


def write_corpus(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write corpus rows as Parquet, or as CSV with a header and quoted multi-line text."""
    if fmt == "csv":
        df.write.options(header="true", escape='"', quote='"').mode("errorifexists").csv(path)
    else:
        df.write.mode("errorifexists").parquet(path)
