"""Explicit schemas of the landed mail tables and a reader that applies them.

Every job reads its inputs through ``read_table`` so that a drifting file schema
fails loudly instead of being inferred, and so that Parquet scans prune columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mailrisk.session import _fs

SCHEMAS = {
    "mail_raw": (
        "msg_id BIGINT, source_file STRING, sender STRING, receiver STRING, sent_at TIMESTAMP, "
        "landed_at TIMESTAMP, subject STRING, body STRING, label INT, urls INT"
    ),
    "mail_feed": "row_index BIGINT, email_text STRING, target STRING",
    "hub_lines": "line_no BIGINT, payload STRING",
    "message_files": "file_path STRING, content BINARY, modified_at TIMESTAMP",
    "verdict_log": "msg_id BIGINT, model STRING, scored_at TIMESTAMP, score DOUBLE",
    "probe_cases": "case_id BIGINT, suite STRING, text STRING, max_legit DOUBLE, min_phish DOUBLE",
    "brand_list": "brand STRING, home_host STRING, market STRING",
    "suffix_rules": "rule STRING, section STRING",
    "mail_templates": "template_id BIGINT, family STRING, lang STRING, label INT, template STRING",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_state(spark: SparkSession, folder: str, name: str) -> tuple:
    """Path, bytes, files and time of change of a table; differs once files are added, removed or replaced."""
    fs, path = _fs(spark, table_path(folder, name))
    size = fs.getContentSummary(path)
    return str(fs.makeQualified(path)), size.getLength(), size.getFileCount(), fs.getFileStatus(path).getModificationTime()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared schema."""
    path = table_path(folder, name)
    missing = {part.split()[0] for part in SCHEMAS[name].split(", ")} - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
