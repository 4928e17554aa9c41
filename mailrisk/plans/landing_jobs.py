"""Jobs that account for landed rows, so that no mail is lost unnoticed on its way to the corpus."""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import labels as lab
from mailrisk.functions.text import with_clean_text
from mailrisk.operators import corpus as C
from mailrisk.session import new_work_path
from mailrisk.sources import read_table

log = logging.getLogger("mailrisk")


def mail_states(mail: DataFrame) -> DataFrame:
    """One row per mail id with the number of times it landed. Texts are cleaned and hashed before ids are grouped."""
    rows = C.with_composed(mail.select("msg_id", "source_file", "subject", "body", "label"))
    rows = rows.select("msg_id", F.col("source_file").alias("source"), lab.label_from_number(F.col("label")).alias("label"), *text_state())
    same = ("msg_id", "source", "label", "text_hash", "empty")
    return rows.groupBy(*same).agg(F.count("*").alias("landed")).withColumnRenamed("msg_id", "record_id").withColumn("valid", F.lit(True))


def feed_states(feed: DataFrame) -> DataFrame:
    """One row per feed row, by the text and label columns that its names suggest."""
    text, label = C.schema_choice(feed)
    rows = with_clean_text(feed.select(F.col("row_index").alias("record_id"), F.col(text).alias("_text"), C.map_label_column(feed, label).alias("label")), "_text", "text")
    return rows.select("record_id", "label", *text_state(), F.lit("mail_feed").alias("source"), F.lit(True).alias("valid"), F.lit(1).cast("long").alias("landed"))


def hub_states(hub: DataFrame) -> DataFrame:
    """One row per hub line; ``valid`` is false where the line is no JSON object."""
    rows = C.json_corpus_rows(hub, keep_invalid=True)
    return rows.select(F.col("line_no").alias("record_id"), "label", *text_state(), F.lit("hub_lines").alias("source"), "valid", F.lit(1).cast("long").alias("landed"))


def text_state() -> tuple:
    """What later steps need of a text: a hash for comparison, and whether nothing is left of it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.unhex(F.sha2(text, 256)).alias("text_hash"), (text == "").alias("empty")


# Landed tables in the order in which the corpus prefers their copies.
SOURCES = {"mail_raw": mail_states, "mail_feed": feed_states, "hub_lines": hub_states}


def landing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows by table, source and outcome: relanded, invalid_json, no_label, no_text, duplicate or kept.

    A table that cannot be read is reported in the log and left out. Rows without use are written to a
    quarantine table with their id and outcome. The run fails if the outcomes do not add up to the rows read.
    Only ids, hashes and counts are shuffled. A text in a third of all rows is one row per task there.
    """
    states, read = [], {}
    for rank, (origin, state) in enumerate(SOURCES.items(), 1):
        try:
            rows = read_table(spark, folder, origin)
            read[origin] = rows.count()
        except (PySparkException, ValueError) as error:
            log.warning("skipping %s, which cannot be read: %s", origin, error)
            continue
        states.append(state(rows).select(
            F.lit(origin).alias("origin"), "source", F.lit(rank).alias("source_rank"), "record_id", "text_hash", "landed",
            F.expr("CASE WHEN NOT valid THEN 'invalid_json' WHEN label IS NULL THEN 'no_label' WHEN empty THEN 'no_text' END").alias("outcome")))
    columns = "origin STRING, source STRING, outcome STRING, n BIGINT"
    if not states:
        return spark.createDataFrame([], columns)
    path = new_work_path(spark, "landing")
    everything = states[0]
    for rows in states[1:]:
        everything = everything.unionByName(rows)
    everything.write.parquet(f"{path}/states")
    everything = spark.read.parquet(f"{path}/states")
    everything.where("outcome IS NOT NULL").select("origin", "source", "record_id", "outcome").write.parquet(f"{path}/quarantine")

    by_source = everything.groupBy("origin", "source", F.coalesce("outcome", F.lit("duplicate")).alias("outcome")).agg(F.count("*").alias("n"), F.sum(F.col("landed") - 1).alias("again"))
    first = everything.where("outcome IS NULL").groupBy("text_hash").agg(F.min(F.struct("source_rank", "record_id", "origin", "source")).alias("first"))
    kept = first.groupBy("first.origin", "first.source").agg(F.count("*").alias("n"))
    # Usable rows count as duplicates until those that the corpus keeps are taken off.
    tallies = by_source.select("origin", "source", "outcome", "n").union(by_source.select("origin", "source", F.lit("relanded"), "again")).union(
        kept.select("origin", "source", F.lit("kept"), "n")).union(kept.select("origin", "source", F.lit("duplicate"), -F.col("n")))
    tallies.groupBy("origin", "source", "outcome").agg(F.sum("n").alias("n")).where("n > 0").write.parquet(f"{path}/outcomes")
    outcomes = spark.read.schema(columns).parquet(f"{path}/outcomes")
    found = {row.origin: row.n for row in outcomes.groupBy("origin").agg(F.sum("n").alias("n")).collect()}
    if found != {origin: n for origin, n in read.items() if n}:
        raise RuntimeError(f"outcomes do not add up to the landed rows: {found} of {read}")
    log.info("rows without use are listed in %s/quarantine", path)
    return outcomes
