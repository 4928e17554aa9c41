"""Corpus construction: landed rows to a labelled, deduplicated (text, label) table.

Steps, each a DataFrame -> DataFrame operator:

* ``landed_mail``       one row per landed mail id (re-landings are whole-row copies)
* ``with_composed``     subject + ' ' + body, cut to 20,000 code points, then cleaned
* ``csv_corpus_rows``   mapped labels, invalid rows dropped, copies kept
* ``normalized_rows``   any landed table to (origin, record_id, text, label) by column names
* ``json_corpus_rows``  hub JSON records parsed natively (variant), bad lines quarantined
* ``union_sources``     bag union with a source rank
* ``dedup_keep_first``  one row per exact text, the first by (rank, id) wins
* ``build_corpus``      first non-empty tier, deduplicated, written and verified

Deduplication is a hash aggregate keyed by the text with ``min_by``: map-side
partial aggregation collapses a hot text inside each task before the shuffle, so
one text holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailrisk.functions import labels as lab
from mailrisk.functions.text import COMPOSE_LIMIT, cut, raw_text, with_clean_text
from mailrisk.session import new_work_path

log = logging.getLogger("mailrisk")

CORPUS_COLUMNS = ("email_id", "source", "text", "label")


def landed_mail(mail_raw: DataFrame, *cols) -> DataFrame:
    """One row per msg_id, with ``cols`` (all columns when none are given).

    Rows sharing an id are whole-row copies, so a hash ``distinct`` over the
    projected columns keeps one per id (dropping duplicates by id alone would
    sort whole rows). Rows are first hash-partitioned by id: that single shuffle
    satisfies the distinct, and every later per-mail aggregate or join on the id
    reuses the partitioning instead of shuffling again.
    """
    return (mail_raw.select(*cols) if cols else mail_raw).repartition("msg_id").distinct()


def with_composed(df: DataFrame, subject: str = "subject", body: str = "body", limit: int = COMPOSE_LIMIT) -> DataFrame:
    """Add ``raw`` (uncut subject + body), ``composed`` (cut) and ``text`` (cleaned)."""
    out = df.withColumn("raw", raw_text(F.col(subject), F.col(body))).withColumn("composed", cut(F.col("raw"), limit))
    return with_clean_text(out, "composed", "text")


def csv_corpus_rows(mail: DataFrame) -> DataFrame:
    """Landed corpus-file rows as (email_id, source, text, label), invalid rows dropped."""
    rows = with_composed(landed_mail(mail, "msg_id", "source_file", "subject", "body", "label"))
    return rows.select(
        F.col("msg_id").alias("email_id"),
        F.col("source_file").alias("source"),
        "text",
        lab.label_from_number(F.col("label")).alias("label"),
    ).where("label IS NOT NULL AND text <> ''")


def quarantined_rows(mail: DataFrame) -> DataFrame:
    """Rows the corpus drops, with the reason: null_label before empty_text."""
    rows = with_composed(landed_mail(mail, "msg_id", "source_file", "subject", "body", "label"))
    reason = F.when(F.col("label").isNull(), F.lit("null_label")).when(F.col("text") == "", F.lit("empty_text"))
    return rows.select(
        "msg_id", "source_file", F.col("label").alias("raw_label"), reason.alias("reason")
    ).where("reason IS NOT NULL")


def schema_choice(df: DataFrame) -> tuple:
    """(text column, label column) picked by name priority, ignoring case; None when absent."""
    return lab.pick_column(df.columns, lab.TEXT_CANDIDATES), lab.pick_column(df.columns, lab.LABEL_CANDIDATES)


def map_label_column(df: DataFrame, name: str):
    """Label expression for one column by its type: numbers, booleans or words."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return lab.label_from_bool(c)
    if isinstance(dtype, T.NumericType):
        return lab.label_from_number(c)
    return lab.label_from_word(c.cast("string"))


def normalized_rows(df: DataFrame, origin: str, id_col: str) -> DataFrame | None:
    """A landed table as (origin, record_id, text, label) by recognised column names.

    Returns None when the table lacks a text or a label column. No subject and no
    length cut: the chosen text column is cleaned as is.
    """
    text_col, label_col = schema_choice(df)
    if text_col is None or label_col is None:
        log.warning("skipping %s: text column %s, label column %s", origin, text_col, label_col)
        return None
    rows = df.select(F.col(id_col).alias("record_id"), F.col(text_col).alias("_text"), map_label_column(df, label_col).alias("label"))
    rows = with_clean_text(rows, "_text", "text")
    return rows.select(F.lit(origin).alias("origin"), "record_id", "text", "label").where(
        "label IS NOT NULL AND text <> ''"
    )


def parsed_hub_lines(hub: DataFrame) -> DataFrame:
    """Hub lines with the payload parsed as a JSON variant; ``valid`` marks JSON objects."""
    v = F.expr("try_parse_json(payload)")
    out = hub.select("line_no", "payload", v.alias("v"))
    kind = F.expr("schema_of_variant(v)")
    return out.withColumn("valid", F.coalesce(kind.startswith("OBJECT"), F.lit(False)))


def hub_label(v_label_type, v_label):
    """Label of a JSON value by its JSON type."""
    return (
        F.when(v_label_type == "BOOLEAN", lab.label_from_bool(F.expr("try_variant_get(v, '$.label', 'boolean')")))
        .when(
            v_label_type.startswith("DECIMAL") | v_label_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
            lab.label_from_number(F.expr("try_variant_get(v, '$.label', 'double')")),
        )
        .when(v_label_type == "STRING", lab.label_from_word(F.expr("try_variant_get(v, '$.label', 'string')")))
        .otherwise(F.lit(None).cast("int"))
    )


def json_corpus_rows(hub: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Hub records as (line_no, text, label, valid). Non-object payloads are marked invalid."""
    parsed = parsed_hub_lines(hub)
    text_type = F.expr("schema_of_variant(variant_get(v, '$.text'))")
    label_type = F.expr("schema_of_variant(variant_get(v, '$.label'))")
    rows = parsed.select(
        "line_no",
        "valid",
        F.when(text_type == "STRING", F.expr("try_variant_get(v, '$.text', 'string')")).alias("_text"),
        hub_label(label_type, None).alias("label"),
    )
    rows = with_clean_text(rows, "_text", "text").drop("_text")
    if keep_invalid:
        return rows
    return rows.where("valid AND label IS NOT NULL AND text <> ''").drop("valid")


def hub_line_report(hub: DataFrame) -> DataFrame:
    """One row: hub lines read, kept, quarantined (not a JSON object) and dropped (no label or text)."""
    rows = json_corpus_rows(hub, keep_invalid=True)
    kept = F.col("valid") & F.col("label").isNotNull() & (F.col("text") != "")
    return rows.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(kept).alias("kept"),
        F.count_if(~F.col("valid")).alias("quarantined"),
        F.count_if(F.col("valid") & ~kept).alias("dropped"),
    )


def quarantined_hub_lines(hub: DataFrame) -> DataFrame:
    """Hub lines whose payload is not a JSON object, with their line numbers."""
    return parsed_hub_lines(hub).where(~F.col("valid")).select("line_no", "payload")


def union_sources(mail: DataFrame, feed: DataFrame, hub: DataFrame) -> DataFrame:
    """All normalised rows of the three landed sources, every copy kept, with a source rank."""
    parts = [
        csv_corpus_rows(mail).select(
            F.lit("mail_raw").alias("origin"), F.col("email_id").alias("record_id"), F.lit(1).alias("source_rank"), "text", "label"
        )
    ]
    feed_rows = normalized_rows(feed, "mail_feed", "row_index")
    if feed_rows is not None:
        parts.append(feed_rows.select("origin", "record_id", F.lit(2).alias("source_rank"), "text", "label"))
    parts.append(
        json_corpus_rows(hub).select(
            F.lit("hub_lines").alias("origin"), F.col("line_no").alias("record_id"), F.lit(3).alias("source_rank"), "text", "label"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_keep_first(rows: DataFrame) -> DataFrame:
    """One row per exact text: the smallest (source_rank, record_id) wins, with its label."""
    first = F.min_by(F.struct("origin", "record_id", "label"), F.struct("source_rank", "record_id"))
    return rows.groupBy("text").agg(first.alias("f"), F.count(F.lit(1)).alias("copies")).select(
        "text", "f.origin", "f.record_id", "f.label", "copies"
    )


def duplicate_label_conflicts(rows: DataFrame) -> DataFrame:
    """Texts carrying both labels, with counts and the label the corpus keeps."""
    first = F.min_by(F.col("label"), F.struct("source_rank", "record_id"))
    return (
        rows.groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label") == 1).alias("n_phish"),
            F.count_if(F.col("label") == 0).alias("n_legit"),
            first.alias("kept_label"),
        )
        .where("n_phish > 0 AND n_legit > 0")
    )


def dedup_corpus(rows: DataFrame) -> DataFrame:
    """One row per exact text of corpus-shaped rows: the smallest email_id and its source and label."""
    first = F.min_by(F.struct("email_id", "source", "label"), F.col("email_id"))
    return rows.groupBy("text").agg(first.alias("f")).select("f.email_id", "f.source", "text", "f.label")


def corpus_tiers(mail: DataFrame, feed: DataFrame | None, hub: DataFrame | None):
    """Candidate corpus tiers in order, each as (email_id, source, text, label) rows."""
    yield csv_corpus_rows(mail)
    if feed is not None:
        rows = normalized_rows(feed, "mail_feed", "row_index")
        if rows is not None:
            yield rows.select(F.col("record_id").alias("email_id"), F.lit("mail_feed").alias("source"), "text", "label")
    if hub is not None:
        yield json_corpus_rows(hub).select(
            F.col("line_no").alias("email_id"), F.lit("hub_lines").alias("source"), "text", "label"
        )


def first_nonempty_tier(mail: DataFrame, feed: DataFrame | None = None, hub: DataFrame | None = None) -> DataFrame:
    for rows in corpus_tiers(mail, feed, hub):
        if not rows.isEmpty():
            return rows
    return csv_corpus_rows(mail).limit(0)


def _fingerprint(df: DataFrame):
    cols = [F.col(c) for c in CORPUS_COLUMNS]
    return (
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols) % 1_000_003).alias("hash"),
        F.count_if(F.col("label") == 1).alias("phishing"),
        F.count_if(F.col("label") == 0).alias("legitimate"),
    )


def write_verified(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write corpus-shaped rows as Parquet, reread them and check they are the rows produced.

    The rows are persisted (memory, then disk) so the fingerprint of the produced
    rows and the write share one computation; the check rereads only the files.
    """
    path = path or new_work_path(spark, name)
    rows = df.select(*CORPUS_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        written = rows.agg(*_fingerprint(rows)).first().asDict()
        rows.write.mode("errorifexists").parquet(path)
    finally:
        rows.unpersist()
    back = spark.read.parquet(path)
    reread = back.agg(*_fingerprint(back)).first().asDict()
    for key in ("rows", "hash", "phishing", "legitimate"):
        if (written.get(key) or 0) != (reread.get(key) or 0):
            raise RuntimeError(f"{name} at {path} does not match the rows produced ({key}: {written} vs {reread})")
    log.info("%s written to %s: %s rows, %s phishing, %s legitimate", name, path, reread["rows"], reread["phishing"], reread["legitimate"])
    return back


def build_corpus(
    spark: SparkSession,
    mail: DataFrame,
    feed: DataFrame | None = None,
    hub: DataFrame | None = None,
    path: str | None = None,
) -> DataFrame:
    """The training corpus: first non-empty tier, one row per text, written and reread."""
    rows = first_nonempty_tier(mail, feed, hub)
    return write_verified(spark, dedup_corpus(rows), "corpus", path)
