"""Corpus jobs: landed tables to labelled rows, deduplicated corpus and profiles.

Each job takes a session and the folder holding the landed tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import labels as lab
from mailrisk.operators import corpus as C
from mailrisk.operators import profile as P
from mailrisk.sources import read_table
from mailrisk.sources.tables import SCHEMAS, table_path


def scan_csv_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Landed corpus rows: composed, cut, cleaned text with mapped labels; copies kept."""
    return C.csv_corpus_rows(read_table(spark, folder, "mail_raw"))


def scan_json_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Hub JSON records as labelled texts; lines that are not JSON objects are left out."""
    return C.json_corpus_rows(read_table(spark, folder, "hub_lines"))


def scan_raw_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed table normalised to (origin, record_id, text, label) by column names.

    A table that cannot be read, or that lacks a text or a label column, is reported in the log and skipped.
    """
    out = spark.createDataFrame([], "origin STRING, record_id BIGINT, text STRING, label INT")
    for name, key in (("mail_raw", "msg_id"), ("mail_feed", "row_index")):
        try:
            rows = spark.read.parquet(table_path(folder, name))
        except PySparkException as error:
            C.log.warning("skipping %s, which cannot be read: %s", name, error)
            continue
        if name == "mail_raw":
            rows = C.landed_mail(rows, key, *filter(None, C.schema_choice(rows)))
        part = C.normalized_rows(rows, name, key)
        out = out if part is None else out.unionByName(part)
    return out


def normalize_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed table: the chosen text and label columns and whether it is usable."""
    rows = []
    for name in SCHEMAS:
        cols = spark.read.parquet(table_path(folder, name)).columns
        text_col = lab.pick_column(cols, lab.TEXT_CANDIDATES)
        label_col = lab.pick_column(cols, lab.LABEL_CANDIDATES)
        rows.append((name, text_col, label_col, text_col is not None and label_col is not None))
    return spark.createDataFrame(rows, "table_name STRING, text_column STRING, label_column STRING, accepted BOOLEAN")


def map_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw label value of the landed sources and what it maps to."""
    mail = C.landed_mail(read_table(spark, folder, "mail_raw"), "msg_id", "label").select(
        F.lit("mail_raw").alias("origin"),
        F.when(F.col("label").isNull(), F.lit("null")).otherwise(F.lit("integer")).alias("raw_type"),
        F.col("label").cast("string").alias("raw_value"),
        lab.label_from_number(F.col("label")).alias("label"),
    )
    feed = read_table(spark, folder, "mail_feed").select(
        F.lit("mail_feed").alias("origin"),
        F.when(F.col("target").isNull(), F.lit("null")).otherwise(F.lit("string")).alias("raw_type"),
        F.col("target").alias("raw_value"),
        lab.label_from_word(F.col("target")).alias("label"),
    )
    parsed = C.parsed_hub_lines(read_table(spark, folder, "hub_lines")).where("valid")
    t = F.expr("schema_of_variant(variant_get(v, '$.label'))")
    numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    raw_type = (
        F.when(t.isNull() | (t == "VOID") | (t == "NULL"), F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(numeric, F.lit("number"))
        .when(t == "STRING", F.lit("string"))
        .otherwise(F.lower(t))
    )
    value = (
        F.when(t == "STRING", F.expr("try_variant_get(v, '$.label', 'string')"))
        .when(t == "BOOLEAN", F.expr("cast(try_variant_get(v, '$.label', 'boolean') as string)"))
        .when(numeric, F.expr("cast(variant_get(v, '$.label') as string)"))
    )
    hub = parsed.select(
        F.lit("hub_lines").alias("origin"), raw_type.alias("raw_type"), value.alias("raw_value"), C.hub_label(t, None).alias("label")
    )
    rows = mail.unionByName(feed).unionByName(hub)
    return rows.groupBy("origin", "raw_type", "raw_value").agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("n"))


def compose_text(spark: SparkSession, folder: str) -> DataFrame:
    """Subject and body composed, cut to 20,000 code points, then cleaned."""
    rows = C.with_composed(C.landed_mail(read_table(spark, folder, "mail_raw"), "msg_id", "subject", "body"))
    return rows.select(
        "msg_id", "text", F.length("text").alias("n_chars"), (F.length("raw") > C.COMPOSE_LIMIT).alias("truncated")
    )


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned body of each landed mail."""
    from mailrisk.functions.text import with_clean_text

    rows = with_clean_text(C.landed_mail(read_table(spark, folder, "mail_raw"), "msg_id", "body"), "body", "text")
    return rows.select("msg_id", "text", F.length("text").alias("n_chars"))


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of HTML bodies; plain-text bodies unchanged."""
    from mailrisk.functions.text import has_markup, with_visible_text

    mail = C.landed_mail(read_table(spark, folder, "mail_raw"), "msg_id", "body").where("body IS NOT NULL")
    out = with_visible_text(mail.withColumn("has_markup", has_markup(F.col("body"))), "body", "visible")
    return out.select("msg_id", "has_markup", "visible")


def quarantine_invalid_mail(spark: SparkSession, folder: str) -> DataFrame:
    """Landed mail the corpus drops, with the reason, written to its own table."""
    rows = C.quarantined_rows(read_table(spark, folder, "mail_raw"))
    from mailrisk.session import new_work_path

    path = new_work_path(spark, "quarantine")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised rows of all landed sources with a source rank; every copy kept."""
    return C.union_sources(
        read_table(spark, folder, "mail_raw"), read_table(spark, folder, "mail_feed"), read_table(spark, folder, "hub_lines")
    )


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exact text across the sources: first by source rank and record id."""
    return C.dedup_keep_first(union_sources(spark, folder))


def duplicate_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that carry both labels, and the label the corpus keeps."""
    return C.duplicate_label_conflicts(union_sources(spark, folder))


def build_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated training corpus, written as a table and reread."""
    return C.build_corpus(
        spark,
        read_table(spark, folder, "mail_raw"),
        read_table(spark, folder, "mail_feed"),
        read_table(spark, folder, "hub_lines"),
    )


def corpus_from_mail(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus of the mail tier alone, deduplicated but not written."""
    return C.dedup_corpus(C.csv_corpus_rows(read_table(spark, folder, "mail_raw")))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows by class per source plus an overall row (source null)."""
    return P.class_counts(corpus_from_mail(spark, folder))


def labelled_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed mail with a non-null mapped label and its composed text, before deduplication."""
    rows = C.with_composed(
        C.landed_mail(read_table(spark, folder, "mail_raw"), "msg_id", "source_file", "subject", "body", "label")
    )
    return rows.select("msg_id", "source_file", "text", lab.label_from_number(F.col("label")).alias("label")).where(
        "label IS NOT NULL"
    )


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Class shares, mean length, duplicates and empties of labelled landed mail."""
    return P.profile(labelled_landed_rows(spark, folder))


def corpus_solidity(spark: SparkSession, folder: str) -> DataFrame:
    """Five sub-scores, a total out of 100 and a band for the labelled landed mail, also written as JSON."""
    from mailrisk.plans.score_jobs import write_json_report

    out = P.solidity(corpus_profile(spark, folder))
    write_json_report(spark, "corpus_solidity", out.first().asDict())
    return out


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and solidity of each landed corpus file on its own."""
    p = P.profile(labelled_landed_rows(spark, folder), ["source_file"])
    total_score, band = P.solidity_columns(p)[-2:]
    return p.select("source_file", "total", "pct_phish", "avg_len", "dup_ratio", "empty_ratio", total_score, band)


def signal_bias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon phrase, how many legitimate and phishing corpus rows contain it."""
    return P.signal_bias(spark, corpus_from_mail(spark, folder))
