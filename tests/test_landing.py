"""Outcomes of landed rows on small tables, made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from mailrisk.plans import corpus_jobs, landing_jobs
from mailrisk.session import new_work_path
from mailrisk.sources.tables import SCHEMAS


def landed(i, source, body, label):
    return (i, source, None, None, None, None, None, body, label, None)


def write(spark, **tables):
    folder = new_work_path(spark, "test-tables")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


MAIL = [
    landed(1, "a.csv", "first text", 0), landed(1, "a.csv", "first text", 0), landed(1, "a.csv", "first text", 0),
    landed(2, "b.csv", "first   text", 1), landed(3, "b.csv", "  ", 1), landed(4, "b.csv", None, None), landed(5, "b.csv", "other text", 1),
]
FEED = [(1, "first text", "spam"), (2, "feed text", "ham"), (3, "feed text", "unknown"), (4, None, "spam")]
# The third payload is cut off on purpose.
HUB = [(1, json.dumps({"text": "feed text", "label": 1})), (2, json.dumps({"text": "hub text", "label": "spam"})), (3, '{"text": "hub'), (4, json.dumps({"text": "x"})), (5, "[1]")]


def outcomes(rows):
    return {(r.origin, r.source, r.outcome): r.n for r in rows.collect()}


def test_every_landed_row_has_the_first_outcome_that_applies(spark):
    found = outcomes(landing_jobs.landing_reconciliation(spark, write(spark, mail_raw=MAIL, mail_feed=FEED, hub_lines=HUB)))
    assert found == {
        ("mail_raw", "a.csv", "relanded"): 2, ("mail_raw", "a.csv", "kept"): 1, ("mail_raw", "b.csv", "duplicate"): 1, ("mail_raw", "b.csv", "no_text"): 1,
        ("mail_raw", "b.csv", "no_label"): 1, ("mail_raw", "b.csv", "kept"): 1,
        ("mail_feed", "mail_feed", "duplicate"): 1, ("mail_feed", "mail_feed", "kept"): 1, ("mail_feed", "mail_feed", "no_label"): 1, ("mail_feed", "mail_feed", "no_text"): 1,
        ("hub_lines", "hub_lines", "duplicate"): 1, ("hub_lines", "hub_lines", "kept"): 1, ("hub_lines", "hub_lines", "invalid_json"): 2, ("hub_lines", "hub_lines", "no_label"): 1,
    }


def test_missing_and_empty_tables_are_left_out(spark, caplog):
    found = outcomes(landing_jobs.landing_reconciliation(spark, write(spark, mail_raw=[], hub_lines=HUB[1:3])))
    assert found == {("hub_lines", "hub_lines", "kept"): 1, ("hub_lines", "hub_lines", "invalid_json"): 1}
    assert "skipping mail_feed" in caplog.text


def test_kept_rows_are_those_of_the_deduplicated_corpus(spark, sf001):
    found = landing_jobs.landing_reconciliation(spark, sf001).where("outcome = 'kept'").groupBy("origin").agg(F.sum("n").alias("n"))
    kept = corpus_jobs.dedup_keep_first(spark, sf001).groupBy("origin").count()
    assert {r.origin: r.n for r in found.collect()} == {r.origin: r["count"] for r in kept.collect()}


@pytest.mark.parametrize("table", ["mail_raw", "mail_feed", "hub_lines"])
def test_outcomes_add_up_to_the_landed_rows(spark, sf001, table):
    found = landing_jobs.landing_reconciliation(spark, sf001).where(F.col("origin") == table).agg(F.sum("n")).first()[0]
    assert found == spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).count()
