"""File sources and sinks: multi-line CSV round trip, message folders, raw folders."""

import os
import tempfile

from pyspark.sql import functions as F

from mailrisk.operators import corpus as C
from mailrisk.sources import files


def test_csv_corpus_round_trip_keeps_multiline_quoted_text(spark):
    rows = [(1, "a.csv", 'Line one\nline two, "quoted"', 1), (2, "a.csv", "plain", 0)]
    df = spark.createDataFrame(rows, "email_id BIGINT, source STRING, text STRING, label INT")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "corpus")
    files.write_corpus(df.coalesce(1), path, fmt="csv")
    back = spark.read.options(**files.CSV_OPTIONS).schema("email_id BIGINT, source STRING, text STRING, label INT").csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_read_mail_csv_skips_files_without_label(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up corpus files for the test.
    with open(os.path.join(folder, "good.csv"), "w") as f:
        f.write('subject,body,label\nHi,"multi\nline body",1\nYo,short,0\n')
    with open(os.path.join(folder, "nolabel.csv"), "w") as f:
        f.write("subject,body\nA,B\n")
    df = files.read_mail_csv(spark, [os.path.join(folder, n) for n in ("good.csv", "nolabel.csv")])
    out = sorted((r.subject, r.body, r.label) for r in df.collect())
    assert out == [("Hi", "multi\nline body", "1"), ("Yo", "short", "0")]
    mail = df.withColumn("msg_id", F.monotonically_increasing_id()).withColumn("label", F.col("label").cast("int"))
    assert {r.text for r in C.csv_corpus_rows(mail).collect()} == {"Hi multi line body", "Yo short"}


def test_scan_folder_lists_csv_then_parquet(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    with open(os.path.join(folder, "z.csv"), "w") as f:
        f.write("text,label\nhello world,spam\n")
    spark.createDataFrame([("x", 1)], "`Email Text` STRING, `Email Type` INT").write.parquet(os.path.join(folder, "a.parquet"))
    names = [n for n, _ in files.scan_folder(spark, folder)]
    assert names == ["z.csv", "a.parquet"]
