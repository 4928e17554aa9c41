"""Audits of the text model on small mail tables that are made up for the tests."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from mailrisk.operators import models as ML
from mailrisk.session import new_work_path
from mailrisk.sources.tables import SCHEMAS


def folder_with(spark, rows):
    folder = new_work_path(spark, "test-tables")
    for name, part in {"mail_raw": rows, "suffix_rules": [("com", "ICANN")], "brand_list": [("paydexa", "www.paydexa.com", "global")]}.items():
        spark.createDataFrame(part, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def mail(i, phish, landed):
    words = ("verify account urgent" if phish else "meeting notes lunch") + f" item{i % 5} id{i}"
    return (i, "a.csv", None, None, None, landed, "Hello", words, int(phish), 0)


def test_reasons_add_up_to_the_score(spark):
    table = spark.createDataFrame([("bank", 3, [1.5]), ("alert", 2, [2.0]), ("hello", 7, [-1.0]), ("zebra", 2, [2.0])], "term string, df long, coefficients array<double>")
    model = ML.TextModel(table, 9, [0.25], [])
    docs = spark.createDataFrame([(1, "hello bank alert zebra"), (2, "hello"), (3, "other")], "email_id long, text string")
    found = {r.email_id: r for r in model.reasons(docs, most=2).collect()}
    assert found[1].terms == ["alert", "zebra"] and found[2].terms == found[3].terms == []
    every = {r.email_id: r for r in model.reasons(docs, most=9).collect()}[1]
    weights = {r.term: r.raw for r in model.weigh(docs).where(F.col("email_id") == 1).collect() if r.raw}
    hello = -weights["hello"] / math.sqrt(sum(w * w for w in weights.values()))
    assert math.log(every.raw_score / (1 - every.raw_score)) == pytest.approx(sum(every.contributions) + hello + 0.25)
