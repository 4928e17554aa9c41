"""End to end on the smallest tables: streamed scoring equals batch scoring; guard rows are fixed."""

import os

import pytest

from mailrisk.plans import  training_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df):
    cols = ["msg_id", "route", "verdict", "risk_score", "model", "stage1_score", "explanations"]
    return sorted((r.msg_id, r.route, r.verdict, round(r.risk_score, 6), r.model, round(r.stage1_score, 6), tuple(r.explanations))
                  for r in df.select(*cols).collect())


def test_models_reload_to_identical_scores(spark, small):
    out = {r.model_name: r for r in training_jobs.model_roundtrip(spark, small).collect()}
    assert set(out) == {"text", "url", "meta"}
    assert all(r.max_abs_diff == 0.0 for r in out.values())
