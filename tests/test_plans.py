"""Plan shapes that matter at scale: pruned scans, pushed filters, no row-at-a-time Python."""

from mailrisk.plans import link_jobs, score_jobs, signal_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wording_signals_read_only_the_text_columns(spark, sf001):
    plan = plan_of(signal_jobs.text_features(spark, sf001))
    assert "ReadSchema: struct<msg_id:bigint,subject:string,body:string>" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_model_filter_reaches_the_score_log_scan(spark, sf001):
    plan = plan_of(score_jobs.stage1_screen(spark, sf001))
    assert "EqualTo(model,stage1_v3)" in plan


def test_link_roll_up_uses_only_the_batched_similarity_udf(spark, sf001):
    plan = plan_of(link_jobs.url_features(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") >= 1


def test_score_metrics_aggregate_before_sorting(spark, sf001):
    plan = plan_of(score_jobs.roc_auc(spark, sf001))
    assert "HashAggregate" in plan and "Window" in plan


def test_texts_are_not_shuffled_for_signals(spark, sf001):
    for job in (signal_jobs.text_features, signal_jobs.content_guards, link_jobs.tld_risk):
        tree = plan_of(job(spark, sf001))
        shuffled = tree[:tree.index("Exchange hashpartitioning")].splitlines()[-1] + tree[tree.index("Exchange hashpartitioning"):].splitlines()[0]
        assert "msg_id" in shuffled and "subject" not in shuffled and "body" not in shuffled
        assert tree.count("Exchange hashpartitioning") == 1
