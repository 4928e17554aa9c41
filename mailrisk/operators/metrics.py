"""Evaluation over any (label, score) table: confusion counts, threshold metrics, AUC.

Every operator aggregates first: counts per (group, score, label) are the only
rows that move, so a score log of billions of rows shrinks to at most one row per
distinct score before any ordering. Running sums over scores are done in two
levels (fixed score buckets, then scores inside a bucket), so no single task
holds all distinct scores of a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLDS = (0.35, 0.50, 0.60)
SCORE_BUCKETS = 4096


def latest_scores(log: DataFrame) -> DataFrame:
    """Current score per (msg_id, model): latest scored_at, then highest score, nulls last."""
    key = F.struct(F.col("scored_at"), F.col("score").isNotNull(), F.col("score"))
    best = F.max_by(F.struct("scored_at", "score"), key)
    return log.groupBy("msg_id", "model").agg(best.alias("b")).select("msg_id", "model", "b.scored_at", "b.score")


def scored_pairs(latest: DataFrame, mail_labels: DataFrame, extra=()) -> DataFrame:
    """(model, label, score, extra...) for latest non-null scores of mail with a label."""
    scored = latest.where(F.col("score").isNotNull()).select("msg_id", "model", "score")
    return scored.join(mail_labels.select("msg_id", "label", *extra), "msg_id").where(F.col("label").isNotNull())


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def confusion_counts(pairs: DataFrame, group_cols, threshold: Column) -> DataFrame:
    """tp, fp, fn, tn per group at ``score >= threshold``."""
    pred = F.col("score") >= threshold
    y = F.col("label") == 1
    return pairs.groupBy(*group_cols).agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(~pred & ~y).alias("tn"),
    )


def metric_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> list:
    tp, fp, fn, tn = F.col(tp), F.col(fp), F.col(fn), F.col(tn)
    n = tp + fp + fn + tn
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    return [
        n.alias("n"),
        _div(tp + tn, n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _div(2 * precision * recall, precision + recall).alias("f1"),
    ]


def confusion_matrix(pairs: DataFrame, threshold: Column) -> DataFrame:
    """Zero-filled 2x2 cells per model: rows actual, columns predicted."""
    c = confusion_counts(pairs, ["model"], threshold)
    cells = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    return c.select("model", F.expr(cells)).select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")
    )


def threshold_metrics(pairs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Accuracy, precision, recall and F1 per model at each threshold (score >= t is positive)."""
    y = F.col("label") == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col("score") >= F.lit(t)
        aggs += [
            F.count_if(pred & y).alias(f"tp{i}"),
            F.count_if(pred & ~y).alias(f"fp{i}"),
            F.count_if(~pred & y).alias(f"fn{i}"),
            F.count_if(~pred & ~y).alias(f"tn{i}"),
        ]
    c = pairs.groupBy("model").agg(*aggs)
    rows = ", ".join(f"{t}D, tp{i}, fp{i}, fn{i}, tn{i}" for i, t in enumerate(thresholds))
    long = c.select("model", F.expr(f"stack({len(thresholds)}, {rows}) AS (threshold, tp, fp, fn, tn)"))
    return long.select("model", F.col("threshold").cast("double"), *metric_columns())


def classification_report(pairs: DataFrame, threshold: Column) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    c = confusion_counts(pairs, ["model"], threshold)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _div(2 * p1 * r1, p1 + r1), _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    w = c.select(
        "model",
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        n.alias("n"),
    )
    rows = (
        "stack(4, "
        "'0', p0, r0, f0, s0, "
        "'1', p1, r1, f1, s1, "
        "'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, "
        "'weighted avg', CASE WHEN n > 0 THEN (p0 * s0 + p1 * s1) / n ELSE 0D END, "
        "CASE WHEN n > 0 THEN (r0 * s0 + r1 * s1) / n ELSE 0D END, "
        "CASE WHEN n > 0 THEN (f0 * s0 + f1 * s1) / n ELSE 0D END, n"
        ") AS (row_name, precision, recall, f1, support)"
    )
    return w.select("model", F.expr(rows)).select(
        "model", "row_name", F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("f1").cast("double"), F.col("support").cast("long"),
    )


def score_counts(pairs: DataFrame, group_cols) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return pairs.groupBy(*group_cols, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def with_running_counts(counts: DataFrame, group_cols, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add pos_below, neg_below (strictly lower scores) and group totals to score counts.

    Scores are placed in ``buckets`` fixed ranges by rank of their bucket; the
    running sum is taken over bucket totals (at most ``buckets`` rows per group),
    then inside each bucket over its own distinct scores.
    """
    g = list(group_cols)
    span = counts.groupBy(*g).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    lo, width = F.col("_lo"), F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor((F.col("score") - lo) / width * buckets), F.lit(buckets - 1))).otherwise(F.lit(0))
    with_b = counts.join(span, g)
    with_b = with_b.withColumn("_b", b.cast("int")).drop("_lo", "_hi")
    per_bucket = with_b.groupBy(*g, "_b").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *g, "_b",
        F.coalesce(F.sum("bpos").over(wb), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("bneg").over(wb), F.lit(0)).alias("off_neg"),
        F.sum("bpos").over(Window.partitionBy(*g)).alias("total_pos"),
        F.sum("bneg").over(Window.partitionBy(*g)).alias("total_neg"),
    )
    ws = Window.partitionBy(*g, "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    inner = with_b.select(
        "*",
        F.coalesce(F.sum("pos").over(ws), F.lit(0)).alias("in_pos"),
        F.coalesce(F.sum("neg").over(ws), F.lit(0)).alias("in_neg"),
    )
    out = inner.join(offsets, [*g, "_b"])
    return out.select(
        *g, "score", "pos", "neg",
        (F.col("off_pos") + F.col("in_pos")).alias("pos_below"),
        (F.col("off_neg") + F.col("in_neg")).alias("neg_below"),
        "total_pos", "total_neg",
    )


def roc_auc(pairs: DataFrame, group_cols=("model",)) -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ordered right, ties half."""
    g = list(group_cols)
    run = with_running_counts(score_counts(pairs, g), g)
    contrib = F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))
    agg = run.groupBy(*g).agg(
        F.sum(contrib).alias("_num"), F.first("total_pos").alias("n_pos"), F.first("total_neg").alias("n_neg")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / F.col("n_pos").cast("double") / F.col("n_neg"))
    return agg.select(*g, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def histogram_auc(pairs: DataFrame, bins: int = 10000) -> DataFrame:
    """ROC AUC per model from a fixed histogram of scores in [0, 1] (bounded memory).

    Pairs in the same bin count one half, so the error is at most the share of
    (positive, negative) pairs that share a bin.
    """
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = pairs.groupBy("model", b.alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    run = with_running_counts(hist, ["model"])
    contrib = F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))
    agg = run.groupBy("model").agg(F.sum(contrib).alias("_num"), F.first("total_pos").alias("p"), F.first("total_neg").alias("q"))
    return agg.select("model", F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("_num") / F.col("p").cast("double") / F.col("q")).alias("auc"))


def recall_threshold(pairs: DataFrame, target: float = 0.95) -> DataFrame:
    """Per model: the largest distinct score t with recall(score >= t) >= target, and metrics there."""
    run = with_running_counts(score_counts(pairs, ["model"]), ["model"])
    pos_at_or_above = F.col("total_pos") - F.col("pos_below")
    ok = run.where((F.col("total_pos") > 0) & (pos_at_or_above >= F.lit(target) * F.col("total_pos")))
    best = ok.groupBy("model").agg(F.max("score").alias("threshold"))
    models = pairs.select("model").distinct()
    chosen = models.join(best, "model", "left")
    joined = pairs.join(chosen, "model")
    pred = F.col("threshold").isNotNull() & (F.col("score") >= F.col("threshold"))
    y = F.col("label") == 1
    c = joined.groupBy("model").agg(
        F.first("threshold", ignorenulls=True).alias("threshold"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"),
    )
    m = metric_columns()
    return c.select("model", "threshold", m[2], m[3], m[4])


def brier(pairs: DataFrame) -> DataFrame:
    y = F.col("label") == 1
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier"),
        _div(F.count_if(y & (F.col("score") >= 0.35)), F.count_if(y)).alias("recall_at_035"),
    )
