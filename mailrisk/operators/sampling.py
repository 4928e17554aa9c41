"""Seeded, partition-independent splits, folds, class weights and balanced samples.

Every assignment ranks rows inside their class by a seeded hash of the row id.
The rank is computed in two levels: rows fall into fixed hash-range buckets, a
running count over bucket sizes (at most ``BUCKETS`` rows per class) gives each
bucket's offset, and rows are ranked inside their own bucket. No task ever holds
a whole class, and the result does not depend on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
_KEY_BITS = 40


def with_class_rank(df: DataFrame, class_col: str, id_col: str, seed: int) -> DataFrame:
    """Add ``rank`` (0-based) of each row inside its class, ordered by a seeded hash, ties by id."""
    key = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << _KEY_BITS))
    rows = df.withColumn("_key", key).withColumn("_bucket", (F.col("_key") / F.lit((1 << _KEY_BITS) // BUCKETS)).cast("int"))
    sizes = rows.groupBy(class_col, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(class_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(class_col, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(class_col, "_bucket").orderBy("_key", id_col)
    ranked = rows.withColumn("_inner", F.row_number().over(inner) - 1).join(offsets, [class_col, "_bucket"])
    return ranked.withColumn("rank", (F.col("_offset") + F.col("_inner")).cast("long")).drop("_key", "_bucket", "_offset", "_inner")


def class_sizes(df: DataFrame, class_col: str = "label") -> DataFrame:
    return df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_class"))


def stratified_split(corpus: DataFrame, seed: int = 42, test_share: float = 0.2, meta_test_share: float = 0.3) -> DataFrame:
    """(email_id, label, split): per label ceil(0.2 n) held out, of which ceil(0.3 of that) 'meta_test'."""
    ranked = with_class_rank(corpus.select("email_id", "label"), "label", "email_id", seed).join(class_sizes(corpus), "label")
    held = F.ceil(F.col("n_class") * F.lit(test_share))
    meta_test = F.ceil(held * F.lit(meta_test_share))
    split = (
        F.when(F.col("rank") < meta_test, F.lit("meta_test"))
        .when(F.col("rank") < held, F.lit("meta_train"))
        .otherwise(F.lit("train"))
    )
    return ranked.select("email_id", "label", split.alias("split"))


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """(email_id, label, fold): per label, folds hold floor or ceil of n / k rows."""
    ranked = with_class_rank(rows.select("email_id", "label"), "label", "email_id", seed + 1)
    return ranked.select("email_id", "label", F.pmod(F.col("rank"), F.lit(k)).cast("int").alias("fold"))


def class_weights(rows: DataFrame) -> DataFrame:
    """(label, n, weight) with weight = N / (2 N_label), so each class carries half the weight.

    The class table has one row per label, so the window over it is tiny.
    """
    sizes = class_sizes(rows)
    w = Window.partitionBy()
    return sizes.select(
        "label", F.col("n_class").cast("long").alias("n"), (F.sum("n_class").over(w) / (2 * F.col("n_class"))).alias("weight")
    )


def with_weights(rows: DataFrame) -> DataFrame:
    """Add each row's balanced class weight (the class table is two rows, joined by label)."""
    return rows.join(F.broadcast(class_weights(rows).select("label", "weight")), "label")


def balanced_sample(corpus: DataFrame, size: int = 2000, seed: int = 42) -> DataFrame:
    """Up to floor(min(size, N) / 2) seeded rows of each label."""
    n = corpus.count()
    per_class = min(size, n) // 2
    ranked = with_class_rank(corpus.select("email_id", "label", "text"), "label", "email_id", seed)
    return ranked.where(F.col("rank") < per_class).select("email_id", "label", "text")
