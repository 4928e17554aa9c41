"""How filters of a corpus interact: what each one removes in every order of them.

Four filters judge a text by itself. The last one removes texts that a smaller doc_id has too. For
that, a counting Bloom filter over all texts goes first: a text with a cell that only it has touched
is unique. Only the others are grouped by full text. The filters that each document fails are
bits of a number, and one count per number says all there is to know about every order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.storage import Workspace

FILTERS = "ABCDE"
WHITE_SPACE = r"[ \t-\r]+"
# Each bucket of the Bloom filter has 32,768 cells, which Spark stores as one bitmap.
CELLS = 1 << 15
CELLS_PER_TEXT = 16
MOST_BUCKETS = 1 << 16


def own_failures(text: Column) -> list[Column]:
    """Few words; few different words; many capitals; symbols. A null text is empty."""
    words = F.col("words")
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def cells(buckets: int) -> list[Column]:
    """A text's bucket and its two cells there, from ``fingerprint``."""
    return [F.pmod("fingerprint", F.lit(buckets)).alias("bucket"),
            F.array_distinct(F.array(*(F.pmod(F.xxhash64("fingerprint", F.lit(k)), F.lit(CELLS)) for k in (1, 2)))).alias("cells")]


def possible_repeats(texts: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose cells have all been touched more than once; ``touched`` has a bitmap for each bucket."""
    cell = "(conv(hex(substring(bits, cast(c DIV 8 AS INT) + 1, 1)), 16, 10) >> cast(c % 8 AS INT)) & 1 = 1"
    return texts.join(F.broadcast(touched), "bucket").where(F.expr(f"forall(cells, c -> {cell})")).drop("bits")


def counting_filter(fingerprints: DataFrame, buckets: int) -> DataFrame:
    """Cells that more than one text has touched, as a bitmap for each bucket: bucket, bits."""
    counts = fingerprints.select(*cells(buckets)).select("bucket", F.explode("cells").alias("cell")).groupBy("bucket", "cell").count()
    return counts.where("count > 1").groupBy("bucket").agg(F.bitmap_construct_agg("cell").alias("bits"))


def failed_filters(documents: DataFrame, space: Workspace) -> DataFrame:
    """Filters that each document fails, as bits from A = 1 to E = 16: doc_id, part, failed.

    ``part`` is the language, empty for null. A document without an id is no copy of another one and
    none of it. Rows that repeat an id and a text are judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    judged = read.withColumn("words", F.filter(F.split("text", WHITE_SPACE), lambda word: word != ""))
    own = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(own_failures(F.col("text")))), F.lit(0))
    flags = space.store(judged.select("doc_id", "part", F.xxhash64("text").alias("fingerprint"), own.alias("failed")))
    # 64 K buckets are 256 MB. Beyond 134 million documents cells fill up: fewer unique texts are told apart early, with the same result.
    buckets = min(MOST_BUCKETS, 1 + flags.count() * CELLS_PER_TEXT // CELLS)
    touched = space.store(counting_filter(flags.select("fingerprint"), buckets))
    repeats = possible_repeats(read.select("doc_id", "text", F.xxhash64("text").alias("fingerprint")).select("*", *cells(buckets)), touched)
    first = repeats.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("fingerprint"), F.lit(True).alias("first")).where("doc_id is not null")
    doubtful = possible_repeats(flags.select("*", *cells(buckets)), touched).where("doc_id is not null").select("doc_id", "fingerprint").distinct()
    copies = doubtful.join(first, ["doc_id", "fingerprint"], "left_anti").withColumn("copy", F.lit(16))
    return flags.join(copies, ["doc_id", "fingerprint"], "left").select("doc_id", "part", (F.col("failed") + F.coalesce("copy", F.lit(0))).alias("failed"))


def filter_interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order of the filters, by part.

    ``failures`` is a result of ``failed_filters``; ``labels`` marks documents by quality and toxic, and
    of several rows of a doc_id one suffices to mark it. One row per part, filter_order and step: kept, removed, redundant (removed
    before), unique_fails (failing this filter alone), good_lost, toxic_lost, and shapley, which sums up what the
    filter removes in all orders.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    counts = failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    # 32 counts at most for each part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = parts.select("part", "counts", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(letters: str) -> Column:
        return sum((F.when(F.expr(f"contains({letters}, '{letter}')"), 1 << k).otherwise(0) for k, letter in enumerate(FILTERS)), F.lit(0))

    steps = steps.withColumn("own", bits("substring(filter_order, step, 1)")).withColumn("earlier", bits("substring(filter_order, 1, step - 1)"))

    def total(column: str, condition: str, times: str = "1") -> Column:
        return F.expr(f"aggregate(filter(counts, c -> {condition}), 0L, (sum, c) -> sum + c.{column} * {times})")

    removed = "c.failed & own > 0 AND c.failed & earlier = 0"
    return steps.select(
        "part", "filter_order", "step", total("n", "c.failed & (own | earlier) = 0").alias("kept"), total("n", removed).alias("removed"),
        total("n", "c.failed & own > 0 AND c.failed & earlier > 0").alias("redundant"), total("n", "c.failed = own").alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"),
        # Of the filters that a text fails, each comes first in the same share of the 120 orders.
        total("n", "c.failed & own > 0", "(120 DIV bit_count(c.failed))").alias("shapley"))
