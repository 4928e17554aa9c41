"""Documents that contain passages of benchmark items, found with built-in Spark functions only.

An item is cut into windows of consecutive words. As a whole window must occur, one
prefix token is enough to find it: the word of the window that is rarest in the documents.
Positions of these words give candidates, which are checked word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailrisk.llm.storage import Workspace

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z as a-z."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), BREAKS), "")


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """Every window of each item: item_id, window (its words joined by blanks), length."""
    split = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    split = split.withColumn("length", F.least(F.size("words"), F.lit(width)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    return split.select("item_id", "words", "length", starts.alias("start")).select(
        "item_id", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("window"), "length").distinct()


def exact_matches(documents: DataFrame, windows: DataFrame, space: Workspace) -> DataFrame:
    """The documents as structs ``row``, with n_words and the windows that occur: exact, an array of start, length, window.

    Whole texts are shuffled once at most, and as texts, which are smaller than arrays of their words.
    """
    texts = documents.select("doc_id", words(F.col("text")).alias("words"))
    parts = windows.select("window", "length").distinct().select("window", "length", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    vocabulary = space.store(parts.select("word").distinct())
    frequency = space.store(texts.select(F.explode("words").alias("word")).join(vocabulary, "word").groupBy("word").count())
    rarest = F.min_by(F.struct("word", "offset"), F.struct(F.coalesce("count", F.lit(0)), "word", "offset"))
    prefixes = space.store(parts.join(frequency, "word", "left").groupBy("window", "length").agg(rarest.alias("token")).select(
        "window", "length", F.col("token.word").alias("word"), F.col("token.offset").alias("offset")))
    tokens = space.store(prefixes.select("word").distinct())
    found = texts.where("doc_id is not null").select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word")).join(tokens, "word")
    fits = (F.col("at") >= F.col("offset")) & (F.col("at") - F.col("offset") + F.col("length") <= F.col("n_words"))
    candidates = found.join(prefixes, "word").where(fits).select("doc_id", (F.col("at") - F.col("offset")).alias("start"), "length", "window")
    candidates = candidates.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "window")).alias("candidates"))
    joined = documents.select(F.struct("*").alias("row")).join(candidates, F.col("row.doc_id") == F.col("doc_id"), "left")

    def compare(split: Column) -> Column:
        exact = F.filter("candidates", lambda c: F.array_join(F.slice(split, c["start"] + 1, c["length"]), " ") == c["window"])
        return F.struct(F.size(split).alias("n_words"), F.coalesce(exact, F.array()).alias("exact"))

    # As an argument of a lambda, the words are split once a text and not once a candidate.
    return joined.select("row", F.transform(F.array(words(F.col("row.text"))), compare)[0].alias("found")).select("row", "found.n_words", "found.exact")


def without_contaminated(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Leave out the documents in which ``contaminated_spans`` finds a span; the others keep all columns, as do those with a null doc_id."""
    space = Workspace(documents.sparkSession, "decontamination")
    found = exact_matches(documents, space.store(item_windows(items, width)), space)
    return found.where(F.size("exact") == 0).select("row.*")


def contaminated_spans(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Find all occurrences of item windows of ``width`` words in whole documents.

    Returns doc_id, n_words, and spans: an array of start (counted from 0), length and
    item_ids. An item of fewer words is one window. Null or wordless texts and items match nothing, and items
    with a null item_id are left out. Documents with a null doc_id match nothing. A repeated doc_id must belong to copies of one text.
    """
    space = Workspace(documents.sparkSession, "decontamination")
    windows = space.store(item_windows(items, width))
    checked = space.store(exact_matches(documents.select("doc_id", "text"), windows, space).select("row.doc_id", "n_words", "exact"))
    owners = windows.groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    spans = checked.select("doc_id", F.explode("exact").alias("span")).select("doc_id", "span.*").distinct().join(owners, "window")
    spans = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length", "item_ids"))).alias("spans"))
    empty = F.array().cast("array<struct<start:int,length:int,item_ids:array<bigint>>>")
    out = space.store(checked.select("doc_id", "n_words").join(spans, "doc_id", "left").withColumn("spans", F.coalesce("spans", empty)))
    space.clear(out)
    return out
