"""Ready jobs over the tables of a folder: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm import decontamination, embeddings, filter_audit, language_model, lines, middle, near_duplicates, packing, passages, quality, token_counts, toxicity, url_filters
from mailrisk.llm.storage import Workspace
from mailrisk.session import new_work_path
from mailrisk.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = toxicity.train(documents, table(spark, folder, "labels").where(~held_out()))
    return toxicity.score_texts(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "weight", "length")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a checksum of each document after lines found in ten documents or more are dropped."""
    kept = lines.dedup_lines(table(spark, folder, "documents"), new_work_path(spark, "line-runs"), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one document kept of each."""
    found = near_duplicates.near_duplicates(table(spark, folder, "documents"))
    return found.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    found = decontamination.contaminated_spans(table(spark, folder, "documents"), table(spark, folder, "benchmark"), width=10)
    hit = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["item_ids"].cast("array<string>")))))
    return found.select("doc_id", F.col("n_words").cast("long"), F.size(hit).cast("long").alias("n_hit"), items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2,048 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from good and unlabelled documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = quality.train(documents, table(spark, folder, "labels").where(~held_out()))
    return quality.score_texts(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for sites and, where none fits, by words in its host."""
    rules = [url_filters.site_rule("allow", "org"), url_filters.site_rule("block", "example.org", "/es/"), url_filters.site_rule("block", "example.org", "/en/1"),
             url_filters.site_rule("allow", "com", "/fr/"), url_filters.site_rule("block", "com", "/de/"), *(url_filters.word_rule("block", word) for word in url_filters.SPAM_WORDS)]
    return url_filters.filter_urls(table(spark, folder, "pages"), url_filters.rule_table(spark, rules))


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source and language, after all documents are committed as one batch of inserts."""
    totals = token_counts.TokenTotals(spark, new_work_path(spark, "token-totals"))
    inserts = table(spark, folder, "documents").withColumn("sign", F.lit(1))
    totals.commit("documents", token_counts.signed_counts(inserts, "word_bpe_49k", tokenizer_path("word_bpe_49k.json")))
    return totals.totals()


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each embedding under links of cosine 0.9 or more, and the one kept of each group."""
    found = embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"), least=0.9)
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that documents share, each with the other texts that have it."""
    return passages.repeated_passages(table(spark, folder, "documents"), words=50)


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, form and checksums of each document after it is rearranged for fill-in-the-middle training."""
    frames = middle.store_frames(table(spark, folder, "documents"), new_work_path(spark, "text-frames"))
    return middle.digests(middle.rearrange(frames))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under models of bytes and of words, learned from four fifths of them."""
    other = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = language_model.score_texts(table(spark, folder, "documents"), ~other)
    return scores.select("doc_id", other.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of the filters."""
    failures = filter_audit.failed_filters(table(spark, folder, "documents"), Workspace(spark, "filter-audit"))
    return filter_audit.filter_interactions(failures, table(spark, folder, "labels"))
