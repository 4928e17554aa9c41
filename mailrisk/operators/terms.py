"""Term features: unigram and bigram counts, a capped vocabulary and TF-IDF weights.

Tokens are maximal runs of two or more word characters of the lower-cased text
(accents kept); English stop words are removed before bigrams are formed. The
vocabulary keeps terms found in at least two documents, the most frequent first,
capped at 50,000, so it is a bounded table and is broadcast to weight documents.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailrisk.functions.sql import in_list, lit

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_TERMS = 50_000
MIN_DF = 2


@lru_cache(maxsize=1)
def english_stop_words() -> tuple:
    """The 318-word English stop list, one word per line in the packaged file."""
    path = os.path.join(os.path.dirname(__file__), "..", "functions", "english_stop_words.txt")
    with open(path, encoding="utf-8") as f:
        return tuple(w.strip() for w in f if w.strip())


def term_array_sql(text_col: str, stop_words) -> str:
    """SQL for the array of a text's terms: kept tokens, then adjacent token pairs."""
    tokens = f"regexp_extract_all(lower(coalesce(`{text_col}`, '')), {lit(TOKEN_PATTERN)}, 0)"
    kept = f"filter({tokens}, t -> NOT {in_list('t', stop_words)})"
    return (
        f"transform(array({kept}), k -> concat(k, "
        f"zip_with(slice(k, 1, greatest(size(k) - 1, 0)), slice(k, 2, greatest(size(k) - 1, 0)), (a, b) -> concat(a, ' ', b))))[0]"
    )


def text_ngrams(docs: DataFrame, id_col: str = "email_id", text_col: str = "text", stop_words=None) -> DataFrame:
    """(email_id, term, tf): occurrences of each unigram and bigram per document.

    Texts are shuffled by document, as their terms take several times the room. Later steps by document need no other shuffle.
    """
    stop = english_stop_words() if stop_words is None else tuple(stop_words)
    texts = docs.select(F.col(id_col).alias("email_id"), F.col(text_col).alias("text")).repartition("email_id")
    terms = texts.select("email_id", F.explode(F.expr(term_array_sql("text", stop))).alias("term"))
    return terms.groupBy("email_id", "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))


def term_counts(ngrams: DataFrame, *groups: str) -> DataFrame:
    """(groups, term, df, cf): documents and occurrences of each term. Counts of several groups add up to those of all."""
    return ngrams.groupBy(*groups, "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def top_terms(counts: DataFrame, max_terms: int = MAX_TERMS, min_df: int = MIN_DF) -> DataFrame:
    """(term, df, cf, idx): terms in >= min_df documents, top max_terms by cf then term; idx by term order."""
    top = counts.where(F.col("df") >= min_df).orderBy(F.col("cf").desc(), F.col("term").asc()).limit(max_terms)
    return top.select("term", "df", "cf", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"))


def vocabulary(ngrams: DataFrame, max_terms: int = MAX_TERMS, min_df: int = MIN_DF) -> DataFrame:
    """The most frequent terms of a set of documents, see ``top_terms``."""
    return top_terms(term_counts(ngrams), max_terms, min_df)


def raw_weight(n_docs) -> Column:
    """Weight of a term before documents are normalised, from its columns tf and df."""
    return (1 + F.log(F.col("tf"))) * (F.log((1 + n_docs) / (1 + F.col("df"))) + 1)


def tfidf_weights(ngrams: DataFrame, vocab: DataFrame, n_docs) -> DataFrame:
    """(email_id, term, weight): (1 + ln tf) * (ln((1 + N) / (1 + df)) + 1), L2-normalised per document.

    ``vocab`` is capped at ``MAX_TERMS`` rows, which bounds the broadcast.
    """
    v = F.broadcast(vocab.select("term", "df", "idx"))
    rows = ngrams.join(v, "term").withColumn("raw", raw_weight(F.lit(n_docs)))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("email_id")))
    return rows.select("email_id", "term", "idx", (F.col("raw") / norm).alias("weight"))
