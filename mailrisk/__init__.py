"""mailrisk: phishing-mail analytics on Spark.

Loads, cleans, deduplicates and profiles labelled mail; extracts link and wording
signals in English and French; augments training data; trains, calibrates and
evaluates a three-model cascade with Spark ML; and scores tables or streams of
messages with a risk score, a verdict and readable reasons.

Layout:
    sources/    readers for landed tables with explicit schemas
    functions/  Column -> Column signal and cleaning expressions
    operators/  DataFrame -> DataFrame table operators (corpus, links, metrics, models)
    plans/      ready-made jobs of the form job(spark, folder) -> DataFrame
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
