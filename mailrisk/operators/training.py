"""One training run of the whole cascade over a labelled corpus.

Every table that later steps share is written once to the shared work folder and reread: the
split, the link features, the text scores of held-out rows and the meta features. No model learns from
a row of split 'meta_test', and the text and URL models learn from 'train' rows only.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import signals as S
from mailrisk.operators import links as L
from mailrisk.operators import models as ML
from mailrisk.operators import sampling
from mailrisk.session import new_work_path


class CascadeTraining:
    """Trains what is asked for and what that needs, each once. ``corpus`` is a stored table of corpus rows."""

    def __init__(self, spark: SparkSession, corpus: DataFrame, rules, brands: tuple):
        self.spark, self.corpus, self.rules, self.brands = spark, corpus, rules, brands

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        path = new_work_path(self.spark, name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def _saved(self, model, name: str):
        path = new_work_path(self.spark, name)
        model.save(path)
        return type(model).load(self.spark, path)

    @cached_property
    def split(self) -> DataFrame:
        return self._stored(sampling.stratified_split(self.corpus), "split")

    @property
    def rows(self) -> DataFrame:
        return self.corpus.join(self.split.select("email_id", "split"), "email_id")

    @cached_property
    def text(self) -> ML.TextModel:
        train = self.rows.where(F.col("split") == "train")
        return self._saved(ML.fit_text_model(train, sampling.stratified_folds(train)), "text_model")

    @cached_property
    def text_scores(self) -> DataFrame:
        """Raw and calibrated text scores of the held-out rows."""
        held = self.rows.where(F.col("split") != "train")
        return self._stored(self.text.score(held).join(held.select("email_id", "label", "split"), "email_id"), "text_scores")

    @cached_property
    def url_features(self) -> DataFrame:
        """The ten URL fields of each row, from its text, with label, split and source."""
        return self._stored(L.url_features(self.rows, ["email_id"], "text", self.rules, self.brands, carry=("label", "split", "source")), "corpus_url_features")

    @cached_property
    def url(self) -> ML.UrlModel:
        return self._saved(ML.fit_url_model(self.url_features.where(F.col("split") == "train")), "url_model")

    @cached_property
    def meta_rows(self) -> DataFrame:
        """Held-out rows with the twelve meta features as an array."""
        text = self.text_scores.select("email_id", F.col("score").alias("stage1_score"))
        features = self.url_features.where(F.col("split") != "train")
        wording = S.with_text_features(self.corpus.select("email_id", "text"), "text")
        rows = features.select("email_id", "label", "split").join(text, "email_id").join(self.url.score(features), "email_id").join(wording, "email_id")
        return self._stored(rows.select("email_id", "label", "split", ML.meta_vector().alias("meta")), "meta_rows")

    @cached_property
    def meta(self) -> ML.MetaModel:
        train = self.meta_rows.where(F.col("split") == "meta_train")
        return self._saved(ML.fit_meta_model(train, sampling.stratified_folds(train)), "meta_model")

    @property
    def models(self) -> tuple[ML.TextModel, ML.UrlModel, ML.MetaModel]:
        return self.text, self.url, self.meta
