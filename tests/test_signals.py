"""Wording signals: lexicon hits, buckets, HTML share."""

from mailrisk.functions.signals import TEXT_FEATURE_COLUMNS, with_text_features


def feats(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, raw STRING")
    return with_text_features(df, "raw").orderBy("i").collect()


def test_urgency_counts_each_entry_including_overlaps(spark):
    out = feats(spark, ["urgent", "expire", "expires", "within 24 hours", "nothing here"])
    assert [r.urgency_score for r in out] == [0.333, 0.667, 1.0, 0.667, 0.0]


def test_plain_substrings_without_word_boundaries(spark):
    assert feats(spark, ["classname"])[0].credential_request is True


def test_financial_buckets_priority(spark):
    out = feats(spark, [
        "Please find the invoice attached for last month.",
        "Your account has been blocked, enter your password to restore it. Invoice attached.",
        "Pay now the customs fee",
        "Hello",
    ])
    assert [r.financial_context for r in out] == ["invoice", "bank_alert", "payment_request", "none"]
    assert out[0].credential_request is False and out[1].credential_request is True


def test_html_ratio_and_length(spark):
    r = feats(spark, ["<b>hi</b>"])[0]
    assert r.text_length == 9 and r.html_ratio == 0.778


def test_empty_text_has_zero_ratio(spark):
    r = feats(spark, [""])[0]
    assert r.text_length == 0 and r.html_ratio == 0.0


def test_all_columns_present(spark):
    df = spark.createDataFrame([("x",)], "raw STRING")
    assert set(TEXT_FEATURE_COLUMNS) <= set(with_text_features(df, "raw").columns)


def test_french_phrases_and_delivery(spark):
    out = feats(spark, ["Cher client, votre colis n'a pas pu être livré. Vérifiez votre compte sous 24h."])[0]
    assert out.generic_greeting and out.package_delivery_context and out.credential_request
    assert out.urgency_score == 0.333
