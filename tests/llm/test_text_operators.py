"""Small rows, made up for the tests, with the answers worked out by plain Python."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mailrisk.llm import decontamination, embeddings, lines, near_duplicates, packing, quality, token_counts, toxicity, url_filters
from mailrisk.llm.tokens import CachedTokenizer
from mailrisk.session import new_work_path

DOCS = "doc_id long, text string, n_lines string"
PROSE = " ".join(f"word{i}" for i in range(80))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, PROSE), (2, PROSE.upper() + "\t"), (3, f"new start {PROSE} and end"), (4, None), (5, ""), (None, PROSE), (6, "a b"), (6, "a b"), (7, "x " * 30000)]
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(odd, empty):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.near_duplicates(odd).collect()}
    assert found == {1: (76, 1), 2: (76, 1), 3: (80, 1), 4: (0, 4), 5: (0, 5), None: (76, None), 6: (1, 6), 7: (1, 7)}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark, odd):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, "")
    assert kept.columns == odd.columns
    assert sorted((row.doc_id for row in kept.collect()), key=str) == [1, 4, 5, 6, 7, None]


def test_frequent_lines_are_counted_over_all_batches(spark):
    rows = [(i, f"Shared \nown {i}\n\n") for i in range(6)] + [(6, "\tSHARED"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = new_work_path(spark, "test-runs")
    kept = {row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in lines.dedup_lines(docs, path, min_documents=7, batches=5).collect()}
    assert kept[0] == ("own 0\n\n", 4, 1) and kept[6] == ("", 1, 1) and kept[7] == kept[8] == ("", 1, 0)
    runs = lines.LineRuns(spark, path, 7)
    assert runs.live() == [(0, 3), (4, 4)]
    runs.add(2, docs)
    assert runs.live() == [(0, 3), (4, 4)]


def test_contaminated_spans(spark, odd, empty):
    items = spark.createDataFrame([(1, "Word3, word4! word5"), (2, "A-B"), (3, None), (None, "word9"), (4, "word1 word3")], "item_id long, text string")
    found = {row.doc_id: [(s.start, s.length, s.item_ids) for s in row.spans] for row in decontamination.contaminated_spans(odd, items, width=2).collect()}
    assert found[1] == [(3, 2, [1]), (4, 2, [1])] and found[6] == [(0, 2, [2])] and found[4] == found[5] == found[7] == []
    assert decontamination.contaminated_spans(empty, items).count() == 0
    clash = odd.withColumn("words", F.lit("clash")).withColumn("exact", F.lit(1)).withColumn("candidates", F.lit(None).cast("string"))
    kept = decontamination.without_contaminated(clash, items, width=2)
    assert kept.columns == clash.columns and {row.doc_id for row in kept.collect()} == {None, 4, 5, 7}
    assert decontamination.without_contaminated(empty, items).count() == 0


def test_cached_tokenizer_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's A's 'S, don't!", None, "", "<|endoftext|>a<|endoftext|>", "é,É “a”b—c", "12,3a4 \x1ca\x1fb\xa0c", PROSE]
    ids, bounds = CachedTokenizer(path).encode(pa.array(texts))
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_is_gapless_and_complete(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(odd, path, end_id=1, capacity=64).toPandas()
    assert rows.length.sum() == rows.drop_duplicates("doc_id").doc_tokens.sum() + rows[rows.doc_id == 6].doc_tokens.iloc[0]
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        total = group.length.sum()
        assert (group.offset == group.length.cumsum() - group.length).all() and total <= 64 and total & (total - 1) == 0
    assert packing.pack(empty, path, end_id=1).count() == 0


def test_toxicity_undoes_disguises_and_spares_exceptions(spark, empty):
    model = toxicity.ToxicityModel({"idiot": 5.0, "trash": 5.0})
    docs = spark.createDataFrame([(1, "you 1d10t"), (2, "the trash can"), (3, None), (4, "уоu are trashy")], "doc_id long, text string")
    assert {row.doc_id: row.weight for row in toxicity.score_texts(docs, model).collect()} == {1: 5.0, 2: 0.0, 3: 0.0, 4: 5.0}
    assert toxicity.without_toxic(empty, model).count() == 0


def test_quality_separates_held_out_texts():
    random = np.random.default_rng(0)
    text = lambda good: " ".join("".join(random.choice(list("etaoin"), 5)) if good else "BUY!!" for _ in range(50))
    good, mixed = (quality.text_features(pa.array([text(g) for g in kinds])) for kinds in ([1] * 200, [1] * 150 + [0] * 50))
    score = quality.sigmoid(quality.classify(quality.text_features(pa.array([text(1), text(0), None])), quality.fit(good, mixed, 0.75, steps=400)))
    assert score[0] > 0.7 and score[1] < 0.3 and 0 <= score[2] <= 1


def test_url_rules(spark):
    rules = url_filters.rule_table(spark, [url_filters.site_rule("allow", "org"), url_filters.site_rule("block", "a.org", "/en/1"), url_filters.word_rule("block", "spam")])
    urls = ["http://x.A.org/en/12?q", "http://ba.org/en/1", "http://a.org", "http://my-spam.net/", None, "a.org/en/1", "http://spam.org/#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in url_filters.filter_urls(pages, rules).collect()}
    assert found == {0: ("x.a.org", "/en/12", "a.org/en/1", "block"), 1: ("ba.org", "/en/1", "org/", "allow"), 2: ("a.org", "", None, "allow"), 3: ("my-spam.net", "/", None, "block"),
                     4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("spam.org", "/", "org/", "allow")}


def test_token_totals_follow_deletes_and_ignore_repeated_commits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    totals = token_counts.TokenTotals(spark, new_work_path(spark, "test-totals"))
    counts = lambda rows: token_counts.signed_counts(spark.createDataFrame(rows, "source string, lang string, text string, sign int"), "v1", path)
    assert totals.commit("a", counts([("s", "en", "the cat", 1), ("s", "en", "the", 1), (None, None, None, 1)]))
    revised = counts([("s", "en", "the", -1), ("s", "en", "the the the", 1)])
    assert totals.commit("b", revised) and not totals.commit("b", revised)
    assert {(r.source, r.documents, r.tokens) for r in totals.totals().collect()} == {("s", 2, 5), (None, 1, 0)}


def test_near_duplicate_vectors(spark):
    x = np.random.default_rng(1).normal(size=(40, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(40, (x[3] * 2).tolist()), (41, x[3].tolist()), (42, None), (43, [0.0] * 8), (44, [None] * 8), (45, [float("nan")] * 8), (46, [1.0]), (47, [1.0, 2.0]), (48, [2.0, 4.0])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), probes=64).collect()}
    unit = np.array([v for i, v in rows if i < 42]) / np.linalg.norm([v for i, v in rows if i < 42], axis=1, keepdims=True)
    assert [found[i][0] for i in range(42)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    assert found[41][1] == found[40][1] == found[3][1] and all(found[i] == (0, i) for i in range(42, 47))
    assert found[47] == found[48] == (1, 47)


def test_many_exception_phrases_take_linear_time():
    model = toxicity.ToxicityModel({"trash": 5.0})
    began = time.time()
    assert toxicity.matched_weight(toxicity.matcher(model), toxicity.fold("trash can trash " * 60_000)) == 5.0 * 60_000
    assert time.time() - began < 10


def test_quality_of_no_documents(spark, empty):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.score_texts(empty, quality.train(empty, labels)).count() == 0


def test_lines_leave_other_columns_alone(spark):
    docs = spark.createDataFrame([(i, f"shared\nown {i}", "mine", "too") for i in range(12)], "doc_id long, text string, n_lines string, hit_id string").withColumn("dropped lines", F.lit(1))
    kept = corpus_pipeline.drop_shared_lines(spark, docs.withColumn("n_chars", F.length("text")), "")
    assert {tuple(r) for r in kept.collect()} == {(i, f"own {i}", "mine", "too", 1, len(f"own {i}")) for i in range(12)}
    assert lines.dedup_lines(docs, new_work_path(spark, "test-runs")).columns == ["doc_id", "text", "hit_id", "dropped lines", "n_lines", "n_dropped"]
