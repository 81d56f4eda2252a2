import numpy as np
import pytest

from skyledger.llm import quality_classifier, toxicity
from skyledger.llm.labels import is_held_out, training_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet")


def auc(rows):
    scores, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    pairs = scores[labels == 1][:, None] - scores[labels == 0][None]
    return (pairs > 0).mean() + 0.5 * (pairs == 0).mean()


def held_out(scored, labels, label):
    return [tuple(r) for r in scored.where(is_held_out(scored["doc_id"])).join(labels, "doc_id").select("score", label).collect()]


def test_quality_of_held_out_documents(tables):
    docs, labels = tables
    model = quality_classifier.fit_quality(training_rows(docs, labels, "quality", 1000))
    assert auc(held_out(quality_classifier.score_quality(docs, model), labels, "quality")) > 0.95


def test_toxicity_of_held_out_documents(tables, make_docs, odd_texts):
    docs, labels = tables
    model = toxicity.ToxicityModel.fit(training_rows(docs, labels, "toxic", 1000))
    assert auc(held_out(model.score(docs), labels, "toxic")) > 0.8
    rows = model.score(make_docs(odd_texts)).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r["score"] <= 1 for r in rows)


def test_held_out_rows_never_train(tables):
    docs, labels = tables
    rows = training_rows(docs, labels, "toxic", 50)
    assert rows.where(is_held_out(rows["doc_id"])).count() == 0
    assert 0 < rows.count() <= 55


def test_one_label_or_none_gives_a_constant_score(spark, make_docs, odd_texts):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id bigint, quality int, toxic int")
    docs = make_docs(odd_texts)
    rows = training_rows(docs, labels, "toxic", 100)
    assert {r["score"] for r in toxicity.ToxicityModel.fit(rows).score(docs).collect()} == {0.0}
    assert {r["score"] for r in toxicity.ToxicityModel.fit(rows.limit(0)).score(docs).collect()} == {0.0}
    model = quality_classifier.fit_quality(training_rows(docs, labels, "quality", 100))
    assert min(r["score"] for r in quality_classifier.score_quality(docs, model).collect()) > 0.9


def test_word_flags():
    words = toxicity._Words(["rotter."])  # a made-up lexicon of one insult
    hits, rate, near, capitals, *_ = words.features("you r0tter ! The ROTTER left the town and never came back")
    assert (hits, near > 0, capitals > 0) == (2.0, True, True)
    assert words.features(None) == words.features("") == [0.0] * len(toxicity.FEATURES)


def test_long_words_count_whole():
    # Two made-up texts without white space that differ in their middle only.
    rng = np.random.default_rng(3)
    left, right = ("".join(chr(0x4E00 + c) for c in rng.integers(0, 3000, 200)) for _ in range(2))
    texts = ["ab" * 20 + middle + "yz" * 20 for middle in (left, right)]
    model = quality_classifier.QualityModel.fit(texts * 20, [0, 1] * 20)
    assert model.score(texts[0]) < 0.2 < 0.8 < model.score(texts[1])
