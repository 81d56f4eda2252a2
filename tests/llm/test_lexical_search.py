"""Ranked search against scoring every document for every item, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from skyledger.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, k=20):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * c.total() * len(counted) // total
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("bucket, block", [(50_000, 2_000), (60, 20)])
def test_same_ranking_as_scoring_everything(spark, monkeypatch, odd_texts, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET_DOCS", bucket)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", block)
    rnd = random.Random(4)
    words = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]
    docs = [(3 * i, "-".join(rnd.choices(words[: rnd.choice([10, 50, 300])], k=rnd.randint(0, 60)))) for i in range(300)]
    # Many equal scores, so that ids decide.
    docs += [(3000 + i, docs[5][1]) for i in range(40)] + [(5000 + i, t) for i, t in enumerate(odd_texts)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 12)))) for i in range(50)]
    items += [(90, None), (91, "it S x ÉTÉ été same same"), (92, docs[5][1]), (92, docs[5][1])]
    frames = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    got = lexical_search.rank_documents(*frames)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, items)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "red fox"), (7, "red fox"), (8, "hen")], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "fox")], "item_id string, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [(r.rank, r.doc_id) for r in lexical_search.rank_documents(docs, items).orderBy("rank").collect()] == [(1, 7), (2, None)]
