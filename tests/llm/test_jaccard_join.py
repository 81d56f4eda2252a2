import random
import re

import pytest

from skyledger.llm import jaccard_join


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(texts):
    """Sizes and groups from comparing all pairs that share a shingle."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, j in {(i, j) for h in holders.values() for i in h for j in h if i < j}:
        both = len(sets[i] & sets[j])
        if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both) and find(i) != find(j):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def found(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_similar_texts(docs).collect()}


def edited_copies(seed):
    """Made-up texts: groups of copies with words replaced, dropped or appended, some near the threshold."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts = []
    for size in (3, 8, 40, 12):
        base = [word() for _ in range(rng.choice([20, 90, 300]))] + (passage if size == 12 else [])
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.choice([0, 1, 1, 2])] = [word()] * rng.choice([0, 1, 2])
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.choice([5, 10, 200]))]) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("hot_share", [2000, 4])
def test_equals_comparing_all_pairs(make_docs, odd_texts, monkeypatch, hot_share):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", 5_000)
    monkeypatch.setattr(jaccard_join, "RARE", 3)
    texts = odd_texts + edited_copies(1) + ["One two", "one  TWO", "two one", "a b c", "a c b", "É", "é"] + edited_copies(2)
    assert found(make_docs(texts)) == expected(texts)


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = sorted((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect())
    ids = [i for i, _ in rows]
    assert found(docs) == {ids[i]: (n, ids[c]) for i, (n, c) in expected([t for _, t in rows]).items()}


def test_empty_table_and_one_of_each_group(make_docs):
    assert found(make_docs([])) == {}
    docs = make_docs(["a b c d e f", "a b c d e f", "x y", None, None, ""])
    assert sorted(r["doc_id"] for r in jaccard_join.keep_one_of_each_group(docs).collect()) == [0, 2, 3, 4, 5]
