"""Periodic runs against comparing made-up texts with themselves at every distance."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm import periodic_runs
from skyledger.llm.queries import describe_runs


def expected(text):
    words = (text or "").encode().split()
    n, runs, kept = len(words), [], [True] * len((text or "").encode().split())
    for period in range(1, n // 4 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and words[j] == words[j + period]:
                j += 1
            end = j + period
            shorter = lambda d: period % d == 0 and all(words[x] == words[x + d] for x in range(i, end - d))
            if j > i and end - i >= max(6, 4 * period) and not any(map(shorter, range(1, period))):
                runs.append((i, period, end - i))
            i = max(j, i + 1)
    for start, period, length in runs:
        kept[start + period : start + length] = [False] * (length - period)
    return sorted(runs), b" ".join(w for w, k in zip(words, kept) if k).decode()


@pytest.mark.parametrize("tile", [512, 16])
def test_same_runs_as_every_distance(spark, monkeypatch, odd_texts, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    rnd = random.Random(4)
    docs = [(i, t) for i, t in enumerate(odd_texts) if len(t or "") < 20_000]
    docs += [(50, "a " * 5), (51, "a " * 6), (52, "a b " * 4), (53, "a b a b a b a"), (54, "x " * 3000), (None, "x " * 9)]
    for i in range(300):
        parts = []
        for _ in range(rnd.randint(0, 5)):
            part = [f"w{rnd.randint(0, rnd.choice([1, 2, 3, 50]))}" for _ in range(rnd.choice([1, 2, 3, 5, 8, 17, 33, 64]))]
            parts += (part * rnd.randint(1, 9))[: rnd.randint(1, 400)]
        docs.append((100 + i, " ".join(parts)))
    docs += docs[100:105]
    got = periodic_runs.collapse_runs(spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("runs", F.lit(1)))
    assert got.count() == len(docs)
    for row in got.collect():
        assert ([tuple(r) for r in row.runs], row.collapsed) == expected(row.text), row.doc_id


def test_description_names_the_run_with_most_turns(spark, make_docs):
    # Three turns are no run; of the others, "b" has 7 turns and "c d" has 4.5.
    docs = make_docs(["a a a " + "b " * 7 + "c d " * 4 + "c", "plain words", None])
    rows = {r.doc_id: tuple(r)[1:6] for r in describe_runs(docs).collect()}
    assert rows == {0: (2, 3, 7, 1, 7000), 1: (0, None, None, None, None), 2: (0, None, None, None, None)}
    assert describe_runs(make_docs([])).count() == 0
