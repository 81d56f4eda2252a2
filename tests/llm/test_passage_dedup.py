"""Passage removal against comparing all windows of small made-up texts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import passage_dedup
from skyledger.llm.queries import drop_repeated_passages

LAST = 1 << 63


def expected(docs):
    first = {}
    windows = lambda words: [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
    split = [((LAST if i is None else i), (t or "").encode().split()) for i, t in docs]
    for i, words in split:
        for w in windows(words):
            first[w] = min(first.get(w, LAST), i)
    out = []
    for (given, _), (i, words) in zip(docs, split):
        gone = {k + j for k, w in enumerate(windows(words)) if first[w] < i for j in range(13)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((str(given), len(words), len(gone), kept))
    return sorted(out)


def made_up_docs(odd_texts):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    some = lambda n: " ".join(rnd.choices(words, k=rnd.randint(0, n)))
    shared = [some(80) for _ in range(30)]
    docs = [(rnd.randint(0, 10**12), " \n".join(rnd.choice(shared)[rnd.randint(0, 20) :] + " " + some(20) for _ in range(4))) for _ in range(150)]
    # Repeated rows, repeated and missing ids, copies of a passage just long enough and one word too short.
    docs += [docs[0], (docs[1][0], docs[2][1]), (None, None), (None, docs[3][1])]
    docs += [(1, "a b c d e f g h i j k l m"), (2, "x a b c d e f g h i j k l m y"), (3, "a b c d e f g h i j k l z")]
    return docs + list(enumerate(odd_texts, 100))


def test_all_windows_are_compared(spark, monkeypatch, odd_texts):
    # Small ranges, so that several tasks share the sketch.
    monkeypatch.setattr(passage_dedup, "RANGE_WORDS", 500)
    docs = made_up_docs(odd_texts)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("N_words", F.lit("replaced")).withColumn("lang", F.lit("kept"))
    got = passage_dedup.drop_known_passages(frame)
    assert got.columns == ["doc_id", "text", "lang", "n_words", "n_removed", "kept_text"]
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got.collect()) == expected(docs)


def test_crowded_sketch_loses_nothing(spark, monkeypatch, odd_texts):
    monkeypatch.setattr(passage_dedup, "_may_repeat", lambda asked: np.ones(sum(map(len, asked)) // 4, bool))
    docs = made_up_docs(odd_texts)
    got = passage_dedup.drop_known_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got) == expected(docs)


def test_job_reports_digests_and_takes_an_empty_table(spark, tmp_path, make_docs):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen"
    make_docs([text, text + " more"]).write.parquet(f"{tmp_path}/a/documents.parquet")
    make_docs([]).write.parquet(f"{tmp_path}/b/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in drop_repeated_passages(spark, f"{tmp_path}/a").collect()}
    assert rows == {0: (13, 0, hashlib.sha256(text.encode()).hexdigest()), 1: (14, 13, hashlib.sha256(b"more").hexdigest())}
    assert drop_repeated_passages(spark, f"{tmp_path}/b").count() == 0
