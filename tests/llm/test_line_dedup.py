import pytest
from pyspark.sql import functions as F

from skyledger.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"


def expected(texts):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    owner = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            owner.setdefault(key(line), i)
    out = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


@pytest.mark.parametrize("batches", [1, 7])
def test_equals_a_plain_pass_over_the_documents(spark, make_docs, small_dir, odd_texts, batches):
    stored = spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").select("text").collect()
    made = ["A common line here\nown one 1", " a COMMON line here\t\nA common line here\nÉté été été", "été Été été\nshort", "short"]
    texts = odd_texts + made + [r["text"] for r in stored] + made
    out = line_dedup.drop_known_lines(make_docs(texts).withColumn("n_LINES", F.lit("old")), batches=batches)
    assert {r["doc_id"]: (r["kept_text"], r["n_lines"], r["n_dropped"]) for r in out.collect()} == expected(texts)


def test_empty_table(make_docs):
    assert line_dedup.drop_known_lines(make_docs([])).collect() == []
