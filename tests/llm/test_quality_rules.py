import re
from collections import Counter

from skyledger.llm import quality_rules as rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark, make_docs, small_dir, odd_texts):
    stored = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts = odd_texts + ["a b c d e x a b c d e", "a a a a a a", "a b c d e a b c d e f g h"] + stored
    for row in rules.with_text_statistics(make_docs(texts)).collect():
        assert tuple(row[c] for c in rules.STATISTICS) == expected(texts[row["doc_id"]]), texts[row["doc_id"]]


PROSE = "The river ran low that summer, and people walked across it to reach the market."


def test_rules_reject_junk_and_keep_prose(make_docs):
    texts = [PROSE, "too short", None, "", "word*** " * 3 + PROSE + " ### $$$ %%%", " ".join(["again and again we say it"] * 9)]
    out = {r["doc_id"]: r["rejected_by"] for r in rules.apply_rules(make_docs(texts)).collect()}
    assert out[0] is None
    assert all(out[i] for i in range(1, 6))


def test_the_order_follows_rejections_per_cost_and_keeps_the_verdict(make_docs):
    docs = make_docs([PROSE] * 5 + ["short"] * 20)
    never = rules.Rule("never", lambda t: t == "nothing is like this")
    assert rules.order_rules(docs, [never, rules.FEW_WORDS])[0] is rules.FEW_WORDS
    one = rules.apply_rules(docs, [never, rules.FEW_WORDS]).where("rejected_by is null").count()
    two = rules.apply_rules(docs, [rules.FEW_WORDS, never]).where("rejected_by is null").count()
    assert one == two == 5


def test_empty_table(make_docs):
    assert rules.apply_rules(rules.with_text_statistics(make_docs([]))).collect() == []
