"""Text quality rules run as a short-circuit cascade.

Each rule tells from a text whether to reject it. On a bounded sample the
cascade measures what each rule costs and how much it rejects, then checks the
rules with the most rejections per cost first; a text rejected by one rule
skips the others. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.expressions import BLANK, WORD, let, window_hashes, words_of

SYMBOLS = r"[#*$%&|<>]"
# Words per window in which repeats are looked for.
WINDOW = 5
# Documents measured to order the rules.
SAMPLE_ROWS = 500


def n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return (F.char_length(text) - F.regexp_count(text, F.lit(BLANK))).cast("bigint")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def n_repeat_words(text: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more, first occurrences included."""

    def covered(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def repeated(ordered: Column) -> Column:
            # Equal windows are neighbours once sorted.
            same = lambda x, k: F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))
            return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

        starts = F.array_sort(F.transform(let(F.sort_array(placed), repeated), lambda x: x["i"]))
        # Each repeated window adds the words that the one before it doesn't cover.
        step = lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")
        )
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), step, lambda acc: acc["n"])

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(F.lit(0))

    return let(words_of(text), lambda w: let(window_hashes(w, WINDOW), count)).cast("bigint")


STATISTICS: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
}


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts in ``STATISTICS`` over each whole text; a null text counts as empty.

    Columns of ``docs`` with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.drop(*STATISTICS).select("*", *[f(whole).alias(name) for name, f in STATISTICS.items()])


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps a text that isn't null to whether the rule rejects it."""

    name: str
    rejects: Callable[[Column], Column]


FEW_WORDS = Rule("few_words", lambda t: n_words(t) < 10)
REPEATED_WORDS = Rule("repeated_words", lambda t: 100 * n_repeat_words(t) > 20 * n_words(t))
BASE_RULES = (FEW_WORDS, REPEATED_WORDS)
# Symbols per word, share of repeated lines and mean word length far outside those of prose in any language.
STYLE_RULES = (
    Rule("symbols", lambda t: 10 * n_symbols(t) > n_words(t)),
    Rule("repeated_lines", lambda t: 2 * n_dup_lines(t) > F.size(F.split(t, "\n"))),
    Rule("word_length", lambda t: ~word_chars(t).between(2 * n_words(t), 20 * n_words(t))),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by falling share of rejected texts per second, as measured on at most ``rows`` documents."""
    sample = docs.select(F.coalesce(F.col(text), F.lit("")).alias("t")).limit(rows).persist()

    def measure(rejects: Column) -> tuple[float, float]:
        began = time.perf_counter()
        share = sample.agg(F.avg(rejects.cast("double"))).first()[0]
        return share or 0.0, time.perf_counter() - began

    try:
        measure(F.col("t") == "")
        idle = measure(F.col("t") == "")[1]
        gains = {}
        for rule in rules:
            share, seconds = measure(rule.rejects(F.col("t")))
            gains[rule.name] = share / max(seconds - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: (-gains[r.name], r.name))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``rejected_by``: the first rule in cascade order that rejects the text, or null.

    A null text counts as empty. A column of this name is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    cascade = F.lit(None).cast("string")
    for rule in reversed(order_rules(docs, rules, text)):
        cascade = F.when(rule.rejects(whole), F.lit(rule.name)).otherwise(cascade)
    return docs.drop("rejected_by").withColumn("rejected_by", cascade)
