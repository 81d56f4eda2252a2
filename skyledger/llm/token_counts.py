"""Token counts of whole texts through two tiers of lookups, without moving pre-tokens.

The lengths of frequent pre-tokens, found in a bounded sample, are broadcast as one
small table. A pre-token outside that table is encoded by the tokenizer once per
worker and remembered there. The sample only decides how much the table saves.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skyledger.llm.frames import append_columns
from skyledger.llm.pretokens import PRETOKEN

# Frequent pre-tokens in the broadcast table; at some 20 bytes each it stays near a megabyte.
TABLE_SIZE = 50_000
# Documents whose pre-tokens are counted for the table.
SAMPLE_DOCS = 2_000
# Pre-tokens outside the table that a worker remembers, and their characters at most.
CACHE_SIZE = 1_200_000
LONGEST_CACHED = 64
# Misses encoded by one call.
ENCODED = 10_000


def frequent_pretokens(docs: DataFrame, text: str = "text", size: int = TABLE_SIZE, rows: int = SAMPLE_DOCS) -> list[str]:
    """The pre-tokens that occur most in the first ``rows`` documents that Spark comes by."""
    seen: Counter[str] = Counter()
    for row in docs.select(text).limit(rows).collect():
        seen.update(p for p in PRETOKEN.findall(row[0] or "") if len(p) <= LONGEST_CACHED)
    return [p for p, _ in seen.most_common(size)]


class TokenCounter:
    """Counts tokens as the tokenizer does by default; special strings in a text are single tokens."""

    def __init__(self, definition: str, frequent: dict[str, int] | None = None):
        # Spark already runs a worker per core; threads within each would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.frequent = frequent or {}
        self.cache: dict[str, int] = dict(self.frequent)

    def lengths(self, texts: list[str]) -> list[int]:
        out: list[int] = []
        for start in range(0, len(texts), ENCODED):
            out += map(len, self.tokenizer.encode_batch_fast(texts[start : start + ENCODED], add_special_tokens=False))
        return out

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):
            return self.lengths([text])[0]
        pretokens = PRETOKEN.findall(text)
        try:
            return sum(map(self.cache.__getitem__, pretokens))
        except KeyError:
            fresh = list(set(pretokens).difference(self.cache))
            found = dict(zip(fresh, self.lengths(fresh)))
            total = sum(found[p] if p in found else self.cache[p] for p in pretokens)
            if len(self.cache) + len(fresh) > CACHE_SIZE + len(self.frequent):
                self.cache = dict(self.frequent)
            self.cache.update((p, n) for p, n in found.items() if len(p) <= LONGEST_CACHED)
            return total


_LOADED: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", table_size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens of each whole text, none for a null or empty one.

    The tokenizer must split text by the byte-level pattern (``pretokens``) and
    have no normalizer, so that pre-tokens can be counted apart.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    rules = json.loads(definition)
    if rules.get("normalizer") or (rules.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or rules["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{tokenizer_path}: only byte-level tokenizers without a normalizer can be counted by pre-tokens")
    frequent = frequent_pretokens(docs, text, table_size)
    table = dict(zip(frequent, TokenCounter(definition).lengths(frequent))) if frequent else {}
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))
    key = hash((definition, tuple(frequent)))

    def compute(texts: pa.Array) -> list:
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = TokenCounter(*shared.value)
        counter = _LOADED[key]
        return [[counter.count(t.as_py()) for t in texts]]

    return append_columns(docs, text, "n_tokens bigint", compute)
