"""Ranked lexical search of a fixed set of items over all documents, through norm buckets.

Documents are sparse vectors of term impacts, restricted to the terms that any item
uses, and a score is the inner product of an item's vector with a document's.
The vectors are dealt into buckets by length, longest first. The longest bucket is
searched first and gives each item a score that its result must reach. By the
Cauchy-Schwarz inequality an item can skip every document, and every batch of them,
whose length is too small for that score. Where lengths alone decide nothing, an
item's heaviest coordinate bounds the rest of the product. What survives both bounds
is scored exactly, in integers.

Items are searched in blocks of ``ITEM_BLOCK``, which bounds all that is broadcast.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import WrittenTables, slices
from skyledger.llm.words import word_codes

# Items searched at a time.
ITEM_BLOCK = 2_000
# Documents of a norm bucket.
BUCKET_DOCS = 50_000
# Room for rounding in the bounds, which are doubles; scores are integers.
SLACK = 1 + 1e-9
NO_ID = np.iinfo(np.int64).max

# Keeps digits, letters in lower case and all bytes outside ASCII; the rest parts terms.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all terms in order, the place of each text's first term, and the distinct terms."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    validity, offsets, data = texts.buffers()
    folded = pa.py_buffer((data or pa.py_buffer(b"")).to_pybytes().translate(_FOLD))
    return word_codes(pa.LargeStringArray.from_buffers(len(texts), offsets, folded, validity, offset=texts.offset))


@dataclass
class _Items:
    """The items of a block as vectors over their common terms."""

    terms: pa.Array
    counts: list[dict[int, int]]

    @classmethod
    def of(cls, texts: list[str | None]) -> _Items:
        codes, places, terms = split_terms(pa.array(texts, pa.string()))
        return cls(terms, [dict(Counter(codes[a:b].tolist())) for a, b in zip(places, places[1:])])


def _term_counts(ids: pa.Array, texts: pa.Array, vocabulary: pa.Array) -> pa.RecordBatch:
    """Per text: its number of terms, and which terms of the vocabulary it holds how often."""
    codes, places, distinct = split_terms(texts)
    known = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy()
    found = known[codes] if len(codes) else np.empty(0, np.int32)
    owner = np.repeat(np.arange(len(texts)), np.diff(places))[found >= 0]
    size = max(len(vocabulary), 1)
    pairs, counts = np.unique(owner * size + found[found >= 0], return_counts=True)
    cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * size)
    terms, counts = (pairs % size).astype("<i4"), counts.astype("<i4")
    pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(places), pa.int64()), pack(terms), pack(counts)], names=["doc_id", "n", "terms", "counts"])


@dataclass
class _Scoring:
    """Corpus statistics behind the impacts: documents with terms, all their terms, and a weight per term."""

    docs: int
    total: int
    weights: np.ndarray

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of a term that occurs ``counts`` times in a document of ``n`` terms."""
        length = 100 - 25 + (25 * n * self.docs) // max(self.total, 1)
        return (1_000_000_000 * counts) // (1000 * counts + 12 * length)


class _Batch:
    """Impact vectors of some documents, stored term by term."""

    def __init__(self, batch: pa.RecordBatch, scoring: _Scoring):
        self.doc_ids, self.norms = batch.column("doc_id").to_numpy(), batch.column("norm").to_numpy()
        held = np.array([len(x) // 4 for x in batch.column("terms").to_pylist()])
        terms = np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4")
        counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<i4").astype(np.int64)
        impacts = scoring.impacts(np.repeat(batch.column("n").to_numpy(), held), counts)
        order = np.argsort(terms, kind="stable")
        self.owners, self.impacts = np.repeat(np.arange(len(held)), held)[order], impacts[order]
        self.cuts = np.searchsorted(terms[order], np.arange(len(scoring.weights) + 1))

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.cuts[term], self.cuts[term + 1])
        return self.owners[own], self.impacts[own]


class _Search:
    """Finds the best documents of every item among batches, the sooner the longer the first ones are."""

    def __init__(self, items: _Items, scoring: _Scoring, least: list[int], k: int):
        self.items, self.scoring, self.k = items, scoring, k
        self.least = list(least)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(least)

    def _alive(self, item: dict[int, int], least: int, batch: _Batch) -> np.ndarray | None:
        """Which documents may reach ``least``; None if none can."""
        squares = {t: c * c * float(self.scoring.weights[t]) for t, c in item.items()}
        norm = math.sqrt(sum(squares.values()))
        if norm * batch.norms.max() * SLACK < least:
            return None
        heaviest = max(squares, key=squares.get)
        rest = math.sqrt(max(norm * norm - squares[heaviest], 0.0))
        alive = rest * batch.norms * SLACK >= least
        owners, impacts = batch.postings(heaviest)
        coordinate = math.sqrt(self.scoring.weights[heaviest]) * impacts
        others = np.sqrt(np.maximum(batch.norms[owners] ** 2 * SLACK - coordinate**2, 0))
        alive[owners] = (math.sqrt(squares[heaviest]) * coordinate + rest * others) * SLACK >= least
        return alive

    def add(self, batch: _Batch) -> None:
        for i, item in enumerate(self.items.counts):
            alive = self._alive(item, self.least[i], batch) if item else None
            if alive is None or not alive.any():
                continue
            scores = np.zeros(len(alive), np.int64)
            for term, times in item.items():
                owners, impacts = batch.postings(term)
                chosen = alive[owners]
                scores[owners[chosen]] += times * int(self.scoring.weights[term]) * impacts[chosen]
            found = np.flatnonzero(scores >= max(self.least[i], 1))
            scores, ids = np.concatenate([self.best[i][0], scores[found]]), np.concatenate([self.best[i][1], batch.doc_ids[found]])
            top = np.lexsort((ids, -scores))[: self.k]
            self.best[i] = scores[top], ids[top]
            if len(top) == self.k:
                self.least[i] = max(self.least[i], int(scores[top[-1]]))

    def results(self) -> pa.RecordBatch:
        sizes = [len(scores) for scores, _ in self.best]
        none = np.empty(0, np.int64)
        columns = [np.repeat(np.arange(len(sizes)), sizes), *(np.concatenate([none, *(b[side] for b in self.best)]) for side in (1, 0))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): each item's ``k`` best documents with a score above 0, best first.

    Terms are runs of ASCII letters and digits, in lower case, and characters outside
    ASCII. Equal scores are ordered by document id, a missing id last. Null texts have
    no terms. Every row of ``items`` is searched by itself, so a repeated item has
    its result as often.
    """
    tables = WrittenTables(docs.sparkSession, "lexical-search")
    rows = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    rows = tables.keep(rows.withColumn("row", F.monotonically_increasing_id()), "items")
    blocks = -(-rows.count() // ITEM_BLOCK) or 1
    results = []
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).orderBy("row")
        results.append(_rank_block(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")), own, k, tables, block))
    return reduce(DataFrame.unionByName, results)


def _rank_block(docs: DataFrame, items: DataFrame, k: int, tables: WrittenTables, block: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.collect()
    wanted = _Items.of([r["text"] for r in asked])
    vocabulary = spark.sparkContext.broadcast(wanted)
    size = len(wanted.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for piece in slices(batch.column("text")):
                ids = pc.fill_null(batch.column("doc_id").slice(start, len(piece)), NO_ID)
                start += len(piece)
                yield _term_counts(ids, piece, vocabulary.value.terms)

    counted = tables.keep(docs.mapInArrow(count, "doc_id bigint, n bigint, terms binary, counts binary").where("n > 0"), f"terms-{block}")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int64()), pa.array(held[terms], pa.int64())], names=["term", "docs"])

    n_docs, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = np.zeros(size, np.int64)
    for term, held in counted.select("terms").mapInArrow(holders, "term bigint, docs bigint").groupBy("term").agg(F.sum("docs")).collect():
        frequencies[term] = held
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)
    scoring = spark.sparkContext.broadcast(_Scoring(n_docs, total, weights))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = []
            for n, terms, counts in zip(batch.column("n").to_pylist(), batch.column("terms"), batch.column("counts")):
                impacts = scoring.value.impacts(np.int64(n), np.frombuffer(counts.as_buffer(), "<i4").astype(np.int64)).astype(float)
                norms.append(math.sqrt(float(scoring.value.weights[np.frombuffer(terms.as_buffer(), "<i4")] @ impacts**2)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norms, pa.float64())], names=[*batch.schema.names, "norm"])

    layout = "doc_id bigint, n bigint, terms binary, counts binary, norm double"
    longest_first = [F.desc("norm"), F.asc("doc_id")]
    vectors = counted.where(F.length("terms") > 0).mapInArrow(measure, layout)
    vectors = vectors.repartitionByRange(1 + n_docs // BUCKET_DOCS, *longest_first).sortWithinPartitions(*longest_first)
    vectors = tables.keep(vectors.withColumn("bucket", F.spark_partition_id()), f"vectors-{block}")
    tables.drop(f"terms-{block}")

    def search(frame: DataFrame, least: list[int]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _Search(vocabulary.value, scoring.value, least, k)
            for batch in batches:
                if len(batch):
                    found.add(_Batch(batch, scoring.value))
            yield found.results()

        best = frame.drop("bucket").mapInArrow(run, "item bigint, doc_id bigint, score bigint")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # What the longest documents reach, every result must reach.
    least = [0] * len(asked)
    for item, score in search(vectors.where("bucket = 0"), least).where(F.col("rank") == k).select("item", "score").collect():
        least[item] = score
    ranked = search(vectors, least)
    names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
