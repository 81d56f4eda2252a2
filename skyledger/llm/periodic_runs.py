"""Finding stretches of text that repeat with a period, and collapsing them.

A run is a stretch whose words recur after ``period`` words, at least ``LEAST_TURNS``
times in all, and which can't be extended. Periods may be as long as a quarter of a
text, so comparing a text with itself at every distance would cost its length squared.

* Periods are taken an octave at a time: from ``size`` to twice that. For each octave a
  text is cut into overlapping tiles that are a few octaves long. A run spans several
  boundaries, ``size`` words apart, and at one of them its next words recur one period on.
  Tiles without such a boundary hold no run of their octave and are dropped at once.
* The remaining tiles are dealt out and solved one by one. Z-functions at a boundary, to
  the right and to the left, give the extent of all periods of the octave in linear time.
* The pieces found meet by text and period, where overlapping ones are stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import append_columns, slices
from skyledger.llm.words import mix, word_codes

# Periods, and words, that a run holds at least.
LEAST_TURNS = 4
LEAST_WORDS = 6
# Words that recur after a boundary within a run; every run holds a boundary with so many.
PROBE = 5
# Words that a tile of short periods covers; those of longer ones cover 8 boundaries.
TILE = 512

TILES = "size int, start bigint, boundaries binary, words binary"


def _probes(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``PROBE`` words from each place on."""
    hashes = mix(codes.astype(np.uint64) + np.uint64(1))
    out = np.zeros(max(len(codes) - PROBE + 1, 0), np.uint64)
    for k in range(PROBE):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)])
    return out


def _boundaries(probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each octave (its smallest period) the boundaries after which words recur within the octave."""
    size, words = 1, len(probes) + PROBE - 1
    while LEAST_TURNS * size <= words:
        padded = np.zeros(-(-len(probes) // size) * size, np.uint64)
        padded[: len(probes)] = probes
        blocks = padded.reshape(-1, size)
        hits = np.flatnonzero((blocks[1:] == blocks[:-1, :1]).any(axis=1))
        if len(hits):
            yield size, hits * size
        size *= 2


def _tiles(codes: np.ndarray, probes: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Tiles of one text that may hold runs: octave, place of the first word, boundaries within it, words."""
    for size, found in _boundaries(probes):
        span = max(TILE, 8 * size)
        for own in np.split(found, np.flatnonzero(np.diff(found // span)) + 1):
            start = max(int(own[0]) - size, 0)
            words = codes[start : int(own[-1]) + 3 * size + PROBE]
            yield size, start, (own - start).astype("<i4").tobytes(), words.astype("<i4").tobytes()


def _z_function(s: list[int]) -> list[int]:
    """For each place of ``s``, how many elements from there on equal those at the beginning."""
    n = len(s)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def _primitive(z: list[int], size: int) -> Iterator[int]:
    """Periods of the octave whose words recur after the boundary and aren't repeats of a shorter stretch."""
    multiples = set()
    for d in range(1, min(size, len(z))):
        if d not in multiples and z[d] >= size - d:
            multiples.update(m for m in range(2 * d, min(2 * size, z[d] + d + 1), d))
    for period in range(size, min(2 * size, len(z))):
        if z[period] >= PROBE and period not in multiples:
            for m in range(2 * period, min(2 * size, z[period] + period + 1), period):
                multiples.add(m)
            yield period


def solve_tile(size: int, boundaries: list[int], words: list[int]) -> list[tuple[int, int, int]]:
    """(period, start, stop) of stretches of the tile in which each word recurs one period on."""
    found: dict[int, list[list[int]]] = {}
    for b in boundaries:
        right = _z_function(words[b : b + 3 * size + PROBE])
        before: list[int] | None = None
        for period in _primitive(right, size):
            if before is None:
                lead, ahead = words[max(b - size, 0) : b][::-1], words[max(b - size, 0) : b + 2 * size][::-1]
                before = _z_function([*lead, -1, *ahead])
                # The words before place b + p, read backwards, begin at this place less p.
                at = len(lead) + 1 + len(ahead) - len(lead)
            start, stop = b - before[at - period], b + right[period]
            pieces = found.setdefault(period, [])
            if pieces and start <= pieces[-1][1]:
                pieces[-1][1] = max(pieces[-1][1], stop)
            else:
                pieces.append([start, stop])
    return [(period, *piece) for period, pieces in found.items() for piece in pieces]


def _texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word codes and probes of each text."""
    for piece in slices(texts):
        codes, places, _ = word_codes(piece)
        probes = _probes(codes)
        for a, b in zip(places, places[1:]):
            yield codes[a:b], probes[a : max(b - PROBE + 1, a)]


def find_runs(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, runs): the runs of each text that has any, by start and period. ``key`` tells texts apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k.as_py(), *tile) for k, t in zip(batch.column(0), _texts(batch.column(1))) for tile in _tiles(*t)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.binary(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["key", "size", "start", "boundaries", "words"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, size, start, boundaries, words in zip(*(c.to_pylist() for c in batch.columns)):
                found = solve_tile(size, np.frombuffer(boundaries, "<i4").tolist(), np.frombuffer(words, "<i4").tolist())
                rows += [(key, period, start + a, start + b) for period, a, b in found]
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["key", "period", "start", "stop"])

    tiles = texts.select(F.col(key).alias("key"), text).mapInArrow(cut, f"key binary, {TILES}")
    pieces = tiles.repartition("key", "size", "start").mapInArrow(solve, "key binary, period bigint, start bigint, stop bigint")
    along = Window.partitionBy("key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int")
    stitched = pieces.distinct().withColumn("begins", begins).withColumn("run", F.sum("begins").over(along))
    runs = stitched.groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.withColumn("length", F.col("stop") - F.col("start") + F.col("period"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_TURNS * F.col("period")))
    return runs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (start, period and length in words) and ``collapsed``: the text with each run's first turn only.

    A run has its smallest period and at least ``LEAST_WORDS`` words and ``LEAST_TURNS``
    periods. Words are split at ASCII white space; kept ones are joined by one space.
    Null and blank texts have no runs and collapse to an empty text. Equal rows have
    equal results. Columns with the two names are replaced.
    """
    docs = docs.drop(*[c for c in ("runs", "collapsed") if c not in (doc_id, text)])

    def suspect(texts: pa.Array) -> list:
        return [[any(True for _ in _boundaries(probes)) for _, probes in _texts(texts)]]

    # Only texts that may hold a run travel to meet their runs.
    marked = append_columns(docs, text, "_suspect boolean", suspect)
    key = F.unhex(F.md5(F.concat_ws("\n", F.col(doc_id).cast("string"), text)))
    with_runs = find_runs(docs.select(key.alias("_key"), text), "_key", text).withColumnRenamed("key", "_key")
    suspects = marked.where("_suspect").withColumn("_key", key).join(with_runs, "_key", "left").drop("_key", "_suspect")
    none = F.array().cast(with_runs.schema["runs"].dataType)
    plain = marked.where("NOT _suspect").drop("_suspect").withColumn("runs", none)
    ready = plain.unionByName(suspects.withColumn("runs", F.coalesce("runs", none)))

    def collapse(texts: pa.Array, runs: pa.Array) -> list:
        out = []
        for t, found in zip(texts, runs):
            words = (t.as_py() or "").encode().split()
            if len(found):
                kept = np.ones(len(words), bool)
                for run in found.as_py():
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            out.append(b" ".join(words).decode())
        return [out]

    return append_columns(ready, [text, "runs"], "collapsed string", collapse)
