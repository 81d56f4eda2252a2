"""Removing passages that an earlier document already holds, behind a count-min prefilter.

A passage is any run of ``WINDOW`` words. Most windows occur once, so sorting all
of them would be wasted work. Texts travel in chunks, and two questions are asked
about them:

1. *Which windows may repeat?* Every chunk sends a compact sketch of its windows,
   cut by ranges of the hash space. One task per range merges the sketches into
   count-min counters and answers which entries reach two. Counters only ever
   overestimate, so no repeated window is missed.
2. *Who had it first?* Only windows that may repeat are sent whole, with the smallest
   document of the chunk that holds them, and are grouped exactly.

A window is sketched by its anchor: the smallest hash among its runs of ``GRAM``
words. Neighbouring windows mostly share an anchor, which makes the sketch several
times smaller, and equal windows have equal anchors.

The number of ranges follows the number of words, so a task's share stays the same
size however large the corpus is, and no sketch is ever held whole or broadcast. A
window that very many documents share costs one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.frames import WrittenTables, slices
from skyledger.llm.words import mix, word_hashes

# Words of a passage. Two overlapping runs of GRAM words cover one.
WINDOW = 13
GRAM = 8
# Text bytes packed into one chunk.
CHUNK_BYTES = 8_000_000
# Words whose windows are counted by one task.
RANGE_WORDS = 2_000_000
# Counters in a row of the count-min sketch of a range; there are two rows.
WIDTH = 1 << 22

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ENTRY = np.dtype([("low", "<u8"), ("high", "<u8"), ("doc", "<i8")])


class _Windows:
    """The windows of a chunk's texts, and the anchors that stand for them in the sketch."""

    def __init__(self, texts: pa.Array, doc_ids: np.ndarray):
        hashes, self.places = word_hashes(texts)
        grams = hashes
        for step in (1, 2, 4):
            grams = mix(grams[:-step] * _ODD + grams[step:]) if len(grams) > step else grams[:0]
        owner = np.repeat(np.arange(len(texts)), np.diff(self.places))
        n = max(len(hashes) - WINDOW + 1, 0)
        self.starts = np.flatnonzero(owner[:n] == owner[len(hashes) - n :])
        self.low, self.high = grams[self.starts], grams[self.starts + WINDOW - GRAM]
        smallest = grams[:n]
        for k in range(1, WINDOW - GRAM + 1):
            smallest = np.minimum(smallest, grams[k : k + n])
        anchors = smallest[self.starts]
        self.docs = doc_ids[owner[self.starts]]
        # Neighbours with the same anchor count once; an anchor that comes back later counts again.
        fresh = np.ones(len(anchors), bool)
        fresh[1:] = (anchors[1:] != anchors[:-1]) | (self.docs[1:] != self.docs[:-1])
        self.anchors, where, counts = np.unique(anchors[fresh], return_inverse=True, return_counts=True)
        self.again = counts > 1
        self.anchor_of = where[np.cumsum(fresh) - 1] if len(anchors) else np.empty(0, np.int64)

    def repeated(self, answers: np.ndarray) -> _Groups:
        """The windows whose anchors occur again, here or elsewhere."""
        return _Groups(self, np.flatnonzero((self.again | answers)[self.anchor_of]))


class _Groups:
    """Equal windows among the ``chosen`` ones of a chunk, each with the smallest document holding it."""

    def __init__(self, windows: _Windows, chosen: np.ndarray):
        low, high, docs = windows.low[chosen], windows.high[chosen], windows.docs[chosen]
        order = np.lexsort((docs, high, low))
        low, high = low[order], high[order]
        first = np.ones(len(order), bool)
        first[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        self.entries = np.empty(int(first.sum()), _ENTRY)
        self.entries["low"], self.entries["high"], self.entries["doc"] = low[first], high[first], docs[order][first]
        self.windows, self.chosen, self.docs = windows, chosen[order], docs[order]
        self.group = np.cumsum(first) - 1

    def covered(self, earlier: np.ndarray) -> np.ndarray:
        """Whether each word of the chunk is in a window that a smaller document holds; ``earlier`` says so per entry."""
        lost = earlier[self.group] | (self.docs > self.entries["doc"][self.group])
        starts = self.windows.starts[self.chosen[lost]]
        edges = np.zeros(int(self.windows.places[-1]) + WINDOW + 1, np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        return np.cumsum(edges)[: self.windows.places[-1]] > 0


def _deal(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal parts of the hash space begins in the sorted ``hashes``."""
    part = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))


def _may_repeat(asked: list[bytes]) -> np.ndarray:
    """Merges the chunks' sketches of one range; says for each entry whether its count may reach two."""
    cells = np.frombuffer(b"".join(asked), "<u4")
    rows = (cells & np.uint32(WIDTH - 1), cells >> np.uint32(10))
    counts = [np.bincount(row, minlength=WIDTH)[row] for row in rows]
    return np.minimum(*counts) > 1


def _held_earlier(asked: list[bytes]) -> np.ndarray:
    """Groups equal windows of one range; says for each entry whether a smaller document holds it too."""
    entries = np.frombuffer(b"".join(asked), _ENTRY)
    order = np.lexsort((entries["doc"], entries["high"], entries["low"]))
    low, high, docs = entries["low"][order], entries["high"][order], entries["doc"][order]
    first = np.ones(len(order), bool)
    first[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    earlier = np.empty(len(order), bool)
    earlier[order] = docs > docs[first][np.cumsum(first) - 1]
    return earlier


def _rows(packed: pa.Scalar) -> pa.Table:
    with pa.ipc.open_stream(packed.as_buffer()) as stream:
        return stream.read_all().combine_chunks()


def _flags(answers: pa.Scalar) -> np.ndarray:
    """One flag per entry asked about, from the answers in the order of their ranges."""
    return np.frombuffer(b"".join(answers.as_py() or []), bool)


def drop_known_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed when a window of ``WINDOW`` words around it also starts in a
    document with a smaller id. All windows are judged on the given texts. Words
    are split at ASCII white space and compared unchanged; the kept ones are joined
    by one space. Null and short texts lose nothing. Rows that share an id
    don't affect each other, and a row without an id comes after all others.
    Columns with the three names are replaced.
    """
    added = T.StructType.fromDDL("n_words bigint, n_removed bigint, kept_text string")
    docs = docs.drop(*[f.name for f in added if f.name.lower() not in (doc_id.lower(), text.lower())])
    tables = WrittenTables(docs.sparkSession, "passage-dedup")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            start = 0
            for piece in slices(batch.column(text), CHUNK_BYTES):
                rows = batch.slice(start, len(piece))
                start += len(piece)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                    stream.write_batch(rows)
                n_words = int(word_hashes(piece)[1][-1])
                yield pa.RecordBatch.from_arrays([pa.array([n_words]), pa.array([sink.getvalue().to_pybytes()])], names=["n_words", "rows"])

    def windows_of(rows: pa.Table) -> _Windows:
        ids = rows.column(doc_id).cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        return _Windows(rows.column(text).combine_chunks(), ids.to_numpy())

    chunks = docs.mapInArrow(pack, "n_words bigint, rows binary").withColumn("chunk", F.monotonically_increasing_id())
    chunks = tables.keep_bucketed(chunks, "chunks", "chunk")
    ranges = 1 + (chunks.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS

    def ask(frame: DataFrame, entries: Callable[..., tuple[np.ndarray, np.ndarray]], judge: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
        """Rows (chunk, answers): what ``judge`` says about the entries of each chunk."""

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk, *columns in zip(*batch.columns):
                    hashes, values = entries(windows_of(_rows(columns[0])), *columns[1:])
                    cuts = _deal(hashes, ranges)
                    parts = np.flatnonzero(np.diff(cuts))
                    asked = [values[cuts[p] : cuts[p + 1]].tobytes() for p in parts]
                    arrays = [pa.array(parts, pa.int32()), pa.array([chunk.as_py()] * len(parts), pa.int64()), pa.array(asked, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, names=["part", "chunk", "asked"])

        def answer(group: pa.Table) -> pa.Table:
            asked = group.column("asked").to_pylist()
            flags = judge(asked).tobytes()
            ends = np.cumsum([0, *map(len, asked)]) * len(flags) // sum(map(len, asked))
            return group.set_column(2, "asked", pa.array([flags[a:b] for a, b in zip(ends, ends[1:])], pa.binary()))

        layout = "part int, chunk bigint, asked binary"
        answered = frame.mapInArrow(send, layout).groupBy("part").applyInArrow(answer, layout)
        by_range = F.array_sort(F.collect_list(F.struct("part", "asked")))
        return answered.groupBy("chunk").agg(by_range.getField("asked").alias("answers"))

    def sketched(windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
        return windows.anchors, windows.anchors.astype("<u4")

    def suspected(windows: _Windows, answers: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        entries = windows.repeated(_flags(answers)).entries
        return entries["low"], entries

    # The answers are the small side; hashing them leaves the chunks where they are, unsorted.
    repeats = tables.keep(ask(chunks.select("chunk", "rows"), sketched, _may_repeat), "repeats").hint("shuffle_hash")
    known = chunks.join(repeats.withColumnRenamed("answers", "repeats"), "chunk", "left")
    earlier = tables.keep(ask(known.select("chunk", "rows", "repeats"), suspected, _held_earlier), "earlier").hint("shuffle_hash")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, repeats, earlier in zip(*batch.columns):
                rows = _rows(packed)
                windows = windows_of(rows)
                lost = windows.repeated(_flags(repeats)).covered(_flags(earlier))
                places, removed, kept = windows.places, [], []
                for t, a, b in zip(rows.column(text), places, places[1:]):
                    gone = lost[a:b]
                    removed.append(int(gone.sum()))
                    words = (t.as_py() or "").encode().split()
                    kept.append(b" ".join(compress(words, ~gone) if removed[-1] else words).decode())
                arrays = [pa.array(np.diff(places), pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
                for field, array in zip(added, arrays):
                    rows = rows.append_column(field.name, array)
                yield from rows.to_batches()

    answered = known.join(earlier.withColumnRenamed("answers", "earlier"), "chunk", "left")
    return answered.select("rows", "repeats", "earlier").mapInArrow(remove, T.StructType([*docs.schema.fields, *added.fields]))
