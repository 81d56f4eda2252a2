"""Exact Jaccard similarity join of documents on word shingles, by token-combination prefixes.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Only a quarter of a document's shingles may then be
missing from its partner, so it is enough to index a prefix of the shingles in
a global order, rarest first:

* rare shingles are indexed one by one;
* frequent shingles fall into classes by hash, and pairs within a class are
  indexed. A class with n prefix shingles survives n - 1 losses only, so
  the prefix is extended until all classes together outlast the allowed losses.

Documents that share an index entry are candidates and are verified on their
whole sets. Entries shared by many documents are not expanded into all pairs:
all are compared with the entry's most typical member first, and only pairs that
these links and the overlaps found leave open are looked at further.

The frequency order needs every shingle of the corpus once. Documents travel in
chunks: each chunk sends its shingle hashes, packed, to the task that counts
their range and gets back those that other texts hold as well. Shingles in a large
share of all documents are found beforehand, chunk by chunk, and don't travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import WrittenTables, slices

SHINGLE = 5
# Similarity threshold in percent.
THRESHOLD = 75
# Documents holding a shingle up to which it counts as rare.
RARE = 8
# Shingles a frequent class holds on average within a prefix.
CLASS_SIZE = 4
# A shingle is hot when it is in more than one of so many documents; at most shingles-per-document times this many are.
HOT_SHARE = 2_000
# Shingle occurrences counted by one task.
PART_SHINGLES = 1_500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range: its bytes' codes weighted by powers of an odd number."""
    longest = int((ends - starts).max(initial=1))
    powers = np.full(longest, _WORD).cumprod(dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = _BYTES[data[np.repeat(starts, lengths) + within]] * powers[within]
    return _mix(np.add.reduceat(codes, first) + lengths.astype(np.uint64))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """For each text of lower-case words parted by single spaces: the sorted hashes of its distinct shingles."""
    joined = b" ".join(t for t in texts if t)
    if not joined:
        return [np.empty(0, np.uint64)] * len(texts)
    data = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero(data == 32)
    words = _word_hashes(data, np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]]))
    rolled = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        rolled = _mix(rolled + words[k : k + len(rolled)] + np.uint64(k))
    out, at = [], 0
    for t in texts:
        n = t.count(b" ") + 1 if t else 0
        if n >= SHINGLE:
            out.append(np.unique(rolled[at : at + n - SHINGLE + 1]))
        elif n:
            whole = np.zeros(1, np.uint64)
            for word in words[at : at + n]:
                whole = _mix(whole + word)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes], list[np.ndarray]]]:
    """Runs of texts of bounded size: place of the first, 16-byte digests of the word sequences, shingle sets."""
    start = 0
    for piece in slices(texts):
        words = [b" ".join((t.as_py() or "").encode().lower().split()) for t in piece]
        yield start, [hashlib.blake2b(w, digest_size=16).digest() for w in words], shingle_sets(words)
        start += len(piece)


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, node, n) for documents and (n, shingle) for shingles that are frequent within a chunk."""
    names = ["doc_id", "node", "n", "shingle"]
    for batch in batches:
        ids = batch.column(0)
        for start, nodes, sets in _chunks(batch.column(1)):
            k = len(nodes)
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([ids.slice(start, k), pa.array(nodes), sizes, pa.nulls(k, pa.int64())], names=names)
            distinct = {node: s for node, s in zip(nodes, sets)}
            found, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
            often = counts >= max(8, 2 * len(distinct) // HOT_SHARE)
            m = int(often.sum())
            hot = pa.array(found[often].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.nulls(m, pa.int64()), pa.nulls(m, pa.binary()), pa.array(counts[often]), hot], names=names)


def _pack(shingles: np.ndarray) -> bytes:
    """The lower 48 bits of each hash, which tell the shingles of any two texts apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


class _Hot:
    """Hashes and counts of hot shingles, sorted by hash, as broadcast to all tasks."""

    def __init__(self, rows: list[tuple[int, int]]):
        order = sorted((np.uint64(h & 0xFFFFFFFFFFFFFFFF), n) for h, n in rows)
        self.hashes = np.array([h for h, _ in order], np.uint64)
        self.counts = np.array([n for _, n in order], np.int64)

    def find(self, shingles: np.ndarray) -> np.ndarray:
        """For each shingle its count if it is hot, else 0."""
        if not len(self.hashes):
            return np.zeros(len(shingles), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, shingles), len(self.hashes) - 1)
        return np.where(self.hashes[at] == shingles, self.counts[at], 0)


# A chunk's shingles in one part: ``held`` names the members of the chunk that hold some and counts these, in packed order.
PACKED = "part int, chunk binary, members binary, sizes binary, held binary, shingles binary, counts binary"


def _send(parts: int, hot) -> object:
    """Deals each chunk's shingles out to ``parts`` ranges of the hash space; hot ones go along already counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "chunk", "members", "sizes", "held", "shingles", "counts"]
        for batch in batches:
            for _, nodes, sets in _chunks(batch.column(0)):
                distinct = dict(zip(nodes, sets))
                members = b"".join(distinct)
                sizes = np.array([len(s) for s in distinct.values()], np.int32)
                chunk = hashlib.blake2b(members, digest_size=16).digest()
                shingles = np.concatenate(list(distinct.values()))
                at = np.repeat(np.arange(len(distinct), dtype=np.int32), sizes)
                known = hot.value.find(shingles)
                part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                part[known > 0] = int.from_bytes(chunk[:4], "little") % parts
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                rows = []
                for p in range(parts):
                    own = order[cuts[p] : cuts[p + 1]]
                    if len(own) or p == 0:
                        head = (members, sizes.tobytes()) if p == 0 else (b"", b"")
                        counts = known[own].astype(np.int32).tobytes() if known[own].any() else b""
                        rows.append((p, chunk, *head, _tally(at[own]), _pack(shingles[own]), counts))
                yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int32()) for i, c in enumerate(zip(*rows))], names=names)

    return run


def _tally(owners: np.ndarray) -> bytes:
    """Packs ascending member numbers as the distinct ones followed by how often each occurs."""
    return np.concatenate(np.unique(owners, return_counts=True)).astype("<i4").tobytes()


def _owners(held: bytes) -> np.ndarray:
    """The chunk member that each packed shingle belongs to."""
    members, counts = np.frombuffer(held, "<i4").reshape(2, -1)
    return np.repeat(members, counts)


def _count_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Keeps the shingles that several texts hold, with their counts, and returns them to their chunks."""
    rows = rows.drop_duplicates("chunk")
    shingles = [_unpack(x) for x in rows["shingles"]]
    lengths = np.array([len(x) for x in shingles])
    known = np.concatenate([np.frombuffer(c, np.int32) if c else np.zeros(n, np.int32) for c, n in zip(rows["counts"], lengths)])
    every = np.concatenate(shingles)
    _, which, counts = np.unique(every, return_inverse=True, return_counts=True)
    # A shingle that is hot is never below the counts of others: hot counts are made negative to tell them apart.
    counts = np.where(known > 0, -known, counts[which]).astype(np.int32)
    shared, start, out = counts != 1, 0, []
    for held, own, n in zip(rows["held"], shingles, lengths):
        keep = shared[start : start + n]
        out.append((_tally(_owners(held)[keep]), _pack(own[keep]), counts[start : start + n][keep].tobytes()))
        start += n
    return rows.assign(held=[x[0] for x in out], shingles=[x[1] for x in out], counts=[x[2] for x in out])


def _band(n: int) -> int:
    """Sizes that differ by less than the threshold allows are in the same or in neighbouring bands."""
    return int(np.floor(np.log(n) / np.log(100 / THRESHOLD) + 1e-9))


def _entries(shingles: np.ndarray, counts: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Index entries (band, hash) of one text's prefix; none if too many of its shingles are its own."""
    losses = n - -(-THRESHOLD * n // 100)
    spare = losses + 1 - (n - len(shingles))
    if spare <= 0:
        return []
    order = np.lexsort((shingles, np.abs(counts), counts < 0))
    shingles, rare = shingles[order], (counts[order] > 0) & (counts[order] <= RARE)
    out = []
    for band in (_band(n), _band(n) + 1):
        classes = max(1, int((100 / THRESHOLD) ** band * (1 - THRESHOLD / 100) / CLASS_SIZE))
        group = np.where(rare, -1, (shingles % np.uint64(classes)).astype(np.int64))
        # A rare shingle outlasts one loss; a frequent one does so if its class has one before it.
        by_class = np.argsort(group, kind="stable")
        first = np.ones(len(group), bool)
        first[by_class[1:]] = group[by_class[1:]] != group[by_class[:-1]]
        covers = np.cumsum(rare | ~first)
        end = int(np.searchsorted(covers, spare)) + 1
        prefix, group = shingles[:end], group[:end]
        out += [(band, int(x)) for x in prefix[group == -1].view(np.int64)]
        frequent = np.flatnonzero(group >= 0)
        frequent = frequent[np.argsort(group[frequent], kind="stable")]
        edges = np.flatnonzero(np.diff(group[frequent], prepend=-2, append=-2))
        for a, b in zip(edges[:-1], edges[1:]):
            own = np.sort(prefix[frequent[a:b]])
            i, j = np.triu_indices(len(own), 1)
            out += [(band, int(x)) for x in _mix(own[i] * _STEP + own[j]).view(np.int64)]
        if covers[-1] < spare:
            # Classes too thin to outlast the losses: single shingles of the whole set do.
            out += [(band, int(x)) for x in shingles[~rare].view(np.int64)]
    return out


# Rows with the shared shingles of a text, and rows with packed index entries of many texts in one part of the hash space.
INDEX = "node binary, shingles binary, part int, entries binary"
ENTRIES = "entry bigint, node binary, n int, shared int"
_ENTRY = np.dtype([("entry", "<i8"), ("node", "V16"), ("n", "<i4"), ("shared", "<i4")])


def _index_chunk(parts: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Index entries of a chunk's texts, dealt out to ``parts``, and the shared shingles of each text that has entries."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows.loc[rows["members"].str.len() > 0].iloc[0]
        members, sizes = head["members"], np.frombuffer(head["sizes"], np.int32)
        at = np.concatenate([_owners(x) for x in rows["held"]])
        order = np.argsort(at, kind="stable")
        shingles = np.concatenate([_unpack(x) for x in rows["shingles"]])[order]
        counts = np.concatenate([np.frombuffer(x, np.int32) for x in rows["counts"]])[order]
        cuts = np.searchsorted(at[order], np.arange(len(sizes) + 1))
        sets, packed = [], [np.empty(0, _ENTRY)]
        for k, n in enumerate(sizes.tolist()):
            own = slice(cuts[k], cuts[k + 1])
            entries = _entries(shingles[own], counts[own], n) if n else []
            if entries:
                node = members[16 * k : 16 * k + 16]
                sets.append((node, _pack(np.sort(shingles[own])), None, None))
                bands, hashes = np.array(entries, np.int64).view(np.uint64).T
                mixed = np.unique(_mix(hashes + bands * _STEP))
                of_text = np.empty(len(mixed), _ENTRY)
                of_text["entry"], of_text["node"] = mixed.view(np.int64), np.void(node)
                of_text["n"], of_text["shared"] = n, cuts[k + 1] - cuts[k]
                packed.append(of_text)
        entries = np.concatenate(packed)
        part = ((entries["entry"].view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        dealt = [(None, None, p, entries[order[cuts[p] : cuts[p + 1]]].tobytes()) for p in np.flatnonzero(np.diff(cuts))]
        return pd.DataFrame(sets + dealt, columns=["node", "shingles", "part", "entries"]).astype({"part": "Int32"})

    return run


def _shared_entries(rows: pd.DataFrame) -> pd.DataFrame:
    """The index entries of one part that several different texts have, once per text."""
    entries = np.frombuffer(b"".join(rows["entries"]), _ENTRY)
    halves = entries["node"].copy().view("<u8").reshape(-1, 2)
    order = np.lexsort((halves[:, 1], halves[:, 0], entries["entry"]))
    entries, halves = entries[order], halves[order]
    changed = np.ones(len(entries) + 1, bool)
    changed[1:-1] = entries["entry"][1:] != entries["entry"][:-1]
    fresh = changed[:-1].copy()
    fresh[1:] |= (halves[1:] != halves[:-1]).any(axis=1)
    # An entry stays if its texts are more than one.
    texts = np.add.reduceat(fresh, np.flatnonzero(changed[:-1]), dtype=np.int64)
    entries = entries[fresh & (texts[np.cumsum(changed[:-1]) - 1] > 1)]
    nodes = [node.tobytes() for node in entries["node"]]
    return pd.DataFrame({"entry": entries["entry"], "node": nodes, "n": entries["n"], "shared": entries["shared"]})


def _similar(overlap: Column, n: Column, m: Column) -> Column:
    return 100 * overlap >= THRESHOLD * (n + m - overlap)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``overlap``, the number of shingles both texts hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            n = [
                len(np.intersect1d(_unpack(x.as_py()), _unpack(y.as_py()), assume_unique=True))
                for x, y in zip(left, right)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(n, pa.int32())], names=["a", "b", "overlap"])

    sides = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    sides = sides.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return sides.select("a", "b", "left", "right").mapInArrow(count, "a binary, b binary, overlap int")


def connect(edges: DataFrame, tables: WrittenTables) -> DataFrame:
    """Rows (node, root): each node of ``edges`` (a, b) with the smallest node of its component.

    Every round links each node's neighbours to the smallest one among them,
    first for larger neighbours and then for smaller ones, until all that is left
    are stars around the roots.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges, step, before = tables.keep(edges.where("a != b").distinct(), "edges-0"), 0, None
    while True:
        step += 1
        near = both(edges)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        # Now each edge points from the larger node (a) to the smaller one (b).
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("a", F.col("m").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("m").alias("b")))
        now = tables.keep(small.where("a != b").distinct(), f"edges-{step}")
        tables.drop(f"edges-{step - 1}")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        edges = now
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _write_index(texts: DataFrame, hot: _Hot, parts: int, tables: WrittenTables) -> DataFrame:
    """The written index of all texts, whose frequency order is found in ``parts`` ranges of the hash space."""
    sent = texts.mapInArrow(_send(parts, texts.sparkSession.sparkContext.broadcast(hot)), PACKED)
    counted = sent.groupBy("part").applyInPandas(_count_part, PACKED)
    return tables.keep(counted.groupBy("chunk").applyInPandas(_index_chunk(parts), INDEX), "index")


def link_similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per document.

    ``component_id`` is the smallest id reachable over links between similar
    documents. Words are split at ASCII white space and compared with A-Z in
    lower case. A text of fewer than five words has one shingle, all its words;
    a null or blank text has none and is linked with nothing.
    """
    spark = docs.sparkSession
    tables = WrittenTables(spark, "jaccard-join")
    summary = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text).mapInArrow(
        _summarize, "doc_id bigint, node binary, n bigint, shingle bigint"
    )
    summary = tables.keep(summary, "summary")
    members = summary.where("shingle IS NULL").select("doc_id", "node", "n")
    total, shingles = members.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    hot = summary.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    hot = hot.where(F.col("n") > max(64, total / HOT_SHARE)).collect()
    index = _write_index(docs.select(text), _Hot([tuple(r) for r in hot]), 1 + shingles // PART_SHINGLES, tables)
    entries = index.where("part IS NOT NULL").select("part", "entries").groupBy("part").applyInPandas(_shared_entries, ENTRIES)
    sets = index.where("part IS NULL").select("node", "shingles").dropDuplicates(["node"])
    tables.release_shuffles()
    edges = _links(tables.keep(entries, "entries"), sets, tables)
    roots = connect(edges, tables)
    known = members.where("n > 0").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    joined = known.join(smallest, "root").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    alone = members.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    out = tables.keep(joined.unionByName(alone), "result")
    tables.drop(*[name for name in tables.written if name != "result"])
    return out


def _links(entries: DataFrame, sets: DataFrame, tables: WrittenTables) -> DataFrame:
    """Links (a, b) between similar texts that connect all that similarity connects."""
    typical = F.max_by("node", F.struct(F.col("shared") / F.col("n"), F.col("node")))
    hubs = entries.groupBy("entry").agg(typical.alias("hub"))
    placed = tables.keep(entries.join(hubs, "entry").drop("entry").distinct(), "placed")
    tables.drop("entries")
    spokes = placed.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    overlaps = tables.keep(_overlaps(spokes, sets), "spokes")
    sizes = placed.select("node", "n").distinct()
    with_sizes = lambda pairs: pairs.join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b")
    near = with_sizes(overlaps).where(_similar(F.col("overlap"), F.col("n"), F.col("m"))).select("a", "b")
    # What a text shares with others: at most its overlap with the hub, and the rest of its shared shingles.
    known = placed.select("node", "n", "shared").distinct()
    seen = overlaps.toDF("hub", "node", "overlap").join(known, "node").join(sizes.toDF("hub", "hub_n"), "hub")
    seen = seen.withColumn("joined", _similar(F.col("overlap"), F.col("n"), F.col("hub_n")))
    seen = seen.select("hub", "node", "n", "overlap", (F.col("shared") - F.col("overlap")).alias("rest"), "joined")
    further = _open_pairs(seen).distinct()
    checked = with_sizes(_overlaps(further, sets)).where(_similar(F.col("overlap"), F.col("n"), F.col("m")))
    return near.unionByName(checked.select("a", "b"))


def _open_pairs(seen: DataFrame) -> DataFrame:
    """Pairs (a, b) compared with the same hub that may be similar though not both are linked to it."""
    x, y = seen.where("NOT joined").alias("x"), seen.alias("y")
    most = F.least("x.overlap", "y.overlap") + F.least("x.rest", "y.rest")
    pairs = x.join(
        y,
        (F.col("x.hub") == F.col("y.hub"))
        & (F.col("y.joined") | (F.col("x.node") < F.col("y.node")))
        & _similar(F.least(most, F.col("x.n"), F.col("y.n")), F.col("x.n"), F.col("y.n")),
    )
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of similar ones."""
    groups = link_similar_texts(docs, doc_id, text).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(groups, F.col(doc_id) == F.col("_copy"), "left_anti")
