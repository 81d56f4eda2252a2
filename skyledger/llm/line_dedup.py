"""Removing lines that earlier documents already hold, with levelled sorted runs of line hashes.

A run is a table of (line hash, first document), bucketed and sorted by hash.
Each batch of documents is merge-joined against the runs: lines known there
are dropped, and the batch's own new lines become another run. When a level
has gathered ``FAN_OUT`` runs they are merged into one run of the next level,
so the number of runs stays logarithmic in the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import WrittenTables, append_columns

FAN_OUT = 3
# Code points a line needs to be compared.
MIN_CHARS = 10
BLANKS = " \t\n\x0b\x0c\r"


def _key(line: str, min_chars: int) -> bytes:
    """The line without blanks at its ends and with A-Z in lower case; empty when too short to compare."""
    key = line.strip(BLANKS)
    return key.encode().lower() if len(key) >= min_chars else b""


def line_hashes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (doc_id, line: a 128-bit hash) per distinct comparable line of each text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = {_key(line, min_chars) for line in (t.as_py() or "").split("\n")} - {b""}
                ids += [i] * len(keys)
                hashes += map(xxhash.xxh3_128_digest, keys)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.binary())], names=["doc_id", "line"])

    return docs.select(F.col(doc_id).cast("bigint"), text).mapInArrow(extract, "doc_id bigint, line binary")


class LineRuns:
    """The levelled runs; each maps a line hash to the document that keeps the line."""

    def __init__(self, spark: SparkSession, tables: WrittenTables, buckets: int):
        self.spark, self.tables, self.buckets = spark, tables, buckets
        self.levels: list[list[str]] = [[]]
        self.made = 0

    def _write(self, owners: DataFrame, level: int) -> None:
        self.made += 1
        name = f"lines_{self.tables.root.rsplit('-', 1)[-1]}_{self.made}"
        path = f"{self.tables.root}/{name}"
        (
            owners.repartition(self.buckets, "line")
            .write.bucketBy(self.buckets, "line")
            .sortBy("line")
            .option("path", path)
            .saveAsTable(name)
        )
        self.tables.written.append(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def _union(self, names: list[str]) -> DataFrame:
        out = self.spark.table(names[0])
        for name in names[1:]:
            out = out.unionByName(self.spark.table(name))
        return out

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
        self.tables.drop(*names)

    def add(self, first: DataFrame) -> None:
        """Add the new lines among ``first`` (line, owner: distinct lines of a batch) as a run, then compact."""
        fresh = first
        for name in self.names():
            fresh = fresh.join(self.spark.table(name).hint("merge"), "line", "left_anti")
        self._write(fresh, 0)
        for level, names in enumerate(self.levels):
            if len(names) >= FAN_OUT:
                self.levels[level] = []
                self._write(self._union(names), level + 1)
                self._forget(names)

    def names(self) -> list[str]:
        return [n for level in self.levels for n in level]

    def owners(self) -> DataFrame | None:
        names = self.names()
        return self._union(names) if names else None

    def close(self) -> None:
        self._forget(self.names())


def _split_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """``lines`` in ranges of rising doc_id, so that the smallest document of a line comes first."""
    cuts = lines.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01) if batches > 1 else []
    bounds = [None, *sorted(set(cuts)), None]
    out = []
    for low, high in zip(bounds, bounds[1:]):
        part = lines if low is None else lines.where(F.col("doc_id") > F.lit(int(low)))
        out.append(part if high is None else part.where(F.col("doc_id") <= F.lit(int(high))))
    return out


def drop_known_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = 4, min_chars: int = MIN_CHARS
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A comparable line stays only in the document with the smallest id that
    holds it, with all its occurrences there. Shorter lines always stay. A null
    text is one empty line. Ids must be unique and not null. Columns with the
    three names are replaced.
    """
    spark = docs.sparkSession
    tables = WrittenTables(spark, "line-dedup")
    lines = tables.keep(line_hashes(docs, doc_id, text, min_chars), "hashes")
    runs = LineRuns(spark, tables, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lost = []
    for k, batch in enumerate(_split_batches(lines, batches)):
        first = batch.groupBy("line").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n"))
        first = tables.keep(first, f"first-{k}")
        repeated = first.where("n > 1").select("line", "owner")
        for name in runs.names():
            known = first.join(spark.table(name).withColumnRenamed("owner", "earlier").hint("merge"), "line")
            repeated = repeated.unionByName(known.select("line", F.col("earlier").alias("owner")))
        # A line of several runs or of this batch too belongs to its earliest document.
        owners = repeated.groupBy("line").agg(F.min("owner").alias("owner"))
        dropped = batch.join(owners, "line").where(F.col("doc_id") != F.col("owner"))
        lost.append(tables.keep(dropped.select("doc_id", "line"), f"lost-{k}"))
        runs.add(first.select("line", "owner"))
        tables.drop(f"first-{k}")
    runs.close()
    tables.drop("hashes")
    gone = lost[0]
    for part in lost[1:]:
        gone = gone.unionByName(part)
    gone = gone.groupBy(F.col("doc_id").alias("_from")).agg(F.collect_list("line").alias("_gone"))
    marked = docs.join(gone, F.col(doc_id) == F.col("_from"), "left").drop("_from")

    def without(texts: pa.Array, gone: pa.Array) -> list:
        kept_texts, counts, dropped = [], [], []
        for t, hashes in zip(texts, gone):
            lines = (t.as_py() or "").split("\n")
            known = set(hashes.as_py() or ())
            kept = [x for x in lines if xxhash.xxh3_128_digest(_key(x, min_chars)) not in known] if known else lines
            kept_texts.append("\n".join(kept))
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        return [kept_texts, counts, dropped]

    return append_columns(marked, [text, "_gone"], "kept_text string, n_lines bigint, n_dropped bigint", without).drop("_gone")
