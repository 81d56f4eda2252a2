"""Rendezvous hashing of records over weighted shards.

Every shard draws a score for a record from the hash of (record key, shard id),
scaled by the shard's weight; the record goes to the shard with the highest
score. The key and the list of shards alone decide, so a new shard only takes
records into itself and all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records numbered in one window; larger shards are numbered in several parts.
ROWS_PER_PART = 200_000


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record key among ``weights`` (shard id -> positive weight)."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and weights must be positive")
    text = F.coalesce(key.cast("string"), F.lit(""))
    shards = F.array(*[F.struct(F.lit(int(s)).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in sorted(weights.items())])

    def score(s: Column) -> Column:
        # 52 hash bits give u in (0, 1); -weight / ln(u) wins in proportion to the weight.
        bits = F.shiftrightunsigned(F.xxhash64(text, s["shard"]), 12)
        drawn = -s["weight"] / F.ln((bits + F.lit(0.5)) / F.lit(float(1 << 52)))
        return F.struct(drawn.alias("score"), s["shard"].alias("shard"))

    return F.array_max(F.transform(shards, score))["shard"]


def assign_shards(docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    Slots follow the order of (hash part, key). A shard is numbered in parts of
    bounded size whose offsets come from their counts, so no task holds a whole
    shard. Records with a null key count as one key; equal keys share a shard
    and have a slot each. Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), weights))
    parts = max(1, -(-placed.count() // (ROWS_PER_PART * len(weights))))
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(parts)).cast("int")
    placed = placed.withColumn("_part", part)
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_part").orderBy(key)
    numbered = placed.withColumn("_row", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, ["shard", "_part"])
        .withColumn("slot", (F.col("_offset") + F.col("_row")).cast("bigint"))
        .select(*[c for c in docs.columns if c.lower() not in ("shard", "slot")], "shard", "slot")
    )


def write_shards(docs: DataFrame, weights: Mapping[int, float], path: str, key: str = "doc_id") -> None:
    """Write ``docs`` as one Parquet folder per shard (``path/shard=N``)."""
    placed = docs.drop("shard").withColumn("shard", shard_of(F.col(key), weights))
    placed.repartition("shard", F.pmod(F.xxhash64(F.col(key)), F.lit(16))).write.partitionBy("shard").parquet(path)
