from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import sharding


def placed(df, shards, **kw):
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.assign_shards(df, shards, **kw).collect()}


def test_a_new_shard_only_takes_rows_in(make_docs):
    docs = make_docs(["t"] * 3000)
    before, after = placed(docs, dict.fromkeys(range(10), 1.0)), placed(docs, dict.fromkeys(range(11), 1.0))
    moved = [i for i in before if before[i][0] != after[i][0]]
    assert {after[i][0] for i in moved} == {10}
    assert 150 < len(moved) < 420


def test_slots_are_gapless_also_when_shards_are_numbered_in_parts(make_docs, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 40)
    slots = {}
    for shard, slot in placed(make_docs(["t"] * 1000), {0: 1.0, 7: 1.0}).values():
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_set_the_shares(make_docs):
    counts = Counter(s for s, _ in placed(make_docs(["t"] * 4000), {0: 1.0, 1: 3.0}).values())
    assert 0.70 < counts[1] / 4000 < 0.80


def test_null_and_repeated_keys_and_clashing_columns(spark):
    df = spark.createDataFrame([(None,), (None,), (5,), (5,)], "doc_id bigint").withColumn("SHARD", F.lit("x"))
    rows = sharding.assign_shards(df, {0: 1.0, 1: 1.0}).collect()
    assert len(rows) == 4 and len({(r["shard"], r["slot"]) for r in rows}) == 4
    assert sharding.assign_shards(df.limit(0), {0: 1.0}).collect() == []
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("doc_id"), {})


def test_written_shards_hold_every_row_once(make_docs, tmp_path, spark):
    sharding.write_shards(make_docs(["t"] * 200), {0: 1.0, 1: 1.0}, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).select("doc_id").distinct().count() == 200
