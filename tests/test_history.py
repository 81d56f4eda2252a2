"""Type-2 history rules on hand-made lookup drops (invented airports)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import canonical
from skyledger.operators.history import SnapshotStore, build_dimension, snapshot_history
from skyledger.plans import silver
from skyledger.session import run_folder

COLS = ["code", "name", "city", "lat"]
TRACKED = ["name", "city"]


def _drop(spark, rows, day):
    ts = dt.datetime(2025, 1, day, 6, 0)
    return spark.createDataFrame([(*r, ts) for r in rows], "code string, name string, city string, lat double, as_of timestamp")


def _drops(spark):
    first = _drop(spark, [("AAA", "Alpha", "One", 1.0), ("BBB", "Beta", "Two", 2.0), ("CCC", "Gamma", None, 3.0)], 1)
    # AAA changes city, BBB only moves (untracked), CCC vanishes, DDD appears, NULL city becomes a value later.
    second = _drop(spark, [("AAA", "Alpha", "Uno", 1.0), ("BBB", "Beta", "Two", 2.5), ("DDD", "Delta", "Four", 4.0)], 2)
    third = _drop(spark, [("CCC", "Gamma", "Three", 3.0), ("AAA", "Alpha", "Uno", 1.0)], 3)
    return [first, second, third]


def _by_key(rows):
    out = {}
    for r in rows:
        out.setdefault(r["code"], []).append(r)
    return {k: sorted(v, key=lambda r: r["valid_from"]) for k, v in out.items()}


def test_closed_form_follows_the_history_rules(spark):
    obs = _drops(spark)[0].unionByName(_drops(spark)[1]).unionByName(_drops(spark)[2])
    h = _by_key(snapshot_history(obs, "code", TRACKED).collect())
    assert [r["city"] for r in h["AAA"]] == ["One", "Uno"]
    assert h["AAA"][0]["valid_to"] == h["AAA"][1]["valid_from"]
    assert len(h["BBB"]) == 1 and h["BBB"][0]["lat"] == 2.0 and h["BBB"][0]["valid_to"] is None
    assert [r["city"] for r in h["CCC"]] == [None, "Three"]
    assert len(h["DDD"]) == 1


def test_store_replay_equals_closed_form_and_is_idempotent(spark):
    drops = _drops(spark)
    store = SnapshotStore(spark, run_folder(spark, "test-history"), "code", TRACKED, COLS)
    for d in drops:
        store.apply(d)
    v = store.version()
    store.apply(drops[1])  # replaying an older drop changes nothing
    assert store.version() == v
    replayed = canonical(store.history().select(*COLS, "valid_from", "valid_to").collect())
    all_obs = drops[0].unionByName(drops[1]).unionByName(drops[2])
    closed = canonical(snapshot_history(all_obs, "code", TRACKED).select(*COLS, "valid_from", "valid_to").collect())
    assert replayed == closed


def test_repeated_key_fails_before_writing(spark):
    bad = _drop(spark, [("AAA", "Alpha", "One", 1.0), ("AAA", "Other", "One", 1.0)], 5)
    store = SnapshotStore(spark, run_folder(spark, "test-history-dup"), "code", TRACKED, COLS)
    with pytest.raises(ValueError):
        store.apply(bad)
    assert store.version() == 0


def test_dimension_keys_and_open_end(spark):
    obs = _drops(spark)[0]
    dim = build_dimension(snapshot_history(obs, "code", TRACKED), "code", "sk", COLS).collect()
    row = [r for r in dim if r["code"] == "AAA"][0]
    import hashlib

    assert row["sk"] == hashlib.md5(b"AAA-2025-01-01 06:00:00").hexdigest()
    assert row["is_current"] and row["valid_to"].year == 9999


def test_a_repeated_key_in_a_later_drop_fails_before_anything_is_written(spark, tmp_path):
    columns = "airport_id bigint, name string, city string, country string, iata string, latitude double, longitude double, timezone string, tz_database_timezone string, type string, drop_ts timestamp"
    row = lambda i, day: (i, "Field", "City", "Arvenia", "AAA", 1.0, 2.0, "1", "Zone", "airport", dt.datetime(2025, 1, day))
    lookup = spark.createDataFrame([row(1, 1), row(1, 2), row(2, 2)], columns)
    lookup.write.parquet(f"{tmp_path}/airports_lookup.parquet")
    with pytest.raises(ValueError, match="repeated within the drop"):
        silver.snapshot_airports(spark, str(tmp_path), root=f"{tmp_path}/history")
    assert not (tmp_path / "history").exists()
