"""Skew-safe window operators against Spark's plain windows on rows the test builds.

The rows are made up for the test: one hot key holding most rows, a NULL key,
NULL values inside frames, ties on the bucket columns and repeated rows.
"""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import canonical
from skyledger.operators import features
from skyledger.operators.windows import previous_value, trailing_days_mean, trailing_rows_mean
from skyledger.plans.warehouse import FlightWarehouse


def _rows(n=600, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "HOT" if rnd.random() < 0.7 else rnd.choice(["A", "B", None])
        day = rnd.randint(1, 20)
        hour = rnd.randint(0, 3)
        val = None if rnd.random() < 0.15 else float(rnd.randint(-20, 90))
        out.append((key, day, hour, i, val))
    out += out[:5]  # exact copies
    return out


def _frame(spark):
    return spark.createDataFrame(_rows(), "k string, day int, hour int, seq int, v double").withColumn(
        "ord", F.col("day") * 100000 + F.col("hour") * 10000 + F.col("seq")
    )


def test_trailing_rows_mean_matches_plain_window(spark):
    df = _frame(spark)
    order = ["day", "hour", "ord"]
    got = trailing_rows_mean(df, "v", ["k"], order, ["day", "hour"], 5, "m", block=7).select("k", "ord", "m")
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(-5, -1)
    want = df.select("k", "ord", F.avg("v").over(w).alias("m"))
    assert canonical(got.collect()) == canonical(want.collect())


def test_previous_value_matches_lag(spark):
    df = _frame(spark)
    order = ["day", "hour", "ord"]
    got = previous_value(df, "v", ["k"], order, ["day", "hour"], "p").select("k", "ord", "p")
    want = df.select("k", "ord", F.lag("v").over(Window.partitionBy("k").orderBy(*order)).alias("p"))
    assert canonical(got.collect()) == canonical(want.collect())


def test_trailing_days_mean_excludes_current_day(spark):
    df = spark.createDataFrame(
        [("X", "2025-01-01", 10.0), ("X", "2025-01-02", 20.0), ("X", "2025-01-02", None), ("X", "2025-02-15", 5.0)],
        "k string, d string, v double",
    ).withColumn("d", F.to_date("d"))
    got = {(r["d"].isoformat(), r["m"]) for r in trailing_days_mean(df, "v", ["k"], "d", 30, "m").collect()}
    assert got == {("2025-01-01", None), ("2025-01-02", 10.0), ("2025-02-15", None)}


def test_features_are_the_same_with_split_keys(spark, small_dir):
    completed = FlightWarehouse.from_dir(spark, small_dir).completed
    plain, split = features.enrich_flights(completed), features.enrich_flights(completed, hot_rows=10)
    assert canonical(plain.collect()) == canonical(split.collect())
    assert features.features_with_hot_keys(completed, features.WINDOW_FEATURES, 10) >= {"carrier_90d_avg_delay"}
    assert features.features_with_hot_keys(completed, features.WINDOW_FEATURES, 10**6) == set()


def test_sliced_features_are_the_same_after_one_shuffle(spark, small_dir, monkeypatch):
    # Flights of one carrier on one route, made up for the test from those of many.
    completed = FlightWarehouse.from_dir(spark, small_dir).completed.withColumns(
        {"carrier_code": F.lit("AA"), "origin": F.lit("XXX"), "dest": F.lit("YYY"), "crs_dep_time": 800 + F.col("crs_dep_time") % 60}
    )
    plain = features.enrich_flights(completed)

    def refuse(df, purpose):
        raise AssertionError("the flights must not be ranked and written")

    monkeypatch.setattr(features, "written", refuse)
    sliced = features.enrich_flights(completed, hot_rows=400)
    assert canonical(plain.collect()) == canonical(sliced.collect())


def test_sliced_features_look_back_over_several_slices(spark, small_dir):
    completed = FlightWarehouse.from_dir(spark, small_dir).completed
    days, slices = features.cut_days(completed, 40)
    assert slices > 30
    names = features.WINDOW_FEATURES
    columns = [*completed.columns, *names]
    got = features._sliced_features(completed, names, days, slices).select(*columns)
    assert canonical(got.collect()) == canonical(features.enrich_flights(completed).select(*columns).collect())
