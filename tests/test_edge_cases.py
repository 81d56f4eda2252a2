"""Hand-made edge cases of staging, landing files, periods and the SQL gate."""

import io
import zipfile

from pyspark.sql import functions as F

from skyledger.functions import payload_kind, sanitize_name_py
from skyledger.operators import analytics, staging


def test_flag_splits(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (None, 0.0), (None, 1.0)], "c double, d double"
    ).select(F.col("c").cast("boolean").alias("cancelled"), F.col("d").cast("boolean").alias("diverted"))
    assert staging.completed(df).count() == 1
    assert staging.disrupted(df).count() == 3


def test_carrier_preference(spark):
    # Invented airline names.
    lookup = spark.createDataFrame(
        [(1, "Alpha", "XX", "N", "C"), (2, "Zulu", "XX", "Y", "C"), (3, "Beta", "XX", "Y", "C"), (4, "Solo", "\\N", "Y", "C")],
        "airline_id long, name string, iata string, active string, country string",
    )
    rows = staging.stage_carriers(lookup).collect()
    assert [(r["carrier_code"], r["carrier_name"]) for r in rows] == [("XX", "Beta")]


def test_payload_kinds(spark):
    payloads = [b"PK\x03\x04rest", b"<!DOCTYPE html><p>", b"\n  <HTML><body>", b"a,b,c\n1,2,3", b"x" * 210 + b"<html>"]
    df = spark.createDataFrame([(p,) for p in payloads], "content binary")
    assert [r[0] for r in df.select(payload_kind("content")).collect()] == ["zip", "html", "html", "data", "data"]


def test_sanitize_name():
    assert sanitize_name_py("a b(c)=d") == "a_b_c__d"


def test_missing_periods_roll_over_years(spark):
    loaded = spark.createDataFrame([(2025, 12)], "year int, month int")
    rows = analytics.missing_periods(spark, loaded, "2025-11", "2026-02-10").collect()
    assert [r["period"] for r in rows] == ["2025-11", "2026-01", "2026-02"]
    assert analytics.missing_periods(spark, None, "2026-05", "2026-02-10").count() == 0
