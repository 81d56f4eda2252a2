"""Comparison of two copies of a table, on small made-up rows and archives."""

import datetime as dt
import io
import zipfile

import pytest

from skyledger.operators.reconciliation import record_differences
from skyledger.plans.landing import reconcile_monthly_files
from skyledger.schemas import RAW_FLIGHT_COLUMNS, RAW_FLIGHT_SCHEMA
from skyledger.sources.csv_files import read_csv, safe_header


def test_each_record_matches_at_most_one_other(spark):
    schema = "code string, minutes double"
    source = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("", None), ("b", 0.0), ("c", 3.0)], schema)
    target = spark.createDataFrame([("a", 1.0), (None, None), ("b", -0.0), ("c", 4.0), ("d", 5.0), ("d", 5.0)], schema)
    found = {tuple(r) for r in record_differences(source, target).collect()}
    assert found == {("a", 1.0, 1, 0), ("c", 3.0, 1, 0), ("c", 4.0, 0, 1), ("d", 5.0, 0, 2)}


def flight(number, month=8, **values):
    return {"Year": 2025, "Month": month, "Flight_Number_Reporting_Airline": number, **values}


def archive(month, *members):
    """A landing row; each member is its column names and its flights (or raw lines)."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr("readme.html", "<html></html>")
        for i, (names, flights) in enumerate(members):
            lines = [f if isinstance(f, str) else ",".join(str(f.get(n, "")) for n in names) + "," for f in flights]
            z.writestr(f"part_{i}.csv", "\r\n".join([",".join(names) + ",", *lines]) + "\r\n")
    return f"/landing/flights_2025_{month:02d}.zip", dt.datetime(2025, 10, 1), 1, packed.getvalue()


def store(spark, folder, archives, flights):
    spark.createDataFrame(archives, "path string, modificationTime timestamp, length long, content binary").write.parquet(f"{folder}/landing_files.parquet")
    rows = [tuple(f.get(n) for n in RAW_FLIGHT_COLUMNS) for f in flights]
    spark.createDataFrame(rows, RAW_FLIGHT_SCHEMA).write.parquet(f"{folder}/flights_raw.parquet")


def test_months_are_compared_with_files_of_any_column_order(spark, tmp_path):
    names, turned = RAW_FLIGHT_COLUMNS, ["Extra", *reversed(RAW_FLIGHT_COLUMNS)]
    august = archive(8, (names, [flight(1), flight(2, Origin='"A ""B"", C"'), flight(3), "2025,3,8", flight("x")]), (turned, [flight(4), flight(4)]))
    september = archive(9, (names, [flight(5, 9)]))
    page = ("/landing/flights_2025_10.zip", dt.datetime(2025, 10, 1), 1, b"<html>")
    store(spark, tmp_path, [august, september, page], [flight(1), flight(2, Origin='A "B", C'), flight(4), flight(6), flight(7, 10)])
    for run in (1, 2):
        found = sorted(tuple(r) for r in reconcile_monthly_files(spark, str(tmp_path), f"{tmp_path}/out").collect())
        assert found == [(2025, 8, 5, 2, 4, 2, 1), (2025, 9, 1, 0, 0, 1, 0)]
        assert len(list((tmp_path / "out" / "extracted").glob("*/layout=*/period=*/file=*/*.txt"))) == 3 * run


def test_flights_are_not_dealt_by_month(spark, tmp_path):
    store(spark, tmp_path, [archive(8, (RAW_FLIGHT_COLUMNS, [flight(1)]))], [flight(1), flight(2), flight(3, 9)])
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Large archives have the same effect as this setting.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = reconcile_monthly_files(spark, str(tmp_path))
        joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftSemi" in line]
        assert joins and all("BroadcastHashJoin" in line for line in joins)
        assert [tuple(r) for r in found.collect()] == [(2025, 8, 1, 0, 2, 0, 1)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_no_archives_give_no_months(spark, tmp_path):
    store(spark, tmp_path, [("/landing/flights_2025_08.zip", dt.datetime(2025, 10, 1), 1, b"<html>")], [flight(1)])
    assert reconcile_monthly_files(spark, str(tmp_path)).collect() == []


def test_a_file_with_colliding_names_is_refused(spark, tmp_path):
    store(spark, tmp_path, [archive(8, ([*RAW_FLIGHT_COLUMNS, "Dep Time", "Dep;Time"], [flight(1)]))], [flight(1)])
    with pytest.raises(ValueError, match="Dep_Time"):
        reconcile_monthly_files(spark, str(tmp_path))
    assert safe_header("a b,,c,") == ["a_b", "_c1", "c", "_c3"]


def test_long_files_keep_their_header_first_when_split(spark, tmp_path):
    path = tmp_path / "long.csv"
    path.write_text("n o,text\n" + "".join(f"{i},t{i}\n" for i in range(20000)))
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv(spark, str(path), [("n_o", RAW_FLIGHT_SCHEMA["Year"].dataType)])
        assert rows.rdd.getNumPartitions() > 1
        assert rows.selectExpr("count(n_o)", "sum(n_o)", "count(_problem)").first()[:] == (20000, 199990000, 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
