"""Streams over a table that is a folder of several files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.schemas import RAW_FLIGHT_COLUMNS, RAW_FLIGHT_SCHEMA
from skyledger.streaming import jobs


def flight(hhmm, tail="N1"):
    row = dict.fromkeys(RAW_FLIGHT_COLUMNS)
    row |= {"Year": 2025, "Month": 3, "FlightDate": dt.date(2025, 3, 4), "Reporting_Airline": "AA", "Tail_Number": tail}
    row |= {"CRSDepTime": hhmm, "Cancelled": 0.0, "Diverted": 0.0, "Origin": "AAA", "Dest": "BBB"}
    return tuple(row[c] for c in RAW_FLIGHT_COLUMNS)


def test_a_flight_exactly_four_hours_later_begins_a_new_duty(spark, tmp_path):
    flights = spark.createDataFrame([flight(600), flight(959), flight(1359), flight(1400)], RAW_FLIGHT_SCHEMA)
    flights.repartition(3, "CRSDepTime").write.parquet(f"{tmp_path}/flights_raw.parquet")
    rows = jobs.stream_aircraft_duty_sessions(spark, str(tmp_path)).collect()
    at = lambda h, m: dt.datetime(2025, 3, 4, h, m)
    assert sorted((r["session_start"], r["session_end"], r["legs"]) for r in rows) == [
        (at(6, 0), at(13, 59), 2),
        (at(13, 59), at(18, 0), 2),
    ]
    assert jobs.stream_dedupe_flights(spark, str(tmp_path)).count() == 4


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_carrier_daily_kpis, "flights_raw"),
        (jobs.stream_airport_hourly_departures, "flights_raw"),
        (jobs.stream_aircraft_duty_sessions, "flights_raw"),
        (jobs.stream_dedupe_flights, "flights_raw"),
        (jobs.stream_ingest_landing_archives, "landing_files"),
    ],
)
def test_a_restarted_job_takes_up_where_it_stopped(spark, small_dir, tmp_path, job, table):
    data = f"{tmp_path}/data"
    if table != "flights_raw":
        spark.read.parquet(f"{small_dir}/flights_raw.parquet").write.parquet(f"{data}/flights_raw.parquet")
    arriving = spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(2).persist()
    half = F.spark_partition_id() == 0
    arriving.where(half).write.parquet(f"{data}/{table}.parquet")
    job(spark, data, root=f"{tmp_path}/state")
    arriving.where(~half).write.mode("append").parquet(f"{data}/{table}.parquet")
    resumed = job(spark, data, root=f"{tmp_path}/state")
    assert rows_of(resumed) == rows_of(job(spark, small_dir))
    # With nothing new, a further run adds nothing.
    assert rows_of(job(spark, data, root=f"{tmp_path}/state")) == rows_of(resumed)
    arriving.unpersist()
