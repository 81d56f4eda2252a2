"""Ground times, knocked-on delay, streaks, seasons and renamed carriers on small made-up flights."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.operators import rotations, trends
from skyledger.plans import reports
from skyledger.schemas import RAW_FLIGHT_COLUMNS, RAW_FLIGHT_SCHEMA
from skyledger.operators.staging import completed, stage_flights


def flights(spark, *rows):
    """Completed flights from dicts of raw columns over plain defaults."""
    base = dict.fromkeys(RAW_FLIGHT_COLUMNS) | {
        "Year": 2025, "Month": 3, "FlightDate": dt.date(2025, 3, 4), "Reporting_Airline": "AA", "Tail_Number": "N1",
        "Origin": "AAA", "Dest": "BBB", "CRSDepTime": 600, "CRSArrTime": 700, "DepDelay": 0.0, "ArrDelay": 0.0,
        "Cancelled": 0.0, "Diverted": 0.0,
    }
    data = [tuple((base | r)[c] for c in RAW_FLIGHT_COLUMNS) for r in rows]
    return completed(stage_flights(spark.createDataFrame(data, RAW_FLIGHT_SCHEMA)))


def test_ground_time_runs_from_actual_arrival_to_actual_departure(spark):
    next_day = dt.date(2025, 3, 5)
    out = {"Origin": "AAA", "Dest": "BBB"}
    back = {"Origin": "BBB", "Dest": "AAA"}
    rows = [
        out | {"ArrDelay": 10.0},
        out | {"ArrDelay": 10.0},  # repeated row
        back | {"CRSDepTime": 800, "CRSArrTime": 900, "DepDelay": 5.0},
        # Arrives after midnight, then leaves in the same hour as the flight above.
        out | {"CRSDepTime": 2330, "CRSArrTime": 30},
        back | {"CRSDepTime": 830, "CRSArrTime": 930, "FlightDate": next_day},
        # Leaves from an airport that the aircraft didn't arrive at.
        {"Origin": "CCC", "CRSDepTime": 1200, "FlightDate": next_day},
        {"Tail_Number": None, "CRSDepTime": 900},
    ]
    got = {(r.airport, r.hour): tuple(r)[2:] for r in rotations.airport_turnaround_times(flights(spark, *rows)).collect()}
    assert got == {("BBB", 8): (2, 55.0, 1, 55.0), ("AAA", 23): (1, 870.0, 0, None)}


def test_late_aircraft_minutes_lead_back_to_the_first_delay(spark):
    rows = [
        {"WeatherDelay": 20.0, "CarrierDelay": 20.0, "NASDelay": 0.0, "SecurityDelay": 0.0},
        {"CRSDepTime": 800, "Origin": "BBB", "LateAircraftDelay": 15.0},
        {"CRSDepTime": 1000, "Origin": "CCC", "LateAircraftDelay": 5.0},
        {"CRSDepTime": 1100, "Origin": "DDD"},
        {"CRSDepTime": 1200, "Origin": "EEE", "LateAircraftDelay": 7.0},
        {"Tail_Number": "N2", "LateAircraftDelay": 3.0},
        {"Tail_Number": None, "LateAircraftDelay": 4.0},
    ]
    got = {tuple(r) for r in rotations.late_aircraft_root_causes(flights(spark, *rows)).collect()}
    assert got == {("AAA", "carrier", 2, 20.0), ("DDD", None, 1, 7.0), (None, None, 2, 7.0)}


def test_streaks_end_at_bad_days_and_at_days_without_flights(spark):
    day = lambda d: dt.date(2025, 2, 27) + dt.timedelta(d)
    good = [{"FlightDate": day(d)} for d in (0, 1, 2, 4, 7, 7, 7, 7)]
    rows = [*good, {"FlightDate": day(3), "ArrDelay": 15.0}, {"FlightDate": day(7), "ArrDelay": 30.0}]
    got = sorted(tuple(r)[1:] for r in trends.carrier_on_time_streaks(flights(spark, *rows)).collect())
    # One late flight of five on the last day is exactly the threshold, so that day isn't good.
    assert got == [(day(0), day(2), 3, 3, 0, 1), (day(4), day(4), 1, 1, 0, 2)]


def test_season_means_weigh_each_flight(spark):
    rows = [
        {"ArrDelay": 10.0}, {"ArrDelay": 20.0}, {"ArrDelay": None},
        {"ArrDelay": 60.0, "FlightDate": dt.date(2024, 3, 1)}, {"ArrDelay": -10.0, "FlightDate": dt.date(2024, 5, 1)},
    ]
    got = {tuple(r) for r in trends.route_seasonality(flights(spark, *rows)).collect()}
    assert got == {("AAA", "BBB", 3, 2, 3, 30.0, 20.0), ("AAA", "BBB", 5, 1, 1, -10.0, 20.0)}


def test_renamed_carriers_are_counted_by_their_old_name(spark):
    versions = [
        ("AA", "Old Air", "2025-03-01", "2025-03-05", False), ("AA", "New Air", "2025-03-05", "9999-12-31", True),
    ]
    carriers = spark.createDataFrame(versions, "carrier_code string, carrier_name string, f string, t string, is_current boolean")
    carriers = carriers.select("*", F.to_timestamp("f").alias("valid_from"), F.to_timestamp("t").alias("valid_to"))
    airports = carriers.select(
        F.lit("ZZZ").alias("airport_code"), F.col("carrier_name").alias("airport_name"), "valid_from", "valid_to", "is_current"
    )
    rows = [{"FlightDate": dt.date(2025, 3, 4)}, {"FlightDate": dt.date(2025, 1, 1)}, {"FlightDate": dt.date(2025, 3, 5)}]
    got = trends.relabelled_flights(flights(spark, *rows), carriers, airports).collect()
    assert [tuple(r) for r in got] == [("carrier", "AA", "Old Air", "New Air", 2)]


def test_seasons_include_archives_not_loaded_yet(spark, small_dir):
    loaded = spark.read.parquet(f"{small_dir}/flights_raw.parquet").where("Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL")
    assert reports.route_seasonality(spark, small_dir).agg(F.sum("flights")).first()[0] > loaded.count()
