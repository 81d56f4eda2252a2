"""Named operational analytics and bronze sanity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import analytics, quality, rotations, staging, trends
from skyledger.plans.warehouse import FlightWarehouse, read_table
from skyledger.session import run_folder
from skyledger.sources import storage

# The first reporting month the warehouse loads, and the run date of the
# monthly job the period queries describe.
LOAD_START = "2025-01"
AS_OF = "2026-03-15"


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's monthly delay minutes attributed to the five reported causes."""
    return analytics.delay_cause_breakdown(FlightWarehouse.from_dir(spark, data_dir).completed)


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cancellation and diversion rates per carrier, weather cancellations apart."""
    return analytics.cancellation_rates(FlightWarehouse.from_dir(spark, data_dir).staged)


def airport_hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and departure delay per origin airport and scheduled hour."""
    return analytics.airport_hourly_congestion(FlightWarehouse.from_dir(spark, data_dir).completed)


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, block minutes and distance per aircraft per day."""
    return analytics.aircraft_daily_utilization(FlightWarehouse.from_dir(spark, data_dir).completed)


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive late departures of one aircraft within a day."""
    return analytics.delay_propagation_chains(FlightWarehouse.from_dir(spark, data_dir).completed)


def airport_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground time of aircraft between an arrival and their next departure, per airport and hour."""
    return rotations.airport_turnaround_times(FlightWarehouse.from_dir(spark, data_dir).completed)


def late_aircraft_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-aircraft delay traced back to the airport and cause where the aircraft's day went wrong."""
    return rotations.late_aircraft_root_causes(FlightWarehouse.from_dir(spark, data_dir).completed)


def carrier_on_time_streaks(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Each carrier's runs of days on which its share of delayed flights stayed under ``threshold``."""
    return trends.carrier_on_time_streaks(FlightWarehouse.from_dir(spark, data_dir).completed, threshold)


def relabelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that the fact labels with a carrier or airport name not valid when they flew."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return trends.relabelled_flights(wh.completed, wh.dim_carriers, wh.dim_airports)


def aircraft_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs that leave from an airport other than where the aircraft's previous leg arrived."""
    return analytics.aircraft_continuity_breaks(FlightWarehouse.from_dir(spark, data_dir).completed)


def route_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each route's mean arrival delay and traffic."""
    return analytics.route_month_over_month(FlightWarehouse.from_dir(spark, data_dir).route_mart_core)


def carrier_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each month by share of delayed flights."""
    return analytics.carrier_monthly_rank(FlightWarehouse.from_dir(spark, data_dir).carrier_mart)


def duplicate_flight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze flight rows loaded more than once."""
    return analytics.duplicate_flight_report(read_table(spark, data_dir, "flights_raw"))


def late_reported_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights reported in a later month's file than the month they flew."""
    return analytics.late_reported_flights(read_table(spark, data_dir, "flights_raw"))


def lookup_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes shared by several airlines in the current lookup, with the kept name."""
    lookup = staging.latest_drop(read_table(spark, data_dir, "carriers_lookup"))
    coded = lookup.where(F.col("iata").isNotNull() & (F.col("iata") != F.lit("\\N")))
    shared = (
        coded.groupBy(F.col("iata").alias("code"))
        .agg(
            F.count_distinct("airline_id").alias("airlines"),
            F.count_distinct(F.when(F.col("active") == "Y", F.col("airline_id"))).alias("active_airlines"),
        )
        .where("airlines > 1")
    )
    kept = staging.stage_carriers(lookup).select(F.col("carrier_code").alias("code"), F.col("carrier_name").alias("kept_name"))
    return shared.join(kept, "code", "left")


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per route."""
    return analytics.route_delay_percentiles(FlightWarehouse.from_dir(spark, data_dir).completed)


def distinct_aircraft_per_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct aircraft flown per carrier and month."""
    return analytics.distinct_aircraft(FlightWarehouse.from_dir(spark, data_dir).staged)


def heavy_hitter_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed routes carrying at least one percent of all flights."""
    return analytics.heavy_hitter_routes(FlightWarehouse.from_dir(spark, data_dir).staged)


def weather_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-days with heavy cancellations."""
    return analytics.weather_disruption_days(FlightWarehouse.from_dir(spark, data_dir).staged)


def period_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per reporting year and month."""
    return analytics.period_row_counts(read_table(spark, data_dir, "flights_raw"))


def loaded_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting months already present in the bronze flight table; none if there is no table yet."""
    if not storage.exists(spark, f"{data_dir.rstrip('/')}/flights_raw.parquet"):
        return spark.createDataFrame([], "year int, month int")
    return analytics.loaded_periods(read_table(spark, data_dir, "flights_raw"))


def missing_periods(spark: SparkSession, data_dir: str, start: str = LOAD_START, as_of: str = AS_OF) -> DataFrame:
    """Months from the start month through the as-of month that bronze still lacks."""
    loaded = analytics.loaded_periods(read_table(spark, data_dir, "flights_raw"))
    return analytics.missing_periods(spark, loaded, start, as_of)


def validate_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per rule over bronze rows; offending rows go to a quarantine table."""
    raw = read_table(spark, data_dir, "flights_raw")
    flagged = quality.flag_violations(raw)
    flagged.where(F.size("violations") > 0).write.mode("overwrite").parquet(run_folder(spark, "quarantine"))
    return quality.violation_counts(raw)

