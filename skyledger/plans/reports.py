"""Named review reports, fixed answers of the question service, and dashboard visuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import measures, reports, staging, trends
from skyledger.operators.features import enrich_flights, first_flights
from skyledger.plans.landing import ingest_monthly_flights
from skyledger.plans.warehouse import FlightWarehouse, read_table
from skyledger.session import written

# Default arguments of the reports and dashboard visuals.
TREND_CARRIERS = ["RV", "TZ", "KD", "PW"]
REPORT_YEAR = 2025


def preview_table(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of fact rows for a quick look."""
    return reports.preview(FlightWarehouse.from_dir(spark, data_dir).fact, n)


def delayed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights and those arriving 15 or more minutes late."""
    return reports.delayed_summary(FlightWarehouse.from_dir(spark, data_dir).fact_core)


def current_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current attributes of every airport; filter on airport_code to look one up."""
    return reports.current_airports(FlightWarehouse.from_dir(spark, data_dir).dim_airports)


def severe_delays_from_airport(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Flights arriving an hour or more late, with carrier and origin names, by date."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return reports.severe_delays_from(wh.fact_core, wh.dim_carriers, wh.dim_airports, origin)


def aircraft_timeline(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` completed flights of each aircraft with the previous flight's arrival delay."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    first = written(first_flights(wh.completed, n), "first-flights")
    return reports.aircraft_timeline(enrich_flights(first, only={"prev_flight_arr_delay"}), n)


def active_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, active carriers by name."""
    return reports.active_carriers(FlightWarehouse.from_dir(spark, data_dir).dim_carriers)


def cascading_delays(spark: SparkSession, data_dir: str, minutes: float = 60, n: int = 20) -> DataFrame:
    """Top flights by previous-flight arrival delay, among those an hour or more."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return reports.cascading_delays(enrich_flights(wh.completed, only={"prev_flight_arr_delay"}), minutes, n)


def worst_carrier_months(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, n: int = 10) -> DataFrame:
    """Ten carrier-months of a year: latest month first, worst share delayed first within it."""
    return reports.worst_carrier_months(FlightWarehouse.from_dir(spark, data_dir).carrier_mart, year, n)


def carrier_trend(spark: SparkSession, data_dir: str, codes: list[str] | None = None) -> DataFrame:
    """Monthly share of delayed flights for a list of carriers."""
    return reports.carrier_trend(FlightWarehouse.from_dir(spark, data_dir).carrier_mart, codes or TREND_CARRIERS)


def worst_route_months(spark: SparkSession, data_dir: str, min_flights: int = 100, n: int = 15) -> DataFrame:
    """Route-months with the highest mean arrival delay among those with enough flights."""
    return reports.worst_route_months(FlightWarehouse.from_dir(spark, data_dir).route_mart_core, min_flights, n)


def most_delayed_carrier_in_month(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 7) -> DataFrame:
    """The carrier(s) with the most delayed flights in a reporting month."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return reports.most_delayed_carrier(wh.fact_core, wh.dim_carriers, year, month)


def top_routes_by_delay(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Routes with the highest mean arrival delay per flight."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return reports.top_routes(wh.fact_core, wh.dim_airports, n)


def carrier_avg_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per carrier name and year; filter to answer for one carrier."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return reports.carrier_avg_delay_by_year(wh.fact_core, wh.dim_carriers)


def dashboard_kpis(spark: SparkSession, data_dir: str, slicers: measures.Slicers | None = None) -> DataFrame:
    """The three cards: flights, mean arrival delay, share delayed, under the slicers."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return measures.kpis(measures.apply_slicers(wh.fact_core, wh.dim_carriers, wh.dim_airports, slicers))


def dashboard_delay_by_carrier(
    spark: SparkSession, data_dir: str, slicers: measures.Slicers | None = None
) -> DataFrame:
    """Share of delayed flights per carrier name, under the slicers."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    fact = measures.apply_slicers(wh.fact_core, wh.dim_carriers, wh.dim_airports, slicers)
    return measures.delay_by_carrier(fact, wh.dim_carriers)


def dashboard_monthly_trend(
    spark: SparkSession, data_dir: str, slicers: measures.Slicers | None = None
) -> DataFrame:
    """Per month number, the sum of the carrier mart's monthly mean arrival delays."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return measures.monthly_trend(wh.carrier_mart, wh.dim_carriers, slicers)


def dashboard_route_table(
    spark: SparkSession, data_dir: str, slicers: measures.Slicers | None = None
) -> DataFrame:
    """Per route: summed flights, mean of monthly means, and the flight-weighted mean."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return measures.route_table(wh.route_mart_core, wh.fact_core, wh.dim_airports, slicers)


def dashboard_slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the month and carrier-name slicers."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return measures.slicer_values(wh.fact_core, wh.dim_carriers)


def flights_to_destination(
    spark: SparkSession, data_dir: str, city: str | None = None, country: str | None = None
) -> DataFrame:
    """Flights per destination airport through the destination relationship."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return measures.flights_to_destination(wh.fact_core, wh.dim_airports, city, country)


def route_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of each route by month of the year, archives not loaded yet included."""
    raw = read_table(spark, data_dir, "flights_raw")
    flights = raw.unionByName(ingest_monthly_flights(spark, data_dir).select(*raw.columns))
    return trends.route_seasonality(staging.completed(staging.stage_flights(flights)))
