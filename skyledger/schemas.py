"""Column lists and schemas of the flight warehouse.

The bronze flight table keeps the raw on-time reporting names; silver and gold
use the snake_case names below. The lists fix column order, which matters for
CSV parsing (by position) and for the published table layouts.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw on-time reporting columns the warehouse reads, in file order, with types.
RAW_FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Year", T.IntegerType()),
    ("Quarter", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("Reporting_Airline", T.StringType()),
    ("DOT_ID_Reporting_Airline", T.IntegerType()),
    ("Tail_Number", T.StringType()),
    ("Flight_Number_Reporting_Airline", T.IntegerType()),
    ("OriginAirportID", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("DestAirportID", T.IntegerType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("CRSArrTime", T.IntegerType()),
    ("ArrTime", T.IntegerType()),
    ("ArrDelay", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("CRSElapsedTime", T.DoubleType()),
    ("ActualElapsedTime", T.DoubleType()),
    ("AirTime", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
]
RAW_FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FLIGHT_FIELDS])
RAW_FLIGHT_COLUMNS = [n for n, _ in RAW_FLIGHT_FIELDS]

# Headerless lookup files: column names by position, then their types.
AIRPORT_LOOKUP_FIELDS: list[tuple[str, T.DataType]] = [
    ("airport_id", T.LongType()),
    ("name", T.StringType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("iata", T.StringType()),
    ("icao", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("altitude", T.IntegerType()),
    ("timezone", T.StringType()),
    ("dst", T.StringType()),
    ("tz_database_timezone", T.StringType()),
    ("type", T.StringType()),
    ("source", T.StringType()),
]
CARRIER_LOOKUP_FIELDS: list[tuple[str, T.DataType]] = [
    ("airline_id", T.LongType()),
    ("name", T.StringType()),
    ("alias", T.StringType()),
    ("iata", T.StringType()),
    ("icao", T.StringType()),
    ("callsign", T.StringType()),
    ("country", T.StringType()),
    ("active", T.StringType()),
]
AIRPORT_LOOKUP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AIRPORT_LOOKUP_FIELDS])
CARRIER_LOOKUP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CARRIER_LOOKUP_FIELDS])

# Staged flight columns: (raw name, staged name), in published order.
STAGED_FLIGHT_RENAMES: list[tuple[str, str]] = [
    ("Year", "flight_year"),
    ("Quarter", "flight_quarter"),
    ("Month", "flight_month"),
    ("DayofMonth", "day_of_month"),
    ("DayOfWeek", "day_of_week"),
    ("FlightDate", "fl_date"),
    ("Reporting_Airline", "carrier_code"),
    ("Tail_Number", "tail_number"),
    ("Flight_Number_Reporting_Airline", "flight_number"),
    ("Origin", "origin"),
    ("Dest", "dest"),
    ("CRSDepTime", "crs_dep_time"),
    ("DepTime", "dep_time"),
    ("CRSArrTime", "crs_arr_time"),
    ("ArrTime", "arr_time"),
    ("DepDelay", "dep_delay"),
    ("ArrDelay", "arr_delay"),
    ("Cancelled", "cancelled"),
    ("Diverted", "diverted"),
    ("CancellationCode", "cancellation_code"),
    ("CRSElapsedTime", "crs_elapsed_time"),
    ("ActualElapsedTime", "actual_elapsed_time"),
    ("AirTime", "air_time"),
    ("Distance", "distance"),
    ("CarrierDelay", "carrier_delay"),
    ("WeatherDelay", "weather_delay"),
    ("NASDelay", "nas_delay"),
    ("SecurityDelay", "security_delay"),
    ("LateAircraftDelay", "late_aircraft_delay"),
]
STAGED_FLIGHT_COLUMNS = [s for _, s in STAGED_FLIGHT_RENAMES]
TRIMMED_CODE_COLUMNS = ["carrier_code", "tail_number", "origin", "dest", "cancellation_code"]
DELAY_CAUSE_COLUMNS = [
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
]

# The total order of flights used by every ordered window: these six first,
# then every other staged column, all ascending with NULL first.
FLIGHT_ORDER_LEADING = ["fl_date", "crs_dep_time", "carrier_code", "flight_number", "origin", "dest"]
FLIGHT_ORDER = FLIGHT_ORDER_LEADING + [c for c in STAGED_FLIGHT_COLUMNS if c not in FLIGHT_ORDER_LEADING]

ENRICHED_FEATURE_COLUMNS = [
    "prev_flight_arr_delay",
    "origin_hourly_avg_delay_30d",
    "origin_hourly_flight_count",
    "carrier_90d_avg_delay",
    "route_90d_avg_delay",
    "is_weekend",
    "is_holiday_season",
    "arr_delay_15plus",
]
ENRICHED_COLUMNS = STAGED_FLIGHT_COLUMNS + ENRICHED_FEATURE_COLUMNS

FACT_COLUMNS = [
    "flight_year",
    "flight_month",
    "day_of_month",
    "day_of_week",
    "fl_date",
    "flight_number",
    "tail_number",
    "carrier_sk",
    "origin_airport_sk",
    "dest_airport_sk",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "air_time",
    "distance",
    "prev_flight_arr_delay",
    "origin_hourly_avg_delay_30d",
    "origin_hourly_flight_count",
    "carrier_90d_avg_delay",
    "route_90d_avg_delay",
    "is_weekend",
    "is_holiday_season",
    "arr_delay_15plus",
]

STAGED_AIRPORT_COLUMNS = [
    "airport_code",
    "airport_name",
    "city",
    "country",
    "latitude",
    "longitude",
    "timezone",
    "tz_database_timezone",
]
AIRPORT_TRACKED = ["airport_name", "city", "country", "timezone"]
STAGED_CARRIER_COLUMNS = ["carrier_code", "carrier_name", "country", "active"]
CARRIER_TRACKED = ["carrier_name", "country", "active"]

DIM_AIRPORT_COLUMNS = ["airport_sk"] + STAGED_AIRPORT_COLUMNS + ["valid_from", "valid_to", "is_current"]
DIM_CARRIER_COLUMNS = ["carrier_sk"] + STAGED_CARRIER_COLUMNS + ["valid_from", "valid_to", "is_current"]

# The five gold tables, under their published names.
GOLD_TABLES = [
    "fct_flights",
    "dim_airports",
    "dim_carriers",
    "agg_carrier_monthly_performance",
    "agg_route_delay_trends",
]
