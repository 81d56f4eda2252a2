"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant reads the bronze tables registered as views under their own
names (``flights_raw``, ``airports_lookup``, ``carriers_lookup``,
``landing_files``) and computes the same rows as the Spark job of the same
name, with a UTC session time zone. They are independent restatements used as
test oracles, not the implementation.
"""

from __future__ import annotations

from skyledger.schemas import FLIGHT_ORDER, STAGED_FLIGHT_RENAMES

_TRIMMED = {"carrier_code", "tail_number", "origin", "dest", "cancellation_code"}
_FLAGS = {"cancelled", "diverted"}
_CAUSES = {"carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"}


def _staged_select() -> str:
    cols = []
    for raw, name in STAGED_FLIGHT_RENAMES:
        if name in _TRIMMED:
            cols.append(f"trim({raw}, ' ') AS {name}")
        elif name in _FLAGS:
            cols.append(f"CAST({raw} AS BOOLEAN) AS {name}")
        elif name in _CAUSES:
            cols.append(f"coalesce({raw}, 0) AS {name}")
        else:
            cols.append(f"{raw} AS {name}")
    return ", ".join(cols)


_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in FLIGHT_ORDER)

STAGE_FLIGHTS_SQL = (
    f"SELECT {_staged_select()} FROM flights_raw WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL"
)
COMPLETED_FLIGHTS_SQL = f"SELECT * FROM ({STAGE_FLIGHTS_SQL}) s WHERE NOT cancelled AND NOT diverted"
DISRUPTED_FLIGHTS_SQL = f"SELECT * FROM ({STAGE_FLIGHTS_SQL}) s WHERE cancelled OR diverted"

ENRICH_FLIGHTS_SQL = f"""
SELECT *,
  lag(arr_delay) OVER (PARTITION BY tail_number ORDER BY fl_date ASC NULLS FIRST, dep_time ASC NULLS FIRST, {_ORDER})
    AS prev_flight_arr_delay,
  avg(dep_delay) OVER (PARTITION BY origin, crs_dep_time // 100 ORDER BY {_ORDER}
    ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS origin_hourly_avg_delay_30d,
  count(*) OVER (PARTITION BY origin, fl_date, crs_dep_time // 100) AS origin_hourly_flight_count,
  avg(arr_delay) OVER (PARTITION BY carrier_code ORDER BY {_ORDER}
    ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS carrier_90d_avg_delay,
  avg(arr_delay) OVER (PARTITION BY origin, dest ORDER BY {_ORDER}
    ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS route_90d_avg_delay,
  coalesce(day_of_week IN (6, 7), false) AS is_weekend,
  coalesce(flight_month IN (11, 12), false) AS is_holiday_season,
  coalesce(arr_delay >= 15, false) AS arr_delay_15plus
FROM ({COMPLETED_FLIGHTS_SQL}) c
"""

_AIRPORT_DROPS = r"""
SELECT iata AS airport_code, trim(name, ' ') AS airport_name, trim(city, ' ') AS city,
       trim(country, ' ') AS country, latitude, longitude, timezone, tz_database_timezone, drop_ts AS as_of
FROM airports_lookup WHERE type = 'airport' AND iata IS NOT NULL AND iata <> '\N'
"""

_CARRIER_DROPS = r"""
SELECT carrier_code, carrier_name, country, active, as_of FROM (
  SELECT iata AS carrier_code, trim(name, ' ') AS carrier_name, trim(country, ' ') AS country, active,
         drop_ts AS as_of,
         row_number() OVER (PARTITION BY drop_ts, iata ORDER BY CASE WHEN active = 'Y' THEN 0 ELSE 1 END,
           trim(name, ' ') ASC NULLS FIRST, trim(country, ' ') ASC NULLS FIRST, active ASC NULLS FIRST) AS rn
  FROM carriers_lookup WHERE iata IS NOT NULL AND iata <> '\N') t
WHERE rn = 1
"""


def _history(drops: str, key: str, tracked: list[str], cols: list[str]) -> str:
    same = " AND ".join(f"({c} IS NOT DISTINCT FROM lag({c}) OVER w)" for c in tracked)
    col_list = ", ".join(cols)
    return f"""
SELECT {col_list}, as_of AS valid_from, lead(as_of) OVER (PARTITION BY {key} ORDER BY as_of) AS valid_to
FROM (
  SELECT {col_list}, as_of, lag(as_of) OVER w AS prev_as_of, {same} AS same
  FROM ({drops}) d WINDOW w AS (PARTITION BY {key} ORDER BY as_of)
) o
WHERE prev_as_of IS NULL OR NOT same
"""


_AIRPORT_COLS = [
    "airport_code",
    "airport_name",
    "city",
    "country",
    "latitude",
    "longitude",
    "timezone",
    "tz_database_timezone",
]
_CARRIER_COLS = ["carrier_code", "carrier_name", "country", "active"]

SNAPSHOT_AIRPORTS_SQL = _history(
    _AIRPORT_DROPS, "airport_code", ["airport_name", "city", "country", "timezone"], _AIRPORT_COLS
)
SNAPSHOT_CARRIERS_SQL = _history(_CARRIER_DROPS, "carrier_code", ["carrier_name", "country", "active"], _CARRIER_COLS)


def _dimension(hist: str, key: str, sk: str, cols: list[str]) -> str:
    rest = ", ".join(c for c in cols)
    return f"""
SELECT md5({key} || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS {sk}, {rest}, valid_from,
       coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to, valid_to IS NULL AS is_current
FROM ({hist}) h
"""


BUILD_DIM_AIRPORTS_SQL = _dimension(SNAPSHOT_AIRPORTS_SQL, "airport_code", "airport_sk", _AIRPORT_COLS)
BUILD_DIM_CARRIERS_SQL = _dimension(SNAPSHOT_CARRIERS_SQL, "carrier_code", "carrier_sk", _CARRIER_COLS)

STAGE_AIRPORTS_SQL = f"""
SELECT {", ".join(_AIRPORT_COLS)} FROM ({_AIRPORT_DROPS}) d
WHERE as_of = (SELECT max(drop_ts) FROM airports_lookup)
"""
STAGE_CARRIERS_SQL = f"""
SELECT {", ".join(_CARRIER_COLS)} FROM ({_CARRIER_DROPS}) d
WHERE as_of = (SELECT max(drop_ts) FROM carriers_lookup)
"""

CHANGED_KEYS_SQL = f"""
SELECT 'airports' AS dimension, airport_code AS code, count(*) AS versions
FROM ({SNAPSHOT_AIRPORTS_SQL}) a GROUP BY airport_code HAVING count(*) > 1
UNION ALL
SELECT 'carriers', carrier_code, count(*) FROM ({SNAPSHOT_CARRIERS_SQL}) c GROUP BY carrier_code HAVING count(*) > 1
"""

CARRIER_MONTHLY_PERFORMANCE_SQL = f"""
SELECT d.carrier_code, d.carrier_name, c.flight_year, c.flight_month, count(*) AS total_flights,
       avg(c.dep_delay) AS avg_dep_delay, avg(c.arr_delay) AS avg_arr_delay,
       count(*) FILTER (WHERE c.arr_delay >= 15) / count(*) AS pct_delayed
FROM ({COMPLETED_FLIGHTS_SQL}) c
JOIN ({BUILD_DIM_CARRIERS_SQL}) d ON d.is_current AND d.carrier_code = c.carrier_code
GROUP BY 1, 2, 3, 4
"""

ROUTE_DELAY_TRENDS_SQL = f"""
SELECT e.origin, e.dest, e.flight_year, e.flight_month, count(*) AS total_flights,
       avg(e.arr_delay) AS avg_arr_delay, avg(e.origin_hourly_avg_delay_30d) AS avg_congestion_score
FROM ({ENRICH_FLIGHTS_SQL}) e
JOIN ({BUILD_DIM_AIRPORTS_SQL}) o ON o.is_current AND o.airport_code = e.origin
JOIN ({BUILD_DIM_AIRPORTS_SQL}) t ON t.is_current AND t.airport_code = e.dest
GROUP BY 1, 2, 3, 4
"""

WORST_CARRIER_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flight_month DESC, pct_delayed DESC, carrier_code) AS INTEGER) AS rank,
       carrier_code, carrier_name, flight_month, total_flights, pct_delayed
FROM ({CARRIER_MONTHLY_PERFORMANCE_SQL}) m WHERE flight_year = 2025
ORDER BY flight_month DESC, pct_delayed DESC, carrier_code LIMIT 10
"""

DELAYED_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE arr_delay >= 15) AS delayed_rows
FROM ({COMPLETED_FLIGHTS_SQL}) c
"""

CANCELLATION_RATES_SQL = f"""
SELECT carrier_code, flight_year, flight_month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled) AS cancelled, count(*) FILTER (WHERE diverted) AS diverted,
       count(*) FILTER (WHERE cancelled AND cancellation_code = 'B') AS weather_cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS cancel_rate
FROM ({STAGE_FLIGHTS_SQL}) s GROUP BY 1, 2, 3
"""

DELAY_CAUSE_BREAKDOWN_SQL = f"""
SELECT carrier_code, flight_year, flight_month, count(*) FILTER (WHERE arr_delay >= 15) AS delayed_flights,
       sum(carrier_delay) AS carrier_minutes, sum(weather_delay) AS weather_minutes, sum(nas_delay) AS nas_minutes,
       sum(security_delay) AS security_minutes, sum(late_aircraft_delay) AS late_aircraft_minutes,
       sum(late_aircraft_delay) / nullif(sum(carrier_delay) + sum(weather_delay) + sum(nas_delay)
         + sum(security_delay) + sum(late_aircraft_delay), 0) AS late_aircraft_share
FROM ({COMPLETED_FLIGHTS_SQL}) c GROUP BY 1, 2, 3
"""

AIRPORT_HOURLY_CONGESTION_SQL = f"""
SELECT origin, hour, sum(n) AS flights, count(*) AS days, sum(n) / count(*) AS flights_per_day,
       sum(s) / nullif(sum(k), 0) AS avg_dep_delay, max(n) AS peak_day_flights
FROM (SELECT origin, CAST(crs_dep_time // 100 AS INTEGER) AS hour, fl_date, count(*) AS n,
             sum(dep_delay) AS s, count(dep_delay) AS k
      FROM ({COMPLETED_FLIGHTS_SQL}) c GROUP BY 1, 2, 3) d
GROUP BY 1, 2
"""

AIRCRAFT_DAILY_UTILIZATION_SQL = f"""
SELECT tail_number, fl_date, count(*) AS legs, sum(actual_elapsed_time) AS block_minutes,
       sum(distance) AS distance, count(DISTINCT carrier_code) AS carriers
FROM ({COMPLETED_FLIGHTS_SQL}) c WHERE tail_number IS NOT NULL AND tail_number <> ''
GROUP BY 1, 2
"""

WEATHER_DISRUPTION_DAYS_SQL = f"""
SELECT * FROM (
  SELECT origin, fl_date, count(*) AS flights, count(*) FILTER (WHERE cancelled) AS cancelled,
         count(*) FILTER (WHERE cancelled AND cancellation_code = 'B') AS weather_cancelled,
         count(*) FILTER (WHERE cancelled) / count(*) AS cancel_share
  FROM ({STAGE_FLIGHTS_SQL}) s GROUP BY 1, 2) d
WHERE flights >= 5 AND cancel_share >= 0.2
"""

LATE_REPORTED_FLIGHTS_SQL = """
SELECT Year AS report_year, Month AS report_month, CAST(year(FlightDate) AS INTEGER) AS flown_year,
       CAST(month(FlightDate) AS INTEGER) AS flown_month, count(*) AS rows
FROM flights_raw
WHERE FlightDate IS NOT NULL AND (year(FlightDate) <> Year OR month(FlightDate) <> Month)
GROUP BY 1, 2, 3, 4
"""

PERIOD_ROW_COUNTS_SQL = "SELECT Year AS year, Month AS month, count(*) AS row_count FROM flights_raw GROUP BY 1, 2"

LOADED_PERIODS_SQL = """
SELECT DISTINCT Year AS year, Month AS month FROM flights_raw WHERE Year IS NOT NULL AND Month IS NOT NULL
"""

DUPLICATE_FLIGHT_REPORT_SQL = """
SELECT Year, Month, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, Tail_Number,
       count(*) AS copies
FROM flights_raw GROUP BY ALL HAVING count(*) > 1
"""

LANDING_FILE_INVENTORY_SQL = "SELECT path, length, modificationTime FROM landing_files"

# Query name -> reference SQL.
REFERENCE_SQL = {
    "stage_flights": STAGE_FLIGHTS_SQL,
    "completed_flights": COMPLETED_FLIGHTS_SQL,
    "disrupted_flights": DISRUPTED_FLIGHTS_SQL,
    "stage_airports": STAGE_AIRPORTS_SQL,
    "stage_carriers": STAGE_CARRIERS_SQL,
    "enrich_flights": ENRICH_FLIGHTS_SQL,
    "snapshot_airports": SNAPSHOT_AIRPORTS_SQL,
    "snapshot_carriers": SNAPSHOT_CARRIERS_SQL,
    "build_dim_airports": BUILD_DIM_AIRPORTS_SQL,
    "build_dim_carriers": BUILD_DIM_CARRIERS_SQL,
    "changed_keys": CHANGED_KEYS_SQL,
    "carrier_monthly_performance": CARRIER_MONTHLY_PERFORMANCE_SQL,
    "route_delay_trends": ROUTE_DELAY_TRENDS_SQL,
    "worst_carrier_months": WORST_CARRIER_MONTHS_SQL,
    "delayed_summary": DELAYED_SUMMARY_SQL,
    "cancellation_rates": CANCELLATION_RATES_SQL,
    "delay_cause_breakdown": DELAY_CAUSE_BREAKDOWN_SQL,
    "airport_hourly_congestion": AIRPORT_HOURLY_CONGESTION_SQL,
    "aircraft_daily_utilization": AIRCRAFT_DAILY_UTILIZATION_SQL,
    "weather_disruption_days": WEATHER_DISRUPTION_DAYS_SQL,
    "late_reported_flights": LATE_REPORTED_FLIGHTS_SQL,
    "period_row_counts": PERIOD_ROW_COUNTS_SQL,
    "loaded_periods": LOADED_PERIODS_SQL,
    "duplicate_flight_report": DUPLICATE_FLIGHT_REPORT_SQL,
    "landing_file_inventory": LANDING_FILE_INVENTORY_SQL,
}
