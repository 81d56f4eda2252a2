"""The warehouse under its public names, for plain SQL.

Bronze shows the tables as loaded. Silver has the staged tables as views, so they
are never stale, and the costly ones as tables. Gold is all tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.refresh import rebuild
from skyledger.plans.warehouse import read_table
from skyledger.schemas import DELAY_CAUSE_COLUMNS, GOLD_TABLES, STAGED_FLIGHT_RENAMES, TRIMMED_CODE_COLUMNS
from skyledger.session import run_folder
from skyledger.sources import catalog

BRONZE = ["flights_raw", "airports_lookup", "carriers_lookup"]
SILVER_TABLES = ["airports_snapshot", "carriers_snapshot", "int_flights_enriched"]


def _flight_column(raw: str, name: str) -> str:
    if name in TRIMMED_CODE_COLUMNS:
        return f"trim({raw}) AS {name}"
    if name in DELAY_CAUSE_COLUMNS:
        return f"coalesce({raw}, 0D) AS {name}"
    return f"{f'CAST({raw} AS boolean)' if name in ('cancelled', 'diverted') else raw} AS {name}"


# The staging operators as SQL, since a lasting view can't hold a DataFrame plan.
SILVER_VIEWS = {
    "stg_flights": f"""
        SELECT {", ".join(_flight_column(*names) for names in STAGED_FLIGHT_RENAMES)}
        FROM bronze.flights_raw
        WHERE FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL""",
    "stg_flights_completed": "SELECT * FROM silver.stg_flights WHERE NOT cancelled AND NOT diverted",
    "stg_flights_cancelled_diverted": "SELECT * FROM silver.stg_flights WHERE cancelled OR diverted",
    "stg_airports": r"""
        SELECT iata AS airport_code, trim(name) AS airport_name, trim(city) AS city, trim(country) AS country,
               latitude, longitude, timezone, tz_database_timezone
        FROM bronze.airports_lookup
        WHERE drop_ts = (SELECT max(drop_ts) FROM bronze.airports_lookup) AND type = 'airport' AND iata <> r'\N'""",
    "stg_carriers": r"""
        SELECT carrier_code, carrier_name, country, active
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY carrier_code ORDER BY if(active = 'Y', 0, 1), carrier_name, country, active) AS preference
            FROM (
                SELECT iata AS carrier_code, trim(name) AS carrier_name, trim(country) AS country, active
                FROM bronze.carriers_lookup
                WHERE drop_ts = (SELECT max(drop_ts) FROM bronze.carriers_lookup) AND iata <> r'\N'))
        WHERE preference = 1""",
}


def publish_warehouse_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse and let ``bronze``, ``silver`` and ``gold`` names show it; one row per relation.

    All tables are built under ``root`` before the first name changes. Names that belong
    to relations of others make the job fail at once. Any session on the catalog reads
    the result without building it again.
    """
    kinds = {f"bronze.{t}": "table" for t in BRONZE} | {f"silver.{v}": "view" for v in SILVER_VIEWS}
    kinds |= {f"silver.{t}": "table" for t in SILVER_TABLES} | {f"gold.{t}": "table" for t in GOLD_TABLES}
    catalog.claim(spark, kinds)
    built = rebuild(spark, root or run_folder(spark, "warehouse"), *(read_table(spark, data_dir, t) for t in BRONZE))
    locations = {f"bronze.{t}": f"{data_dir.rstrip('/')}/{t}.parquet" for t in BRONZE} | built.locations
    for name, location in locations.items():
        catalog.publish_table(spark, name, location)
    for name, query in SILVER_VIEWS.items():
        catalog.publish_view(spark, f"silver.{name}", query)
    counts = []
    for name, kind in kinds.items():
        schema, relation = name.split(".")
        labels = [F.lit(v).alias(c) for v, c in ((schema, "schema_name"), (relation, "relation_name"), (kind, "kind"))]
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(*labels, "row_count"))
    return reduce(DataFrame.unionByName, counts)
