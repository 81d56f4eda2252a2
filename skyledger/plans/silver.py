"""Named silver-layer jobs: staging, lookup history and flight features.

Each job takes the session and the folder holding the bronze tables and
returns a lazy DataFrame; jobs that must persist state (the snapshot
histories) write it under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import features, history, staging
from skyledger.plans.warehouse import (
    FlightWarehouse,
    read_table,
    staged_airport_drops,
    staged_carrier_drops,
)
from skyledger.schemas import (
    AIRPORT_TRACKED,
    CARRIER_TRACKED,
    STAGED_AIRPORT_COLUMNS,
    STAGED_CARRIER_COLUMNS,
)
from skyledger.session import run_folder


def stage_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and rename the warehouse's 29 flight columns; drop rows without a date or carrier."""
    return FlightWarehouse.from_dir(spark, data_dir).staged


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights neither cancelled nor diverted."""
    return FlightWarehouse.from_dir(spark, data_dir).completed


def disrupted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights cancelled or diverted."""
    return FlightWarehouse.from_dir(spark, data_dir).disrupted


def stage_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded airports of the newest airport lookup drop, names tidied."""
    lookup = read_table(spark, data_dir, "airports_lookup")
    return staging.stage_airports(staging.latest_drop(lookup)).drop("drop_ts")


def stage_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded carriers of the newest airline lookup drop, one preferred row per code."""
    lookup = read_table(spark, data_dir, "carriers_lookup")
    return staging.stage_carriers(staging.latest_drop(lookup))


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights with previous-flight, congestion, trailing, calendar and label features."""
    return FlightWarehouse.from_dir(spark, data_dir).enriched


def trailing_day_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights with calendar-day trailing means (30 days by origin-hour, 90 by carrier and route)."""
    return features.trailing_day_averages(FlightWarehouse.from_dir(spark, data_dir).completed)


def _replay(spark: SparkSession, staged: DataFrame, key: str, tracked: list[str], columns: list[str], root: str):
    """Replay all new drops into a persisted history store with one write; a repeated key in any of them fails before it."""
    out = history.SnapshotStore(spark, root, key, tracked, columns).apply(staged)
    if out is None:
        return spark.createDataFrame([], staged.select(*columns).schema).withColumn(
            "valid_from", F.lit(None).cast("timestamp")
        ).withColumn("valid_to", F.lit(None).cast("timestamp"))
    return out.select(*columns, "valid_from", "valid_to")


def snapshot_airports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 airport history: each lookup drop replayed as a snapshot at its load time, persisted under ``root``."""
    staged = staged_airport_drops(read_table(spark, data_dir, "airports_lookup"))
    return _replay(spark, staged, "airport_code", AIRPORT_TRACKED, STAGED_AIRPORT_COLUMNS, root or run_folder(spark, "airports_snapshot"))


def snapshot_carriers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type-2 carrier history: each airline lookup drop replayed as a snapshot at its load time, persisted under ``root``."""
    staged = staged_carrier_drops(read_table(spark, data_dir, "carriers_lookup"))
    return _replay(spark, staged, "carrier_code", CARRIER_TRACKED, STAGED_CARRIER_COLUMNS, root or run_folder(spark, "carriers_snapshot"))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport version, numbered oldest first."""
    return history.version_history(FlightWarehouse.from_dir(spark, data_dir).dim_airports)


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport and carrier codes whose tracked attributes changed, with their version counts."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return history.changed_keys(
        {"airports": (wh.airports_history, "airport_code"), "carriers": (wh.carriers_history, "carrier_code")}
    )
