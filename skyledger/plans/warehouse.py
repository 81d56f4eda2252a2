"""The flight warehouse assembled from the operators.

``FlightWarehouse`` holds the three bronze inputs and exposes every silver and
gold table as a lazy ``DataFrame``. Each table's plan is only what it needs:
Catalyst prunes window features and joins that a downstream query never reads.
Naming a table with window features counts the flights, and sorts and writes them if
one key is too large for a task; nothing else runs until a caller acts on a table.

Layers::

    flights_raw -> staged -> completed -> enriched --+
                          -> disrupted               +-> fact -> carrier_mart
    airports_lookup -> airport history -> dim_airports +        -> route_mart
    carriers_lookup -> carrier history -> dim_carriers +
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import features, history, marts, staging, star
from skyledger.schemas import (
    AIRPORT_TRACKED,
    CARRIER_TRACKED,
    STAGED_AIRPORT_COLUMNS,
    STAGED_CARRIER_COLUMNS,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A bronze table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged_airport_drops(lookup: DataFrame) -> DataFrame:
    """Every drop of the airport lookup staged on its own, with ``as_of`` = drop time."""
    return staging.stage_airports(lookup).withColumnRenamed("drop_ts", "as_of")


def staged_carrier_drops(lookup: DataFrame) -> DataFrame:
    """Every drop of the airline lookup staged (one row per code) on its own, with ``as_of``."""
    return staging.stage_carriers(lookup, partition=["drop_ts"]).withColumnRenamed("drop_ts", "as_of")


def airport_history(lookup: DataFrame) -> DataFrame:
    return history.snapshot_history(
        staged_airport_drops(lookup).select(*STAGED_AIRPORT_COLUMNS, "as_of"), "airport_code", AIRPORT_TRACKED
    )


def carrier_history(lookup: DataFrame) -> DataFrame:
    return history.snapshot_history(
        staged_carrier_drops(lookup).select(*STAGED_CARRIER_COLUMNS, "as_of"), "carrier_code", CARRIER_TRACKED
    )


def dim_airports_from(hist: DataFrame) -> DataFrame:
    return history.build_dimension(hist, "airport_code", "airport_sk", STAGED_AIRPORT_COLUMNS)


def dim_carriers_from(hist: DataFrame) -> DataFrame:
    return history.build_dimension(hist, "carrier_code", "carrier_sk", STAGED_CARRIER_COLUMNS)


class FlightWarehouse:
    """Lazy silver and gold tables over one set of bronze inputs."""

    def __init__(
        self,
        raw: DataFrame,
        airports_lookup: DataFrame,
        carriers_lookup: DataFrame,
        airports_history: DataFrame | None = None,
        carriers_history: DataFrame | None = None,
    ):
        """Bronze inputs; persisted histories, when given, replace the replay of the lookup drops."""
        self.raw = raw
        self.airports_lookup = airports_lookup
        self.carriers_lookup = carriers_lookup
        if airports_history is not None:
            self.__dict__["airports_history"] = airports_history
        if carriers_history is not None:
            self.__dict__["carriers_history"] = carriers_history

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> FlightWarehouse:
        return cls(
            read_table(spark, data_dir, "flights_raw"),
            read_table(spark, data_dir, "airports_lookup"),
            read_table(spark, data_dir, "carriers_lookup"),
        )

    # silver
    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_flights(self.raw)

    @cached_property
    def completed(self) -> DataFrame:
        return staging.completed(self.staged)

    @cached_property
    def disrupted(self) -> DataFrame:
        return staging.disrupted(self.staged)

    @cached_property
    def enriched(self) -> DataFrame:
        return features.enrich_flights(self.completed)

    @cached_property
    def airports_history(self) -> DataFrame:
        return airport_history(self.airports_lookup)

    @cached_property
    def carriers_history(self) -> DataFrame:
        return carrier_history(self.carriers_lookup)

    # gold
    @cached_property
    def dim_airports(self) -> DataFrame:
        return dim_airports_from(self.airports_history)

    @cached_property
    def dim_carriers(self) -> DataFrame:
        return dim_carriers_from(self.carriers_history)

    @cached_property
    def fact(self) -> DataFrame:
        return star.build_fact(self.enriched, self.dim_carriers, self.dim_airports)

    @cached_property
    def fact_core(self) -> DataFrame:
        """The fact without its ordered-window features (NULL here).

        Same rows and keys as ``fact``; used by jobs that read none of the
        window features, so they skip those pipelines entirely.
        """
        return star.build_fact(
            features.enrich_flights(self.completed, only=set()), self.dim_carriers, self.dim_airports
        )

    @cached_property
    def carrier_mart(self) -> DataFrame:
        return marts.carrier_monthly(self.fact_core, self.dim_carriers)

    @cached_property
    def route_mart(self) -> DataFrame:
        congestion = features.enrich_flights(self.completed, only={"origin_hourly_avg_delay_30d"})
        return marts.route_monthly(star.build_fact(congestion, self.dim_carriers, self.dim_airports), self.dim_airports)

    @cached_property
    def route_mart_core(self) -> DataFrame:
        """The route mart without its congestion score (NULL here), for jobs that don't read it."""
        return marts.route_monthly(self.fact_core, self.dim_airports)

    def gold(self) -> dict[str, DataFrame]:
        """The five gold tables under their published names."""
        return {
            "fct_flights": self.fact,
            "dim_airports": self.dim_airports,
            "dim_carriers": self.dim_carriers,
            "agg_carrier_monthly_performance": self.carrier_mart,
            "agg_route_delay_trends": self.route_mart,
        }


def count_rows(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.lit(label).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
