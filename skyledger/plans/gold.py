"""Named gold-layer jobs: dimensions, the flight fact, the monthly marts and their checks.

Jobs that publish a table write it under the session's checkpoint folder
(beside any previous version, then switched) and return the published table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import quality, star
from skyledger.plans.warehouse import FlightWarehouse, count_rows
from skyledger.session import run_folder
from skyledger.sources.sinks import publish

def _publish_checked(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    checks: list,
    partition_by=None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Publish a gold table, then run its checks on what was published.

    Checks run after publication. A failed error check is logged and, with
    ``fail_on_error``, fails the job; warnings never do.
    """
    root = run_folder(spark, "gold")
    out = publish(spark, df, root, name, partition_by)
    report = quality.run_checks({name: out}, checks).collect()
    quality.log_report(report)
    if fail_on_error:
        quality.enforce(report)
    return out


def build_dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the airport dimension: every version with surrogate key, validity interval and current flag."""
    checks = [c for c in quality.WAREHOUSE_CHECKS if c.table == "dim_airports"]
    return _publish_checked(spark, FlightWarehouse.from_dir(spark, data_dir).dim_airports, "dim_airports", checks)


def build_dim_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the carrier dimension: every version with surrogate key, validity interval and current flag."""
    checks = [c for c in quality.WAREHOUSE_CHECKS if c.table == "dim_carriers"]
    return _publish_checked(spark, FlightWarehouse.from_dir(spark, data_dir).dim_carriers, "dim_carriers", checks)


def build_fact_flights(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Publish the flight fact, partitioned by year and month, and report missing airport keys and negative values.

    With ``fail_on_error`` negative values fail the job after publication.
    """
    checks = [c for c in quality.WAREHOUSE_CHECKS if c.table == "fct_flights"]
    fact = FlightWarehouse.from_dir(spark, data_dir).fact
    return _publish_checked(spark, fact, "fct_flights", checks, ["flight_year", "flight_month"], fail_on_error)


def carrier_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly carrier mart."""
    mart = FlightWarehouse.from_dir(spark, data_dir).carrier_mart
    return publish(spark, mart, run_folder(spark, "gold"), "agg_carrier_monthly_performance")


def route_delay_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly route mart."""
    mart = FlightWarehouse.from_dir(spark, data_dir).route_mart
    return publish(spark, mart, run_folder(spark, "gold"), "agg_route_delay_trends")


def point_in_time_fact(spark: SparkSession, data_dir: str, backdate: bool = False) -> DataFrame:
    """The fact keyed to the dimension versions valid on each flight date."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return star.build_point_in_time_fact(wh.enriched, wh.dim_carriers, wh.dim_airports, backdate=backdate)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact flattened with carrier and airport attributes, one model-ready row per flight."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return star.training_features(wh.fact, wh.dim_carriers, wh.dim_airports)


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with no current dimension row, per role, with their flights and share."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    return quality.unmatched_keys(wh.completed, wh.dim_carriers, wh.dim_airports)


def run_data_quality_checks(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """The eight warehouse tests on the gold tables, one report row per check.

    The report is written first. With ``fail_on_error`` a failed error check then
    fails the run; warnings never do. No test reads a window feature, so the fact
    is built without them.
    """
    wh = FlightWarehouse.from_dir(spark, data_dir)
    report = quality.run_checks(
        {"fct_flights": wh.fact_core, "dim_airports": wh.dim_airports, "dim_carriers": wh.dim_carriers}
    )
    report = publish(spark, report, run_folder(spark, "checks"), "data_tests")
    if fail_on_error:
        quality.enforce(report.collect())
    return report


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled row counts of every warehouse table, stacked."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    tables = [
        ("flights_raw", wh.raw),
        ("stage_flights", wh.staged),
        ("completed_flights", wh.completed),
        ("disrupted_flights", wh.disrupted),
        ("enrich_flights", wh.completed),
        ("build_dim_airports", wh.dim_airports),
        ("build_dim_carriers", wh.dim_carriers),
        ("build_fact_flights", wh.fact_core),
        ("carrier_monthly_performance", wh.carrier_mart),
        ("route_delay_trends", wh.route_mart_core),
    ]
    return reduce(DataFrame.unionByName, [count_rows(df, name) for name, df in tables])


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gold table's columns (name, type, position) with the table's row count."""
    wh = FlightWarehouse.from_dir(spark, data_dir)
    # The core tables have the columns of the full ones.
    gold = {
        "fct_flights": wh.fact_core,
        "dim_airports": wh.dim_airports,
        "dim_carriers": wh.dim_carriers,
        "agg_carrier_monthly_performance": wh.carrier_mart,
        "agg_route_delay_trends": wh.route_mart_core,
    }
    parts = []
    for name, df in gold.items():
        cols = [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
        layout = spark.createDataFrame(cols, "table_name string, position int, column_name string, data_type string")
        n = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        parts.append(layout.join(n, "table_name"))
    return reduce(DataFrame.unionByName, parts)
