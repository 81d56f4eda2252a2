"""Gold monthly marts.

Both marts pre-aggregate the fact on its surrogate keys before joining the
dimension: the join then sees one row per key and month instead of one per
flight, and the final regrouping by natural code merges versions that share
a code. Means are carried as (sum, count) pairs so the regrouping is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mean(s: str, c: str):
    return F.when(F.sum(c) > 0, F.sum(s) / F.sum(c))


def carrier_monthly(fact: DataFrame, dim_carriers: DataFrame) -> DataFrame:
    """Per carrier code, name, year and month: flights, mean delays and share delayed."""
    pre = fact.groupBy("carrier_sk", "flight_year", "flight_month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("dep_delay").alias("_sd"),
        F.count("dep_delay").alias("_cd"),
        F.sum("arr_delay").alias("_sa"),
        F.count("arr_delay").alias("_ca"),
        F.count_if(F.col("arr_delay_15plus")).alias("_nd"),
    )
    dims = dim_carriers.select("carrier_sk", "carrier_code", "carrier_name")
    return (
        pre.join(dims, "carrier_sk", "inner")
        .groupBy("carrier_code", "carrier_name", "flight_year", "flight_month")
        .agg(
            F.sum("_n").alias("total_flights"),
            _mean("_sd", "_cd").alias("avg_dep_delay"),
            _mean("_sa", "_ca").alias("avg_arr_delay"),
            (F.sum("_nd") / F.sum("_n")).alias("pct_delayed"),
        )
    )


def route_monthly(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Per directed route (airport codes), year and month: flights, mean arrival delay and congestion."""
    pre = fact.groupBy("origin_airport_sk", "dest_airport_sk", "flight_year", "flight_month").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("arr_delay").alias("_sa"),
        F.count("arr_delay").alias("_ca"),
        F.sum("origin_hourly_avg_delay_30d").alias("_sg"),
        F.count("origin_hourly_avg_delay_30d").alias("_cg"),
    )
    o = dim_airports.select(F.col("airport_sk").alias("origin_airport_sk"), F.col("airport_code").alias("origin"))
    d = dim_airports.select(F.col("airport_sk").alias("dest_airport_sk"), F.col("airport_code").alias("dest"))
    return (
        pre.join(o, "origin_airport_sk", "inner")
        .join(d, "dest_airport_sk", "inner")
        .groupBy("origin", "dest", "flight_year", "flight_month")
        .agg(
            F.sum("_n").alias("total_flights"),
            _mean("_sa", "_ca").alias("avg_arr_delay"),
            _mean("_sg", "_cg").alias("avg_congestion_score"),
        )
    )
