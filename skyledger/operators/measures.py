"""Dashboard measures and visuals.

Slicers are dimension filters pushed to the fact through semi joins, so a
filter never multiplies fact rows even when a code has several versions.
Without a slicer no join is added. The month slicer is a fact column; the
carrier slicer reaches the fact and the carrier mart; the origin slicer
reaches the fact and the route mart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Slicers:
    carrier_names: list[str] | None = None
    months: list[int] | None = None
    origin_codes: list[str] | None = None
    extra: dict = field(default_factory=dict)


def apply_slicers(fact: DataFrame, dim_carriers: DataFrame, dim_airports: DataFrame, s: Slicers | None) -> DataFrame:
    if s is None:
        return fact
    out = fact
    if s.carrier_names is not None:
        keys = dim_carriers.where(F.col("carrier_name").isin(s.carrier_names)).select("carrier_sk")
        out = out.join(keys, "carrier_sk", "left_semi")
    if s.months is not None:
        out = out.where(F.col("flight_month").isin(s.months))
    if s.origin_codes is not None:
        keys = dim_airports.where(F.col("airport_code").isin(s.origin_codes)).select(
            F.col("airport_sk").alias("origin_airport_sk")
        )
        out = out.join(keys, "origin_airport_sk", "left_semi")
    return out


def total_flights() -> F.Column:
    return F.count(F.lit(1))


def pct_delayed() -> F.Column:
    """Delayed rows over all rows: 0.0 when none is delayed, NULL over no rows."""
    return F.when(F.count(F.lit(1)) > 0, F.count_if(F.col("arr_delay_15plus")) / F.count(F.lit(1)))


def avg_arrival_delay() -> F.Column:
    return F.avg("arr_delay")


def kpis(fact: DataFrame) -> DataFrame:
    return fact.agg(
        total_flights().alias("total_flights"),
        avg_arrival_delay().alias("avg_arrival_delay"),
        pct_delayed().alias("pct_delayed"),
    )


def delay_by_carrier(fact: DataFrame, dim_carriers: DataFrame) -> DataFrame:
    """Share delayed per carrier name; unmatched flights form the NULL name group."""
    pre = fact.groupBy("carrier_sk").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("arr_delay_15plus")).alias("_d")
    )
    return (
        pre.join(dim_carriers.select("carrier_sk", "carrier_name"), "carrier_sk", "left")
        .groupBy("carrier_name")
        .agg(F.sum("_n").alias("flights"), (F.sum("_d") / F.sum("_n")).alias("pct_delayed"))
        .orderBy(F.col("pct_delayed").desc(), F.col("carrier_name").asc_nulls_first())
    )


def monthly_trend(carrier_mart: DataFrame, dim_carriers: DataFrame, s: Slicers | None = None) -> DataFrame:
    """Per month number, the sum of the carrier mart's monthly mean arrival delays (years merged)."""
    mart = carrier_mart
    if s is not None and s.carrier_names is not None:
        codes = dim_carriers.where(F.col("carrier_name").isin(s.carrier_names)).select("carrier_code")
        mart = mart.join(codes, "carrier_code", "left_semi")
    return (
        mart.groupBy("flight_month")
        .agg(F.sum("avg_arr_delay").alias("sum_avg_arr_delay"))
        .orderBy(F.col("sum_avg_arr_delay").desc_nulls_last(), "flight_month")
    )


def route_table(
    route_mart: DataFrame,
    fact: DataFrame,
    dim_airports: DataFrame,
    s: Slicers | None = None,
    total: bool = False,
) -> DataFrame:
    """Per route: summed flights, plain mean of monthly means, and the flight-weighted mean.

    With ``total`` a last row without codes sums up all routes shown: its plain mean is
    that of all monthly means. An empty table has no such row.
    """
    shown = F.lit(True) if s is None or s.origin_codes is None else F.col("origin").isin(s.origin_codes)
    groups = [["origin", "dest"], []] if total else [["origin", "dest"]]
    monthly = route_mart.where(shown).groupingSets(groups, "origin", "dest")
    monthly = monthly.agg(F.sum("total_flights").alias("total_flights"), F.avg("avg_arr_delay").alias("avg_arr_delay"))
    pre = fact.groupBy("origin_airport_sk", "dest_airport_sk").agg(
        F.sum("arr_delay").alias("_s"), F.count("arr_delay").alias("_c")
    )
    o = dim_airports.select(F.col("airport_sk").alias("origin_airport_sk"), F.col("airport_code").alias("origin"))
    d = dim_airports.select(F.col("airport_sk").alias("dest_airport_sk"), F.col("airport_code").alias("dest"))
    weighted = pre.join(o, "origin_airport_sk").join(d, "dest_airport_sk").where(shown).groupingSets(groups, "origin", "dest")
    weighted = weighted.agg(F.when(F.sum("_c") > 0, F.sum("_s") / F.sum("_c")).alias("weighted_avg_arr_delay"))
    weighted = weighted.withColumnsRenamed({"origin": "_origin", "dest": "_dest"})
    same_route = F.col("origin").eqNullSafe(F.col("_origin")) & F.col("dest").eqNullSafe(F.col("_dest"))
    return (
        monthly.join(weighted, same_route, "left")
        .select("origin", "dest", "total_flights", "avg_arr_delay", "weighted_avg_arr_delay")
        .orderBy(F.col("origin").isNull(), "total_flights", "origin", "dest")
    )


def slicer_values(fact: DataFrame, dim_carriers: DataFrame) -> DataFrame:
    months = fact.select(F.lit("flight_month").alias("slicer"), F.col("flight_month").cast("string").alias("value"))
    names = dim_carriers.select(F.lit("carrier_name").alias("slicer"), F.col("carrier_name").alias("value"))
    return months.unionByName(names).where(F.col("value").isNotNull()).distinct().orderBy("slicer", "value")


def flights_to_destination(
    fact: DataFrame, dim_airports: DataFrame, city: str | None = None, country: str | None = None
) -> DataFrame:
    """Flights per destination airport, filters applied through the destination relationship."""
    dims = dim_airports
    if city is not None:
        dims = dims.where(F.col("city") == city)
    if country is not None:
        dims = dims.where(F.col("country") == country)
    pre = fact.groupBy("dest_airport_sk").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pre.join(dims.select(F.col("airport_sk").alias("dest_airport_sk"), "airport_code"), "dest_airport_sk", "inner")
        .groupBy("airport_code")
        .agg(F.sum("_n").alias("flights"))
    )
