"""Carrier streaks, route seasons, and names that changed after the flight.

Each operator aggregates flights to days or months first; the windows run over
those small tables, whose size the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.star import lookup_current, lookup_point_in_time


def carrier_on_time_streaks(completed: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Longest runs of consecutive days with a share of delayed flights under ``threshold``.

    A day without flights ends a run. ``streak_rank`` is 1 for a carrier's
    longest runs; runs of equal length share a rank.
    """
    daily = completed.groupBy("carrier_code", "fl_date").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("arr_delay") >= 15).alias("delayed")
    )
    good = daily.where(F.col("delayed") / F.col("flights") < threshold)
    by_day = Window.partitionBy("carrier_code").orderBy("fl_date")
    runs = good.withColumn("_run", F.unix_date("fl_date") - F.row_number().over(by_day))
    streaks = runs.groupBy("carrier_code", "_run").agg(
        F.min("fl_date").alias("start_date"),
        F.max("fl_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("flights").alias("flights"),
        F.sum("delayed").alias("delayed"),
    )
    longest = Window.partitionBy("carrier_code").orderBy(F.col("days").desc())
    return streaks.drop("_run").withColumn("streak_rank", F.rank().over(longest))


def route_seasonality(completed: DataFrame) -> DataFrame:
    """Mean arrival delay per directed route and calendar month, over all years and per route."""
    yearly = (
        completed.where(F.col("arr_delay").isNotNull())
        .groupBy("origin", "dest", F.month("fl_date").alias("month"), F.year("fl_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("arr_delay").alias("_s"))
    )
    months = yearly.groupBy("origin", "dest", "month").agg(
        F.count(F.lit(1)).alias("years"), F.sum("_n").alias("flights"), F.sum("_s").alias("_s")
    )
    route = Window.partitionBy("origin", "dest")
    return months.select(
        "origin",
        "dest",
        "month",
        "years",
        "flights",
        (F.col("_s") / F.col("flights")).alias("avg_arr_delay"),
        (F.sum("_s").over(route) / F.sum("flights").over(route)).alias("route_avg_arr_delay"),
    )


def relabelled_flights(completed: DataFrame, dim_carriers: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Flights per role, code and name at the time, where the current name is another.

    A code's earliest version also covers all time before it. Codes without a
    version on the flight date or without a current one are left out.
    """
    carriers = dim_carriers.withColumn("_name", F.struct(F.col("carrier_name").alias("name")))
    airports = dim_airports.withColumn("_name", F.struct(F.col("airport_name").alias("name")))
    roles = [
        ("carrier", "carrier_code", carriers, "carrier_code"),
        ("origin", "origin", airports, "airport_code"),
        ("dest", "dest", airports, "airport_code"),
    ]
    parts = []
    for role, column, dim, dim_code in roles:
        daily = completed.groupBy(F.col(column).alias("code"), "fl_date").agg(F.count(F.lit(1)).alias("_n"))
        named = lookup_point_in_time(daily, dim, "code", dim_code, "_name", "_then", backdate=True)
        named = lookup_current(named, dim, "code", dim_code, "_name", "_now")
        changed = named.where(
            F.col("_then").isNotNull() & F.col("_now").isNotNull() & ~F.col("_then.name").eqNullSafe(F.col("_now.name"))
        )
        parts.append(
            changed.groupBy(
                F.lit(role).alias("role"), "code", F.col("_then.name").alias("name_then"), F.col("_now.name").alias("name_now")
            ).agg(F.sum("_n").alias("flights"))
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
