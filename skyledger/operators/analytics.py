"""Operational analytics over the staged and enriched flights.

Aggregations use Spark's partial (map-side) aggregation; per-aircraft-day
windows are bounded by what one airframe flies in a day; approximate
statistics use mergeable sketches (``percentile_approx``,
``approx_count_distinct``), so no group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import hour_of, period_text, safe_ratio
from skyledger.schemas import DELAY_CAUSE_COLUMNS, FLIGHT_ORDER, RAW_FLIGHT_COLUMNS

MONTH_KEYS = ["carrier_code", "flight_year", "flight_month"]


def delay_cause_breakdown(completed: DataFrame) -> DataFrame:
    """Monthly delay minutes per carrier attributed to the five reported causes."""
    names = ["carrier", "weather", "nas", "security", "late_aircraft"]
    sums = [F.sum(c).alias(f"{n}_minutes") for c, n in zip(DELAY_CAUSE_COLUMNS, names)]
    out = completed.groupBy(*MONTH_KEYS).agg(F.count_if(F.col("arr_delay") >= 15).alias("delayed_flights"), *sums)
    total = sum((F.col(f"{n}_minutes") for n in names[1:]), F.col(f"{names[0]}_minutes"))
    return out.withColumn("late_aircraft_share", safe_ratio(F.col("late_aircraft_minutes"), total))


def cancellation_rates(staged: DataFrame) -> DataFrame:
    out = staged.groupBy(*MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        F.count_if(F.col("diverted")).alias("diverted"),
        F.count_if(F.col("cancelled") & (F.col("cancellation_code") == "B")).alias("weather_cancelled"),
    )
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("flights"))


def airport_hourly_congestion(completed: DataFrame) -> DataFrame:
    """Departures and departure delay per origin and scheduled hour, with the busiest day."""
    daily = completed.groupBy("origin", hour_of("crs_dep_time").alias("hour"), "fl_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("dep_delay").alias("_s"), F.count("dep_delay").alias("_c")
    )
    return daily.groupBy("origin", "hour").agg(
        F.sum("_n").alias("flights"),
        F.count("fl_date").alias("days"),
        (F.sum("_n") / F.count("fl_date")).alias("flights_per_day"),
        F.when(F.sum("_c") > 0, F.sum("_s") / F.sum("_c")).alias("avg_dep_delay"),
        F.max("_n").alias("peak_day_flights"),
    )


def known_tail(df: DataFrame) -> DataFrame:
    return df.where(F.col("tail_number").isNotNull() & (F.col("tail_number") != ""))


def aircraft_daily_utilization(completed: DataFrame) -> DataFrame:
    return known_tail(completed).groupBy("tail_number", "fl_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("actual_elapsed_time").alias("block_minutes"),
        F.sum("distance").alias("distance"),
        F.count_distinct("carrier_code").alias("carriers"),
    )


def _day_order() -> list[Column]:
    return [F.col("dep_time").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in FLIGHT_ORDER]


def numbered_legs(enriched: DataFrame) -> DataFrame:
    """Known-aircraft flights with ``leg``: 1-based position in the aircraft's day."""
    w = Window.partitionBy("tail_number", "fl_date").orderBy(*_day_order())
    return known_tail(enriched).withColumn("leg", F.row_number().over(w).cast("int"))


def delay_propagation_chains(enriched: DataFrame, minutes: float = 15, min_legs: int = 2) -> DataFrame:
    """Maximal runs of consecutive late departures of one aircraft within a day.

    Gaps-and-islands: among late legs, ``leg - rank among late legs`` is
    constant along a run of consecutive legs.
    """
    legs = numbered_legs(enriched).withColumn("_late", F.coalesce(F.col("dep_delay") >= minutes, F.lit(False)))
    late = legs.where("_late")
    w = Window.partitionBy("tail_number", "fl_date").orderBy("leg")
    runs = late.withColumn("_run", F.col("leg") - F.row_number().over(w))
    return (
        runs.groupBy("tail_number", "fl_date", "_run")
        .agg(
            F.min("leg").alias("first_leg"),
            F.count(F.lit(1)).cast("int").alias("legs"),
            F.min_by("origin", "leg").alias("first_origin"),
            F.max_by("dest", "leg").alias("last_dest"),
            F.max("arr_delay").alias("max_arr_delay"),
            F.max_by("arr_delay", "leg").alias("last_arr_delay"),
        )
        .where(F.col("legs") >= min_legs)
        .drop("_run")
    )


def aircraft_continuity_breaks(enriched: DataFrame) -> DataFrame:
    """Legs (not a day's first) leaving from an airport other than where the previous leg arrived."""
    legs = numbered_legs(enriched)
    w = Window.partitionBy("tail_number", "fl_date").orderBy("leg")
    return (
        legs.withColumn("prev_dest", F.lag("dest").over(w))
        .where(F.col("prev_dest").isNotNull() & (F.col("origin") != F.col("prev_dest")))
        .select("tail_number", "fl_date", "leg", "prev_dest", "origin")
    )


def route_month_over_month(route_mart: DataFrame) -> DataFrame:
    """Each route-month with the same route's previous calendar month (an equi-join on the period)."""
    cur = route_mart.withColumn("_p", F.col("flight_year") * 12 + F.col("flight_month") - 1)
    prev = route_mart.select(
        "origin",
        "dest",
        (F.col("flight_year") * 12 + F.col("flight_month")).alias("_p"),
        F.col("avg_arr_delay").alias("prev_avg_arr_delay"),
        F.col("total_flights").alias("prev_total_flights"),
    )
    return cur.join(prev, ["origin", "dest", "_p"], "left").select(
        "origin",
        "dest",
        "flight_year",
        "flight_month",
        "total_flights",
        "avg_arr_delay",
        "prev_avg_arr_delay",
        "prev_total_flights",
        (F.col("avg_arr_delay") - F.col("prev_avg_arr_delay")).alias("delay_change"),
    )


def carrier_monthly_rank(carrier_mart: DataFrame) -> DataFrame:
    month = Window.partitionBy("flight_year", "flight_month")
    return carrier_mart.select(
        "carrier_code",
        "flight_year",
        "flight_month",
        "pct_delayed",
        F.rank().over(month.orderBy(F.col("pct_delayed").desc())).cast("int").alias("delay_rank"),
        F.count(F.lit(1)).over(month).alias("carriers_in_month"),
    )


def duplicate_flight_report(raw: DataFrame) -> DataFrame:
    """Groups of bronze rows equal in every column (NULL equal to NULL) with more than one copy."""
    # Dealt by digest first: grouping a file's rows before the shuffle would hold nearly all of them, as few repeat.
    dealt = raw.select(*RAW_FLIGHT_COLUMNS, F.xxhash64(*RAW_FLIGHT_COLUMNS).alias("_digest")).repartition("_digest")
    groups = dealt.groupBy("_digest", *RAW_FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return groups.select(
        "Year",
        "Month",
        "FlightDate",
        "Reporting_Airline",
        "Flight_Number_Reporting_Airline",
        "Origin",
        "Dest",
        "Tail_Number",
        "copies",
    )


def late_reported_flights(raw: DataFrame) -> DataFrame:
    flown_y, flown_m = F.year("FlightDate"), F.month("FlightDate")
    late = raw.where(
        F.col("FlightDate").isNotNull() & ((flown_y != F.col("Year")) | (flown_m != F.col("Month")))
    )
    return late.groupBy(
        F.col("Year").alias("report_year"),
        F.col("Month").alias("report_month"),
        flown_y.alias("flown_year"),
        flown_m.alias("flown_month"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def route_delay_percentiles(completed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per route (mergeable sketches)."""
    out = completed.groupBy("origin", "dest").agg(
        F.count("arr_delay").alias("flights"),
        F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "origin",
        "dest",
        "flights",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_aircraft(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft per carrier and month (HyperLogLog++)."""
    tail = F.when(F.col("tail_number") != "", F.col("tail_number"))
    return staged.groupBy(*MONTH_KEYS).agg(F.approx_count_distinct(tail, rsd).alias("aircraft"))


def heavy_hitter_routes(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flights.

    Route counts come from a partial aggregation (one row per route per task
    before the shuffle), so the counts are exact and a hot route costs no more
    than a cold one; the total is a window over the small route table.
    """
    routes = staged.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("est_flights"))
    return routes.withColumn("_n", F.sum("est_flights").over(Window.partitionBy())).where(
        F.col("est_flights") >= F.col("_n") * share
    ).drop("_n")


def weather_disruption_days(staged: DataFrame, min_flights: int = 5, min_share: float = 0.2) -> DataFrame:
    out = staged.groupBy("origin", "fl_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        F.count_if(F.col("cancelled") & (F.col("cancellation_code") == "B")).alias("weather_cancelled"),
    )
    out = out.withColumn("cancel_share", F.col("cancelled") / F.col("flights"))
    return out.where((F.col("flights") >= min_flights) & (F.col("cancel_share") >= min_share))


def period_row_counts(raw: DataFrame) -> DataFrame:
    return (
        raw.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("year", "month")
    )


def loaded_periods(raw: DataFrame | None) -> DataFrame | None:
    """Distinct (year, month) reporting periods present; None when there is no table."""
    if raw is None:
        return None
    return (
        raw.where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
        .select(F.col("Year").alias("year"), F.col("Month").alias("month"))
        .distinct()
    )


def month_range(spark, start: str, as_of: str) -> DataFrame:
    """Every calendar month from ``start`` ('YYYY-MM') through the month of ``as_of`` ('YYYY-MM-DD')."""
    first = F.to_date(F.lit(start + "-01"))
    last = F.trunc(F.to_date(F.lit(as_of)), "month")
    months = spark.range(1).select(
        F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month"))).otherwise(F.array()).alias("m")
    )
    return months.select(F.explode("m").alias("m")).select(
        F.year("m").alias("year"), F.month("m").alias("month")
    )


def missing_periods(spark, loaded: DataFrame | None, start: str, as_of: str) -> DataFrame:
    """Months from start through the as-of month that have no loaded rows, gaps included."""
    months = month_range(spark, start, as_of)
    if loaded is not None:
        months = months.join(loaded, ["year", "month"], "left_anti")
    return months.select("year", "month", period_text("year", "month").alias("period")).orderBy("year", "month")
