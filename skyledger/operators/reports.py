"""Review reports and the question service's fixed answers.

Top-n reports end in ``orderBy(...).limit(n)``, which Spark plans as a
distributed top-k (``TakeOrderedAndProject``); the rank is numbered after
the limit, over at most n rows. Every ordering is total so the n rows are
well defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import FLIGHT_ORDER


def flight_order_cols() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in FLIGHT_ORDER]


def _ranked(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first n rows by ``order``, numbered 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows of a table (fewer when it is smaller)."""
    return df.limit(n)


def delayed_summary(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("arr_delay_15plus")).alias("delayed_rows"),
    )


def current_airports(dim_airports: DataFrame) -> DataFrame:
    return dim_airports.where("is_current").select(
        "airport_code",
        "airport_sk",
        "airport_name",
        "city",
        "country",
        "latitude",
        "longitude",
        "timezone",
        "valid_from",
    )


def severe_delays_from(
    fact: DataFrame,
    dim_carriers: DataFrame,
    dim_airports: DataFrame,
    origin: str | None = None,
    minutes: float = 60,
) -> DataFrame:
    """Flights arriving ``minutes`` or more late, with carrier and origin names, by date."""
    c = dim_carriers.select("carrier_sk", "carrier_name")
    a = dim_airports.select(
        F.col("airport_sk").alias("origin_airport_sk"),
        F.col("airport_code").alias("origin_code"),
        F.col("airport_name").alias("origin_name"),
    )
    if origin is not None:
        a = a.where(F.col("origin_code") == origin)
    late = fact.where(F.col("arr_delay") >= minutes)
    return (
        late.join(c, "carrier_sk", "inner")
        .join(a, "origin_airport_sk", "inner")
        .select("fl_date", "flight_number", "tail_number", "carrier_name", "origin_code", "origin_name", "arr_delay")
        .orderBy("fl_date")
    )


def aircraft_timeline(enriched: DataFrame, n: int = 10) -> DataFrame:
    """First n flights of every aircraft with its previous-flight arrival delay.

    Partitioned by aircraft, which is bounded by what one airframe can fly;
    Spark keeps only the first n rows per partition (``WindowGroupLimit``).
    """
    w = Window.partitionBy("tail_number").orderBy(
        F.col("fl_date").asc_nulls_first(), F.col("dep_time").asc_nulls_first(), *flight_order_cols()
    )
    return (
        enriched.where(F.col("tail_number").isNotNull())
        .withColumn("seq", F.row_number().over(w).cast("int"))
        .where(F.col("seq") <= n)
        .select(
            "tail_number",
            "seq",
            "fl_date",
            "dep_time",
            "carrier_code",
            "flight_number",
            "origin",
            "dest",
            "arr_delay",
            "prev_flight_arr_delay",
        )
    )


def active_carriers(dim_carriers: DataFrame) -> DataFrame:
    return (
        dim_carriers.where(F.col("is_current") & (F.col("active") == "Y"))
        .select("carrier_code", "carrier_name", "country")
        .orderBy(F.col("carrier_name").asc_nulls_first(), "carrier_code")
    )


def cascading_delays(enriched: DataFrame, minutes: float = 60, n: int = 20) -> DataFrame:
    """The n flights whose aircraft's previous flight arrived latest, among those ``minutes`` late or more."""
    order = [F.col("prev_flight_arr_delay").desc()] + flight_order_cols()
    top = _ranked(enriched.where(F.col("prev_flight_arr_delay") >= minutes), order, n)
    return top.select(
        "rank",
        "fl_date",
        "tail_number",
        "carrier_code",
        "flight_number",
        "origin",
        "dest",
        "prev_flight_arr_delay",
        "dep_delay",
        "arr_delay",
    )


def worst_carrier_months(carrier_mart: DataFrame, year: int = 2025, n: int = 10) -> DataFrame:
    order = [
        F.col("flight_month").desc(),
        F.col("pct_delayed").desc(),
        F.col("carrier_code").asc(),
        F.col("carrier_name").asc_nulls_first(),
    ]
    top = _ranked(carrier_mart.where(F.col("flight_year") == year), order, n)
    return top.select("rank", "carrier_code", "carrier_name", "flight_month", "total_flights", "pct_delayed")


def carrier_trend(carrier_mart: DataFrame, codes: list[str]) -> DataFrame:
    return (
        carrier_mart.where(F.col("carrier_code").isin(codes))
        .select("carrier_code", "flight_year", "flight_month", "pct_delayed")
        .orderBy("flight_year", "flight_month", "carrier_code")
    )


def worst_route_months(route_mart: DataFrame, min_flights: int = 100, n: int = 15) -> DataFrame:
    order = [
        F.col("avg_arr_delay").desc(),
        F.col("origin").asc(),
        F.col("dest").asc(),
        F.col("flight_year").asc(),
        F.col("flight_month").asc(),
    ]
    eligible = route_mart.where((F.col("total_flights") >= min_flights) & F.col("avg_arr_delay").isNotNull())
    return _ranked(eligible, order, n).select(
        "rank", "origin", "dest", "flight_year", "flight_month", "total_flights", "avg_arr_delay"
    )


def most_delayed_carrier(fact: DataFrame, dim_carriers: DataFrame, year: int, month: int) -> DataFrame:
    """The carrier(s) with the most delayed flights in a reporting month; ties all returned."""
    per = (
        fact.where((F.col("flight_year") == year) & (F.col("flight_month") == month))
        .join(dim_carriers.select("carrier_sk", "carrier_code", "carrier_name"), "carrier_sk", "inner")
        .groupBy("carrier_code", "carrier_name")
        .agg(F.count_if(F.col("arr_delay_15plus")).alias("delayed_flights"))
    )
    best = per.agg(F.max("delayed_flights").alias("delayed_flights"))
    return per.join(best, "delayed_flights", "left_semi").select("carrier_code", "carrier_name", "delayed_flights")


def route_delays(fact: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Per directed route (codes, both keys matched): mean arrival delay per flight and flights."""
    pre = fact.groupBy("origin_airport_sk", "dest_airport_sk").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("arr_delay").alias("_s"), F.count("arr_delay").alias("_c")
    )
    o = dim_airports.select(F.col("airport_sk").alias("origin_airport_sk"), F.col("airport_code").alias("origin"))
    d = dim_airports.select(F.col("airport_sk").alias("dest_airport_sk"), F.col("airport_code").alias("dest"))
    return (
        pre.join(o, "origin_airport_sk", "inner")
        .join(d, "dest_airport_sk", "inner")
        .groupBy("origin", "dest")
        .agg(
            F.when(F.sum("_c") > 0, F.sum("_s") / F.sum("_c")).alias("avg_arr_delay"),
            F.sum("_n").alias("flights"),
        )
    )


def top_routes(fact: DataFrame, dim_airports: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col("avg_arr_delay").desc(), F.col("origin").asc(), F.col("dest").asc()]
    routes = route_delays(fact, dim_airports).where(F.col("avg_arr_delay").isNotNull())
    return _ranked(routes, order, n).select("rank", "origin", "dest", "avg_arr_delay", "flights")


def carrier_avg_delay_by_year(fact: DataFrame, dim_carriers: DataFrame) -> DataFrame:
    pre = fact.groupBy("carrier_sk", "flight_year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("arr_delay").alias("_s"), F.count("arr_delay").alias("_c")
    )
    return (
        pre.join(dim_carriers.select("carrier_sk", "carrier_name"), "carrier_sk", "inner")
        .groupBy("carrier_name", "flight_year")
        .agg(
            F.when(F.sum("_c") > 0, F.sum("_s") / F.sum("_c")).alias("avg_arr_delay"),
            F.sum("_n").alias("flights"),
        )
    )
