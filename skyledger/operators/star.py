"""Star-schema joins: the flight fact and its dimension lookups.

Dimensions come from lookup files of fixed size (thousands of rows), so every
join here is fact-to-small-dimension. No broadcast hint is forced: Spark
broadcasts a side when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks the
real size at run time, so a dimension that grew past the bound falls back to
a shuffle join instead of exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import utc_midnight
from skyledger.schemas import FACT_COLUMNS


def lookup_current(fact: DataFrame, dim: DataFrame, fact_code: str, dim_code: str, dim_sk: str, out: str) -> DataFrame:
    """Left-join a natural code to the current dimension version; unmatched rows keep a NULL key."""
    cur = dim.where(F.col("is_current")).select(F.col(dim_code).alias(fact_code), F.col(dim_sk).alias(out))
    return fact.join(cur, fact_code, "left")


def build_fact(enriched: DataFrame, dim_carriers: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """Enriched flights with surrogate keys of the current carrier and airport versions."""
    f = lookup_current(enriched, dim_carriers, "carrier_code", "carrier_code", "carrier_sk", "carrier_sk")
    f = lookup_current(f, dim_airports, "origin", "airport_code", "airport_sk", "origin_airport_sk")
    f = lookup_current(f, dim_airports, "dest", "airport_code", "airport_sk", "dest_airport_sk")
    return f.select(*FACT_COLUMNS)


def lookup_point_in_time(
    fact: DataFrame,
    dim: DataFrame,
    fact_code: str,
    dim_code: str,
    dim_sk: str,
    out: str,
    at: str = "fl_date",
    backdate: bool = False,
) -> DataFrame:
    """Left-join to the version valid at ``at`` (a date, taken at 00:00 UTC).

    A version covers ``valid_from <= T < valid_to``. With ``backdate`` each
    code's earliest version is valid from the beginning of time. The join is an
    equi-join on the code with a range condition on the matched versions.
    """
    versions = dim.select(F.col(dim_code).alias("_pit_code"), F.col(dim_sk).alias(out), "valid_from", "valid_to")
    if backdate:
        w = Window.partitionBy("_pit_code").orderBy("valid_from")
        versions = versions.withColumn(
            "valid_from",
            F.when(F.row_number().over(w) == 1, F.timestamp_seconds(F.lit(-62135596800))).otherwise(
                F.col("valid_from")
            ),
        )
    t = utc_midnight(fact[at])
    cond = (
        (fact[fact_code] == versions["_pit_code"])
        & (versions["valid_from"] <= t)
        & (t < versions["valid_to"])
    )
    return fact.join(versions, cond, "left").drop("_pit_code", "valid_from", "valid_to")


def build_point_in_time_fact(
    enriched: DataFrame, dim_carriers: DataFrame, dim_airports: DataFrame, backdate: bool = False
) -> DataFrame:
    """The fact with the dimension versions valid on each flight date."""
    f = lookup_point_in_time(enriched, dim_carriers, "carrier_code", "carrier_code", "carrier_sk", "carrier_sk", backdate=backdate)
    f = lookup_point_in_time(f, dim_airports, "origin", "airport_code", "airport_sk", "origin_airport_sk", backdate=backdate)
    f = lookup_point_in_time(f, dim_airports, "dest", "airport_code", "airport_sk", "dest_airport_sk", backdate=backdate)
    return f.select(*FACT_COLUMNS)


def training_features(fact: DataFrame, dim_carriers: DataFrame, dim_airports: DataFrame) -> DataFrame:
    """The fact plus carrier and airport attributes, one model-ready row per flight."""
    c = dim_carriers.select("carrier_sk", "carrier_name", F.col("country").alias("carrier_country"))
    o = dim_airports.select(
        F.col("airport_sk").alias("origin_airport_sk"),
        F.col("airport_code").alias("origin_code"),
        F.col("city").alias("origin_city"),
        F.col("latitude").alias("origin_latitude"),
        F.col("longitude").alias("origin_longitude"),
    )
    d = dim_airports.select(
        F.col("airport_sk").alias("dest_airport_sk"),
        F.col("airport_code").alias("dest_code"),
        F.col("city").alias("dest_city"),
        F.col("latitude").alias("dest_latitude"),
        F.col("longitude").alias("dest_longitude"),
    )
    out = fact.join(c, "carrier_sk", "left").join(o, "origin_airport_sk", "left").join(d, "dest_airport_sk", "left")
    return out.select(
        *FACT_COLUMNS,
        "carrier_name",
        "carrier_country",
        "origin_code",
        "origin_city",
        "origin_latitude",
        "origin_longitude",
        "dest_code",
        "dest_city",
        "dest_latitude",
        "dest_longitude",
    )
