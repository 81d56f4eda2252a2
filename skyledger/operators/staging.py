"""Silver staging: clean, rename and split the bronze tables.

All operators are narrow transformations (select/filter) except the carrier
preference, which is a top-1-per-key window that Spark plans as a
``WindowGroupLimit`` over a small lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import flag, is_present, trim_spaces
from skyledger.schemas import (
    DELAY_CAUSE_COLUMNS,
    STAGED_FLIGHT_RENAMES,
    TRIMMED_CODE_COLUMNS,
)


def stage_flights(raw: DataFrame) -> DataFrame:
    """Keep and rename the 29 warehouse columns of the raw flight table.

    Codes lose leading and trailing spaces, the two status flags become
    booleans, and NULL delay causes become 0. Rows without a flight date or a
    carrier are dropped; repeated rows stay repeated.
    """
    cols: list[Column] = []
    for raw_name, name in STAGED_FLIGHT_RENAMES:
        c = F.col(raw_name)
        if name in TRIMMED_CODE_COLUMNS:
            c = trim_spaces(c)
        elif name in ("cancelled", "diverted"):
            c = flag(c)
        elif name in DELAY_CAUSE_COLUMNS:
            c = F.coalesce(c, F.lit(0.0))
        cols.append(c.alias(name))
    return require_keys(raw, ["FlightDate", "Reporting_Airline"]).select(*cols)


def require_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; blank strings survive."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def completed(flights: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted; a NULL flag excludes the row."""
    return flights.where(~F.col("cancelled") & ~F.col("diverted"))


def disrupted(flights: DataFrame) -> DataFrame:
    """Flights cancelled or diverted. A row with one NULL flag and no true flag is in neither split."""
    return flights.where(F.col("cancelled") | F.col("diverted"))


def latest_drop(lookup: DataFrame, ts: str = "drop_ts") -> DataFrame:
    """Rows of the most recent drop of a lookup file."""
    newest = lookup.agg(F.max(ts).alias(ts))
    return lookup.join(newest, ts, "left_semi")


def stage_airports(lookup: DataFrame) -> DataFrame:
    """Coded airports of one lookup drop, names tidied, not deduplicated.

    Keeps ``type = 'airport'`` (case matters) with an IATA code that is neither
    NULL nor the missing marker. ``\\N`` in other columns stays text.
    """
    keep = lookup.where((F.col("type") == "airport") & is_present("iata"))
    extra = [c for c in ("drop_ts",) if c in lookup.columns]
    return keep.select(
        F.col("iata").alias("airport_code"),
        trim_spaces("name").alias("airport_name"),
        trim_spaces("city").alias("city"),
        trim_spaces("country").alias("country"),
        "latitude",
        "longitude",
        "timezone",
        "tz_database_timezone",
        *extra,
    )


def carrier_preference() -> list[Column]:
    """Sort order that picks one carrier per code: active first, then name, country, active."""
    return [
        F.when(F.col("active") == "Y", 0).otherwise(1),
        F.col("carrier_name").asc_nulls_first(),
        F.col("country").asc_nulls_first(),
        F.col("active").asc_nulls_first(),
    ]


def stage_carriers(lookup: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Coded carriers of a lookup drop, one row per code.

    Codes such as '-' are codes; only NULL and the missing marker are dropped.
    ``partition`` adds grouping columns (the drop timestamp when several drops
    are staged at once), so each drop is deduplicated on its own.
    """
    partition = partition or []
    coded = lookup.where(is_present("iata")).select(
        *partition,
        F.col("iata").alias("carrier_code"),
        trim_spaces("name").alias("carrier_name"),
        trim_spaces("country").alias("country"),
        "active",
    )
    return dedupe(coded, partition + ["carrier_code"], carrier_preference())


def dedupe(df: DataFrame, keys: list[str], prefer: list[Column]) -> DataFrame:
    """One row per key: the first by ``prefer``."""
    w = Window.partitionBy(*keys).orderBy(*prefer)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def calendar_flags(df: DataFrame) -> DataFrame:
    """``is_weekend`` (day 6 or 7) and ``is_holiday_season`` (month 11 or 12); NULL gives false."""
    return df.withColumn(
        "is_weekend", F.coalesce(F.col("day_of_week").isin(6, 7), F.lit(False))
    ).withColumn("is_holiday_season", F.coalesce(F.col("flight_month").isin(11, 12), F.lit(False)))


def delay_label(df: DataFrame, minutes: float = 15, name: str = "arr_delay_15plus") -> DataFrame:
    """True when ``arr_delay >= minutes``; a NULL delay gives false."""
    return df.withColumn(name, F.coalesce(F.col("arr_delay") >= minutes, F.lit(False)))
