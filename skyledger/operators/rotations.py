"""What one aircraft's successive flights say about ground times and knocked-on delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import hour_of
from skyledger.operators.analytics import known_tail
from skyledger.operators.windows import previous_value
from skyledger.schemas import FLIGHT_ORDER, STAGED_FLIGHT_COLUMNS

DAY_MINUTES = 24 * 60
# A stay on the ground shorter than this many minutes is a turnaround.
TURNAROUND_MINUTES = 240
# Causes a delay can begin with; the first of equally large ones counts.
FIRST_CAUSES = ["carrier", "weather", "nas", "security"]


def _minute(hhmm: str) -> Column:
    """Minutes since 1970 of the flight date at a clock time ``hhmm``; 2400 ends the day."""
    return F.unix_date("fl_date") * DAY_MINUTES + hour_of(hhmm) * 60 + F.col(hhmm) % 100


def airport_turnaround_times(completed: DataFrame) -> DataFrame:
    """Stays on the ground per airport and scheduled departure hour.

    A stay lies between a flight's actual arrival and the next departure of the
    same aircraft from the same airport. Repeated rows count once; flights
    without departure delay or aircraft are left out, and stays with an unknown
    arrival or a negative length don't count.
    """
    legs = known_tail(completed).where(F.col("dep_delay").isNotNull()).select(*STAGED_FLIGHT_COLUMNS).distinct()
    overnight = F.when(F.col("crs_arr_time") < F.col("crs_dep_time"), DAY_MINUTES).otherwise(0)
    legs = (
        legs.withColumn("_departure", _minute("crs_dep_time") + F.col("dep_delay"))
        .withColumn("_day", F.floor(F.col("_departure") / DAY_MINUTES))
        .withColumn("_leg", F.struct("dest", (_minute("crs_arr_time") + overnight + F.col("arr_delay")).alias("arrival")))
    )
    order = ["_day", "_departure", *FLIGHT_ORDER]
    legs = previous_value(legs, "_leg", ["tail_number"], order, ["_day"], "_previous")
    ground = F.col("_departure") - F.col("_previous.arrival")
    stays = legs.where((F.col("_previous.dest") == F.col("origin")) & (ground >= 0)).select(
        F.col("origin").alias("airport"), hour_of("crs_dep_time").alias("hour"), ground.cast("double").alias("ground")
    )
    short = F.col("ground") < TURNAROUND_MINUTES
    return stays.groupBy("airport", "hour").agg(
        F.count(F.lit(1)).alias("stays"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ground)").alias("median_ground_minutes"),
        F.count_if(short).alias("turnarounds"),
        F.avg(F.when(short, F.col("ground"))).alias("avg_turnaround_minutes"),
    )


def late_aircraft_root_causes(completed: DataFrame) -> DataFrame:
    """Late-aircraft minutes by the airport and cause of the flight where they began.

    A flight delayed by its late aircraft leads back to that aircraft's nearest
    earlier flight of the day without such a delay. Minutes without such a
    flight, or without a known aircraft, have neither airport nor cause.
    """
    knocked_on = F.coalesce(F.col("late_aircraft_delay") > 0, F.lit(False))
    most = F.greatest(*[F.col(f"{c}_delay") for c in FIRST_CAUSES], F.lit(0.0))
    cause = F.coalesce(*[F.when((F.col(f"{c}_delay") == most) & (most > 0), F.lit(c)) for c in FIRST_CAUSES])
    earlier = (
        Window.partitionBy("tail_number", "fl_date")
        .orderBy(*[F.col(c).asc_nulls_first() for c in FLIGHT_ORDER])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    root = F.last(F.when(~knocked_on, F.struct(F.col("origin").alias("airport"), cause.alias("cause"))), ignorenulls=True)
    traced = known_tail(completed).withColumn("_root", root.over(earlier)).where(knocked_on)
    traced = traced.select("_root.airport", "_root.cause", "late_aircraft_delay")
    # Flights without an aircraft need no window, which would gather them in one task a day.
    unknown = completed.where(knocked_on & (F.coalesce(F.col("tail_number"), F.lit("")) == "")).select(
        F.lit(None).cast("string").alias("airport"), F.lit(None).cast("string").alias("cause"), "late_aircraft_delay"
    )
    return traced.unionByName(unknown).groupBy("airport", "cause").agg(
        F.count(F.lit(1)).alias("knocked_on_flights"), F.sum("late_aircraft_delay").alias("late_aircraft_minutes")
    )
