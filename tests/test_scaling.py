"""How jobs deal out flights, so that no task, worker or driver holds too much of a large table."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import canonical
from skyledger.operators import analytics, features, star
from skyledger.operators import reports as report_tables
from skyledger.operators.windows import trailing_days_mean
from skyledger.plans import reports
from skyledger.plans.warehouse import FlightWarehouse, read_table
from skyledger.schemas import STAGED_FLIGHT_COLUMNS


def test_repeated_rows_are_not_grouped_before_the_shuffle(spark, small_dir):
    plan = analytics.duplicate_flight_report(read_table(spark, small_dir, "flights_raw"))._jdf.queryExecution().executedPlan().toString()
    # Lower steps of a plan are printed later.
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_timeline_enriches_only_the_flights_it_shows(spark, small_dir, monkeypatch):
    completed = FlightWarehouse.from_dir(spark, small_dir).completed
    want = report_tables.aircraft_timeline(features.enrich_flights(completed), 3)
    enriched = []

    def enrich(flights, only):
        enriched.append(flights.groupBy("tail_number").count().agg(F.max("count")).first()[0])
        return features.enrich_flights(flights, only)

    monkeypatch.setattr(reports, "enrich_flights", enrich)
    got = reports.aircraft_timeline(spark, small_dir, n=3)
    assert canonical(got.collect()) == canonical(want.collect())
    assert enriched == [3]


def test_day_means_join_the_flights_once(spark, small_dir):
    completed = FlightWarehouse.from_dir(spark, small_dir).completed
    # NULL keys, made up for the test.
    completed = completed.withColumns({c: F.when(F.col("flight_number") % 7 != i, F.col(c)) for i, c in enumerate(("origin", "dest", "crs_dep_time", "carrier_code"))})
    got = features.trailing_day_averages(completed)
    want = completed.withColumn(features.HOUR, F.expr("crs_dep_time div 100").cast("int"))
    for name, (value, keys, days) in features.DAY_MEANS.items():
        want = trailing_days_mean(want, value, keys, "fl_date", days, name)
    assert canonical(got.collect()) == canonical(want.select(*STAGED_FLIGHT_COLUMNS, *features.DAY_MEANS).collect())


FACT_TABLES = {
    "fact": lambda wh: wh.fact,
    "training features": lambda wh: star.training_features(wh.fact, wh.dim_carriers, wh.dim_airports),
    "point-in-time fact": lambda wh: star.build_point_in_time_fact(wh.enriched, wh.dim_carriers, wh.dim_airports),
}


@pytest.mark.parametrize("table", FACT_TABLES)
def test_large_flight_tables_are_dealt_by_days_only(spark, small_dir, capsys, table):
    wh = FlightWarehouse.from_dir(spark, small_dir)
    # Flights of one carrier on one route, made up for the test from those of many.
    flights = wh.completed.withColumns(
        {"carrier_code": F.lit("AA"), "origin": F.lit("XXX"), "dest": F.lit("YYY"), "crs_dep_time": 800 + F.col("crs_dep_time") % 60}
    )
    wh.enriched = features.enrich_flights(flights, hot_rows=400)
    fields = spark.conf.get("spark.sql.debug.maxToStringFields")
    try:
        spark.conf.set("spark.sql.debug.maxToStringFields", "200")
        FACT_TABLES[table](wh).explain("formatted")
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", fields)
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", capsys.readouterr().out)
    # Whole flights are told by a column that no feature reads.
    dealt = [how for columns, how in shuffles if "air_time#" in columns]
    assert dealt and all(how.startswith("hashpartitioning(_slice#") for how in dealt)
