"""Each query against its independent DuckDB restatement on the smallest tables."""

import pytest

from helpers import canonical, duck, spark_rows
from skyledger.plans import analytics, gold, landing, reports, silver
from skyledger.plans.reference_sql import REFERENCE_SQL
from skyledger.plans.warehouse import FlightWarehouse

JOBS = {
    "stage_flights": silver.stage_flights,
    "completed_flights": silver.completed_flights,
    "disrupted_flights": silver.disrupted_flights,
    "stage_airports": silver.stage_airports,
    "stage_carriers": silver.stage_carriers,
    "changed_keys": silver.changed_keys,
    "carrier_monthly_performance": lambda s, d: FlightWarehouse.from_dir(s, d).carrier_mart,
    "route_delay_trends": lambda s, d: FlightWarehouse.from_dir(s, d).route_mart,
    "build_dim_airports": lambda s, d: FlightWarehouse.from_dir(s, d).dim_airports,
    "build_dim_carriers": lambda s, d: FlightWarehouse.from_dir(s, d).dim_carriers,
    "snapshot_airports": lambda s, d: FlightWarehouse.from_dir(s, d).airports_history,
    "snapshot_carriers": lambda s, d: FlightWarehouse.from_dir(s, d).carriers_history,
    "worst_carrier_months": reports.worst_carrier_months,
    "delayed_summary": reports.delayed_summary,
    "cancellation_rates": analytics.cancellation_rates,
    "delay_cause_breakdown": analytics.delay_cause_breakdown,
    "airport_hourly_congestion": analytics.airport_hourly_congestion,
    "aircraft_daily_utilization": analytics.aircraft_daily_utilization,
    "weather_disruption_days": analytics.weather_disruption_days,
    "late_reported_flights": analytics.late_reported_flights,
    "period_row_counts": analytics.period_row_counts,
    "loaded_periods": analytics.loaded_periods,
    "duplicate_flight_report": analytics.duplicate_flight_report,
    "landing_file_inventory": landing.landing_file_inventory,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    con = duck(small_dir)
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert canonical(got) == canonical(expected)


def test_enrich_matches_reference_except_copy_order(spark, small_dir):
    """Identical flights are interchangeable, so compare distinct rows exactly and copies per column."""
    got = silver.enrich_flights(spark, small_dir).collect()
    con = duck(small_dir)
    expected = con.execute(REFERENCE_SQL["enrich_flights"]).fetchall()
    assert len(got) == len(expected)
    n = 29

    def split(rows):
        from collections import Counter

        keys = Counter(tuple(r[:n]) for r in rows)
        single = [tuple(r) for r in rows if keys[tuple(r[:n])] == 1]
        multi = [tuple(r) for r in rows if keys[tuple(r[:n])] > 1]
        return single, multi

    gs, gm = split(got)
    es, em = split(expected)
    assert canonical(gs) == canonical(es)
    for col in range(len(got[0])):
        assert canonical([(r[col],) for r in gm]) == canonical([(r[col],) for r in em])


def test_dimension_laws(spark, small_dir):
    wh = FlightWarehouse.from_dir(spark, small_dir)
    for dim, key, sk in ((wh.dim_airports, "airport_code", "airport_sk"), (wh.dim_carriers, "carrier_code", "carrier_sk")):
        rows = dim.collect()
        assert len({r[sk] for r in rows}) == len(rows)
        current = [r[key] for r in rows if r["is_current"]]
        assert len(current) == len(set(current))


def test_fact_keeps_every_enriched_row(spark, small_dir):
    wh = FlightWarehouse.from_dir(spark, small_dir)
    assert wh.fact.count() == wh.completed.count() == wh.fact_core.count()


def test_checks_report_every_test(spark, small_dir):
    rows = gold.run_data_quality_checks(spark, small_dir).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["status"] == ("pass" if r["failures"] == 0 else ("fail" if r["severity"] == "error" else "warn"))
