"""Plan properties that matter at scale: pruned scans, pushed filters, no Python in the warehouse path."""

from skyledger.plans.warehouse import FlightWarehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(FlightWarehouse.from_dir(spark, small_dir).staged)
    assert "IsNotNull(FlightDate)" in plan and "IsNotNull(Reporting_Airline)" in plan
    assert "OriginCityName" not in plan and "DOT_ID_Reporting_Airline" not in plan


def test_warehouse_path_stays_in_the_jvm(spark, small_dir):
    wh = FlightWarehouse.from_dir(spark, small_dir)
    for df in (wh.fact, wh.carrier_mart, wh.route_mart):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_marts_skip_unread_window_features(spark, small_dir):
    wh = FlightWarehouse.from_dir(spark, small_dir)
    assert "lag(arr_delay#" in _plan(wh.fact)
    assert "lag(arr_delay#" not in _plan(wh.carrier_mart)
