"""Dashboard measures on hand-made rows."""

from skyledger.operators.measures import Slicers, route_table

MART = "origin string, dest string, flight_month int, total_flights bigint, avg_arr_delay double"
FACT = "origin_airport_sk string, dest_airport_sk string, arr_delay double"


def tables(spark):
    mart = [("AAA", "BBB", 1, 1, 10.0), ("AAA", "BBB", 2, 9, 20.0), ("BBB", "AAA", 1, 1, None), ("CCC", "AAA", 1, 2, 3.0)]
    fact = [("a", "b", 10.0)] + [("a", "b", 20.0)] * 9 + [("b", "a", None), ("c", "a", 3.0), ("c", "a", 3.0), ("a", None, 500.0)]
    airports = spark.createDataFrame([("a", "AAA"), ("b", "BBB"), ("c", "CCC")], "airport_sk string, airport_code string")
    return spark.createDataFrame(mart, MART), spark.createDataFrame(fact, FACT), airports


def test_route_means_are_plain_and_weighted(spark):
    rows = [tuple(r) for r in route_table(*tables(spark)).collect()]
    assert rows == [("BBB", "AAA", 1, None, None), ("CCC", "AAA", 2, 3.0, 3.0), ("AAA", "BBB", 10, 15.0, 19.0)]


def test_total_row_sums_up_the_routes_shown(spark):
    rows = [tuple(r) for r in route_table(*tables(spark), total=True).collect()]
    assert len(rows) == 4 and rows[-1] == (None, None, 13, 11.0, (190.0 + 6.0) / 12)
    rows = [tuple(r) for r in route_table(*tables(spark), Slicers(origin_codes=["CCC"]), total=True).collect()]
    assert rows == [("CCC", "AAA", 2, 3.0, 3.0), (None, None, 2, 3.0, 3.0)]
    assert route_table(*tables(spark), Slicers(origin_codes=["ZZZ"]), total=True).count() == 0
