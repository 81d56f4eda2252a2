"""Per-flight window features of the silver layer.

``enrich_flights`` adds, to every completed flight:

* ``prev_flight_arr_delay`` - arrival delay of the same aircraft's previous
  completed flight (by date, actual departure, then flight order);
* ``origin_hourly_avg_delay_30d`` - mean departure delay of the previous 30
  flights from the same origin in the same scheduled hour;
* ``origin_hourly_flight_count`` - flights from that origin on that day and hour;
* ``carrier_90d_avg_delay`` / ``route_90d_avg_delay`` - mean arrival delay of
  the previous 90 flights of the carrier / directed route;
* calendar flags and the 15-minute arrival-delay label.

The "30d"/"90d" names count flights, not days; ``trailing_day_averages``
provides the calendar-day means instead. All ordered windows use the total
flight order, so results do not depend on partitioning or tie order.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import hour_of
from skyledger.operators.staging import calendar_flags, delay_label
from skyledger.operators.windows import (
    daily_trailing_means,
    group_count,
    previous_value,
    trailing_rows_mean,
)
from skyledger.schemas import ENRICHED_COLUMNS, FLIGHT_ORDER, STAGED_FLIGHT_COLUMNS
from skyledger.session import written

# Rows of one key that a plain window may sort in one task. With a larger key the
# features are computed by slices of days, or with the key split.
HOT_ROWS = 1_000_000

# Copies of an identical row keep the same relative place in every window through
# this column. Where keys are split it is the flight's rank in the total flight order,
# from one global sort, so that windows sort on short keys.
RANK = "_ord"
HOUR = "_hour"
DEP_HOUR = "_dep_hour"

# In-bucket windows group by key plus these leading order columns; a bucket is
# one hour of one day, so its size is bounded by the schedule, not the data.
FLIGHT_BUCKET = ["fl_date", HOUR]
AIRCRAFT_BUCKET = ["fl_date", DEP_HOUR]
FLIGHT_WINDOW_ORDER = ["fl_date", HOUR, RANK]
WINDOW_FEATURES = [
    "prev_flight_arr_delay",
    "origin_hourly_avg_delay_30d",
    "origin_hourly_flight_count",
    "carrier_90d_avg_delay",
    "route_90d_avg_delay",
]
AIRCRAFT_WINDOW_ORDER = ["fl_date", DEP_HOUR, "dep_time", RANK]
# Trailing means: the averaged column, the grouping keys and the number of earlier flights.
TRAILING_MEANS = {
    "origin_hourly_avg_delay_30d": ("dep_delay", ["origin", HOUR], 30),
    "carrier_90d_avg_delay": ("arr_delay", ["carrier_code"], 90),
    "route_90d_avg_delay": ("arr_delay", ["origin", "dest"], 90),
}


def rank_flights(completed: DataFrame) -> DataFrame:
    """Add the flight's rank in the total flight order and the hour helpers."""
    ordered = completed.orderBy(*[F.col(c).asc_nulls_first() for c in FLIGHT_ORDER])
    return (
        ordered.withColumn(RANK, F.monotonically_increasing_id())
        .withColumn(HOUR, hour_of("crs_dep_time"))
        .withColumn(DEP_HOUR, hour_of("dep_time"))
    )


def _window_feature(ranked: DataFrame, name: str) -> DataFrame:
    """One window feature per flight rank, computed on the columns it needs only."""
    if name == "prev_flight_arr_delay":
        flights = ranked.select(RANK, "tail_number", "fl_date", DEP_HOUR, "dep_time", "arr_delay")
        out = previous_value(flights, "arr_delay", ["tail_number"], AIRCRAFT_WINDOW_ORDER, AIRCRAFT_BUCKET, name)
    elif name == "origin_hourly_flight_count":
        out = group_count(ranked.select(RANK, "origin", "fl_date", HOUR), ["origin", "fl_date", HOUR], name)
    else:
        value, keys, rows = TRAILING_MEANS[name]
        flights = ranked.select(*dict.fromkeys([RANK, "fl_date", HOUR, *keys, value]))
        out = trailing_rows_mean(flights, value, keys, FLIGHT_WINDOW_ORDER, FLIGHT_BUCKET, rows, name)
    return out.select(RANK, name)


# Keys whose rows each window feature sorts together.
WINDOW_KEYS = {
    "prev_flight_arr_delay": ["tail_number"],
    "origin_hourly_flight_count": ["origin", "fl_date", HOUR],
    **{name: keys for name, (_, keys, _) in TRAILING_MEANS.items()},
}


# Ordered features: the value read, the keys and the number of earlier flights looked at.
LOOKBACK = {"prev_flight_arr_delay": ("arr_delay", ["tail_number"], 1), **TRAILING_MEANS}

# Columns of flights cut into slices: the slice, the feature that a carried flight is for, and its place before the slice.
SLICE = "_slice"
CARRIED_FOR = "_for"
BACK = "_back"
CARRIED_KEYS = list(dict.fromkeys(key for _, keys, _ in LOOKBACK.values() for key in keys))


def features_with_hot_keys(completed: DataFrame, names: list[str], hot_rows: int) -> set[str]:
    """The features among ``names`` for which one key has more than ``hot_rows`` flights."""
    flights = completed.withColumn(HOUR, hour_of("crs_dep_time"))
    if not names or flights.count() <= hot_rows:
        return set()
    largest = [
        flights.groupBy(*WINDOW_KEYS[name]).count().agg(F.lit(name).alias("name"), F.max("count").alias("rows")) for name in names
    ]
    return {r["name"] for r in reduce(DataFrame.unionByName, largest).where(F.col("rows") > hot_rows).collect()}


def _ascending(name: str) -> list[Column]:
    """The order in which a feature looks back."""
    first = ["fl_date", "dep_time"] if name == "prev_flight_arr_delay" else ["fl_date"]
    return [F.col(c).asc_nulls_first() for c in [*first, *FLIGHT_ORDER[1:]]]


def _descending(name: str) -> list[Column]:
    first = ["fl_date", "dep_time"] if name == "prev_flight_arr_delay" else ["fl_date"]
    return [F.col(c).desc_nulls_last() for c in [*first, *FLIGHT_ORDER[1:]]]


def _plain_feature(df: DataFrame, name: str, within: tuple = (), order: tuple = ()) -> DataFrame:
    """``df`` with one window feature; each key is sorted by one task.

    ``within`` splits keys further, ``order`` comes before the feature's own order.
    """
    window = Window.partitionBy(*within, *WINDOW_KEYS[name])
    if name == "origin_hourly_flight_count":
        return df.withColumn(name, F.count(F.lit(1)).over(window))
    window = window.orderBy(*order, *_ascending(name), F.col(RANK).asc_nulls_first())
    value, _, rows = LOOKBACK[name]
    if name == "prev_flight_arr_delay":
        return df.withColumn(name, F.lag(value).over(window))
    return df.withColumn(name, F.avg(value).over(window.rowsBetween(-rows, -1)))


def cut_days(completed: DataFrame, rows: int) -> tuple[DataFrame, int] | None:
    """Consecutive days put into slices of about ``rows`` flights: (fl_date, slice) and the number of slices.

    Slices are numbered by date. The numbers have gaps, chosen so that hashing deals each
    slice to a partition of its own. None if a single day is too large for a slice.
    """
    days = completed.groupBy("fl_date").count().orderBy("fl_date").collect()
    if not days or days[0]["fl_date"] is None or max(d["count"] for d in days) > 2 * rows:
        return None
    before = accumulate((d["count"] for d in days), initial=0)
    places = [n // rows for n in before][: len(days)]
    used = sorted(set(places))
    spark, n = completed.sparkSession, len(used)
    numbers = spark.range(100 + 40 * n).select(F.col("id").cast("int").alias("number"))
    dealt = numbers.groupBy(F.pmod(F.hash("number"), F.lit(n))).agg(F.min("number").alias("number"))
    number = dict(zip(used, sorted(r["number"] for r in dealt.collect())))
    rows_by_day = [(d["fl_date"], number[place]) for d, place in zip(days, places)]
    return spark.createDataFrame(rows_by_day, f"fl_date date, {SLICE} int"), n


def sort_features(completed: DataFrame, names: list[str], days: DataFrame, hot_rows: int) -> tuple[set[str], list[str]]:
    """The features among ``names`` with a key of more than ``hot_rows`` flights, and those worth slicing.

    Slices carry over two values a flight at most. A feature with very many small keys would
    carry most flights into many slices. Both answers come from one count per slice and key.
    """
    flights = completed.withColumn(HOUR, hour_of("crs_dep_time")).join(F.broadcast(days), "fl_date")
    measured = [
        flights.groupBy(SLICE, *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("slices"))
        .agg(F.lit(name).alias("name"), F.max("n").alias("largest"), (F.sum("slices") * rows).alias("carried"), F.sum("n").alias("flights"))
        for name, (_, keys, rows) in LOOKBACK.items()
        if name in names
    ]
    found = reduce(DataFrame.unionByName, measured).collect() if measured else []
    costly = {r["name"] for r in found if r["carried"] > 2 * r["flights"]}
    return {r["name"] for r in found if r["largest"] > hot_rows}, [name for name in names if name not in costly]


def _carried_flights(flights: DataFrame, names: list[str]) -> DataFrame:
    """For each slice, feature and key the last values before the slice, as many as the feature looks back.

    ``flights`` are partitioned by slice. Only keys that occur in a slice get flights there.
    """
    found = []
    for name in names:
        value, keys, rows = LOOKBACK[name]
        place = f"_place_{name}"
        flights = flights.withColumn(place, F.row_number().over(Window.partitionBy(SLICE, *keys).orderBy(*_descending(name))))
        own_keys = [(F.col(k) if k in keys else F.lit(None).cast(flights.schema[k].dataType)).alias(k) for k in CARRIED_KEYS]
        flight = F.struct(F.lit(name).alias(CARRIED_FOR), *own_keys, F.col(place).alias("place"), F.col(value).alias("value"))
        found.append(F.when(F.col(place) <= rows, flight))
    last = flights.select(SLICE, F.explode(F.array_compact(F.array(*found))).alias("_last")).select(SLICE, "_last.*")
    # Look-backs of different lengths are measured in parts of one common length.
    whole = math.lcm(*(LOOKBACK[name][2] for name in names))
    parts = F.create_map(*[F.lit(x) for name in names for x in (name, whole // LOOKBACK[name][2])])
    key = [CARRIED_FOR, *CARRIED_KEYS]
    last = last.groupBy(SLICE, *key).agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("place", "value")).alias("last"))
    last = last.withColumn("part", parts[F.col(CARRIED_FOR)])
    by_slice = Window.partitionBy(*key).orderBy(SLICE)
    last = last.withColumn("end", F.sum(F.col("n") * F.col("part")).over(by_slice)).withColumn("next", F.lead(SLICE).over(by_slice))
    # Flights reach a later slice only if the newer ones in between don't fill the look-back.
    reach = Window.partitionBy(*key).orderBy("end").rangeBetween(0, whole - 1)
    sent = last.withColumn("to", F.collect_list(F.struct("next", "end")).over(reach))
    sent = sent.withColumn("to", F.explode("to")).where("to.next IS NOT NULL")
    sent = sent.select(*key, "part", F.col("to.next").alias(SLICE), (F.col("to.end") - F.col("end")).alias("gap"), F.explode("last").alias("last"))
    back = F.col("last.place") + F.expr("gap div part")
    values = [F.col("last.value").alias(c) for c in ("arr_delay", "dep_delay")]
    return sent.where(back * F.col("part") <= whole).select(SLICE, *key, *values, (-back).alias(BACK))


def _sliced_features(df: DataFrame, names: list[str], days: DataFrame, slices: int) -> DataFrame:
    """``df`` with window features computed slice by slice, so that all of them need one shuffle of the flights.

    The flights that a slice's features look back to are carried into it.
    """
    flights = df.withColumn(HOUR, hour_of("crs_dep_time")).join(F.broadcast(days), "fl_date").repartition(slices, SLICE)
    ordered = [name for name in names if name in LOOKBACK]
    rows = flights.withColumn(RANK, F.monotonically_increasing_id()).withColumns(
        {BACK: F.lit(0).cast("bigint"), CARRIED_FOR: F.lit(None).cast("string")}
    )
    if ordered:
        rows = rows.unionByName(_carried_flights(flights, ordered).repartition(slices, SLICE), allowMissingColumns=True)
    for name in names:
        concerned = F.col(CARRIED_FOR).isNull() | (F.col(CARRIED_FOR) == name)
        rows = _plain_feature(rows, name, (SLICE, concerned), (F.col(BACK),))
    return rows.where(F.col(CARRIED_FOR).isNull()).drop(SLICE, BACK, CARRIED_FOR)


def enrich_flights(completed: DataFrame, only: set[str] | None = None, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Completed flights plus the eight feature columns.

    ``only`` limits the ordered-window features computed (the others are
    NULL); callers that read a subset of the features use it to skip whole
    window pipelines. The calendar flags and the label are always computed.

    The flights are counted when this function is called. Features whose keys all stay
    within ``hot_rows`` are plain windows. Once a key is larger, the flights are cut into
    slices of consecutive days. A feature with too many small keys for that is a plain
    window, or, if it has a large key too, the flights are ranked and written once and the
    feature is computed on a few columns of them, with large keys split, and joined back.
    """
    return enrich_and_tell(completed, only, hot_rows)[0]


def enrich_and_tell(completed: DataFrame, only: set[str] | None = None, hot_rows: int = HOT_ROWS) -> tuple[DataFrame, bool]:
    """The result of ``enrich_flights``, and whether each of its partitions holds consecutive days only."""
    wanted = [name for name in WINDOW_FEATURES if only is None or name in only]
    hot, sliced = set(), []
    if wanted and completed.count() > hot_rows:
        # Half a key's rows, as a task sorts the carried flights too.
        cut = cut_days(completed, hot_rows // 2)
        if cut:
            # No day is larger than a key may be, so counting a day's flights needs no check.
            hot, sliced = sort_features(completed, wanted, cut[0], hot_rows)
            sliced = sliced if hot else []
        else:
            hot = features_with_hot_keys(completed, wanted, hot_rows)
    hot -= set(sliced)
    if hot:
        df = ranked = written(rank_flights(completed), "ranked-flights")
    else:
        df = completed.withColumn(RANK, F.monotonically_increasing_id()).withColumn(HOUR, hour_of("crs_dep_time"))
    for name in WINDOW_FEATURES:
        if name in hot:
            df = df.join(_window_feature(ranked, name), RANK, "left")
        elif name in wanted and name not in sliced:
            df = _plain_feature(df, name)
        elif name not in wanted:
            dtype = "bigint" if name == "origin_hourly_flight_count" else "double"
            df = df.withColumn(name, F.lit(None).cast(dtype))
    if sliced:
        df = _sliced_features(df, sliced, *cut)
    df = delay_label(calendar_flags(df))
    return df.select(*ENRICHED_COLUMNS), bool(sliced)


def first_flights(completed: DataFrame, n: int) -> DataFrame:
    """The first ``n`` flights of every known aircraft, which are all that their own ``prev_flight_arr_delay`` reads."""
    place = F.row_number().over(Window.partitionBy("tail_number").orderBy(*_ascending("prev_flight_arr_delay")))
    flights = completed.where(F.col("tail_number").isNotNull()).withColumn("_place", place)
    return flights.where(F.col("_place") <= n).drop("_place")


def last_flights(earlier: DataFrame, row_id: str) -> DataFrame:
    """The flights among ``earlier`` that window features of later flights can read.

    For each key of a feature these are its last flights, as many as the feature looks back.
    ``row_id`` names a column that tells all rows apart. Enriching the result together with
    all flights from a later day on gives those the same features as enriching everything.
    """
    flights = earlier.withColumn(HOUR, hour_of("crs_dep_time"))
    latest = [F.col(c).desc_nulls_last() for c in FLIGHT_ORDER]
    by_departure = [F.col(c).desc_nulls_last() for c in ("fl_date", "dep_time")]
    picked = []
    for name, keys in WINDOW_KEYS.items():
        if name == "origin_hourly_flight_count":
            continue  # It counts flights of the same day only.
        rows, order = (TRAILING_MEANS[name][2], latest) if name in TRAILING_MEANS else (1, [*by_departure, *latest[1:]])
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        picked.append(flights.withColumn("_place", place).where(F.col("_place") <= rows))
    return reduce(DataFrame.unionByName, picked).dropDuplicates([row_id]).select(*earlier.columns)


# Calendar-day means: the averaged column, the grouping keys and the number of days.
DAY_MEANS = {
    "origin_hourly_avg_delay_30day": ("dep_delay", ["origin", HOUR], 30),
    "carrier_avg_delay_90day": ("arr_delay", ["carrier_code"], 90),
    "route_avg_delay_90day": ("arr_delay", ["origin", "dest"], 90),
}


def trailing_day_averages(completed: DataFrame) -> DataFrame:
    """Calendar-day trailing means (30 days by origin and hour, 90 days by carrier and by route).

    The current day never counts. The means that flights of one origin and day need are
    gathered in one row, so the flights are joined once.
    """
    base = completed.withColumn(HOUR, hour_of("crs_dep_time"))
    found = []
    for name, (value, keys, days) in DAY_MEANS.items():
        means = daily_trailing_means(base, value, keys, "fl_date", days, name)
        if "origin" not in keys:
            places = base.select("origin", "fl_date", *keys).distinct()
            same = [places[k].eqNullSafe(means[k]) for k in (*keys, "fl_date")]
            means = places.join(means, same).select(places["origin"], places["fl_date"], *[places[k] for k in keys], name)
        # A struct as key, since a map's key can't be NULL itself.
        key = F.struct(*[F.col(k) for k in keys if k != "origin"])
        found.append(means.select("origin", "fl_date", F.when(F.col(name).isNotNull(), F.struct(key, name)).alias(name)))
    gathered = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), found).groupBy(
        F.col("origin").alias("_of"), F.col("fl_date").alias("_on")
    )
    gathered = gathered.agg(*[F.map_from_entries(F.collect_list(name)).alias(f"_{name}") for name in DAY_MEANS])
    df = base.join(gathered, base["origin"].eqNullSafe(F.col("_of")) & base["fl_date"].eqNullSafe(F.col("_on")), "left")
    means = [
        F.try_element_at(F.col(f"_{name}"), F.struct(*[F.col(k) for k in keys if k != "origin"])).alias(name)
        for name, (_, keys, _) in DAY_MEANS.items()
    ]
    return df.select(*STAGED_FLIGHT_COLUMNS, *means)
