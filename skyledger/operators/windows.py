"""Ordered window operators that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task. For carrier-level features one carrier can hold a large share of all
flights, so these operators never sort a whole key in one task:

* Rows are first windowed inside *buckets*: the key plus the leading order
  columns (by default the flight date and scheduled minute). A bucket is
  bounded by the calendar, not by the data volume.
* Per-bucket row counts form a small table (at most one row per key and bucket).
  A window over it, per key, yields each bucket's offset: the rows of all earlier
  buckets. That window is bounded by the number of buckets of a key, whatever the
  data volume.
* A row's position within its key is its bucket's offset plus its place in the
  bucket. Positions cut a key into blocks of equal size, and the last rows of each
  block are copied to the next, so that every frame of a trailing mean lies whole
  within one block. A hot key spreads over as many tasks as it has blocks.

NULL keys form one group (SQL window semantics). Nullable key and bucket
columns are normalised into a (NULL marker, value) pair so that joins stay
plain equi-joins and reuse the window's hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows of a key that a trailing mean handles in one task.
BLOCK_ROWS = 100_000


def _default_for(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_seconds(F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _normalise(df: DataFrame, cols: list[str], prefix: str) -> tuple[DataFrame, list[str], list[Column]]:
    """Add a non-NULL (marker, value) pair per column.

    Returns the frame, the new column names, and ascending NULL-first sort
    expressions over them.
    """
    names: list[str] = []
    order: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, c in enumerate(cols):
        m, v = f"{prefix}{i}m", f"{prefix}{i}v"
        df = df.withColumn(m, F.when(F.col(c).isNull(), 0).otherwise(1)).withColumn(
            v, F.coalesce(F.col(c), _default_for(types[c]))
        )
        names += [m, v]
        order += [F.col(m).asc(), F.col(v).asc()]
    return df, names, order


def _narrow(base: DataFrame, keys: list[str], order_cols: list[str], value: str) -> DataFrame:
    cols = list(dict.fromkeys(keys + order_cols + [value]))
    return base.select(*cols)


def _sort(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def previous_value(
    df: DataFrame,
    value: str,
    keys: list[str],
    order: list[str],
    bucket: list[str],
    out: str,
    base: DataFrame | None = None,
) -> DataFrame:
    """``out`` = ``value`` of the preceding row of the same key, by ``order``.

    ``order`` lists column names, ascending with NULL first, and must start
    with the ``bucket`` columns. ``base`` holds the same rows as ``df`` (any extra columns); side
    tables are computed from it.
    """
    base = df if base is None else base
    order_cols = list(order)
    nb = _narrow(base, keys, order_cols, value)
    nb, kcols, _ = _normalise(nb, keys, "_pk")
    nb, bcols, border = _normalise(nb, bucket, "_pb")
    part = kcols + bcols
    w = Window.partitionBy(*part).orderBy(*_sort(order))
    # Last value of every bucket, then the previous bucket's last value per key.
    lasts = (
        nb.withColumn("_pv_is_last", F.lead(F.lit(1)).over(w).isNull())
        .where("_pv_is_last")
        .select(*part, F.col(value).alias("_pv_val"))
    )
    wk = Window.partitionBy(*kcols).orderBy(*border)
    carry = lasts.select(*part, F.lag("_pv_val").over(wk).alias("_pv_carry"))

    wide, _, _ = _normalise(df, keys, "_pk")
    wide, _, _ = _normalise(wide, bucket, "_pb")
    wide = wide.withColumn(out, F.lag(value).over(w)).withColumn("_pv_first", F.row_number().over(w) == 1)
    wide = wide.join(carry, part, "left")
    wide = wide.withColumn(out, F.when(F.col("_pv_first"), F.col("_pv_carry")).otherwise(F.col(out)))
    return wide.drop("_pv_first", "_pv_carry", *part)


def trailing_rows_mean(
    df: DataFrame, value: str, keys: list[str], order: list[str], bucket: list[str], rows: int, out: str, block: int = BLOCK_ROWS
) -> DataFrame:
    """``out`` = mean of ``value`` over the ``rows`` rows just before each row of its key.

    NULL values occupy a row of the frame but do not enter the mean; a frame
    without values gives NULL. ``order`` must start with the ``bucket`` columns.
    """
    if rows > block:
        raise ValueError("a frame must not be longer than a block")
    wide, kcols, _ = _normalise(df, keys, "_tk")
    wide, bcols, border = _normalise(wide, bucket, "_tb")
    part = kcols + bcols
    earlier = Window.partitionBy(*kcols).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = wide.groupBy(*part).agg(F.count(F.lit(1)).alias("_tr_n"))
    offsets = offsets.select(*part, F.coalesce(F.sum("_tr_n").over(earlier), F.lit(0)).alias("_tr_before"))
    rank = F.row_number().over(Window.partitionBy(*part).orderBy(*_sort(order)))
    wide = wide.withColumn("_tr_rank", rank).join(offsets, part)
    wide = wide.withColumn("_tr_pos", F.col("_tr_before") + F.col("_tr_rank") - 1)
    # The last rows of a block also lead the next one, where they only fill frames.
    own = F.expr(f"_tr_pos div {block}")
    places = F.when(F.col("_tr_pos") % block >= block - rows, F.array(own, own + 1)).otherwise(F.array(own))
    wide = wide.select("*", F.posexplode(places).alias("_tr_copy", "_tr_block"))
    frame = Window.partitionBy(*kcols, "_tr_block").orderBy("_tr_pos").rowsBetween(-rows, -1)
    wide = wide.withColumn(out, F.avg(value).over(frame)).where("_tr_copy = 0")
    return wide.drop(*part, *[c for c in wide.columns if c.startswith("_tr_")])


def group_count(df: DataFrame, keys: list[str], out: str) -> DataFrame:
    """``out`` = rows sharing ``keys`` with this row, itself included."""
    return df.withColumn(out, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def daily_trailing_means(df: DataFrame, value: str, keys: list[str], day: str, days: int, out: str) -> DataFrame:
    """One row per key and day of ``df``, with ``out`` = mean of ``value`` over the ``days`` days before that day."""
    daily = df.groupBy(*keys, day).agg(F.sum(value).alias("_td_s"), F.count(value).alias("_td_c"))
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day))).rangeBetween(-days, -1)
    mean = F.when(F.sum("_td_c").over(w) > 0, F.sum("_td_s").over(w) / F.sum("_td_c").over(w))
    return daily.select(*keys, day, mean.alias(out))


def trailing_days_mean(
    df: DataFrame,
    value: str,
    keys: list[str],
    day: str,
    days: int,
    out: str,
    base: DataFrame | None = None,
) -> DataFrame:
    """``out`` = mean of ``value`` over rows of the same key dated ``days`` days before through 1 day before.

    Pre-aggregates to one row per key and day (map-side partial aggregation),
    windows that daily table by calendar range, and joins the result back. The
    daily table of a key is bounded by the calendar, so a hot key stays small.
    """
    base = df if base is None else base
    means = daily_trailing_means(base, value, keys, day, days, out)
    means = means.select(*[F.col(k).alias(f"_tdk{i}") for i, k in enumerate(keys + [day])], out)
    cond = [df[k].eqNullSafe(means[f"_tdk{i}"]) for i, k in enumerate(keys + [day])]
    return df.join(means, cond, "left").drop(*[f"_tdk{i}" for i in range(len(keys) + 1)])
