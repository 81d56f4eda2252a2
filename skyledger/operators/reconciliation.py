"""Record-by-record comparison of two copies of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def record_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct records that the two sides hold a different number of times.

    Both sides have the same columns. NULL equals NULL, and an empty text counts
    as NULL. ``missing`` says how many source records have no match in the target,
    ``surplus`` the reverse; each record matches at most one of the other side.
    """
    columns = [F.nullif(F.col(n), F.lit("")).alias(n) if t == "string" else F.col(n) for n, t in source.dtypes]
    sides = source.select(*columns, F.lit(1).alias("_side")).unionByName(target.select(*columns, F.lit(-1).alias("_side")))
    counted = sides.groupBy(*source.columns).agg(F.sum("_side").alias("_excess")).where("_excess <> 0")
    missing, surplus = F.greatest(F.col("_excess"), F.lit(0)), F.greatest(-F.col("_excess"), F.lit(0))
    return counted.select(*source.columns, missing.alias("missing"), surplus.alias("surplus"))
