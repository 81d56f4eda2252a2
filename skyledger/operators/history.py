"""Type-2 dimension history (slowly changing dimensions).

A lookup file arrives as a series of drops. Each drop is a snapshot of the
source at its load time ``as_of``. History keeps one version per key and change:

* a new key opens a version at ``as_of``;
* a tracked attribute that differs from the open version (NULL equals NULL,
  case and inner spaces matter) closes it at ``as_of`` and opens a new one;
* otherwise nothing changes, so untracked attributes keep the values of the
  drop that opened the version;
* a key absent from a drop stays open.

Because an open version always carries the tracked values of the key's most
recent drop, replaying drops one after another equals one window pass over all
observations of a key: a version starts wherever the tracked tuple differs from
the key's previous observation. ``snapshot_history`` is that pass. Partitioning
is by key, which is fine-grained (one row per key and drop), so no task holds
more than a key's drops.

``SnapshotStore`` persists the history between runs: every run writes the new
history beside the old one and then switches a commit marker, so a failed run
leaves the previous history in force.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import open_end, surrogate_key
from skyledger.sources import storage


def snapshot_history(
    observations: DataFrame,
    key: str,
    tracked: list[str],
    as_of: str = "as_of",
) -> DataFrame:
    """Versions from keyed observations ordered by ``as_of``.

    Returns the observation columns (without ``as_of``) plus ``valid_from`` and
    ``valid_to`` (NULL while open). Fails the job when a key occurs twice at
    the same ``as_of``, before any output is produced.
    """
    w = Window.partitionBy(key).orderBy(F.col(as_of))
    same: Column = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked],
    )
    marked = observations.withColumn("_prev", F.lag(as_of).over(w)).withColumn("_same", same)
    checked = marked.withColumn(
        "_dup",
        F.when(
            F.col("_prev") == F.col(as_of),
            F.raise_error(F.concat(F.lit("key repeated within one drop: "), F.col(key).cast("string"))),
        ),
    )
    starts = checked.where(F.col("_dup").isNull() & (F.col("_prev").isNull() | ~F.col("_same")))
    starts = starts.drop("_dup", "_prev", "_same")
    w2 = Window.partitionBy(key).orderBy(F.col(as_of))
    cols = [c for c in observations.columns if c != as_of]
    return starts.select(
        *cols,
        F.col(as_of).alias("valid_from"),
        F.lead(as_of).over(w2).alias("valid_to"),
    )


def build_dimension(history: DataFrame, key: str, sk: str, attrs: list[str]) -> DataFrame:
    """Publishable dimension: surrogate key, attributes, validity interval, current flag."""
    return history.select(
        surrogate_key(key, "valid_from").alias(sk),
        key,
        *[c for c in attrs if c != key],
        "valid_from",
        F.coalesce(F.col("valid_to"), open_end()).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def version_history(dim_airports: DataFrame) -> DataFrame:
    """Every airport version, numbered from 1 for the oldest of its code."""
    w = Window.partitionBy("airport_code").orderBy("valid_from")
    return dim_airports.select(
        "airport_code",
        F.row_number().over(w).cast("int").alias("version_no"),
        "airport_name",
        "city",
        "country",
        "timezone",
        "valid_from",
        "valid_to",
        "is_current",
    )


def changed_keys(histories: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Codes with more than one version, labelled by dimension."""
    parts = [
        hist.groupBy(F.col(key).alias("code"))
        .agg(F.count(F.lit(1)).alias("versions"))
        .where("versions > 1")
        .select(F.lit(name).alias("dimension"), "code", "versions")
        for name, (hist, key) in histories.items()
    ]
    return reduce(DataFrame.unionByName, parts)


class SnapshotStore:
    """A persisted type-2 history under ``root``.

    Layout: ``root/v00001``, ``root/v00002`` ... hold whole histories as
    Parquet; ``root/_commits/00002`` marks version 2 as committed and records
    the newest ``as_of`` applied (microseconds since the epoch). Readers use
    the highest committed version. A run that stops before its marker is
    written leaves no trace; the next run writes the same version again.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, tracked: list[str], columns: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.tracked = tracked
        self.columns = columns

    def _committed(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n) for n in names if n.isdigit())

    def version(self) -> int:
        done = self._committed()
        return done[-1] if done else 0

    def location(self) -> str | None:
        """Folder of the committed history; None before the first."""
        v = self.version()
        return None if v == 0 else f"{self.root}/v{v:05d}"

    def high_water(self) -> int | None:
        v = self.version()
        if v == 0:
            return None
        return int(storage.read_text(self.spark, f"{self.root}/_commits/{v:05d}").strip())

    def history(self) -> DataFrame | None:
        v = self.version()
        if v == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/v{v:05d}")

    def apply(self, staged: DataFrame, as_of: str = "as_of") -> DataFrame | None:
        """Apply drops newer than the last one applied; older or equal drops change nothing.

        ``staged`` holds the key, the history columns and ``as_of``; it may
        carry several drops. A key repeated within a drop fails before writing.
        """
        hw = self.high_water()
        new = staged.select(*self.columns, as_of)
        if hw is not None:
            new = new.where(F.unix_micros(F.col(as_of)) > F.lit(hw))
        repeated = new.groupBy(as_of, self.key).count().where("count > 1").limit(1).collect()
        if repeated:
            raise ValueError(f"key {self.key}={repeated[0][self.key]!r} repeated within the drop at {repeated[0][as_of]}")
        newest = new.agg(F.unix_micros(F.max(as_of)).alias("hw")).collect()[0]["hw"]
        if newest is None:
            return self.history()
        old = self.history()
        obs = new
        closed = None
        if old is not None:
            open_rows = old.where(F.col("valid_to").isNull()).select(*self.columns, F.col("valid_from").alias(as_of))
            closed = old.where(F.col("valid_to").isNotNull())
            obs = open_rows.unionByName(obs)
        versions = snapshot_history(obs, self.key, self.tracked, as_of)
        result = versions if closed is None else closed.unionByName(versions)
        nxt = self.version() + 1
        target = f"{self.root}/v{nxt:05d}"
        result.write.mode("overwrite").parquet(target)
        storage.write_text(self.spark, f"{self.root}/_commits/{nxt:05d}", str(newest))
        return self.history()
