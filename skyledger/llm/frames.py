"""Helpers shared by the text operators: Arrow column functions and written intermediate tables."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.session import run_folder
from skyledger.sources import storage

# Text handed to one numpy or Python step at a time, so memory stays level however long a batch is.
SLICE_BYTES = 2_000_000


def append_columns(df: DataFrame, columns: str | list[str], added: str, compute: Callable[..., list]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed per Arrow batch from ``columns``.

    ``compute`` gets those columns as Arrow arrays and returns one sequence per
    added column. Columns of ``df`` whose names clash with added ones are replaced.
    """
    fields = T.StructType.fromDDL(added).fields
    needed = [columns] if isinstance(columns, str) else columns
    clashing = [f.name for f in fields if f.name.lower() not in {c.lower() for c in needed}]
    kept = df.drop(*clashing)
    schema = T.StructType([*kept.schema.fields, *fields])
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(*[batch.column(c) for c in needed])
            arrays = [pa.array(v, kinds[f.dataType.simpleString()]) for v, f in zip(values, fields)]
            names = [*batch.schema.names, *[f.name for f in fields]]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=names)

    return kept.mapInArrow(run, schema)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive pieces of a string array holding about ``limit`` bytes each; a longer text stands alone."""
    start, size = 0, 0
    lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield texts.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < len(texts):
        yield texts.slice(start)


class WrittenTables:
    """Intermediate tables written as Parquet to the cluster's shared folder.

    Writing cuts the lineage: a lost executor costs the running stage only.
    ``drop`` deletes tables this object wrote, once nothing reads them.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = run_folder(spark, purpose)
        self.written: list[str] = []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_bucketed(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """As ``keep``, with rows dealt into buckets by ``key``, so that joins on it leave this table in place."""
        path, entry = f"{self.root}/{name}", f"{name}_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        try:
            df.write.bucketBy(buckets, key).option("path", path).saveAsTable(entry)
            self.written.append(name)
            return self.spark.table(entry)
        finally:
            # The files outlive the catalog entry, which only carries the bucketing into the plan.
            self.spark.sql(f"DROP TABLE IF EXISTS {entry}")

    def release_shuffles(self) -> None:
        """Let Spark delete the shuffle files of tables that are written by now.

        It does so once the driver has forgotten the plans behind them, which may
        otherwise take until its memory runs low.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, *names: str) -> None:
        for name in names or tuple(self.written):
            if name in self.written:
                storage.delete_tree(self.spark, f"{self.root}/{name}")
                self.written.remove(name)
