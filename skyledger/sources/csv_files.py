"""Headed CSV files, read with Spark's own splittable scan and typed by column name."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.columns import sanitize_name_py
from skyledger.sources.landing import typed_fields

_CORRUPT = "_corrupt_record"


def safe_header(header: str) -> list[str]:
    """Table column names for a CSV header line; a blank name becomes ``_c`` and its position.

    Raises ValueError if two names are equal once unsafe characters are replaced.
    Letter case doesn't tell columns apart.
    """
    names = [sanitize_name_py(name) or f"_c{i}" for i, name in enumerate(next(csv.reader([header])))]
    lowered = [name.lower() for name in names]
    clashing = sorted({name for name, key in zip(names, lowered) if lowered.count(key) > 1})
    if clashing:
        raise ValueError(f"column names collide once made safe: {', '.join(clashing)}")
    return names


def read_csv(
    spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]], partitions: tuple[str, ...] = ()
) -> DataFrame:
    """The columns ``fields`` of the CSV files under ``path``, which all start with the same header.

    Columns are found by their safe name, wherever they stand; others are left out.
    ``partitions`` names text columns held in the folder names. ``_problem`` says why
    a record is malformed: another number of fields than the header, or a field that
    doesn't parse to its type. It is NULL for valid records; empty fields are NULL.
    """
    first = spark.read.text(path).first()
    if first is None:
        raise ValueError(f"no header in {path}")
    names = safe_header(first["value"])
    absent = [name for name, _ in fields if name not in names]
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*names, _CORRUPT, *partitions)])
    rows = (
        spark.read.schema(schema)
        # Only a scan that parses every column notices a wrong number of fields.
        .options(header=True, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT, columnPruning=False, escape='"')
        .csv(path)
    )
    columns, unparsed = typed_fields(fields, [F.col(f"`{name}`") for name, _ in fields])
    problem = F.when(F.col(_CORRUPT).isNotNull(), F.lit(f"expected {len(names)} fields")).when(
        F.size(unparsed) > 0, F.concat(F.lit("unparsable: "), F.array_join(unparsed, ","))
    )
    return rows.select(*partitions, *columns, problem.alias("_problem"))
