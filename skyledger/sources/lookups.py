"""Loading the headerless lookup files from landing into bronze tables.

HTML served as data is refused before anything is written. A data file is
parsed by position (the first line is data), typed, and replaces its bronze
table, schema included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import payload_kind
from skyledger.schemas import AIRPORT_LOOKUP_FIELDS, CARRIER_LOOKUP_FIELDS
from skyledger.sources.landing import extract_records, file_name, typed_records
from skyledger.sources.sinks import publish

# Lookup file name -> (target table, columns by position).
LOOKUP_FILES = {
    "airports.dat": ("airports", AIRPORT_LOOKUP_FIELDS),
    "airlines.dat": ("airlines", CARRIER_LOOKUP_FIELDS),
}


def parse_lookup(files: DataFrame, fields) -> DataFrame:
    """Records of a headerless lookup file, named and typed by position; ``\\N`` stays text.

    ``_problem`` says what is wrong with a malformed record, whose unreadable fields are NULL.
    """
    return typed_records(extract_records(files, header=False, csv_members_only=False), fields, len(fields))


def load_lookup_files(spark: SparkSession, files: DataFrame, root: str, prefix: str = "/landing/lookups/") -> DataFrame:
    """Classify every lookup file, load airports.dat and airlines.dat when they are data.

    Each loaded file replaces table ``<target>_lookup`` under ``root``, columns included:
    readers see the earlier version until the new one is whole. Malformed records are loaded
    as far as they can be read, and listed in table ``<target>_lookup_problems``.
    Returns one row per file under ``prefix``: path, kind, target, rows_loaded.
    """
    lookups = files.where(F.col("path").startswith(prefix))
    kinds = lookups.select("path", payload_kind("content").alias("kind"), file_name().alias("_name"))
    results = []
    for row in kinds.collect():
        target, fields = LOOKUP_FILES.get(row["_name"], (None, None))
        if target is None or row["kind"] != "data":
            results.append((row["path"], row["kind"], None, None))
            continue
        parsed = parse_lookup(lookups.where(F.col("path") == row["path"]), fields)
        problems = parsed.where("_problem IS NOT NULL").select("path", "line_no", "line", F.col("_problem").alias("problem"))
        publish(spark, problems, root, f"{target}_lookup_problems")
        loaded = publish(spark, parsed.select(*[name for name, _ in fields]), root, f"{target}_lookup")
        results.append((row["path"], row["kind"], target, loaded.count()))
    return spark.createDataFrame(results, "path string, kind string, target string, rows_loaded bigint")
