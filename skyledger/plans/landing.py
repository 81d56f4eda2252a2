"""Named landing-volume jobs: listing, classification, month matching, ingestion and lookup loading."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import analytics
from skyledger.operators.reconciliation import record_differences
from skyledger.plans.analytics import AS_OF, LOAD_START
from skyledger.plans.warehouse import read_table
from skyledger.schemas import RAW_FLIGHT_COLUMNS, RAW_FLIGHT_FIELDS, RAW_FLIGHT_SCHEMA
from skyledger.session import run_folder
from skyledger.sources import landing, lookups, storage
from skyledger.sources.bronze import BronzeFlights
from skyledger.sources.csv_files import read_csv
from skyledger.sources.sinks import publish


# The monthly load runs on the 15th.
RUN_DATES = tuple(dt.date(2026, month, 15) for month in (1, 2, 3, 4))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing volume's files as a binary-file table."""
    return read_table(spark, data_dir, "landing_files")


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing file with its size and modification time."""
    return landing.inventory(landing_files(spark, data_dir))


def classify_landing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives, HTML error pages and plain data told apart by their bytes."""
    return landing.classify_payloads(landing_files(spark, data_dir))


def match_landing_files(spark: SparkSession, data_dir: str, start: str = LOAD_START, as_of: str = AS_OF) -> DataFrame:
    """Each missing month with its archives: ready, rejected or pending."""
    loaded = analytics.loaded_periods(read_table(spark, data_dir, "flights_raw"))
    missing = analytics.missing_periods(spark, loaded, start, as_of)
    return landing.match_landing_files(missing, landing_files(spark, data_dir))


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipped and extracted size of the landing archives and their expansion ratio."""
    return landing.storage_footprint(landing_files(spark, data_dir))


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archives' CSV header names made safe as column names, with collisions."""
    return landing.sanitize_column_names(landing_files(spark, data_dir))


def ingest_monthly_flights(
    spark: SparkSession, data_dir: str, start: str = LOAD_START, as_of: str = AS_OF, root: str | None = None
) -> DataFrame:
    """Append every missing month's flights from the landing archives to bronze; returns the appended rows.

    ``root`` is the folder of the appended months. A run with the ``root`` of an
    earlier one continues from it; without one, each run starts anew.
    """
    bronze = BronzeFlights(spark, read_table(spark, data_dir, "flights_raw"), root or run_folder(spark, "bronze"))
    result = bronze.ingest(landing_files(spark, data_dir), start, as_of)
    return result.appended


def scheduled_monthly_loads(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[dt.date, ...] = RUN_DATES,
    start: str = LOAD_START,
    root: str | None = None,
) -> DataFrame:
    """Run the monthly load on each date, continuing from the run before it, and report every month it lacked.

    A run sees the files that had landed before its date began (UTC). A month it
    couldn't load is pending and comes up again in the next run.
    """
    bronze = BronzeFlights(spark, read_table(spark, data_dir, "flights_raw"), root or run_folder(spark, "bronze"))
    files = landing_files(spark, data_dir)
    report = []
    for day in run_dates:
        begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        missing = bronze.missing(start, day.isoformat()).collect()
        result = bronze.ingest(files.where(F.col("modificationTime") < F.lit(begin)), start, day.isoformat())
        added = {(year, month): rows for year, month, rows in result.months}
        for year, month, _ in missing:
            rows = added.get((year, month), 0)
            report.append((day, year, month, "loaded" if rows else "pending", rows))
    return spark.createDataFrame(report, "run_date date, year int, month int, status string, rows_added bigint")


def reconcile_monthly_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compare each month's archives with its bronze rows, to find records a load lost, changed or repeated.

    The unpacked CSV files stay under ``root``, in a new folder of ``extracted`` for each
    run. The differing records are published there as table ``differences``; the result
    counts them per month. Bronze is only read. A file whose column names collide once
    made safe, or that lacks a flight column, fails the run before anything is compared.
    """
    root = (root or run_folder(spark, "reconciliation")).rstrip("/")
    archives = landing.archive_files(landing_files(spark, data_dir)).where("is_zip")
    tasks = max(1, min(archives.count(), 2000))
    extracted = f"{root}/extracted/{uuid.uuid4().hex}"
    landing.extract_csv_files(archives.repartition(tasks, "path"), extracted)
    records = spark.createDataFrame([], T.StructType([T.StructField("period", T.StringType()), *RAW_FLIGHT_SCHEMA, T.StructField("problem", T.StringType())]))
    for layout in storage.list_names(spark, extracted):
        if layout.startswith("layout="):
            rows = read_csv(spark, f"{extracted}/{layout}", RAW_FLIGHT_FIELDS, ("period", "file"))
            records = records.unionByName(rows.drop("file").withColumnRenamed("_problem", "problem"))
    months = archives.select("year", "month", F.format_string("%04d-%02d", "year", "month").alias("period")).distinct()
    bronze = read_table(spark, data_dir, "flights_raw").select(*RAW_FLIGHT_COLUMNS)
    bronze = bronze.withColumn("period", F.format_string("%04d-%02d", "Year", "Month"))
    # Months are few, but Spark judges them by the size of the archives and would deal the flights by month.
    bronze = bronze.join(F.broadcast(months), "period", "left_semi")
    valid = records.where("problem IS NULL").drop("problem")
    differences = publish(spark, record_differences(valid, bronze.select(*valid.columns)), root, "differences")
    parts = [
        records.groupBy("period").agg(F.count_if(F.col("problem").isNull()).alias("file_rows"), F.count("problem").alias("malformed_rows")),
        bronze.groupBy("period").agg(F.count(F.lit(1)).alias("bronze_rows")),
        differences.groupBy("period").agg(F.sum("missing").alias("missing_rows"), F.sum("surplus").alias("surplus_rows")),
    ]
    for part in parts:
        months = months.join(part, "period", "left")
    counts = ["file_rows", "malformed_rows", "bronze_rows", "missing_rows", "surplus_rows"]
    return months.select("year", "month", *counts).fillna(0, counts)


def load_lookup_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the headerless airport and airline files into bronze lookup tables, refusing HTML.

    A run with the ``root`` of an earlier one replaces that one's tables.
    """
    return lookups.load_lookup_files(spark, landing_files(spark, data_dir), root or run_folder(spark, "bronze"))
