"""Structured Streaming jobs over the bronze flight table, the landing files and the SQL log.

Every job reads a file source incrementally, keeps its progress in a
checkpoint, and writes its sink so that
a replayed micro-batch replaces its own output (``foreachBatch`` keyed by the
batch id) - a restart after a stop resumes where the checkpoint left off and
never counts a row twice.

Exact aggregates that must not drop late rows (daily carrier KPIs, hourly
departures) keep no streaming state at all: each micro-batch writes its
partial sums and counts, and the result merges the partials. That keeps state
bounded without a watermark, at the price of a final merge that is itself a
plain partial aggregation. Deduplication and session windows need the history
of keys, so they use Spark's checkpointed state store.

``root`` is the folder of a job's checkpoint and results. A run with the ``root`` of an
earlier one takes up where that one stopped; without one, each run starts anew.

Each job here runs to the end of the available input (``availableNow``) and
returns its final result; on a cluster the same definitions run with a
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import clock_timestamp
from skyledger.operators import analytics, sqlgate, staging
from skyledger.plans.warehouse import read_table
from skyledger.schemas import RAW_FLIGHT_COLUMNS, RAW_FLIGHT_FIELDS
from skyledger.session import run_folder
from skyledger.sources import storage
from skyledger.sources.landing import archive_files, extract_records, typed_records

FLIGHT_RECORD_FIELDS = len(RAW_FLIGHT_FIELDS) + 1


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``, one file or a folder of them, read as a stream of new files."""
    schema = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream takes a folder or a pattern; the pattern matches just this table, whichever of the two it is.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def _run_batches(stream: DataFrame, folder: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _partials_job(stream: DataFrame, folder: str, keys: list, aggs: list) -> DataFrame:
    """Write each micro-batch's partial aggregates under its batch id; return all partials."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*keys).agg(*aggs).write.mode("overwrite").parquet(f"{folder}/partials/batch={batch_id}")

    _run_batches(stream, folder, handle)
    return stream.sparkSession.read.parquet(f"{folder}/partials")


def stream_carrier_daily_kpis(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily per-carrier flights, delayed flights and mean arrival delay, maintained as flights stream in."""
    folder = root or run_folder(spark, "stream-carrier-kpis")
    flights = staging.completed(staging.stage_flights(stream_table(spark, data_dir, "flights_raw")))
    partials = _partials_job(
        flights,
        folder,
        ["carrier_code", "fl_date"],
        [
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("arr_delay") >= 15).alias("d"),
            F.sum("arr_delay").alias("s"),
            F.count("arr_delay").alias("c"),
        ],
    )
    return partials.groupBy("carrier_code", "fl_date").agg(
        F.sum("n").alias("flights"),
        F.sum("d").alias("delayed"),
        F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_arr_delay"),
    )


def scheduled_departure(df: DataFrame) -> DataFrame:
    """Event time: the flight date at its scheduled departure clock time, UTC."""
    return df.withColumn("event_time", clock_timestamp("fl_date", "crs_dep_time"))


def stream_airport_hourly_departures(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly departures and mean departure delay per origin, in tumbling one-hour windows."""
    folder = root or run_folder(spark, "stream-hourly-departures")
    flights = scheduled_departure(
        staging.stage_flights(stream_table(spark, data_dir, "flights_raw")).where(~F.col("cancelled"))
    )
    partials = _partials_job(
        flights,
        folder,
        ["origin", F.window("event_time", "1 hour").start.alias("window_start")],
        [F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("s"), F.count("dep_delay").alias("c")],
    )
    return partials.groupBy("origin", "window_start").agg(
        F.sum("n").alias("departures"),
        F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_dep_delay"),
    )


def stream_aircraft_duty_sessions(spark: SparkSession, data_dir: str, gap_hours: int = 4, root: str | None = None) -> DataFrame:
    """Duty periods per aircraft: session windows on scheduled departure with a 4-hour gap.

    Session state lives in the checkpointed state store and merges across
    micro-batches; with no watermark no flight is dropped for lateness. Each
    micro-batch replaces the published result with the complete one.
    """
    folder = root or run_folder(spark, "stream-duty-sessions")
    flights = analytics.known_tail(
        scheduled_departure(staging.completed(staging.stage_flights(stream_table(spark, data_dir, "flights_raw"))))
    )
    # A session window still takes in an event exactly one gap later, which here begins a new period.
    gap = f"{gap_hours * 3_600_000_000 - 1} microseconds"
    sessions = flights.groupBy("tail_number", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("legs")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/result")

    (
        sessions.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    out = spark.read.parquet(f"{folder}/result")
    return out.select(
        "tail_number", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("INTERVAL 0.000001 SECOND")).alias("session_end"), "legs"
    )


def stream_dedupe_flights(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct bronze row passes once; the seen rows are kept in checkpointed state."""
    folder = root or run_folder(spark, "stream-dedupe")
    rows = stream_table(spark, data_dir, "flights_raw").dropDuplicates(RAW_FLIGHT_COLUMNS)
    (
        rows.writeStream.format("parquet")
        .option("path", f"{folder}/result")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(read_table(spark, data_dir, "flights_raw").schema).parquet(f"{folder}/result")


def stream_ingest_landing_archives(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest monthly archives as they land: each file once, months that bronze lacked when the stream started."""
    folder = root or run_folder(spark, "stream-ingest")
    loaded = analytics.loaded_periods(read_table(spark, data_dir, "flights_raw"))
    loaded_rows = [(r["year"], r["month"]) for r in loaded.collect()]
    files = stream_table(spark, data_dir, "landing_files")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arch = archive_files(batch).where(F.col("is_zip"))
        if loaded_rows:
            done = spark.createDataFrame(loaded_rows, "year int, month int")
            arch = arch.join(F.broadcast(done), ["year", "month"], "left_anti")
        records = typed_records(extract_records(arch), RAW_FLIGHT_FIELDS, FLIGHT_RECORD_FIELDS)
        records.where(F.col("_problem").isNull()).select(*RAW_FLIGHT_COLUMNS).write.mode("overwrite").partitionBy(
            "Year", "Month"
        ).parquet(f"{folder}/bronze/batch={batch_id}")
        records.where(F.col("_problem").isNotNull()).select(
            "path", "member", "line_no", "line", F.col("_problem").alias("problem")
        ).write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")

    _run_batches(files, folder, handle)
    schema = read_table(spark, data_dir, "flights_raw").schema
    if not any(storage.list_names(spark, f"{folder}/bronze/{b}")[1:] for b in storage.list_names(spark, f"{folder}/bronze")):
        return spark.createDataFrame([], schema)
    out = spark.read.option("basePath", f"{folder}/bronze").parquet(f"{folder}/bronze/batch=*")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stream_gate_sql_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Screen generated SQL as questions arrive; nothing is executed."""
    folder = root or run_folder(spark, "stream-sql-gate")
    requests = stream_table(spark, data_dir, "sql_requests")

    def handle(batch: DataFrame, batch_id: int) -> None:
        gated = sqlgate.gate_requests(spark, batch).select("request_id", "session_id", "gate")
        gated.write.mode("overwrite").parquet(f"{folder}/result/batch={batch_id}")

    _run_batches(requests, folder, handle)
    return spark.read.parquet(f"{folder}/result").select("request_id", "session_id", "gate")
