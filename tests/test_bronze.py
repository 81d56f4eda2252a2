"""Monthly loads from made-up archives."""

import datetime as dt
import io
import zipfile

import pytest

from skyledger.plans.landing import scheduled_monthly_loads
from skyledger.schemas import RAW_FLIGHT_FIELDS, RAW_FLIGHT_SCHEMA

NAMES = [name for name, _ in RAW_FLIGHT_FIELDS]


def record(year, month, number):
    values = {"Year": year, "Month": month, "FlightDate": "2025-08-02", "Reporting_Airline": "AA", "Flight_Number_Reporting_Airline": number}
    return ",".join(str(values.get(n, "")) for n in NAMES) + ","


def archive(year, month, records):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as z:
        z.writestr(f"ontime_{year}_{month}.csv", "\n".join([",".join(NAMES) + ",", *records]) + "\n")
    return (f"/landing/flights/zipped/000/flights_{year}_{month:02d}.zip", dt.datetime(2025, 10, 1), 1, packed.getvalue())


@pytest.fixture
def landing(spark):
    august = archive(2025, 8, [record(2025, 8, n) for n in (1, 2, 3)] + ["cut,short"])
    # One record of the September file belongs to August, one states no year.
    september = archive(2025, 9, [record(2025, 9, 4), record(2025, 8, 5), record("", 9, 6)])
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return spark.createDataFrame([august], schema), spark.createDataFrame([august, september], schema)


def numbers(df):
    return sorted(r["Flight_Number_Reporting_Airline"] for r in df.collect())


def test_scheduled_loads_continue_from_the_last_run(spark, tmp_path):
    def landed(year, month, records, day):
        path, _, length, content = archive(year, month, records)
        return path, day, length, content

    utc = dt.timezone.utc
    files = [
        landed(2025, 8, [record(2025, 8, 1), record(2025, 8, 2)], dt.datetime(2025, 9, 14, 23, 59, tzinfo=utc)),
        # Lands as the first run's day begins, so only the second run sees it.
        landed(2025, 9, [record(2025, 9, 3)], dt.datetime(2025, 9, 15, tzinfo=utc)),
    ]
    spark.createDataFrame(files, "path string, modificationTime timestamp, length bigint, content binary").write.parquet(f"{tmp_path}/landing_files.parquet")
    spark.createDataFrame([], RAW_FLIGHT_SCHEMA).write.parquet(f"{tmp_path}/flights_raw.parquet")
    first, second = dt.date(2025, 9, 15), dt.date(2025, 10, 15)

    def run():
        return sorted(tuple(r) for r in scheduled_monthly_loads(spark, str(tmp_path), (first, second), "2025-08", f"{tmp_path}/bronze").collect())

    assert run() == [
        (first, 2025, 8, "loaded", 2),
        (first, 2025, 9, "pending", 0),
        (second, 2025, 9, "loaded", 1),
        (second, 2025, 10, "pending", 0),
    ]
    assert run() == [(second, 2025, 10, "pending", 0)]
