"""Readers, the warehouse store and CSV hand-offs round-trip their values."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

from tests.builders import trip, trips
from tripmart.sources.exports import DAILY_EXPORT_SCHEMA, read_csv, write_csv
from tripmart.sources.readers import read_daily_series, read_raw_trips, read_zone_lookup
from tripmart.sources.warehouse import Warehouse


def test_zone_lookup_csv_keeps_na_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/zones.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up lookup rows: an "N/A" text, an empty field and a non-ASCII name.
        fh.write("LocationID,Borough,Zone,service_zone\n1,N/A,Ölberg Süd,N/A\n2,Riverside,,Core Zone\n")
    rows = [tuple(r) for r in read_zone_lookup(spark, path).orderBy("LocationID").collect()]
    assert rows == [(1, "N/A", "Ölberg Süd", "N/A"), (2, "Riverside", None, "Core Zone")]


def test_raw_reader_widens_and_fills_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    narrow = spark.createDataFrame(
        [(1, 3, dt.datetime(2025, 1, 1, 8, 0))], "VendorID int, payment_type int, TPEP_PICKUP_DATETIME timestamp_ntz"
    )
    narrow.write.parquet(f"{folder}/trips_2025-01.parquet")
    df = read_raw_trips(spark, f"{folder}/trips_2025-01.parquet")
    row = df.first()
    assert df.schema["payment_type"].dataType.simpleString() == "bigint"
    assert row["payment_type"] == 3 and row["tpep_pickup_datetime"] == dt.datetime(2025, 1, 1, 8, 0)
    assert row["total_amount"] is None


def test_warehouse_overwrites_and_lists(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    raw = trips(spark, [trip(), trip()])
    wh.write("raw_trips", raw)
    again = wh.write("raw_trips", raw)
    assert again.count() == 2
    assert [r[0] for r in wh.tables().collect()] == ["raw_trips"]
    described = [tuple(r) for r in wh.describe("raw_trips").collect()]
    assert described[1] == ("tpep_pickup_datetime", "timestamp_ntz")


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(
        [(dt.date(2025, 1, 2), 5, 12.5), (dt.date(2025, 1, 1), 3, None)], DAILY_EXPORT_SCHEMA
    )
    write_csv(df, f"{folder}/daily", order_by=["date"], single_file=True)
    back = read_csv(spark, f"{folder}/daily", DAILY_EXPORT_SCHEMA).collect()
    assert [tuple(r) for r in back] == [(dt.date(2025, 1, 1), 3, None), (dt.date(2025, 1, 2), 5, 12.5)]
    text = open(next(glob.iglob(f"{folder}/daily/part-*.csv")), encoding="utf-8").read()
    assert text.splitlines()[:2] == ["date,total_trips,total_revenue", "2025-01-01,3,"]


def test_series_reader_declares_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/s.csv", "w", encoding="utf-8") as fh:
        fh.write("series_key,date,total_trips,total_revenue\nZ1,2025-01-01,4,10.5\nZ1 ,2025-01-02,,\n")
    rows = read_daily_series(spark, f"{folder}/s.csv").collect()
    assert rows[0]["date"] == dt.date(2025, 1, 1) and rows[1]["series_key"] == "Z1 " and rows[1]["total_trips"] is None
