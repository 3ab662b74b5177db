"""Small hand-made inputs for unit tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.schemas import DAILY_SERIES_SCHEMA, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, ZONE_LOOKUP_SCHEMA

BASE_TRIP = {
    "VendorID": 2,
    "tpep_pickup_datetime": dt.datetime(2025, 3, 4, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 3, 4, 10, 12, 30),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 1,
    "DOLocationID": 2,
    "payment_type": 1,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 13.5,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
    "source_file": "trips_2025-03.parquet",
}


def trip(**overrides) -> tuple:
    row = {**BASE_TRIP, **overrides}
    return tuple(row[c] for c in RAW_TRIP_COLUMNS)


def trips(spark: SparkSession, rows: list[tuple], partitions: int = 1) -> DataFrame:
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA).repartition(partitions) if partitions > 1 else spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


ZONES = [
    (1, "Northgate", "Alder Park", "Core Zone"),
    (2, "Riverside", "Birch Row", "Outer Zone"),
    (3, "Riverside", "Cedar Flats", "Outer Zone"),
    (3, "Riverside", "Cedar Flats", "Outer Zone"),
    (4, "Harbor Point ", "Dock End", "Outer Zone"),
    (5, "N/A", "Outside", "N/A"),
    (6, "Unknown", "N/A", "N/A"),
    (7, None, "Nowhere", "Core Zone"),
    (8, "Eastfield", None, "Airports"),
]


def zones(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or ZONES, ZONE_LOOKUP_SCHEMA)


def daily(spark: SparkSession, key: str, start: dt.date, values: list, revenue: list | None = None) -> list[tuple]:
    out = []
    for i, v in enumerate(values):
        r = revenue[i] if revenue is not None else (None if v is None else float(v) * 2.5)
        out.append((key, start + dt.timedelta(days=i), v, r))
    return out


def series(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DAILY_SERIES_SCHEMA)
