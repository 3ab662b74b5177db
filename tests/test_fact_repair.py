"""Repair of a stored fact whose days were damaged on purpose."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips
from tripmart.operators.fact import FACT_MEASURE_COLUMNS, fact_trip
from tripmart.operators.staging import stage_trips
from tripmart.plans.fact_repair import differing_days, repair_days, store_by_day
from tripmart.sources.warehouse import Warehouse


@pytest.fixture
def fact(spark, tmp_path):
    """Three trips on each of days 1 to 6 of March, two of them alike; some codes are NULL."""
    rows = [
        trip(tpep_pickup_datetime=dt.datetime(2025, 3, day, 9), tpep_dropoff_datetime=dt.datetime(2025, 3, day, 9, 20),
             total_amount=amount, RatecodeID=None if day == 2 else 1)
        for day in range(1, 7) for amount in (10.0, 10.0, 12.0)
    ]
    stage_trips(trips(spark, rows)).write.parquet(f"{tmp_path}/staged")
    return fact_trip(spark.read.parquet(f"{tmp_path}/staged"))


def written(folder: str) -> dict[str, set[str]]:
    return {day: set(os.listdir(f"{folder}/{day}")) for day in os.listdir(folder) if day.startswith("pickup")}


def rows_of(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.select("trip_id", *FACT_MEASURE_COLUMNS).collect())


def test_only_days_that_differ_are_written_and_then_agree(spark, tmp_path, fact):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    day, amount = F.col("pickup_date_key"), F.col("total_amount")
    damaged = (
        fact.filter(day != 20250301)
        .withColumn("total_amount", F.when(day == 20250303, amount + 1).otherwise(amount))
        .withColumn("fare_amount", F.when((day == 20250304) & (amount == 12), None).otherwise(F.col("fare_amount")))
        .unionByName(fact.filter((day == 20250305) & (amount == 10)))
        .unionByName(fact.filter(day == 20250306).withColumn("pickup_date_key", F.lit(20250401)))
        .unionByName(fact.filter(day == 20250306).limit(1).withColumn("pickup_date_key", F.lit(None).cast("int")))
    )
    store_by_day(wh, "fact", damaged)
    before = written(wh.path("fact"))
    report = {r[0]: tuple(r)[1:] for r in repair_days(wh, "fact", fact).collect()}
    assert report == {
        20250301: (0, 3, 3, 0),
        20250303: (3, 3, 3, 3),
        20250304: (3, 3, 1, 1),
        20250305: (5, 3, 0, 2),
        20250401: (3, 0, 0, 3),
        None: (1, 0, 0, 1),
    }
    after = written(wh.path("fact"))
    for same in ("20250302", "20250306"):
        assert after[f"pickup_date_key={same}"] == before[f"pickup_date_key={same}"]
    assert rows_of(wh.read_as("fact", fact.schema)) == rows_of(fact)
    assert repair_days(wh, "fact", fact).count() == 0
    assert written(wh.path("fact")) == after


def test_a_repair_that_lost_a_day_halfway_can_be_run_again(spark, tmp_path, fact):
    wh = Warehouse(spark, f"{tmp_path}/wh")
    store_by_day(wh, "fact", fact.filter("pickup_date_key > 20250302"))  # as if halted between removing and writing
    assert repair_days(wh, "fact", fact).count() == 2
    assert rows_of(wh.read_as("fact", fact.schema)) == rows_of(fact)


def test_empty_facts_agree(fact):
    assert differing_days(fact.limit(0), fact.limit(0)).count() == 0
    assert differing_days(fact.limit(0), fact).count() == 6
