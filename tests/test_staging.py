"""Cleaning rules, derived columns and the edge cases of trip durations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import trip, trips
from tripmart.functions.expressions import minute_boundaries_crossed, round_half_even, weekday_monday0, weekday_sunday0
from tripmart.operators.profiling import cleaning_rejects_by_rule
from tripmart.operators.staging import STAGED_COLUMNS, stage_trips

T = dt.datetime


def _staged(spark, rows):
    return {r["source_file"]: r for r in stage_trips(trips(spark, rows)).collect()}


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(T(2025, 1, 1, 10, 0, 59), T(2025, 1, 1, 10, 1, 0)), (T(2025, 1, 1, 10, 0, 0), T(2025, 1, 1, 10, 0, 59)),
         (T(2025, 1, 1, 23, 59, 30), T(2025, 1, 2, 0, 0, 10)), (T(2025, 1, 1, 10, 5, 0), T(2025, 1, 1, 10, 1, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = [r[0] for r in df.select(minute_boundaries_crossed(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 0, 1, -4]


def test_duration_ignores_session_time_zone(spark):
    # 01:50 to 02:10 on the day clocks jump forward in New York: still 20 wall-clock minutes.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(T(2025, 3, 9, 1, 50), T(2025, 3, 9, 2, 10))], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(minute_boundaries_crossed(F.col("a"), F.col("b"))).first()[0] == 20
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekday_numberings_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 12, 29),)], "d date")
    rows = df.select(weekday_sunday0(F.col("d")), weekday_monday0(F.col("d")), F.weekofyear("d"), F.year("d")).collect()
    assert tuple(rows[0])[:2] == (0, 6)
    assert tuple(rows[1])[2:] == (1, 2025)


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (1.015,)], "x double")
    got = [tuple(r) for r in df.select(round_half_even(F.col("x")), round_half_even(F.col("x"), 2)).collect()]
    assert [g[0] for g in got] == [2.0, 4.0, -2.0, 1.0]
    assert got[3][1] == 1.01


def test_boundaries_of_every_rule(spark):
    start = T(2025, 5, 1, 8, 0, 0)
    rows = [
        trip(source_file="dur600", tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=600)),
        trip(source_file="dur601", tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=601)),
        trip(source_file="dist200", trip_distance=200.0),
        trip(source_file="dist200.01", trip_distance=200.01),
        trip(source_file="pass8", passenger_count=8),
        trip(source_file="pass9", passenger_count=9),
        trip(source_file="passnull", passenger_count=None),
        trip(source_file="zeros", trip_distance=0.0, fare_amount=0.0, passenger_count=0),
        trip(source_file="year2024", tpep_pickup_datetime=T(2024, 12, 31, 23, 50), tpep_dropoff_datetime=T(2025, 1, 1, 0, 5)),
        trip(source_file="backwards", tpep_dropoff_datetime=T(2025, 3, 4, 9, 0, 0)),
        trip(source_file="pu_null", PULocationID=None),
        trip(source_file="neg_tip", tip_amount=-0.01),
        trip(source_file="cbd_null", cbd_congestion_fee=None, congestion_surcharge=None),
        trip(source_file="late_2026_dropoff", tpep_pickup_datetime=T(2025, 12, 31, 23, 50), tpep_dropoff_datetime=T(2026, 1, 1, 0, 20)),
    ]
    kept = _staged(spark, rows)
    assert set(kept) == {"dur600", "dist200", "pass8", "zeros", "cbd_null", "late_2026_dropoff"}
    assert kept["dur600"]["trip_duration_minutes"] == 600
    assert kept["cbd_null"]["cbd_congestion_fee"] == 0.0
    assert kept["cbd_null"]["congestion_surcharge"] is None
    assert kept["late_2026_dropoff"]["dropoff_date"] == dt.date(2026, 1, 1)


def test_derived_columns(spark):
    row = _staged(spark, [trip(tpep_pickup_datetime=T(2025, 1, 5, 23, 58, 59), tpep_dropoff_datetime=T(2025, 1, 6, 0, 5, 1),
                               trip_distance=3.3)])["trips_2025-03.parquet"]
    assert (row["pickup_year"], row["pickup_month"], row["pickup_day"], row["pickup_hour"]) == (2025, 1, 5, 23)
    assert row["pickup_day_of_week"] == 0
    assert row["trip_duration_minutes"] == 7
    assert abs(row["avg_speed_mph"] - 3.3 / (7 / 60)) < 1e-12


def test_repeated_rows_are_all_kept_and_columns_in_order(spark):
    df = stage_trips(trips(spark, [trip(), trip(), trip()]))
    assert df.columns == STAGED_COLUMNS
    assert df.count() == 3


def test_rejects_by_rule_add_up(spark):
    rows = [trip(), trip(passenger_count=None, trip_distance=-1.0), trip(PULocationID=None, DOLocationID=None)]
    out = {r["rule"]: r for r in cleaning_rejects_by_rule(trips(spark, rows)).collect()}
    assert len(out) == 12
    assert out["passengers_0_to_8"]["rejected_rows"] == 1
    assert out["distance_not_negative"]["rejected_rows"] == 1
    assert out["pickup_location_present"]["rejected_rows"] == 1
    assert out["dropoff_location_present"]["rejected_rows"] == 1
    assert out["year_2025"]["rejected_rows"] == 0
    assert out["any_rule"]["rejected_rows"] == 2
    assert abs(out["any_rule"]["share_of_raw"] - 2 / 3) < 1e-12
