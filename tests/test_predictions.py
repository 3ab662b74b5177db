"""Predicted durations and forecasts by area."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips, zones
from tripmart.operators.area_forecast import add_up
from tripmart.operators.series import SeriesValidationError
from tripmart.operators.staging import stage_trips
from tripmart.operators.trip_minutes import DEFAULT_MINUTES, fit_trip_minutes
from tripmart.operators.trip_minutes import predict_trip_minutes as predict
from tripmart.plans.inputs import Layers
from tripmart.plans.prediction_jobs import forecast_demand_by_area, predict_trip_minutes
from tripmart.plans.warehouse_jobs import warehouse


def ride(minutes: int, **known) -> tuple:
    start = dt.datetime(2025, 3, 4, 10)
    return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=minutes), **known)


def test_the_closest_group_with_enough_trips_gives_its_median(spark):
    past = [ride(m, trip_distance=2.0) for m in (8, 9, 30)]  # route 1 to 2
    past += [ride(m, trip_distance=2.0, PULocationID=3) for m in (20, 21, 22, 23)]
    past += [ride(90, trip_distance=30.0)]
    model = fit_trip_minutes(stage_trips(trips(spark, past)), min_trips=3)
    new = [
        ride(1, trip_distance=2.0),
        ride(1, trip_distance=2.0, PULocationID=3),
        ride(1, trip_distance=2.0, PULocationID=77, RatecodeID=None),
        ride(1, trip_distance=30.1, PULocationID=3),
        ride(1, trip_distance=150.0),
    ]
    staged = stage_trips(trips(spark, new))
    found = [r["predicted_minutes"] for r in predict(staged, model).orderBy("trip_distance", "PULocationID").collect()]
    assert found == [9.0, 21.0, 21.0, 90.0, 21.0]
    assert {r["predicted_minutes"] for r in predict(staged, model.limit(0)).collect()} == {DEFAULT_MINUTES}


def test_held_out_trips_are_predicted_well(spark, sf001):
    found = predict_trip_minutes(spark, sf001)
    staged = Layers(spark, sf001).staged
    last = staged.agg(F.max("pickup_date")).first()[0]
    first = last - dt.timedelta(days=29)
    assert found.count() == staged.filter(F.col("pickup_date") >= first).count()
    median = staged.filter(F.col("pickup_date") < first).agg(F.median("trip_duration_minutes")).first()[0]
    error, plain = found.agg(
        F.avg(F.abs(F.col("trip_duration_minutes") - F.col("predicted_minutes"))), F.avg(F.abs(F.col("trip_duration_minutes") - median))
    ).first()
    assert error <= 0.6 * plain
    assert len(warehouse(spark, sf001).read("models/trip_minutes").inputFiles()) > 1  # not fitted by a single task
    metrics = warehouse(spark, sf001).read("predictions/trip_minutes_metrics").first()
    assert metrics["mae"] == pytest.approx(error, abs=0.01)


def test_zones_share_their_boroughs_forecast(spark):
    day = dt.date(2026, 1, 1)
    columns = "borough string, location_id int, date date, forecast_trips double"
    zone_rows = [("A", 1, day, 1.5), ("A", 2, day, 4.5), ("B", 3, day, 0.0), ("B", 4, day, 0.0)]
    boroughs = spark.createDataFrame([("A", None, day, 8.0), ("B", None, day, 3.0)], columns)
    found = {tuple(r)[:3]: r["forecast_trips"] for r in add_up(spark.createDataFrame(zone_rows, columns), boroughs).collect()}
    assert found == {
        ("zone", "A", 1): 2.0, ("zone", "A", 2): 6.0, ("zone", "B", 3): 1.5, ("zone", "B", 4): 1.5,
        ("borough", "A", None): 8.0, ("borough", "B", None): 3.0, ("city", None, None): 11.0,
    }


def test_area_forecasts_add_up(spark, sf001):
    found = forecast_demand_by_area(spark, sf001).toPandas()
    assert not found["forecast_trips"].isna().any() and (found["forecast_trips"] >= 0).all()
    level = {name: rows for name, rows in found.groupby("level")}
    zone, borough = (level[name].groupby(["borough", "date"])["forecast_trips"].sum() for name in ("zone", "borough"))
    assert (zone - borough).abs().max() < 1e-6 and len(zone) == len(borough)
    assert (borough.groupby("date").sum() - level["city"].set_index("date")["forecast_trips"]).abs().max() < 1e-6
    assert (borough % 1 == 0).all()
    zones_seen = {r[0] for r in Layers(spark, sf001).staged.select("PULocationID").distinct().collect()}
    assert set(level["zone"]["location_id"]) == zones_seen and len(level["zone"]) == 30 * len(zones_seen)


def test_too_short_a_history_fails_the_job(spark, tmp_path):
    zones(spark).write.parquet(f"{tmp_path}/zone_lookup.parquet")
    trips(spark, [ride(9)]).write.parquet(f"{tmp_path}/trip_records.parquet")
    with pytest.raises(SeriesValidationError):
        forecast_demand_by_area(spark, str(tmp_path))
