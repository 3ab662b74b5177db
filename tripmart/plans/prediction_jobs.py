"""Jobs that learn from the staged trips: durations of single trips, and demand by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.locations import cut_lineage
from tripmart.operators import demand_models as dm
from tripmart.operators import series as sr
from tripmart.operators.area_forecast import add_up, area_series
from tripmart.operators.metrics import forecast_metrics
from tripmart.operators.reports import with_one_borough
from tripmart.operators.ridge import recursive_lag_forecast
from tripmart.operators.trip_minutes import fit_trip_minutes
from tripmart.operators.trip_minutes import predict_trip_minutes as predict
from tripmart.plans.inputs import Layers
from tripmart.plans.warehouse_jobs import warehouse


def predict_trip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn durations from all trips but those of the last 30 days, and predict these.

    Stores the model, the predictions and their errors.
    """
    wh = warehouse(spark, data_dir)
    staged = Layers(spark, data_dir).staged
    last = staged.agg(F.max("pickup_date")).first()[0]
    first_held_out = F.date_sub(F.lit(last).cast("date"), sr.HOLDOUT_DAYS - 1)
    model = wh.write("models/trip_minutes", fit_trip_minutes(staged.filter(F.col("pickup_date") < first_held_out)))
    predicted = predict(staged.filter(F.col("pickup_date") >= first_held_out), model).select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "trip_duration_minutes", "predicted_minutes"
    )
    stored = wh.write("predictions/trip_minutes", predicted)
    wh.write("predictions/trip_minutes_metrics", forecast_metrics(stored, [], "trip_duration_minutes", "predicted_minutes"))
    return stored


def forecast_demand_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of every zone, every borough and the city for the next 30 days; stored, and adding up."""
    layers = Layers(spark, data_dir)
    per_zone = layers.staged.groupBy(F.col("PULocationID").alias("pickup_location_key"), F.col("pickup_date").alias("date"))
    daily = with_one_borough(layers.star())(per_zone.agg(F.count(F.lit(1)).alias("total_trips")))
    keys = ["level", "area"]
    series = cut_lineage(area_series(daily))
    rows = cut_lineage(dm.lag_model_rows(sr.complete_daily_series(series.select(*keys, "date", "total_trips"), keys), keys))
    # All series have the same days, so one that is too short means that all are.
    days = rows.filter("model_row").agg(F.count_distinct("date")).first()[0]
    if days < sr.MIN_MODEL_ROWS:
        raise sr.SeriesValidationError(f"the trips cover {days} days after warm-up; {sr.MIN_MODEL_ROWS} are needed")
    models = dm.lag_ridge_models(rows, keys, "total_trips", with_future=True).filter("fit = 'future'").drop("fit")

    def ahead(level: str, whole: bool) -> DataFrame:
        history = rows.filter(F.col("level") == level).select(*keys, "date", "total_trips")
        return recursive_lag_forecast(history, models, keys, horizon=sr.HORIZON_DAYS, whole=whole)

    areas = series.select(*keys, "borough", "location_id").distinct()
    zones = ahead("zone", whole=False).join(areas, keys)
    boroughs = ahead("borough", whole=True).join(areas, keys)
    return warehouse(spark, data_dir).write("forecasting/forecast_demand_by_area", add_up(zones, boroughs).coalesce(1))
