"""Profiling jobs over the raw trips, the staged trips and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.locations import cut_lineage
from tripmart.operators import aggregates as aggs
from tripmart.operators import dimensions as dims
from tripmart.operators import profiling as prof
from tripmart.operators import sketches
from tripmart.operators.staging import passes_all_rules
from tripmart.plans.inputs import Layers


def preview_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.preview(Layers(spark, data_dir).raw, 20)


def raw_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.raw_trip_profile(Layers(spark, data_dir).raw)


def raw_payment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.frequency(Layers(spark, data_dir).raw, "payment_type", "trips")


def raw_top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_frequency(Layers(spark, data_dir).raw, "PULocationID", 10, "trips")


def raw_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.raw_trips_by_month(Layers(spark, data_dir).raw)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.staging_profile(Layers(spark, data_dir).staged)


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean and removed rows, from one scan of the raw trips."""
    layers = Layers(spark, data_dir)
    return layers.raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(passes_all_rules(layers.limits)).cast("long").alias("clean_rows")
    ).select("raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"))


def cleaning_rejects_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return prof.cleaning_rejects_by_rule(layers.raw, layers.limits)


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.late_trips_by_file(Layers(spark, data_dir).raw)


def trip_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversals, totals off their components and repeated rows of each delivery file."""
    layers = Layers(spark, data_dir)
    return prof.anomalies_by_file(layers.raw, layers.limits)


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    payment_types, rate_codes, vendors = dims.code_dimensions(cut_lineage(dims.code_pairs(layers.staged)))
    return prof.row_counts(
        {
            "fact_trip": layers.fact,
            "dim_date": layers.dim_date,
            "dim_time": layers.dim_time,
            "dim_borough": layers.dim_borough,
            "dim_location": layers.dim_location,
            "dim_payment_type": payment_types,
            "dim_rate_code": rate_codes,
            "dim_vendor": vendors,
        }
    )


def zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return prof.zones_per_borough(layers.dim_location, layers.dim_borough)


def _daily(layers: Layers) -> DataFrame:
    return aggs.agg_daily_demand(layers.fact, layers.dim_date)


def daily_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.daily_series_profile(_daily(Layers(spark, data_dir)))


def daily_avg_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return prof.daily_avg_by_weekday(_daily(layers), layers.dim_date)


def approx_trip_quantiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return sketches.trip_quantiles_by_borough(layers.fact, layers.dim_location, layers.dim_borough)


def approx_distinct_routes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_routes_by_day(Layers(spark, data_dir).fact)
