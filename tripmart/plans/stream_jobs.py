"""Streaming jobs over the raw trip files of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.inputs import trip_files
from tripmart.plans.warehouse_jobs import warehouse
from tripmart.streaming.rollups import DAILY_DEMAND, QUALITY, ZONE_HOURLY


def _run(rollup, spark: SparkSession, data_dir: str) -> DataFrame:
    output = warehouse(spark, data_dir).path(f"streams/{rollup.name}")
    return rollup.run(spark, trip_files(data_dir), output)


def streaming_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(DAILY_DEMAND, spark, data_dir).orderBy("pickup_date")


def streaming_zone_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(ZONE_HOURLY, spark, data_dir).orderBy("window_start", "PULocationID")


def streaming_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(QUALITY, spark, data_dir).orderBy("source_file")
