"""Incremental load jobs: daily demand by delivery file, and late-file upserts.

Each job keeps a ledger of the input files it has read and opens only new ones. A file may
hold several deliveries; every delivery counts once, however often it is offered.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.locations import cut_lineage
from tripmart.plans.incremental import BOROUGH_DAILY_COLUMNS, BoroughDailyMerger, DailyDemandLoader
from tripmart.plans.inputs import Layers, trip_files
from tripmart.plans.warehouse_jobs import warehouse
from tripmart.sources.input_files import FileLedger
from tripmart.sources.readers import read_raw_trips


def _load_new_files(spark: SparkSession, data_dir: str, job: str, load: Callable[[DataFrame], list[str]]) -> None:
    """Give the trips of unread input files to ``load``, then enter the files in the job's ledger."""
    ledger = FileLedger(spark, warehouse(spark, data_dir).path(f"incremental/{job}_read_files"))
    new = cut_lineage(ledger.new_files(trip_files(data_dir)))
    paths = [row["path"] for row in new.select("path").collect()]
    if paths:
        load(read_raw_trips(spark, paths, "parquet"))
        ledger.record(new)


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery not yet loaded, each as its own unit, and return the daily aggregate."""
    loader = DailyDemandLoader(warehouse(spark, data_dir), Layers(spark, data_dir).dim_date)
    _load_new_files(spark, data_dir, "daily", loader.load_pending)
    return loader.daily_demand().orderBy("date_key")


def merge_late_trips_into_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every new delivery into the stored daily borough demand, in one upsert."""
    layers = Layers(spark, data_dir)
    merger = BoroughDailyMerger(warehouse(spark, data_dir), layers.dim_date, layers.dim_location, layers.dim_borough)
    _load_new_files(spark, data_dir, "borough", merger.merge_all)
    return merger.current().select(*BOROUGH_DAILY_COLUMNS).orderBy("date_key", "borough")
