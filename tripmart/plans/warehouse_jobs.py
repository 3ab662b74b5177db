"""Warehouse build jobs: ingest, clean, model, aggregate and catalog the trips.

Tables are written under the warehouse root of the session (see ``tripmart.locations``)
in a folder named after the input folder. A job for one table replaces it whole, so a
rerun leaves the same table and never appends. A build of all tables writes a new release
and publishes it when every table is there; readers see the old release until then. Jobs
that only need current tables use the last release if the input files are still the same.

The staged trips are written first, then the rejected ones, and the fact is numbered from
the stored staged table. Trips keep the order in which they were delivered: no table of trips
is sorted or shuffled, so a task needs no more memory when there are more of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.locations import warehouse_root
from tripmart.operators import aggregates as aggs
from tripmart.operators import dimensions as dims
from tripmart.operators.fact import fact_trip as number_fact
from tripmart.operators import staging
from tripmart.plans.inputs import ZONE_TABLE, Layers, table_path, trip_files
from tripmart.sources.exports import DAILY_EXPORT_SCHEMA, read_csv, write_csv
from tripmart.sources.input_files import input_version
from tripmart.sources.releases import Release, Releases
from tripmart.sources.warehouse import Warehouse

RAW_TABLE = "raw_trips"

# The twelve tables of a warehouse build, in build order.
WAREHOUSE_TABLES = [
    "stage_trips",
    "dim_date",
    "dim_time",
    "dim_borough",
    "dim_location",
    "dim_payment_type",
    "dim_rate_code",
    "dim_vendor",
    "fact_trip",
    "agg_location_flows",
    "agg_daily_demand",
    "agg_daily_borough_demand",
]


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark, data_dir))


def ingest_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw trip files unchanged (declared schema) as the raw trip table."""
    layers = Layers(spark, data_dir)
    return warehouse(spark, data_dir).write(RAW_TABLE, layers.raw)


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup under its declared schema."""
    return Layers(spark, data_dir).zones


def _stored_staged(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    return wh.write("stage_trips", Layers(spark, data_dir).staged)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips and store the staged table."""
    return _stored_staged(spark, data_dir, warehouse(spark, data_dir))


def fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged trips, number them into the fact and store it."""
    wh = warehouse(spark, data_dir)
    staged = _stored_staged(spark, data_dir, wh)
    return wh.write("fact_trip", number_fact(staged))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw trip that cleaning leaves out, unchanged, with the rules it breaks."""
    return warehouse(spark, data_dir).write(staging.QUARANTINE_TABLE, staging.quarantined_trips(Layers(spark, data_dir).raw))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_date


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_time


def dim_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_borough


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers(spark, data_dir).dim_location


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_payment_type(Layers(spark, data_dir).staged)


def dim_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_rate_code(Layers(spark, data_dir).staged)


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return dims.dim_vendor(Layers(spark, data_dir).staged)


def dim_geography_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return dims.dim_geography_roles(layers.dim_location, layers.dim_borough)


def agg_location_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the zone-pair aggregate."""
    table = aggs.agg_location_flows(Layers(spark, data_dir).fact)
    return warehouse(spark, data_dir).write("agg_location_flows", table)


def agg_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the daily demand aggregate."""
    layers = Layers(spark, data_dir)
    table = aggs.agg_daily_demand(layers.fact, layers.dim_date)
    return warehouse(spark, data_dir).write("agg_daily_demand", table)


def agg_daily_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the daily borough demand aggregate."""
    layers = Layers(spark, data_dir)
    table = aggs.agg_daily_borough_demand(layers.fact, layers.dim_date, layers.dim_location, layers.dim_borough)
    return warehouse(spark, data_dir).write("agg_daily_borough_demand", table)


def write_tables(wh: Release, layers: Layers) -> dict[str, DataFrame]:
    """Write all twelve tables, and the quarantined trips, to a new release; returns the twelve by name.

    Later layers read the stored earlier layers, so each table is computed once and the
    lineage of every stage is cut at the previous table.
    """
    out: dict[str, DataFrame] = {}
    out["stage_trips"] = staged = wh.write("stage_trips", layers.staged)
    wh.write(staging.QUARANTINE_TABLE, staging.quarantined_trips(layers.raw, layers.limits))
    out["dim_date"] = dates = wh.write("dim_date", layers.dim_date)
    out["dim_time"] = wh.write("dim_time", layers.dim_time)
    out["dim_borough"] = boroughs = wh.write("dim_borough", layers.dim_borough)
    out["dim_location"] = locations = wh.write("dim_location", dims.dim_location(layers.zones, boroughs))
    out["dim_payment_type"] = wh.write("dim_payment_type", dims.dim_payment_type(staged))
    out["dim_rate_code"] = wh.write("dim_rate_code", dims.dim_rate_code(staged))
    out["dim_vendor"] = wh.write("dim_vendor", dims.dim_vendor(staged))
    out["fact_trip"] = fact = wh.write("fact_trip", number_fact(staged))
    out["agg_location_flows"] = wh.write("agg_location_flows", aggs.agg_location_flows(fact))
    out["agg_daily_demand"] = wh.write("agg_daily_demand", aggs.agg_daily_demand(fact, dates))
    out["agg_daily_borough_demand"] = wh.write(
        "agg_daily_borough_demand", aggs.agg_daily_borough_demand(fact, dates, locations, boroughs)
    )
    return out


def releases(spark: SparkSession, data_dir: str) -> Releases:
    return Releases(warehouse(spark, data_dir))


def _version(spark: SparkSession, data_dir: str) -> str:
    return input_version(spark, trip_files(data_dir), table_path(data_dir, ZONE_TABLE))


def build_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Rebuild all twelve tables as a new release and publish it; returns the stored tables by name."""
    version = _version(spark, data_dir)  # of the files before they are read
    every = releases(spark, data_dir)
    release = every.begin()
    tables = write_tables(release, Layers(spark, data_dir))
    every.publish(release, version)
    return tables


def current_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored tables of the last release, built anew only if the input files have changed since."""
    release = releases(spark, data_dir).current(_version(spark, data_dir))
    if release is None:
        return build_warehouse(spark, data_dir)
    staged = release.read_as("stage_trips", Layers(spark, data_dir).staged.schema)
    return {name: staged if name == "stage_trips" else release.read(name) for name in WAREHOUSE_TABLES}


def materialize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer and return ``table_name, row_count`` of each table written."""
    tables = build_warehouse(spark, data_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the twelve stored tables of the current release, with their 1-based position and Spark type."""
    rows = [
        (table, field.name, position, field.dataType.simpleString())
        for table, df in current_tables(spark, data_dir).items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, column_type string")


def export_daily_demand_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily demand hand-off CSV (date order, header) and read it back.

    The table has one row per day with trips, so it is written as one ordered file.
    """
    layers = Layers(spark, data_dir)
    daily = aggs.agg_daily_demand(layers.fact, layers.dim_date).select(
        F.col("full_date").alias("date"), "total_trips", "total_revenue"
    )
    path = warehouse(spark, data_dir).path("exports/daily_demand_csv")
    write_csv(daily, path, order_by=["date"], single_file=True)
    return read_csv(spark, path, DAILY_EXPORT_SCHEMA)
