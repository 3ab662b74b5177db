"""Loading the three input tables from a folder, and the lazily built warehouse layers.

``Inputs`` is what every named job starts from: the raw trips, the zone lookup and the
daily series export, each under its declared schema. ``Layers`` builds the staged trips,
the fact projection and the dimensions lazily on top of them; nothing is computed until
a job asks for a result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import dimensions as dims
from tripmart.operators.fact import fact_measures
from tripmart.operators.reports import Star
from tripmart.operators.staging import DEFAULT_LIMITS, CleaningLimits, stage_trips
from tripmart.sources.readers import read_daily_series, read_raw_trips, read_zone_lookup

TRIP_TABLE = "trip_records"
ZONE_TABLE = "zone_lookup"
SERIES_TABLE = "demand_series"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trip_files(data_dir: str) -> str:
    """The trip table in any layout: one file, a folder of part files, or monthly files.

    Batch and streaming jobs read the same pattern, so they see the same rows.
    """
    return f"{data_dir.rstrip('/')}/{TRIP_TABLE}*.parquet"


@dataclass
class Inputs:
    spark: SparkSession
    data_dir: str

    def raw_trips(self) -> DataFrame:
        return read_raw_trips(self.spark, trip_files(self.data_dir))

    def zones(self) -> DataFrame:
        return read_zone_lookup(self.spark, table_path(self.data_dir, ZONE_TABLE))

    def daily_series(self) -> DataFrame:
        return read_daily_series(self.spark, table_path(self.data_dir, SERIES_TABLE))


class Layers:
    """The warehouse layers over one input folder, built lazily."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        limits: CleaningLimits = DEFAULT_LIMITS,
        raw: DataFrame | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.limits = limits
        self._raw = raw

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.inputs.raw_trips()

    @cached_property
    def zones(self) -> DataFrame:
        return self.inputs.zones()

    @cached_property
    def staged(self) -> DataFrame:
        return stage_trips(self.raw, self.limits)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_measures(self.staged)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, dt.date(self.limits.year, 1, 1), dt.date(self.limits.year, 12, 31))

    @cached_property
    def dim_time(self) -> DataFrame:
        return dims.dim_time(self.spark)

    @cached_property
    def dim_borough(self) -> DataFrame:
        return dims.dim_borough(self.zones)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dims.dim_location(self.zones, self.dim_borough)

    def star(self, fact: DataFrame | None = None) -> Star:
        """The star over these layers; each part is built only when a report uses it."""
        return Star(
            fact if fact is not None else (lambda: self.fact),
            lambda: self.dim_date,
            lambda: self.dim_time,
            lambda: self.dim_location,
            lambda: self.dim_borough,
        )
