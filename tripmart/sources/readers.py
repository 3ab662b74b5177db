"""Readers for the raw trip files, the zone lookup and the daily series export.

Every reader declares its schema. For Parquet, a declared schema widens narrower integer
columns, resolves column names case-insensitively and fills a column a file lacks with
NULL, so monthly files written by different producers read as one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.sources.schemas import DAILY_SERIES_SCHEMA, RAW_TRIP_SCHEMA, ZONE_LOOKUP_SCHEMA


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _read(spark: SparkSession, paths, schema: StructType, fmt: str | None) -> DataFrame:
    paths = _paths(paths)
    fmt = fmt or ("csv" if all(p.lower().endswith(".csv") for p in paths) else "parquet")
    if fmt == "csv":
        # Only an empty field is NULL; texts such as "N/A" stay values.
        return spark.read.csv(paths, schema=schema, header=True, mode="FAILFAST", enforceSchema=False)
    return spark.read.schema(schema).parquet(*paths)


def read_raw_trips(spark: SparkSession, paths: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """All monthly trip files (paths or globs) as one table under the declared raw schema."""
    return _read(spark, paths, RAW_TRIP_SCHEMA, fmt)


def read_zone_lookup(spark: SparkSession, path: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """The zone lookup: ``LocationID, Borough, Zone, service_zone``; ``N/A`` is a value."""
    return _read(spark, path, ZONE_LOOKUP_SCHEMA, fmt)


def read_daily_series(spark: SparkSession, path: str | Sequence[str], fmt: str | None = None) -> DataFrame:
    """The daily series export ``series_key, date, total_trips, total_revenue``."""
    return _read(spark, path, DAILY_SERIES_SCHEMA, fmt)
