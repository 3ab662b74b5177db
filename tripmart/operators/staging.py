"""Cleaning: keep valid trips of one year and add date parts, duration and speed.

``stage_trips`` is one filter and one projection over the raw scan: no shuffle, and the
comparisons on raw columns reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import average_speed_mph, minute_boundaries_crossed, weekday_sunday0
from tripmart.sources.schemas import RAW_TRIP_COLUMNS


@dataclass(frozen=True)
class CleaningLimits:
    """The cleaning rules' parameters; the defaults describe one calendar year of trips."""

    year: int = 2025
    max_distance: float = 200.0
    min_minutes: int = 1
    max_minutes: int = 600
    min_passengers: int = 0
    max_passengers: int = 8


DEFAULT_LIMITS = CleaningLimits()


def trip_duration_minutes() -> Column:
    """Whole minutes from pickup to dropoff, counted as minute boundaries crossed."""
    return minute_boundaries_crossed(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))


def cleaning_rules(limits: CleaningLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """The eleven cleaning rules by name; a row is kept when every rule is true.

    A rule that evaluates to NULL (a NULL in a tested column) rejects the row.
    """
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    minutes = trip_duration_minutes()
    return {
        "year_2025": F.year(pickup) == limits.year,
        "dropoff_not_before_pickup": dropoff >= pickup,
        "distance_not_negative": F.col("trip_distance") >= 0,
        "fare_not_negative": F.col("fare_amount") >= 0,
        "tip_not_negative": F.col("tip_amount") >= 0,
        "total_not_negative": F.col("total_amount") >= 0,
        "pickup_location_present": F.col("PULocationID").isNotNull(),
        "dropoff_location_present": F.col("DOLocationID").isNotNull(),
        "duration_1_to_600": minutes.between(limits.min_minutes, limits.max_minutes),
        "distance_at_most_200": F.col("trip_distance") <= limits.max_distance,
        "passengers_0_to_8": F.col("passenger_count").between(limits.min_passengers, limits.max_passengers),
    }


def passes_all_rules(limits: CleaningLimits = DEFAULT_LIMITS) -> Column:
    """True only when every rule is true (NULL counts as false)."""
    cond = None
    for rule in cleaning_rules(limits).values():
        rule = F.coalesce(rule, F.lit(False))
        cond = rule if cond is None else cond & rule
    return cond


def _pushable_year_range(limits: CleaningLimits) -> Column:
    # The same condition as year(pickup) = year, written as a range so that the scan can
    # skip row groups on the pickup statistics.
    start = F.lit(f"{limits.year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{limits.year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    return (pickup >= start) & (pickup < end)


STAGED_DERIVED_COLUMNS = [
    "pickup_date",
    "dropoff_date",
    "pickup_year",
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "pickup_day_of_week",
    "trip_duration_minutes",
    "avg_speed_mph",
]

STAGED_COLUMNS = RAW_TRIP_COLUMNS + STAGED_DERIVED_COLUMNS


def stage_trips(raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Raw trips -> staged trips: valid trips of ``limits.year`` plus nine derived columns.

    Repeated rows are all kept. A NULL ``cbd_congestion_fee`` becomes 0; other fees keep
    their NULLs.
    """
    rules = cleaning_rules(limits)
    keep = _pushable_year_range(limits)
    for name, rule in rules.items():
        if name != "year_2025":
            keep = keep & rule
    fee = F.coalesce("cbd_congestion_fee", F.lit(0.0))
    return raw.filter(keep).select(*_raw_columns(fee), *_derived_columns())


def _raw_columns(fee: Column) -> list[Column]:
    return [fee.alias(c) if c == "cbd_congestion_fee" else F.col(c) for c in RAW_TRIP_COLUMNS]


def _derived_columns() -> list[Column]:
    pickup = F.col("tpep_pickup_datetime")
    minutes = trip_duration_minutes()
    values = [
        pickup.cast("date"),
        F.col("tpep_dropoff_datetime").cast("date"),
        F.year(pickup),
        F.month(pickup),
        F.dayofmonth(pickup),
        F.hour(pickup),
        weekday_sunday0(pickup),
        minutes,
        average_speed_mph(F.col("trip_distance"), minutes),
    ]
    return [value.alias(name) for value, name in zip(values, STAGED_DERIVED_COLUMNS, strict=True)]


QUARANTINE_TABLE = "quarantined_trips"
QUARANTINE_COLUMNS = [*RAW_TRIP_COLUMNS, "broken_rules"]


def quarantined_trips(raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """The raw trips that cleaning leaves out, unchanged, with ``broken_rules``: their names, in rule order."""
    names = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in cleaning_rules(limits).items()]
    broken = F.array_compact(F.array(*names)).alias("broken_rules")
    return raw.filter(~passes_all_rules(limits)).select(*RAW_TRIP_COLUMNS, broken)
