"""Dimensions of the trip star schema.

* ``dim_date`` and ``dim_time`` are generated (a calendar range and 24 hours).
* ``dim_borough`` and ``dim_location`` snowflake the zone lookup.
* ``dim_payment_type``, ``dim_rate_code`` and ``dim_vendor`` hold the codes present in the
  staged trips, described by fixed tables.

All dimensions are small: bounded by the calendar range, 24 hours, the zone lookup and
the code domains. Their row numbering windows run on these small tables only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.expressions import date_key, weekday_sunday0
from tripmart.functions.labels import (
    PAYMENT_TYPE_LABELS,
    PEAK_COMMUTE_HOURS,
    RATE_CODE_LABELS,
    VENDOR_LABELS,
    code_label,
    day_period,
    fold_unmapped,
    season,
)

DEFAULT_CALENDAR = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_CALENDAR[0], end: dt.date = DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with 19 calendar attributes.

    ``week_of_year`` is the ISO week beside the calendar ``year``; ``day_of_week`` is
    Sunday 0; names are English.
    """
    d = F.col("full_date")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    dow = weekday_sunday0(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_number"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.format_string("%d-Q%d", F.year(d), F.quarter(d)).alias("year_quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        season(F.month(d)).alias("season"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """24 rows, one per pickup hour: label ``HH:00``, period of the day, commute peak flag."""
    h = F.col("id").cast("int")
    return spark.range(24).select(
        h.alias("time_key"),
        h.alias("hour_24"),
        F.format_string("%02d:00", h).alias("time_label"),
        day_period(h).alias("day_period"),
        h.isin(*PEAK_COMMUTE_HOURS).alias("is_peak_commute_hour"),
    )


def dim_borough(zones: DataFrame) -> DataFrame:
    """Distinct boroughs of the lookup, ``N/A`` folded into ``Unknown``; keys 1..n by name.

    Names compare exactly (case and trailing spaces count); a NULL borough is a row of its
    own, numbered last.
    """
    names = zones.select(fold_unmapped(F.col("Borough")).alias("borough")).distinct()
    order = Window.orderBy(F.col("borough").asc_nulls_last())
    return names.select(F.row_number().over(order).cast("int").alias("borough_key"), "borough")


def dim_location(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """One row per distinct zone row, linked to its borough key.

    Borough and service zone fold ``N/A`` into ``Unknown``; the zone name is kept as is.
    Two differing rows for one id are both kept; a NULL borough finds no key and drops out.
    """
    rows = zones.select(
        F.col("LocationID").alias("location_id"),
        fold_unmapped(F.col("Borough")).alias("borough"),
        F.col("Zone").alias("zone_name"),
        fold_unmapped(F.col("service_zone")).alias("service_zone"),
    ).distinct()
    return rows.join(boroughs, "borough", "inner").select(
        F.col("location_id").alias("location_key"),
        "location_id",
        "borough_key",
        "zone_name",
        "service_zone",
    )


def location_with_borough(locations: DataFrame, boroughs: DataFrame) -> DataFrame:
    """``dim_location`` with its borough name: the snowflake resolved once, for joins."""
    return locations.join(boroughs, "borough_key", "inner").select(
        "location_key", "location_id", "borough_key", "borough", "zone_name", "service_zone"
    )


def dim_geography_roles(locations: DataFrame, boroughs: DataFrame) -> DataFrame:
    """The location and borough dimensions once per role (pickup, dropoff)."""
    resolved = location_with_borough(locations, boroughs)
    roles = [resolved.select(F.lit(role).alias("role"), *resolved.columns) for role in ("pickup", "dropoff")]
    return roles[0].unionByName(roles[1])


def _code_dimension(staged: DataFrame, column: str, prefix: str, labels: dict[int, str]) -> DataFrame:
    code = F.col(column)
    return staged.select(code).distinct().select(
        code.alias(f"{prefix}_key"),
        code.alias(f"{prefix}_code" if prefix == "payment_type" else f"{prefix}_id"),
        code_label(code, labels).alias(f"{prefix}_desc"),
    )


CODE_KINDS = [
    ("payment_type", "payment_type", PAYMENT_TYPE_LABELS),
    ("rate_code", "RatecodeID", RATE_CODE_LABELS),
    ("vendor", "VendorID", VENDOR_LABELS),
]


def code_pairs(staged: DataFrame) -> DataFrame:
    """Distinct (code kind, code) pairs of the staged trips, from one scan.

    Each trip contributes its payment-type, rate-code and vendor codes; the distinct pairs
    are at most the size of the three code domains. Materialise the result once and
    derive all three code dimensions from it with ``code_dimensions``.
    """
    return (
        staged.select(
            F.explode(
                F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).cast("long").alias("code")) for k, c, _ in CODE_KINDS])
            ).alias("p")
        )
        .select("p.kind", "p.code")
        .distinct()
    )


def code_dimensions(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The payment-type, rate-code and vendor dimensions from ``code_pairs``."""
    types = {"payment_type": "bigint", "rate_code": "bigint", "vendor": "int"}
    out = []
    for kind, _, labels in CODE_KINDS:
        code = F.col("code").cast(types[kind])
        key_name = f"{kind}_code" if kind == "payment_type" else f"{kind}_id"
        out.append(
            pairs.filter(F.col("kind") == kind).select(
                code.alias(f"{kind}_key"), code.alias(key_name), code_label(code, labels).alias(f"{kind}_desc")
            )
        )
    return out[0], out[1], out[2]


def dim_payment_type(staged: DataFrame) -> DataFrame:
    """Payment codes present in staging (NULL included) with their descriptions."""
    return _code_dimension(staged, "payment_type", "payment_type", PAYMENT_TYPE_LABELS)


def dim_rate_code(staged: DataFrame) -> DataFrame:
    """Rate codes present in staging (NULL included) with their descriptions."""
    return _code_dimension(staged, "RatecodeID", "rate_code", RATE_CODE_LABELS)


def dim_vendor(staged: DataFrame) -> DataFrame:
    """Vendor codes present in staging (NULL included) with their descriptions."""
    return _code_dimension(staged, "VendorID", "vendor", VENDOR_LABELS)
