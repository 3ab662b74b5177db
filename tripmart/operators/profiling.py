"""Profiles of the raw trips, the staged trips and the warehouse tables.

Counting questions are single partial + final aggregates; several statistics of one table
share one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.staging import (
    DEFAULT_LIMITS,
    CleaningLimits,
    cleaning_rules,
    passes_all_rules,
    trip_duration_minutes,
)
from tripmart.sources.schemas import MONEY_COMPONENTS


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of ``df`` for inspection; which rows is unspecified."""
    return df.limit(n)


def raw_trip_profile(raw: DataFrame) -> DataFrame:
    """One row: count, pickup range, distance statistics, amount means, mean duration.

    The duration is the staged definition (minute boundaries crossed) over every raw row,
    negative and huge durations included.
    """
    return raw.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.min("tpep_pickup_datetime").alias("first_trip"),
        F.max("tpep_pickup_datetime").alias("last_trip"),
        F.avg("trip_distance").alias("avg_distance"),
        F.min("trip_distance").alias("min_distance"),
        F.max("trip_distance").alias("max_distance"),
        F.avg("total_amount").alias("avg_total"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.avg(trip_duration_minutes()).alias("avg_duration_minutes"),
    )


def frequency(df: DataFrame, key: str, count_name: str = "trips") -> DataFrame:
    """Rows per value of ``key`` (NULL is one group), most rows first, then key, NULL last."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last())
    )


def top_frequency(df: DataFrame, key: str, k: int, count_name: str = "trips") -> DataFrame:
    """The ``k`` most frequent values of ``key``; ties go to the smaller value, NULL last."""
    return frequency(df, key, count_name).limit(k)


def raw_trips_by_month(raw: DataFrame) -> DataFrame:
    """Raw rows per pickup month number, years ignored."""
    return (
        raw.groupBy(F.month("tpep_pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def staging_profile(staged: DataFrame) -> DataFrame:
    """Minimum, mean and maximum duration and distance of the staged trips."""
    return staged.agg(
        F.min("trip_duration_minutes").alias("min_duration"),
        F.avg("trip_duration_minutes").alias("avg_duration"),
        F.max("trip_duration_minutes").alias("max_duration"),
        F.min("trip_distance").alias("min_distance"),
        F.avg("trip_distance").alias("avg_distance"),
        F.max("trip_distance").alias("max_distance"),
    )


def cleaning_rejects_by_rule(raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Raw rows each cleaning rule rejects (false or NULL), plus ``any_rule``; one scan."""
    rules = cleaning_rules(limits)
    failed = {name: ~F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}
    any_failed = None
    for cond in failed.values():
        any_failed = cond if any_failed is None else any_failed | cond
    counts = raw.agg(
        F.count(F.lit(1)).alias("_raw"),
        *[F.count_if(cond).alias(name) for name, cond in failed.items()],
        F.count_if(any_failed).alias("any_rule"),
    )
    names = [*failed.keys(), "any_rule"]
    stacked = counts.select(
        "_raw",
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rejected_rows")) for n in names])).alias(
            "r"
        ),
    )
    return stacked.select(
        F.col("r.rule").alias("rule"),
        F.col("r.rejected_rows").cast("long").alias("rejected_rows"),
        F.when(F.col("_raw") > 0, F.col("r.rejected_rows") / F.col("_raw")).alias("share_of_raw"),
    )


def late_trips_by_file(raw: DataFrame) -> DataFrame:
    """Per delivery file: rows, rows picked up before / after the file's month, pickup range.

    The file's month is the ``yyyy-MM`` in its name.
    """
    year = F.regexp_extract(F.col("source_file"), r"(\d{4})-(\d{2})", 1)
    month = F.regexp_extract(F.col("source_file"), r"(\d{4})-(\d{2})", 2)
    first_instant = F.make_timestamp_ntz(
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    tagged = raw.select("source_file", "tpep_pickup_datetime", first_instant.alias("_start"))
    nxt = F.col("_start") + F.expr("INTERVAL 1 MONTH")
    pickup = F.col("tpep_pickup_datetime")
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pickup < F.col("_start")).cast("long").alias("late_rows"),
        F.count_if(pickup >= nxt).cast("long").alias("early_rows"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    ).orderBy("source_file")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for named tables, one aggregate per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def zones_per_borough(locations: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Location rows per borough, most first, then borough."""
    return (
        locations.join(boroughs, "borough_key", "inner")
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("zones"))
        .orderBy(F.col("zones").desc(), F.col("borough").asc_nulls_last())
    )


def daily_series_profile(daily: DataFrame) -> DataFrame:
    """First and last day, number of days, and mean/min/max trips per day."""
    return daily.agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.avg("total_trips").alias("avg_trips"),
        F.min("total_trips").alias("min_trips"),
        F.max("total_trips").alias("max_trips"),
    )


def daily_avg_by_weekday(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean trips per day for each weekday name over days with trips, highest first."""
    return (
        daily.join(F.broadcast(dates.select("date_key", "day_name")), "date_key", "inner")
        .groupBy("day_name")
        .agg(F.avg("total_trips").alias("avg_trips"))
        .orderBy(F.col("avg_trips").desc(), "day_name")
    )


def anomalies_by_file(raw: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """Per delivery file and pattern: rows that have it, and how many cleaning keeps or rejects.

    * ``reversal``: payment type 3 or 4 with a total below 0;
    * ``total_mismatch``: the total is more than half a cent off the sum of its components
      (NULL ones count as 0, a NULL total is no mismatch);
    * ``repeat``: each further row equal to another in every column, NULL equal to NULL.

    Equal rows share their patterns and their fate in cleaning, so one aggregate over rows
    serves all three. It knows a row by two hashes of 64 bits and a tag of its file, its patterns
    and its fate, a fraction of its size. A file without a pattern has a row of zeros; an empty
    table gives an empty result.
    """
    components = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in MONEY_COMPONENTS), F.lit(0.0))
    # Rounded, so that binary fractions do not push an exact half cent over the limit.
    off = F.round(F.abs(F.col("total_amount") - components), 6) > 0.005
    reversal = F.col("payment_type").isin(3, 4) & (F.col("total_amount") < 0)
    # Hashes pass over NULLs, so they also cover which columns are NULL.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in raw.columns])
    file = F.shiftleft(F.xxhash64("source_file"), 3)
    flags = [(reversal, 1), (off, 2), (passes_all_rules(limits), 4)]
    tag = sum((F.when(flag, bit).otherwise(0) for flag, bit in flags), file)
    keys = raw.select(*[F.xxhash64(F.lit(k), nulls, *raw.columns).alias(f"_hash{k}") for k in (0, 1)], tag.alias("_tag"))
    per_tag = (
        keys.groupBy("_hash0", "_hash1", "_tag")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("_tag")
        .agg(F.sum("_rows").alias("_rows"), F.sum(F.col("_rows") - 1).alias("repeat"))
    )
    rows = F.col("_rows")
    counted = {
        "reversal": F.when(F.col("_tag").bitwiseAND(1) != 0, rows).otherwise(0),
        "total_mismatch": F.when(F.col("_tag").bitwiseAND(2) != 0, rows).otherwise(0),
        "repeat": F.col("repeat"),
    }
    passes = F.col("_tag").bitwiseAND(4) != 0
    files = raw.select("source_file").distinct().withColumn("_file", file)
    per_file = (
        per_tag.join(files, F.col("_tag").bitwiseAND(-8) == F.col("_file"))
        .groupBy("source_file")
        .agg(
            *[F.sum(n).alias(name) for name, n in counted.items()],
            *[F.sum(F.when(passes, n).otherwise(0)).alias(f"{name}_staged") for name, n in counted.items()],
        )
    )
    patterns = [
        F.struct(F.lit(name).alias("pattern"), F.col(name).alias("raw_rows"), F.col(f"{name}_staged").alias("staged_rows"))
        for name in counted
    ]
    return (
        per_file.select("source_file", F.inline(F.array(*patterns)))
        .withColumn("rejected_rows", F.col("raw_rows") - F.col("staged_rows"))
        .orderBy("source_file", "pattern")
    )
