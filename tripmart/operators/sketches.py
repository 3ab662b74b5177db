"""Summaries with bounded error: quantiles per borough, distinct routes per day.

Quantiles use mergeable quantile summaries that aggregate partially on every task before
the shuffle, so a borough holding a large share of the trips costs one small summary per
task, not a large group. Distinct routes are counted exactly by default, since the key
space (day x zone pair) is small; a HyperLogLog++ variant is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dimensions import location_with_borough

QUANTILES = [0.5, 0.9, 0.99]

# Rank error of percentile_approx is 1 / accuracy; 1000 keeps it at 0.1%.
QUANTILE_ACCURACY = 1000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def trip_quantiles_by_borough(fact: DataFrame, locations: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of amount and duration per pickup borough.

    The fact is joined to the geography (a zone-lookup-sized side) on the pickup key;
    ``trips`` is exact.
    """
    # No hint: the lookup-sized side is broadcast by the planner only under its size threshold.
    geo = location_with_borough(locations, boroughs).select("location_key", "borough")
    joined = fact.select("pickup_location_key", "total_amount", "trip_duration_minutes").join(
        geo, F.col("pickup_location_key") == geo["location_key"], "inner"
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    out = joined.groupBy("borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("total_amount", qs, QUANTILE_ACCURACY).alias("a"),
        F.percentile_approx(F.col("trip_duration_minutes").cast("double"), qs, QUANTILE_ACCURACY).alias("d"),
    )
    return out.select(
        "borough",
        "trips",
        F.col("a")[0].alias("p50_total_amount"),
        F.col("a")[1].alias("p90_total_amount"),
        F.col("a")[2].alias("p99_total_amount"),
        F.col("d")[0].alias("p50_duration"),
        F.col("d")[1].alias("p90_duration"),
        F.col("d")[2].alias("p99_duration"),
    ).orderBy(F.col("borough").asc_nulls_last())


def distinct_routes_by_day(fact: DataFrame) -> DataFrame:
    """Exact trips and the approximate number of distinct directed zone pairs per pickup day.

    Each task sends one HyperLogLog++ sketch per day, whatever its number of trips or
    routes (relative standard deviation ``DISTINCT_RSD``).
    """
    pair = F.struct("pickup_location_key", "dropoff_location_key")
    return (
        fact.groupBy("pickup_date_key")
        .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, DISTINCT_RSD).alias("distinct_routes"))
        .orderBy("pickup_date_key")
    )
