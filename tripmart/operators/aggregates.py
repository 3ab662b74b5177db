"""Pre-aggregated warehouse tables: zone-pair flows, daily demand, daily borough demand.

Each is a partial + final hash aggregate over the fact; dimension joins happen after the
fact is reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.dimensions import location_with_borough


def agg_location_flows(fact: DataFrame) -> DataFrame:
    """Trips and revenue per directed (pickup, dropoff) zone pair; no lookup join."""
    return fact.groupBy("pickup_location_key", "dropoff_location_key").agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue")
    )


DAILY_PARTIALS = [
    ("n", lambda: F.count(F.lit(1))),
    ("s_total_amount", lambda: F.sum("total_amount")),
    ("s_trip_distance", lambda: F.sum("trip_distance")),
    ("c_trip_distance", lambda: F.count("trip_distance")),
    ("s_trip_duration", lambda: F.sum("trip_duration_minutes")),
    ("c_trip_duration", lambda: F.count("trip_duration_minutes")),
    ("s_tip_amount", lambda: F.sum("tip_amount")),
    ("c_tip_amount", lambda: F.count("tip_amount")),
]


def daily_partials(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Additive per-day totals (counts and sums) from which daily means are derived."""
    return fact.groupBy("pickup_date_key", *extra_keys).agg(*[fn().alias(n) for n, fn in DAILY_PARTIALS])


def finish_daily(partials: DataFrame, dates: DataFrame) -> DataFrame:
    """Sum additive per-day partials and derive ``agg_daily_demand``'s columns."""
    totals = partials.groupBy("pickup_date_key").agg(*[F.sum(n).alias(n) for n, _ in DAILY_PARTIALS])
    d = F.broadcast(dates.select("date_key", "full_date"))
    joined = totals.join(d, totals["pickup_date_key"] == d["date_key"], "inner")
    return joined.select(
        "date_key",
        "full_date",
        F.col("n").cast("long").alias("total_trips"),
        F.col("s_total_amount").alias("total_revenue"),
        (F.col("s_trip_distance") / F.col("c_trip_distance")).alias("avg_trip_distance"),
        (F.col("s_trip_duration") / F.col("c_trip_duration")).alias("avg_trip_duration"),
        (F.col("s_tip_amount") / F.col("c_tip_amount")).alias("avg_tip_amount"),
    )


def agg_daily_demand(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips, revenue and means per pickup day, for days with trips in the calendar."""
    return finish_daily(daily_partials(fact), dates)


def agg_daily_borough_demand(
    fact: DataFrame, dates: DataFrame, locations: DataFrame, boroughs: DataFrame, *extra_keys: str
) -> DataFrame:
    """Trips per pickup day and pickup borough, for the pairs with trips.

    Inner joins throughout: a pickup id without a location row drops out and an id with
    two location rows counts twice. ``extra_keys`` (fact columns) split the counts
    further and lead the output.
    """
    per_key = fact.groupBy(*extra_keys, "pickup_date_key", "pickup_location_key").agg(F.count(F.lit(1)).alias("n"))
    geo = location_with_borough(locations, boroughs).select("location_key", "borough")
    d = F.broadcast(dates.select("date_key", "full_date"))
    joined = per_key.join(geo, per_key["pickup_location_key"] == geo["location_key"], "inner").join(
        d, per_key["pickup_date_key"] == d["date_key"], "inner"
    )
    return joined.groupBy(*extra_keys, "date_key", "full_date", "borough").agg(
        F.sum("n").cast("long").alias("total_trips")
    )
