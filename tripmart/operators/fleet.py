"""How many vehicles carry passengers at the same time.

A trip adds one vehicle at its pickup and takes one away at its dropoff. These changes are
first summed by instant, so that no hour has more than its own instants however many trips
it has. Each hour then adds up its changes from zero; what was under way at its start is
the sum of all hours before, a running total over one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vehicles_in_use_by_hour(staged: DataFrame) -> DataFrame:
    """``hour_start, trips_started, peak_vehicles, avg_vehicles`` for every hour from first pickup to last dropoff.

    A trip is under way from its pickup up to, but not including, its dropoff. The peak is the
    greatest number of trips under way at any instant of the hour, the average the time in use
    within the hour in hours. Without trips there are no rows.
    """
    ends = F.array(
        F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    instants = staged.select(F.inline(ends)).groupBy("at")
    instants = instants.agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    instants = instants.withColumn("hour_start", hour)
    so_far = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    left = F.lit(3600) - F.expr("timestampdiff(MICROSECOND, hour_start, at)") / 1e6
    hours = instants.withColumn("so_far", so_far).groupBy("hour_start").agg(
        F.sum("started").alias("trips_started"),
        F.sum("change").alias("change"),
        F.min("at").alias("first"),
        F.max("so_far").alias("highest"),
        F.sum(F.col("change") * left).alias("seconds"),
    )
    # Before its first change, an hour goes on with the vehicles it began with.
    top = F.when(F.col("first") == F.col("hour_start"), F.col("highest")).otherwise(F.greatest("highest", F.lit(0)))
    hours = hours.select("hour_start", "trips_started", "change", top.alias("top"), "seconds")
    span = hours.agg(F.min("hour_start").alias("low"), F.max("hour_start").alias("high"))
    every = span.filter("low is not null").select(F.explode(F.sequence("low", "high", F.expr("interval 1 hour"))).alias("hour_start"))
    filled = every.join(hours, "hour_start", "left").fillna(0, ["trips_started", "change", "top", "seconds"])
    before = F.sum("change").over(Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(before, F.lit(0))
    return filled.select(
        "hour_start",
        "trips_started",
        (before + F.col("top")).alias("peak_vehicles"),
        (before + F.col("seconds") / 3600).alias("avg_vehicles"),
    )
