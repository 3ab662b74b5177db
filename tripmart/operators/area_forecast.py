"""Forecasts for zones, boroughs and the city that add up.

A borough's demand is steadier than that of its zones, so its own forecast stands and is
divided among the zones in proportion to theirs. The city is the sum of its boroughs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def area_series(daily: DataFrame) -> DataFrame:
    """Daily trips of zones (``pickup_location_key, borough, date, total_trips``) as series of zones and of boroughs.

    Returns ``level, area, borough, location_id, date, total_trips``; ``area`` names a series within its level.
    """
    zone = F.col("pickup_location_key")
    kinds = F.array(
        F.struct(F.lit("zone").alias("level"), zone.cast("string").alias("area"), zone.cast("int").alias("location_id")),
        F.struct(F.lit("borough").alias("level"), F.col("borough").alias("area"), F.lit(None).cast("int").alias("location_id")),
    )
    each = daily.select("borough", "date", "total_trips", F.explode(kinds).alias("kind")).select("kind.*", "borough", "date", "total_trips")
    return each.groupBy("level", "area", "borough", "location_id", "date").agg(F.sum("total_trips").alias("total_trips"))


def add_up(zones: DataFrame, boroughs: DataFrame) -> DataFrame:
    """``level, borough, location_id, date, forecast_trips`` of zones, boroughs and the city.

    Both inputs hold ``borough, location_id, date, forecast_trips``. Zones whose forecasts for a
    day are all 0 share their borough's equally.
    """
    together = Window.partitionBy("borough", "date")
    shares = zones.select(
        "borough", "location_id", "date", "forecast_trips",
        F.sum("forecast_trips").over(together).alias("_all"), F.count(F.lit(1)).over(together).alias("_zones"),
    )
    share = F.when(F.col("_all") > 0, F.col("forecast_trips") / F.when(F.col("_all") > 0, F.col("_all"))).otherwise(1 / F.col("_zones"))
    whole = boroughs.select("borough", "date", F.col("forecast_trips").cast("double").alias("_borough_trips"))
    divided = shares.withColumn("_share", share).join(whole, ["borough", "date"])

    def rows(level: str, df: DataFrame, borough: str | None, location: str | None, trips: str) -> DataFrame:
        return df.select(
            F.lit(level).alias("level"),
            (F.col(borough) if borough else F.lit(None).cast("string")).alias("borough"),
            (F.col(location) if location else F.lit(None).cast("int")).alias("location_id"),
            "date",
            F.expr(trips).alias("forecast_trips"),
        )

    city = whole.groupBy("date").agg(F.sum("_borough_trips").alias("_city_trips"))
    return (
        rows("zone", divided, "borough", "location_id", "_borough_trips * _share")
        .unionByName(rows("borough", whole, "borough", None, "_borough_trips"))
        .unionByName(rows("city", city, None, None, "_city_trips"))
    )
