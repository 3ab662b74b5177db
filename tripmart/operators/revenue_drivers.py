"""Why revenue changed from one month to the next.

Trips fall into segments: a pickup borough and a distance band. The change of a segment's
revenue is split into five effects that add up to it:

* volume: all trips of the month grew or shrank, and the segment with them;
* mix: the segment's share of all trips changed;
* fare, tip, other: its trips brought in more or less each, by part of the amount.

The trips are summed once, by month, zone and distance band; the rest is worked out on that
small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import distance_band
from tripmart.operators.reports import Star, with_one_borough

SEGMENT = ["borough", "distance_bucket"]
_SUMS = {"trips": "long", "revenue": "double", "fares": "double", "tips": "double"}


def _segment_months(star: Star) -> DataFrame:
    """Trips and money of every segment by ``month``, the months numbered through all years."""
    year, month = F.floor(F.col("pickup_date_key") / 10000), F.floor(F.col("pickup_date_key") / 100) % 100
    by_zone = star.fact.groupBy(
        (year * 12 + month - 1).cast("int").alias("month"),
        "pickup_location_key",
        distance_band(F.col("trip_distance")).alias("distance_bucket"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"),
        F.sum("tip_amount").alias("tips"),
    )
    return with_one_borough(star)(by_zone).groupBy("month", *SEGMENT).agg(*[F.sum(name).alias(name) for name in _SUMS])


def revenue_change_drivers(star: Star) -> DataFrame:
    """One row per month and segment with trips in that month or the one before.

    A month is left out when it or the month before has no trips at all. A segment that is new
    in a month is all mix; one that has vanished has no fare, tip or other effect.
    """
    # Each month's sums count as its own and as the next month's past.
    past = F.explode(F.array(F.lit(0), F.lit(1))).alias("past")
    shifted = _segment_months(star).select("*", past).withColumn("month", F.col("month") + F.col("past"))

    def of(name: str, past: int) -> Column:
        return F.sum(F.when(F.col("past") == past, F.col(name)).otherwise(F.lit(0).cast(_SUMS[name])))

    sides = shifted.groupBy("month", *SEGMENT).agg(
        *[of(name, 0).alias(name) for name in _SUMS], *[of(name, 1).alias(f"{name}_0") for name in _SUMS]
    )
    whole = Window.partitionBy("month")  # a few segments each
    sides = sides.select("*", F.sum("trips").over(whole).alias("all"), F.sum("trips_0").over(whole).alias("all_0"))
    sides = sides.filter("all > 0 AND all_0 > 0")

    growth = F.col("all") / F.col("all_0")
    own = F.col("trips") / F.when(F.col("trips_0") > 0, F.col("trips_0"))  # NULL for a new segment

    def beyond(name: str) -> Column:
        """What the segment's trips brought in beyond the month before's mean."""
        return F.when(F.col("trips") > 0, F.coalesce(F.col(name) - F.col(f"{name}_0") * own, F.lit(0.0))).otherwise(F.lit(0.0))

    return sides.select(
        (F.col("month") % 12 + 1).cast("int").alias("month_number"),
        *SEGMENT,
        "trips",
        "revenue",
        (F.col("revenue") - F.col("revenue_0")).alias("revenue_change"),
        (F.col("revenue_0") * (growth - 1)).alias("volume_effect"),
        F.coalesce(F.col("revenue_0") * (own - growth), F.col("revenue")).alias("mix_effect"),
        beyond("fares").alias("fare_effect"),
        beyond("tips").alias("tip_effect"),
        (beyond("revenue") - beyond("fares") - beyond("tips")).alias("other_effect"),
    )
