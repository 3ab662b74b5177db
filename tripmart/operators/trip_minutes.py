"""How long a trip will take, from what is known when it begins.

The model is a table of typical durations. Trips are alike when they share a distance band, and
more alike when they also share the hour and the route. A trip is given the median duration of
the trips most like it, provided there are enough of them, else of the next wider group.

Durations are whole minutes, so the model is fitted on counts of trips per group and minute:
sums that combine before they are shuffled, however many trips a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.locations import cut_lineage

#: Groups of trips that are alike, from the closest to the widest, by the features they share.
GROUPS = [
    ["pickup_zone", "dropoff_zone", "rate_code", "distance_step", "hour"],
    ["pickup_zone", "dropoff_zone", "rate_code", "distance_step"],
    ["distance_step", "hour", "weekend"],
    ["distance_step"],
    [],
]
FEATURES = ["pickup_zone", "dropoff_zone", "rate_code", "distance_step", "hour", "weekend"]
#: Groups that share more than the distance count only with this many trips; with fewer, chance outweighs
#: what they add. Distance tells so much that a single trip of about the same length is a better guide than all.
MIN_TRIPS = 50
#: Expected when there is no earlier trip at all.
DEFAULT_MINUTES = 10.0


def _features() -> list[Column]:
    """What is known at pickup. Steps of distance grow with it, by about an eighth each."""
    pickup = F.col("tpep_pickup_datetime")
    return [
        F.col("PULocationID").cast("long").alias("pickup_zone"),
        F.col("DOLocationID").cast("long").alias("dropoff_zone"),
        F.coalesce("RatecodeID", F.lit(-1)).cast("long").alias("rate_code"),
        F.floor(8 * F.log1p(F.greatest("trip_distance", F.lit(0.0)))).cast("long").alias("distance_step"),
        F.hour(pickup).cast("long").alias("hour"),
        (F.weekday(pickup) >= 5).cast("long").alias("weekend"),
    ]


def fit_trip_minutes(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """``level`` (place in ``GROUPS``), the features, ``minutes`` and ``trips`` of every group with enough trips.

    ``trips`` are staged trips. Features that a group does not share are NULL. The two widest groups
    need only one trip.
    """
    minute = F.col("trip_duration_minutes").alias("minute")
    counts = cut_lineage(trips.select(*_features(), minute).groupBy(*FEATURES, "minute").agg(F.count(F.lit(1)).alias("n")))
    model = None
    for level, shared in enumerate(GROUPS):
        group = [F.col(f) if f in shared else F.lit(None).cast("long").alias(f) for f in FEATURES]
        totals = counts.select(*group, "minute", "n").groupBy(*FEATURES, "minute").agg(F.sum("n").alias("n"))
        same = Window.partitionBy(*FEATURES)  # one row for each minute up to the longest trip
        ranked = totals.select("*", F.sum("n").over(same).alias("trips"), F.sum("n").over(same.orderBy("minute")).alias("_upto"))
        enough = ranked.filter((F.col("trips") >= (min_trips if len(shared) > 1 else 1)) & (2 * F.col("_upto") >= F.col("trips")))
        typical = enough.groupBy(*FEATURES, "trips").agg(F.min("minute").cast("double").alias("minutes"))
        typical = typical.select(F.lit(level).alias("level"), *FEATURES, "minutes", "trips")
        model = typical if model is None else model.unionByName(typical)
    return model


def predict_trip_minutes(trips: DataFrame, model: DataFrame, out: str = "predicted_minutes") -> DataFrame:
    """``trips`` with the duration that ``model`` expects; never NULL, also for zones and codes it has not seen."""
    known = dict(zip(FEATURES, [f"_{f}" for f in FEATURES], strict=True))
    rows = trips.select("*", *[c.alias(known[f]) for c, f in zip(_features(), FEATURES, strict=True)])
    for level, shared in enumerate(GROUPS):
        # A constant joins the widest group, which shares no feature.
        keys = [F.col(f).alias(f"_{level}_{f}") for f in shared]
        table = model.filter(F.col("level") == level).select(*keys, F.col("minutes").alias(f"_minutes_{level}"))
        same = [F.col(known[f]) == F.col(f"_{level}_{f}") for f in shared]
        if "pickup_zone" not in shared:
            table = F.broadcast(table)  # at most 43 steps of distance x 24 hours x 2
        rows = rows.join(table, same or F.lit(True), "left")
    found = F.coalesce(*[F.col(f"_minutes_{level}") for level in range(len(GROUPS))], F.lit(DEFAULT_MINUTES))
    return rows.select(*[F.col(c) for c in trips.columns], found.alias(out))
