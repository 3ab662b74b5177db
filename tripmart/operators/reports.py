"""Reports over the trip star: time, payment, distance, geography and top-k questions.

Every report is a declaration over ``measures.evaluate``: the fact is aggregated on the
foreign keys the report needs, then the dimensions are joined to that small aggregate.
Joins are inner and use the pickup role unless a report says otherwise.

Code dimensions (payment type, rate code, vendor) are resolved by their description
expression instead of a join. The code dimensions hold exactly the codes present in the
staged trips, so an inner join with them keeps every trip with a non-NULL code and drops
the NULL ones; filtering NULL codes and describing the code gives the same result without
scanning the trips a second time for the distinct codes.

Sorts carry tie-breakers on the grouping columns so every ordering is total.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.labels import (
    PAYMENT_TYPE_LABELS,
    RATE_CODE_LABELS,
    VENDOR_LABELS,
    code_label,
    day_period,
    distance_band,
    distance_band_order,
)
from tripmart.operators.dimensions import location_with_borough
from tripmart.operators.measures import DASHBOARD_MEASURES, evaluate


class Star:
    """The fact and the dimensions the reports join to.

    ``fact`` may be ``fact_measures`` (no id) or the stored ``fact_trip``. ``dates`` and
    ``times`` are generated and bounded by construction; ``locations`` and ``boroughs``
    come from the zone lookup. Joins happen after the fact is aggregated, so even the
    lookup-derived sides join against at most one row per key.

    Each part may be given as a DataFrame or as a function returning one; a function is
    called only when a report needs that part.
    """

    _PARTS = ("fact", "dates", "times", "locations", "boroughs")

    def __init__(self, fact, dates, times, locations, boroughs):
        self._given = dict(zip(self._PARTS, (fact, dates, times, locations, boroughs)))
        self._built: dict[str, DataFrame] = {}

    def _part(self, name: str) -> DataFrame:
        if name not in self._built:
            value = self._given[name]
            self._built[name] = value() if callable(value) else value
        return self._built[name]

    @property
    def fact(self) -> DataFrame:
        return self._part("fact")

    @property
    def dates(self) -> DataFrame:
        return self._part("dates")

    @property
    def times(self) -> DataFrame:
        return self._part("times")

    @property
    def locations(self) -> DataFrame:
        return self._part("locations")

    @property
    def boroughs(self) -> DataFrame:
        return self._part("boroughs")

    def geography(self) -> DataFrame:
        return location_with_borough(self.locations, self.boroughs)


def _join_dates(star: Star, key: str = "pickup_date_key"):
    dates = F.broadcast(star.dates)
    return lambda pre: pre.join(dates, pre[key] == dates["date_key"], "inner")


def _join_times(star: Star, key: str = "pickup_time_key"):
    times = F.broadcast(star.times)
    return lambda pre: pre.join(times, pre[key] == times["time_key"], "inner")


def _join_geography(star: Star, key: str = "pickup_location_key"):
    geo = star.geography()
    return lambda pre: pre.join(geo, pre[key] == geo["location_key"], "inner")


def _chain(*steps):
    def run(df):
        for step in steps:
            df = step(df)
        return df

    return run


PK_DATE = ["pickup_date_key"]
PK_TIME = ["pickup_time_key"]
PK_LOCATION = ["pickup_location_key"]

# ---------------------------------------------------------------- headline figures


def kpi_overview(star: Star) -> DataFrame:
    """One row: trips, revenue, per-trip means, passengers and the congestion fee."""
    return evaluate(
        star.fact,
        [
            ("total_trips", "trips"),
            ("total_revenue", "revenue"),
            ("avg_revenue_per_trip", "avg_trip_amount"),
            ("avg_trip_distance", "avg_trip_distance"),
            ("avg_trip_duration_minutes", "avg_trip_duration"),
            ("avg_speed_mph", "avg_speed"),
            ("avg_passenger_count", "avg_passenger_count"),
            ("total_cbd_congestion_fee", "cbd_congestion_fee"),
            ("avg_cbd_congestion_fee", "avg_cbd_congestion_fee"),
        ],
    )


# ---------------------------------------------------------------- calendar reports


def monthly_trips_revenue(star: Star) -> DataFrame:
    """Trips, revenue and revenue per trip per pickup month, in calendar order."""
    return evaluate(
        star.fact,
        [("total_trips", "trips"), ("total_revenue", "revenue"), ("avg_revenue_per_trip", "avg_trip_amount")],
        PK_DATE,
        _join_dates(star),
        ["year", "month_number", "month_name"],
    ).orderBy("year", "month_number")


def monthly_operations(star: Star) -> DataFrame:
    """Mean distance, duration and speed per pickup month."""
    return evaluate(
        star.fact,
        [
            ("avg_trip_distance", "avg_trip_distance"),
            ("avg_trip_duration_minutes", "avg_trip_duration"),
            ("avg_speed_mph", "avg_speed"),
        ],
        PK_DATE,
        _join_dates(star),
        ["year", "month_number", "month_name"],
    ).orderBy("year", "month_number")


def trips_by_weekday(star: Star) -> DataFrame:
    """Trips and mean amount per pickup weekday, Sunday (0) first."""
    return evaluate(
        star.fact,
        [("total_trips", "trips"), ("avg_trip_amount", "avg_trip_amount")],
        PK_DATE,
        _join_dates(star),
        ["day_of_week", "day_name"],
    ).orderBy("day_of_week")


def weekend_vs_weekday(star: Star) -> DataFrame:
    """Weekend against weekday pickups: trips, revenue and mean amount."""
    return evaluate(
        star.fact,
        [("total_trips", "trips"), ("total_revenue", "revenue"), ("avg_trip_amount", "avg_trip_amount")],
        PK_DATE,
        _join_dates(star),
        ["is_weekend"],
    ).orderBy("is_weekend")


def daily_trips_revenue_dense(star: Star) -> DataFrame:
    """Trips and revenue for every calendar day, 0 on days without trips.

    The fact is aggregated per day first; the calendar is then left-joined to that small
    aggregate, so the preserved side never meets trip-level rows.
    """
    per_day = star.fact.groupBy("pickup_date_key").agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue")
    )
    return (
        star.dates.join(per_day, star.dates["date_key"] == per_day["pickup_date_key"], "left")
        .select(
            "full_date",
            F.coalesce("total_trips", F.lit(0)).cast("long").alias("total_trips"),
            F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        )
        .orderBy("full_date")
    )


def top_days(star: Star, by: str, k: int = 20) -> DataFrame:
    """The ``k`` pickup days with the most trips (``by='trips'``) or revenue.

    Revenue compares to the cent; ties, including at the cut, go to the earlier date.
    """
    days = evaluate(
        star.fact,
        [("total_trips", "trips"), ("total_revenue", "revenue")],
        PK_DATE,
        _join_dates(star),
        ["full_date"],
    )
    rank = F.col("total_trips").desc() if by == "trips" else F.round("total_revenue", 2).desc()
    return days.orderBy(rank, F.col("full_date").asc()).limit(k)


def trips_by_hour(star: Star) -> DataFrame:
    """Trips and mean amount per pickup hour."""
    return evaluate(
        star.fact,
        [("total_trips", "trips"), ("avg_trip_amount", "avg_trip_amount")],
        PK_TIME,
        _join_times(star),
        ["hour_24", "time_label"],
    ).orderBy("hour_24")


def trips_by_weekday_hour(star: Star) -> DataFrame:
    """Trip counts per pickup weekday and hour."""
    return evaluate(
        star.fact,
        [("total_trips", "trips")],
        [F.col("pickup_date_key"), F.col("pickup_time_key")],
        _chain(_join_dates(star), _join_times(star)),
        ["day_of_week", "day_name", "hour_24", "time_label"],
    ).orderBy("day_of_week", "hour_24")


def trips_by_day_period(star: Star) -> DataFrame:
    """Trips, revenue and mean amount per period of the day, most trips first."""
    return evaluate(
        star.fact,
        [("total_trips", "trips"), ("total_revenue", "revenue"), ("avg_trip_amount", "avg_trip_amount")],
        PK_TIME,
        _join_times(star),
        ["day_period"],
    ).orderBy(F.col("total_trips").desc(), "day_period")


# ---------------------------------------------------------------- code reports


def _by_code(star: Star, key: str, labels: dict[int, str], desc_name: str, measures) -> DataFrame:
    return evaluate(
        star.fact,
        measures,
        [F.col(key)],
        lambda pre: pre.withColumn(desc_name, code_label(F.col(key), labels)),
        [desc_name],
        where=F.col(key).isNotNull(),
    )


def payment_type_summary(star: Star) -> DataFrame:
    """Trips, revenue, mean amount and mean tip per payment description, most trips first."""
    return _by_code(
        star,
        "payment_type_key",
        PAYMENT_TYPE_LABELS,
        "payment_type_desc",
        [
            ("total_trips", "trips"),
            ("total_revenue", "revenue"),
            ("avg_trip_amount", "avg_trip_amount"),
            ("avg_tip_amount", "avg_tip"),
        ],
    ).orderBy(F.col("total_trips").desc(), "payment_type_desc")


def tips_by_payment_type(star: Star) -> DataFrame:
    """Mean tip and mean tip/fare ratio (fares above 0, as a fraction) per payment type."""
    return _by_code(
        star,
        "payment_type_key",
        PAYMENT_TYPE_LABELS,
        "payment_type_desc",
        [("avg_tip_amount", "avg_tip"), ("avg_tip_pct_of_fare", "avg_tip_pct_of_fare")],
    ).orderBy(F.col("avg_tip_amount").desc(), "payment_type_desc")


def rate_code_summary(star: Star) -> DataFrame:
    """Trips, revenue, mean distance and mean amount per rate description."""
    return _by_code(
        star,
        "rate_code_key",
        RATE_CODE_LABELS,
        "rate_code_desc",
        [
            ("total_trips", "trips"),
            ("total_revenue", "revenue"),
            ("avg_distance", "avg_trip_distance"),
            ("avg_trip_amount", "avg_trip_amount"),
        ],
    ).orderBy(F.col("total_trips").desc(), "rate_code_desc")


def vendor_summary(star: Star) -> DataFrame:
    """Trips, revenue, mean distance and mean duration per vendor description."""
    return _by_code(
        star,
        "vendor_key",
        VENDOR_LABELS,
        "vendor_desc",
        [
            ("total_trips", "trips"),
            ("total_revenue", "revenue"),
            ("avg_distance", "avg_trip_distance"),
            ("avg_duration_minutes", "avg_trip_duration"),
        ],
    ).orderBy(F.col("total_trips").desc(), "vendor_desc")


def distance_buckets(star: Star) -> DataFrame:
    """Trips, mean amount and mean tip per distance band, in order of the band."""
    band = distance_band(F.col("trip_distance")).alias("distance_bucket")
    out = evaluate(
        star.fact,
        [("total_trips", "trips"), ("avg_trip_amount", "avg_trip_amount"), ("avg_tip_amount", "avg_tip")],
        [band],
        None,
        ["distance_bucket"],
    )
    return out.orderBy(distance_band_order(F.col("distance_bucket")))


# ---------------------------------------------------------------- geography reports


def revenue_by_borough(star: Star) -> DataFrame:
    """Trips, revenue and mean amount per pickup borough, highest revenue first."""
    return evaluate(
        star.fact,
        [("total_trips", "trips"), ("total_revenue", "revenue"), ("avg_trip_amount", "avg_trip_amount")],
        PK_LOCATION,
        _join_geography(star),
        ["borough"],
    ).orderBy(F.col("total_revenue").desc(), F.col("borough").asc_nulls_last())


def congestion_fee_by_borough(star: Star) -> DataFrame:
    """Trips, total and mean congestion-zone fee per pickup borough."""
    return evaluate(
        star.fact,
        [
            ("total_trips", "trips"),
            ("total_cbd_fees", "cbd_congestion_fee"),
            ("avg_cbd_fee", "avg_cbd_congestion_fee"),
        ],
        PK_LOCATION,
        _join_geography(star),
        ["borough"],
    ).orderBy(F.col("total_cbd_fees").desc(), F.col("borough").asc_nulls_last())


def top_zones(star: Star, role: str = "pickup", k: int = 10) -> DataFrame:
    """The ``k`` zones with the most trips in the given role, with borough and revenue.

    Ids sharing borough, zone name and service zone merge; ties, including at the cut,
    go by the three labels ascending with NULL last.
    """
    key = f"{role}_location_key"
    labels = ["borough", "zone_name", "service_zone"]
    zones = evaluate(
        star.fact,
        [("total_trips", "trips"), ("total_revenue", "revenue")],
        [F.col(key)],
        _join_geography(star, key),
        labels,
    )
    return zones.orderBy(F.col("total_trips").desc(), *[F.col(c).asc_nulls_last() for c in labels]).limit(k)


def trips_by_borough_hour(star: Star) -> DataFrame:
    """Trip counts per pickup borough and pickup hour."""
    return evaluate(
        star.fact,
        [("total_trips", "trips")],
        [F.col("pickup_location_key"), F.col("pickup_time_key")],
        _chain(_join_geography(star), _join_times(star)),
        ["borough", "hour_24", "time_label"],
    ).orderBy(F.col("borough").asc_nulls_last(), "hour_24")


def borough_flows(flows: DataFrame, star: Star) -> DataFrame:
    """Trips and revenue between boroughs, from the zone-pair aggregate.

    ``total_trips`` sums the pairs' trips (the true trip count); ``zone_pairs`` counts
    the zone pairs joined on both ends.
    """
    geo = star.geography()
    pu = geo.select(F.col("location_key").alias("pk"), F.col("borough").alias("pickup_borough"))
    do = geo.select(F.col("location_key").alias("dk"), F.col("borough").alias("dropoff_borough"))
    joined = flows.join(pu, flows["pickup_location_key"] == pu["pk"], "inner").join(
        do, flows["dropoff_location_key"] == do["dk"], "inner"
    )
    return (
        joined.groupBy("pickup_borough", "dropoff_borough")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
            F.count(F.lit(1)).alias("zone_pairs"),
        )
        .orderBy(
            F.col("total_trips").desc(),
            F.col("pickup_borough").asc_nulls_last(),
            F.col("dropoff_borough").asc_nulls_last(),
        )
    )


# ---------------------------------------------------------------- dashboard measures


def measures_by_month(star: Star) -> DataFrame:
    """The thirteen dashboard measures per pickup month."""
    return evaluate(star.fact, DASHBOARD_MEASURES, PK_DATE, _join_dates(star), ["year", "month_number"]).orderBy(
        "year", "month_number"
    )


def measures_by_pickup_borough(star: Star) -> DataFrame:
    """The thirteen dashboard measures per borough, geography bound to the pickup."""
    return evaluate(star.fact, DASHBOARD_MEASURES, PK_LOCATION, _join_geography(star), ["borough"]).orderBy(
        F.col("borough").asc_nulls_last()
    )


def with_one_borough(star: Star) -> Callable[[DataFrame], DataFrame]:
    """Give each row the ``borough`` of its ``pickup_location_key``, and never repeat or drop a row.

    A location with several boroughs takes the first by code point; one without any is ``Unknown``.
    """
    zones = star.geography().groupBy("location_key").agg(F.min("borough").alias("_borough"))

    def attach(rows: DataFrame) -> DataFrame:
        joined = rows.join(zones, rows["pickup_location_key"] == zones["location_key"], "left")
        return joined.withColumn("borough", F.coalesce("_borough", F.lit("Unknown"))).drop("location_key", "_borough")

    return attach


#: The slicers of the dashboard: one value per trip each.
SLICERS = ["month_number", "borough", "day_period", "payment_type_desc"]


def slicer_cube(star: Star) -> DataFrame:
    """The thirteen dashboard measures for every setting of the dashboard's slicers.

    A row gives each slicer a value, or NULL where it does not filter; settings without
    trips have no row. Every trip counts once: a location with several boroughs takes the
    first by code point, one without any is ``Unknown``, and a NULL payment code ``Other``.
    Trips are aggregated once, by month, period of the day, zone and payment type; the
    boroughs and all sixteen groupings are worked out on that small aggregate.
    """
    month = F.floor(F.col("pickup_date_key") / 100).cast("int") % 100
    keys = [
        month.alias("month_number"),
        day_period(F.col("pickup_time_key")).alias("day_period"),
        code_label(F.col("payment_type_key"), PAYMENT_TYPE_LABELS).alias("payment_type_desc"),
        F.col("pickup_location_key"),
    ]
    return evaluate(star.fact, DASHBOARD_MEASURES, keys, with_one_borough(star), SLICERS, every_subset=True)


def pickup_vs_dropoff_by_borough_month(star: Star) -> DataFrame:
    """Trips and revenue per borough and pickup month, in the pickup and dropoff roles.

    Each role binds geography to its own location key, so a borough filter selects by
    that role. Both roles come from one scan of the fact: every trip contributes one
    (role, location) entry per role, the entries are aggregated per day, role and
    location, and the small result is joined to the calendar and the geography.
    """
    roles = F.explode(
        F.array(
            F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_key").alias("loc")),
            F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_key").alias("loc")),
        )
    ).alias("r")
    per_key = (
        star.fact.select("pickup_date_key", "total_amount", roles)
        .groupBy("pickup_date_key", F.col("r.role").alias("role"), F.col("r.loc").alias("loc"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"))
    )
    geo = star.geography()
    joined = _join_dates(star)(per_key).join(geo, F.col("loc") == geo["location_key"], "inner")

    def role_total(role: str, value: str) -> Column:
        return F.sum(F.when(F.col("role") == role, F.col(value)))

    return (
        joined.groupBy("year", "month_number", "borough")
        .agg(
            role_total("pickup", "n").cast("long").alias("pickup_trips"),
            role_total("pickup", "revenue").alias("pickup_revenue"),
            role_total("dropoff", "n").cast("long").alias("dropoff_trips"),
            role_total("dropoff", "revenue").alias("dropoff_revenue"),
        )
        .orderBy("year", "month_number", F.col("borough").asc_nulls_last())
    )


# ---------------------------------------------------------------- general measure evaluation

_DATE_ATTRIBUTES = {
    "full_date", "year", "quarter", "month_number", "week_of_year", "day_of_month", "day_of_week",
    "year_month", "year_quarter", "month_name", "month_short_name", "day_name", "day_short_name",
    "is_weekend", "is_weekday", "is_month_start", "is_month_end", "season",
}
_TIME_ATTRIBUTES = {"hour_24", "time_label", "day_period", "is_peak_commute_hour"}
_GEO_ATTRIBUTES = {"borough", "borough_key", "zone_name", "service_zone", "location_id"}
_CODE_ATTRIBUTES = {
    "payment_type_desc": ("payment_type_key", PAYMENT_TYPE_LABELS),
    "rate_code_desc": ("rate_code_key", RATE_CODE_LABELS),
    "vendor_desc": ("vendor_key", VENDOR_LABELS),
}
_ATTRIBUTES = _DATE_ATTRIBUTES | _TIME_ATTRIBUTES | _GEO_ATTRIBUTES | set(_CODE_ATTRIBUTES)
_FACT_KEYS = (
    "pickup_date_key", "dropoff_date_key", "pickup_time_key", "pickup_location_key", "dropoff_location_key",
    "payment_type_key", "rate_code_key", "vendor_key",
)


def measure(
    star: Star,
    names: list[str | tuple[str, str]],
    by: list[str] = (),
    where: Column | None = None,
    role: str = "pickup",
) -> DataFrame:
    """Evaluate named measures for any grouping of dimension attributes and any filter.

    ``by`` may name calendar attributes (pickup date), hour attributes (pickup hour),
    geography attributes (bound to the ``role`` location: pickup or dropoff) and code
    descriptions. ``where`` may test those attributes and the fact's foreign keys; it is
    applied to the per-key aggregate, where every attribute is constant, so a geography
    filter selects by the same role as the grouping. Measures are those of
    ``measures.MEASURES``.
    """
    attrs = set(by) | (set(_referenced(where, _ATTRIBUTES)) if where is not None else set())
    keys: list[str] = []
    steps = []
    if attrs & _DATE_ATTRIBUTES:
        keys.append("pickup_date_key")
        steps.append(_join_dates(star))
    if attrs & _TIME_ATTRIBUTES:
        keys.append("pickup_time_key")
        steps.append(_join_times(star))
    if attrs & _GEO_ATTRIBUTES:
        key = f"{role}_location_key"
        keys.append(key)
        steps.append(_join_geography(star, key))
    fact_filter = None
    for attr, (key, labels) in _CODE_ATTRIBUTES.items():
        if attr in attrs:
            keys.append(key)
            steps.append(lambda pre, a=attr, k=key, lab=labels: pre.withColumn(a, code_label(F.col(k), lab)))
            part = F.col(key).isNotNull()
            fact_filter = part if fact_filter is None else fact_filter & part
    if where is not None:
        keys += [key for key in _referenced(where, _FACT_KEYS) if key not in keys]
        steps.append(lambda pre: pre.filter(where))
    return evaluate(star.fact, names, keys, _chain(*steps) if steps else None, list(by), where=fact_filter)


def _referenced(condition: Column, names: Iterable[str]) -> list[str]:
    """Those of ``names`` that a condition mentions, as whole words of its SQL text."""
    text = str(condition)
    return [n for n in names if re.search(rf"\b{n}\b", text)]
