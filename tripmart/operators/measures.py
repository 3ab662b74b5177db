"""Named trip measures, evaluated under any grouping and filter.

A measure is a set of partial aggregates over fact rows plus a final expression over
their totals. Evaluating measures first aggregates the fact on its own (small) foreign
keys, then joins the small dimensions to that aggregate and re-aggregates by the
requested attributes. The trip-level data is touched once, by a partial + final hash
aggregate; dimension joins never see trip-level rows. Because counts and sums are
additive, a location id with two dimension rows still counts twice, exactly as a
trip-level inner join would.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import safe_divide


@dataclass(frozen=True)
class Measure:
    name: str
    partials: tuple[tuple[str, Callable[[], Column]], ...]
    final: Callable[[Callable[[str], Column]], Column]


def _count() -> tuple[str, Callable[[], Column]]:
    return ("n", lambda: F.count(F.lit(1)))


def _sum(col: str) -> tuple[str, Callable[[], Column]]:
    return (f"s_{col}", lambda: F.sum(col))


def _cnt(col: str) -> tuple[str, Callable[[], Column]]:
    return (f"c_{col}", lambda: F.count(col))


def total(name: str, col: str) -> Measure:
    return Measure(name, (_sum(col),), lambda t: t(f"s_{col}"))


def mean(name: str, col: str) -> Measure:
    return Measure(name, (_sum(col), _cnt(col)), lambda t: safe_divide(t(f"s_{col}"), t(f"c_{col}")))


TRIPS = Measure("trips", (_count(),), lambda t: t("n"))

_TIP_RATIO = "tip_ratio_fare_positive"


def _tip_ratio() -> Column:
    return F.when(F.col("fare_amount") > 0, F.col("tip_amount") / F.col("fare_amount"))


def _tip_ratio_partials():
    return (
        (f"s_{_TIP_RATIO}", lambda: F.sum(_tip_ratio())),
        (f"c_{_TIP_RATIO}", lambda: F.count(_tip_ratio())),
    )


# The dashboard's measures. Ratios of totals give NULL on a zero denominator.
MEASURES: dict[str, Measure] = {
    "trips": TRIPS,
    "revenue": total("revenue", "total_amount"),
    "fare_amount": total("fare_amount", "fare_amount"),
    "tips": total("tips", "tip_amount"),
    "trip_distance": total("trip_distance", "trip_distance"),
    "cbd_congestion_fee": total("cbd_congestion_fee", "cbd_congestion_fee"),
    "avg_revenue_per_trip": Measure(
        "avg_revenue_per_trip", (_sum("total_amount"), _count()), lambda t: safe_divide(t("s_total_amount"), t("n"))
    ),
    "avg_trip_distance": mean("avg_trip_distance", "trip_distance"),
    "avg_trip_duration": mean("avg_trip_duration", "trip_duration_minutes"),
    "avg_speed": mean("avg_speed", "avg_speed_mph"),
    "avg_tip": mean("avg_tip", "tip_amount"),
    "tip_pct_of_fare": Measure(
        "tip_pct_of_fare",
        (_sum("tip_amount"), _sum("fare_amount")),
        lambda t: safe_divide(t("s_tip_amount"), t("s_fare_amount")),
    ),
    "cbd_fee_per_trip": Measure(
        "cbd_fee_per_trip",
        (_sum("cbd_congestion_fee"), _count()),
        lambda t: safe_divide(t("s_cbd_congestion_fee"), t("n")),
    ),
    # Report-only means.
    "avg_trip_amount": mean("avg_trip_amount", "total_amount"),
    "avg_passenger_count": mean("avg_passenger_count", "passenger_count"),
    "avg_cbd_congestion_fee": mean("avg_cbd_congestion_fee", "cbd_congestion_fee"),
    "avg_tip_pct_of_fare": Measure(
        "avg_tip_pct_of_fare",
        _tip_ratio_partials(),
        lambda t: safe_divide(t(f"s_{_TIP_RATIO}"), t(f"c_{_TIP_RATIO}")),
    ),
}

# The thirteen trip measures of the dashboard, in its order.
DASHBOARD_MEASURES = [
    "trips",
    "revenue",
    "fare_amount",
    "tips",
    "trip_distance",
    "cbd_congestion_fee",
    "avg_revenue_per_trip",
    "avg_trip_distance",
    "avg_trip_duration",
    "avg_speed",
    "avg_tip",
    "tip_pct_of_fare",
    "cbd_fee_per_trip",
]


def _resolve(measures: Sequence[str | tuple[str, str]]) -> list[tuple[str, Measure]]:
    out = []
    for m in measures:
        alias, key = (m, m) if isinstance(m, str) else m
        out.append((alias, MEASURES[key]))
    return out


def _partials(resolved) -> dict[str, Callable[[], Column]]:
    parts: dict[str, Callable[[], Column]] = {}
    for _, m in resolved:
        for pname, fn in m.partials:
            parts.setdefault(pname, fn)
    return parts


def evaluate(
    fact: DataFrame,
    measures: Sequence[str | tuple[str, str]],
    fact_keys: Sequence[Column | str] = (),
    attach: Callable[[DataFrame], DataFrame] | None = None,
    group_by: Sequence[str] = (),
    where: Column | None = None,
    every_subset: bool = False,
) -> DataFrame:
    """Evaluate ``measures`` (names, or ``(alias, name)`` pairs) per ``group_by``.

    ``fact_keys`` are the fact-level columns the grouping depends on (foreign keys or
    expressions over fact columns); ``attach`` joins dimension attributes onto the
    per-key partial aggregate; ``where`` filters fact rows first. With ``every_subset`` the
    result has the groups of every subset of ``group_by``, NULL standing for an attribute
    left out; all of them come from the same partial aggregate.
    """
    resolved = _resolve(measures)
    parts = _partials(resolved)
    rows = fact if where is None else fact.filter(where)
    pre = rows.groupBy(*fact_keys).agg(*[fn().alias(p) for p, fn in parts.items()])
    if not fact_keys and not group_by:
        # A global aggregate: one row, even over no trips (count 0, other totals NULL).
        totals = pre
    else:
        joined = attach(pre) if attach else pre
        # Counts and sums re-aggregate by summing; count partials stay bigint.
        if every_subset:
            joined = joined.groupBy(*group_by).agg(*[F.sum(p).alias(p) for p in parts])  # few rows to multiply
        grouped = joined.cube(*group_by) if every_subset else joined.groupBy(*group_by)
        totals = grouped.agg(*[F.sum(p).alias(p) for p in parts])
        if not group_by and "n" in parts:
            totals = totals.withColumn("n", F.coalesce("n", F.lit(0).cast("long")))  # a filter may leave no trips
    finals = [m.final(lambda p: F.col(p)).alias(alias) for alias, m in resolved]
    return totals.select(*group_by, *finals)
