"""Drivers of monthly revenue against sums over made-up trips."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import trip, trips, zones
from tripmart.plans.report_jobs import revenue_change_drivers

# Month, zone, distance, total, fare, tip. Zone 99 is not in the lookup; no trip in April.
TRIPS = [
    (1, 1, 0.5, 10.0, 7.0, 1.0), (1, 1, 0.5, 12.0, 8.0, 2.0), (1, 2, 4.0, 30.0, 25.0, 0.0),
    (2, 1, 0.5, 15.0, 9.0, 3.0), (2, 99, 12.0, 80.0, 70.0, 5.0), (2, 2, 4.0, 31.0, 25.0, 1.0), (2, 2, 3.0, 33.0, 20.0, 9.0),
    (3, 2, 4.0, 20.0, 15.0, 1.0),
    (5, 1, 0.5, 10.0, 7.0, 1.0),
]
SEGMENTS = {1: ("Northgate", "< 1 mile"), 2: ("Riverside", "3-5 miles"), 99: ("Unknown", "10+ miles")}


def expected() -> dict[tuple, list[float]]:
    """The definition, segment by segment."""
    found = {}
    for month in (2, 3):
        now, before = ([t for t in TRIPS if t[0] == m] for m in (month, month - 1))
        for zone, segment in SEGMENTS.items():
            own, old = ([t for t in side if t[1] == zone] for side in (now, before))
            if not own and not old:
                continue
            (r, f, p), (r0, f0, p0) = ([sum(t[k] for t in side) for k in (3, 4, 5)] for side in (own, old))
            growth = len(now) / len(before)
            volume, mix, fare, tip, other = r0 * (growth - 1), r, 0.0, 0.0, 0.0
            if old:
                mix = r0 * (len(own) / len(old) - growth)
            if old and own:
                n, n0 = len(own), len(old)
                fare, tip = n * (f / n - f0 / n0), n * (p / n - p0 / n0)
                other = n * (r / n - r0 / n0) - fare - tip
            found[month, *segment] = [len(own), r, r - r0, volume, mix, fare, tip, other]
    return found


def test_effects_follow_their_definition_and_add_up(spark, tmp_path):
    zones(spark).write.parquet(f"{tmp_path}/zone_lookup.parquet")
    rows = [
        trip(tpep_pickup_datetime=dt.datetime(2025, month, 7, 9), tpep_dropoff_datetime=dt.datetime(2025, month, 7, 9, 30),
             PULocationID=zone, trip_distance=miles, total_amount=total, fare_amount=fare, tip_amount=tip)
        for month, zone, miles, total, fare, tip in TRIPS
    ]
    trips(spark, rows).write.parquet(f"{tmp_path}/trip_records.parquet")
    found = {tuple(r)[:3]: list(r)[3:] for r in revenue_change_drivers(spark, str(tmp_path)).collect()}
    assert set(found) == set(expected())
    for key, values in expected().items():
        assert found[key] == pytest.approx(values, abs=1e-9)
        assert sum(found[key][3:]) == pytest.approx(found[key][2], abs=1e-9)
