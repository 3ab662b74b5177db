"""The dashboard's measures for every slicer setting, against sums over made-up trips."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest

from tests.builders import ZONES, trip, trips, zones
from tripmart.operators.reports import SLICERS
from tripmart.plans.report_jobs import dashboard_slicer_cube


def test_every_setting_sums_its_trips_once(spark, tmp_path):
    # Zone 3 gets a second borough, earlier by code point; 7 has no borough and 99 is not in the lookup.
    zones(spark, [*ZONES, (3, "Eastfield", "Cedar Flats", "Outer Zone")]).write.parquet(f"{tmp_path}/zone_lookup.parquet")
    boroughs = {1: "Northgate", 3: "Eastfield", 5: "Unknown", 7: "Unknown", 99: "Unknown"}
    payments = {1: "Credit card", 2: "Cash", None: "Other"}
    rows, facts = [], []
    cases = product([3, 4], [10, 23], boroughs, payments)
    for k, (month, hour, zone, payment) in enumerate(cases):
        start = dt.datetime(2025, month, 1 + k % 28, hour)
        tip, fare = k % 5 * 1.25, k % 7 * 10.0
        rows.append(trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=20), PULocationID=zone,
                         payment_type=payment, tip_amount=tip, fare_amount=fare))
        facts.append(((month, boroughs[zone], hour, payments[payment]), tip, fare))
    rows.append(trip(trip_distance=-1.0))
    trips(spark, rows, 3).write.parquet(f"{tmp_path}/trip_records.parquet")

    for _ in range(2):  # a rerun replaces the table
        found = dashboard_slicer_cube(spark, str(tmp_path)).collect()
    periods = {r["day_period"] for r in found} - {None}
    assert len(periods) == 2
    by_setting = {tuple(r[c] for c in SLICERS): r for r in found}
    assert len(by_setting) == len(found) == 3 * 4 * 3 * 4
    period_of = {23: by_setting[3, "Northgate", "Late Evening", "Cash"]["day_period"]}
    period_of[10] = (periods - set(period_of.values())).pop()
    for setting, row in by_setting.items():
        own = [
            (tip, fare)
            for (month, borough, hour, payment), tip, fare in facts
            if all(s in (None, v) for s, v in zip(setting, (month, borough, period_of[hour], payment), strict=True))
        ]
        tips, fares = (sum(side) for side in zip(*own, strict=True))
        assert row["trips"] == len(own)
        assert row["tips"] == pytest.approx(tips)
        assert row["avg_tip"] == pytest.approx(tips / len(own))
        assert row["tip_pct_of_fare"] == (pytest.approx(tips / fares) if fares else None)
    assert by_setting[None, None, None, None]["trips"] == len(facts)
