"""Vehicles in use against a count at every instant of made-up trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.builders import trip, trips
from tripmart.operators.fleet import vehicles_in_use_by_hour
from tripmart.operators.staging import stage_trips

START = dt.datetime(2025, 3, 9)
HOUR = dt.timedelta(hours=1)


def test_every_hour_equals_a_count_at_each_instant(spark):
    pick = random.Random(6)
    times = []
    for _ in range(150):  # many begin or end on the hour, and no trip is under way from 8 to 11
        begin = START + dt.timedelta(seconds=pick.choice([0, 900, 1800, 3600]) * pick.randint(0, 7) + pick.choice([0, 0, 1, 59]))
        times.append((begin, min(begin + dt.timedelta(seconds=pick.choice([60, 900, 3600, 7200, 5000])), START + 8 * HOUR)))
    times += [(START + 11 * HOUR, START + 12 * HOUR)] * 2
    times = [(a, b) for a, b in times if a < b and (b - a).seconds >= 60]
    rows = [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b) for a, b in times]
    found = vehicles_in_use_by_hour(stage_trips(trips(spark, rows, 3))).orderBy("hour_start").collect()
    assert [r["hour_start"] for r in found] == [START + k * HOUR for k in range(13)]
    for r in found:
        begin, end = r["hour_start"], r["hour_start"] + HOUR
        instants = [begin, *(a for a, _ in times if begin <= a < end)]
        assert r["trips_started"] == sum(begin <= a < end for a, _ in times)
        assert r["peak_vehicles"] == max(sum(a <= at < b for a, b in times) for at in instants)
        in_use = sum(max((min(b, end) - max(a, begin)).total_seconds(), 0) for a, b in times)
        assert r["avg_vehicles"] == pytest.approx(in_use / 3600)


def test_no_trips_give_no_hours(spark):
    assert vehicles_in_use_by_hour(stage_trips(trips(spark, []))).collect() == []
