"""Every report over made-up trips, against plain Python sums over the same trips."""

from __future__ import annotations

import datetime as dt
import random
from statistics import fmean

import pytest

from tests.builders import trip, trips, zones
from tripmart.plans import forecast_jobs, profile_jobs, report_jobs, warehouse_jobs

#: Zones with a borough (7 has none, so it drops out where geography is joined), and their service zones.
BOROUGHS = {1: "Northgate", 2: "Riverside", 3: "Riverside", 5: "Unknown", 8: "Eastfield"}
ZONE_NAMES = {1: "Alder Park", 2: "Birch Row", 3: "Cedar Flats", 5: "Outside", 8: None}
SERVICE = {1: "Core Zone", 2: "Outer Zone", 3: "Outer Zone", 5: "Unknown", 8: "Airports"}
PERIODS = {5: "Night", 7: "Morning", 21: "Late Evening"}
PAYMENTS = {1: "Credit card", 2: "Cash", 3: "No charge"}
RATES = {1: "Standard rate", 2: "JFK"}
VENDORS = {1: "Creative Mobile Technologies", 2: "VeriFone"}


def _facts() -> list[dict]:
    pick = random.Random(8)
    facts = []
    for _ in range(400):
        minutes, total = pick.randint(5, 50), round(pick.uniform(5, 90), 2)
        facts.append(
            {
                "day": dt.date(2025, pick.choice([1, 2, 11]), pick.randint(1, 28)), "hour": pick.choice(list(PERIODS)),
                "minutes": minutes, "total": total, "tip": pick.choice([0.0, 1.5, 4.0]), "fee": pick.choice([0.0, 0.75]),
                "miles": pick.choice([0.5, 2.0, 12.25]), "riders": pick.randint(0, 4),
                "zone": pick.choice([1, 1, 2, 3, 5, 7, 8]), "to": pick.choice([1, 2, 3, 7]),
                "payment": pick.choice([1, 1, 2, 3, None]), "rate": pick.choice([1, 2, None]), "vendor": pick.choice([1, 2, None]),
            }
        )
    return facts


FACTS = _facts()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("trips")
    rows = [trip(trip_distance=-1.0)]  # cleaning takes this one out
    for f in FACTS:
        start = dt.datetime.combine(f["day"], dt.time(f["hour"]))
        rows.append(
            trip(
                tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=f["minutes"]), total_amount=f["total"],
                tip_amount=f["tip"], cbd_congestion_fee=f["fee"], trip_distance=f["miles"], passenger_count=f["riders"],
                PULocationID=f["zone"], DOLocationID=f["to"], payment_type=f["payment"], RatecodeID=f["rate"], VendorID=f["vendor"],
            )
        )
    trips(spark, rows, 3).write.parquet(f"{root}/trip_records.parquet")
    zones(spark).write.parquet(f"{root}/zone_lookup.parquet")
    return str(root)


def _mean(name):
    return lambda group: fmean(f[name] for f in group)


def _sum(name):
    return lambda group: sum(f[name] for f in group)


def _speed(group):
    return fmean(f["miles"] / (f["minutes"] / 60) for f in group)


def _weekday(f):
    return (f["day"].isoweekday() % 7, f"{f['day']:%A}")


def _month(f):
    return (f["day"].year, f["day"].month, f"{f['day']:%B}")


def _label(labels, name):
    return lambda f: None if f[name] is None else (labels[f[name]],)


def _at(role, *tables):
    return lambda f: tuple(table[f[role]] for table in tables) if f[role] in BOROUGHS else None


def _flow(f):
    return (BOROUGHS[f["zone"]], BOROUGHS[f["to"]]) if f["zone"] in BOROUGHS and f["to"] in BOROUGHS else None


def _hour(f):
    return (f["hour"], f"{f['hour']:02}:00")


TOTAL, MEAN = _sum("total"), _mean("total")
#: Per report: what a trip is grouped by (None: left out), its figures, and the place of the figure it falls by.
REPORTS = {
    "kpi_overview": (
        lambda f: (),
        [len, TOTAL, MEAN, _mean("miles"), _mean("minutes"), _speed, _mean("riders"), _sum("fee"), _mean("fee")], None),
    "monthly_operations": (_month, [_mean("miles"), _mean("minutes"), _speed], None),
    "trips_by_weekday": (_weekday, [len, MEAN], None),
    "weekend_vs_weekday": (lambda f: (f["day"].isoweekday() > 5,), [len, TOTAL, MEAN], None),
    "trips_by_weekday_hour": (lambda f: _weekday(f) + _hour(f), [len], None),
    "trips_by_day_period": (lambda f: (PERIODS[f["hour"]],), [len, TOTAL, MEAN], 1),
    "payment_type_summary": (_label(PAYMENTS, "payment"), [len, TOTAL, MEAN, _mean("tip")], 1),
    "rate_code_summary": (_label(RATES, "rate"), [len, TOTAL, _mean("miles"), MEAN], 1),
    "vendor_summary": (_label(VENDORS, "vendor"), [len, TOTAL, _mean("miles"), _mean("minutes")], 1),
    "congestion_fee_by_borough": (_at("zone", BOROUGHS), [len, _sum("fee"), _mean("fee")], 2),
    "revenue_by_service_zone": (_at("zone", SERVICE), [len, TOTAL, MEAN], 2),
    "top_pickup_zones": (_at("zone", BOROUGHS, ZONE_NAMES, SERVICE), [len, TOTAL], 3),
    "top_dropoff_zones": (_at("to", BOROUGHS, ZONE_NAMES, SERVICE), [len, TOTAL], 3),
    "trips_by_borough_hour": (lambda f: _at("zone", BOROUGHS)(f) and _at("zone", BOROUGHS)(f) + _hour(f), [len], None),
    "borough_flows": (_flow, [len, TOTAL, lambda group: len({(f["zone"], f["to"]) for f in group})], 2),
}


def _expected(key, figures) -> list[tuple]:
    groups = {}
    for f in FACTS:
        if key(f) is not None:
            groups.setdefault(key(f), []).append(f)
    return [(*k, *(figure(group) for figure in figures)) for k, group in groups.items()]


def _in_order(rows):
    return sorted(rows, key=lambda row: [(v is not None, str(v)) for v in row if not isinstance(v, float)])


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_plain_sums(spark, folder, name):
    key, figures, falls_by = REPORTS[name]
    found = [tuple(row) for row in getattr(report_jobs, name)(spark, folder).collect()]
    expected = _in_order(_expected(key, figures))
    assert len(found) == len(expected) > 0
    for row, wanted in zip(_in_order(found), expected, strict=True):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in wanted)
    if falls_by is not None:
        values = [row[falls_by] for row in found]
        assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("name, by", [("top_days_by_trips", 1), ("top_days_by_revenue", 2)])
def test_top_days(spark, folder, name, by):
    found = [tuple(row) for row in getattr(report_jobs, name)(spark, folder).collect()]
    days = _expected(lambda f: (f["day"],), [len, TOTAL])
    assert [row[by] for row in found] == pytest.approx(sorted((day[by] for day in days), reverse=True)[:20])
    by_day = {day[0]: day for day in days}
    assert all(row == (row[0], by_day[row[0]][1], pytest.approx(by_day[row[0]][2])) for row in found)


@pytest.mark.parametrize("name, role", [("measures_by_pickup_borough", "zone"), ("measures_by_dropoff_borough", "to")])
def test_measures_bind_geography_to_their_role(spark, folder, name, role):
    found = {r["borough"]: (r["trips"], r["revenue"], r["avg_speed"]) for r in getattr(report_jobs, name)(spark, folder).collect()}
    expected = {row[0]: row[1:] for row in _expected(_at(role, BOROUGHS), [len, TOTAL, _speed])}
    assert found == {borough: pytest.approx(figures) for borough, figures in expected.items()}


def test_profiles(spark, folder):
    def row(job):
        return tuple(job(spark, folder).first())

    minutes, miles = ([f[name] for f in FACTS] for name in ("minutes", "miles"))
    assert row(profile_jobs.staging_profile) == pytest.approx(
        (min(minutes), fmean(minutes), max(minutes), min(miles), fmean(miles), max(miles)))
    assert row(profile_jobs.cleaning_row_counts) == (401, 400, 1)
    counts = dict(map(tuple, profile_jobs.star_row_counts(spark, folder).collect()))
    assert (counts["fact_trip"], counts["dim_date"], counts["dim_time"], counts["dim_location"]) == (400, 365, 24, 7)
    boroughs = dict(map(tuple, profile_jobs.zones_per_borough(spark, folder).collect()))
    assert boroughs == {"Riverside": 2, "Unknown": 2, "Northgate": 1, "Harbor Point ": 1, "Eastfield": 1}
    days = _expected(lambda f: (f["day"],), [len])
    trips_a_day = [n for _, n in days]
    assert row(profile_jobs.daily_series_profile) == (
        min(days)[0], max(days)[0], len(days), pytest.approx(fmean(trips_a_day)), min(trips_a_day), max(trips_a_day))
    weekdays = {}
    for day, n in days:
        weekdays.setdefault(f"{day:%A}", []).append(n)
    means = dict(map(tuple, profile_jobs.daily_avg_by_weekday(spark, folder).collect()))
    assert means == {name: pytest.approx(fmean(n)) for name, n in weekdays.items()}
    assert list(means.values()) == sorted(means.values(), reverse=True)
    assert profile_jobs.preview_raw_trips(spark, folder).count() == 20


def test_warehouse_tables(spark, folder):
    counts = dict(map(tuple, warehouse_jobs.materialize_warehouse(spark, folder).collect()))
    pairs = {(f["zone"], f["to"]) for f in FACTS}
    assert (len(counts), counts["stage_trips"], counts["fact_trip"], counts["agg_location_flows"]) == (12, 400, 400, len(pairs))
    assert (counts["dim_payment_type"], counts["dim_rate_code"], counts["dim_vendor"]) == (4, 3, 3)
    roles = warehouse_jobs.dim_geography_roles(spark, folder).collect()
    assert {(r["role"], r["location_id"]) for r in roles} == {(role, k) for role in ("pickup", "dropoff") for k in (1, 2, 3, 4, 5, 6, 8)}
    exported = [tuple(r) for r in warehouse_jobs.export_daily_demand_csv(spark, folder).collect()]
    assert exported == [(day, n, pytest.approx(total)) for day, n, total in sorted(_expected(lambda f: (f["day"],), [len, TOTAL]))]


def test_zone_series_are_dense(spark, folder):
    found = forecast_jobs.zone_daily_demand_series(spark, folder).collect()
    days = [f["day"] for f in FACTS]
    assert len(found) == 6 * ((max(days) - min(days)).days + 1)
    expected = {row[:2]: row[2:] for row in _expected(lambda f: (f["zone"], f["day"]), [len, TOTAL])}
    for r in found:
        assert (r["total_trips"], r["total_revenue"]) == pytest.approx(expected.get((r["location_id"], r["date"]), (0, 0.0)))
