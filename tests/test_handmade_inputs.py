"""Jobs over small input folders in every layout, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import daily, series, trip, trips, zones
from tripmart.operators.profiling import anomalies_by_file
from tripmart.operators.series import SeriesValidationError
from tripmart.plans import forecast_jobs, incremental_jobs, profile_jobs, report_jobs, stream_jobs, warehouse_jobs

T = dt.datetime
#: Five clean trips and three that cleaning takes out: 2024, backwards in time, no distance.
TRIPS = [
    trip(total_amount=10.0),
    trip(tpep_pickup_datetime=T(2025, 3, 4, 23, 50), tpep_dropoff_datetime=T(2025, 3, 5, 0, 10), total_amount=20.0, PULocationID=2),
    trip(tpep_pickup_datetime=T(2025, 4, 6, 8, 0), tpep_dropoff_datetime=T(2025, 4, 6, 8, 30), total_amount=30.0, DOLocationID=3,
         source_file="trips_2025-04.parquet"),
    trip(tpep_pickup_datetime=T(2025, 4, 6, 9, 0), tpep_dropoff_datetime=T(2025, 4, 6, 9, 30), total_amount=40.0, payment_type=2,
         source_file="trips_2025-04.parquet"),
    trip(total_amount=5.0, source_file="trips_2025-04.parquet"),
    trip(tpep_pickup_datetime=T(2024, 12, 31, 10, 0), tpep_dropoff_datetime=T(2024, 12, 31, 10, 30)),
    trip(tpep_dropoff_datetime=T(2025, 3, 4, 9, 0)),
    trip(trip_distance=-1.0, source_file="trips_2025-04.parquet"),
]


def _folder(spark, root, rows, layout: str = "parts") -> str:
    raw = trips(spark, rows)
    if layout == "file":
        raw.coalesce(1).write.parquet(f"{root}/one")
        next((root / "one").glob("*.parquet")).rename(root / "trip_records.parquet")
    elif layout == "parts":
        raw.repartition(3).write.parquet(f"{root}/trip_records.parquet")
    else:
        for month in ("03", "04"):
            part = raw.filter(f"source_file = 'trips_2025-{month}.parquet'")
            part.write.parquet(f"{root}/trip_records_2025-{month}.parquet")
    zones(spark).write.parquet(f"{root}/zone_lookup.parquet")
    return str(root)


def _rows(df, *columns) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.collect()]


@pytest.mark.parametrize("layout", ["file", "parts", "monthly"])
def test_every_layout_gives_every_row_to_batch_and_stream(spark, tmp_path, layout):
    folder = _folder(spark, tmp_path, TRIPS, layout)
    assert warehouse_jobs.ingest_raw_trips(spark, folder).count() == 8
    days = _rows(stream_jobs.streaming_daily_demand(spark, folder), "pickup_date", "total_trips", "total_revenue")
    assert days == [(dt.date(2025, 3, 4), 3, 35.0), (dt.date(2025, 4, 6), 2, 70.0)]
    hours = stream_jobs.streaming_zone_hourly_counts(spark, folder)
    assert sorted(r[0] for r in _rows(hours, "trips")) == [1, 1, 1, 2]
    quality = _rows(stream_jobs.streaming_quality_counts(spark, folder), "source_file", "raw_rows", "staged_rows", "rejected_rows")
    assert quality == [("trips_2025-03.parquet", 4, 2, 2), ("trips_2025-04.parquet", 4, 3, 1)]


def test_folders_with_the_same_last_name_keep_their_own_state(spark, tmp_path):
    for parent, rows, total in (("a", TRIPS, 5), ("b", TRIPS[:1], 1), ("c", [], 0)):
        (tmp_path / parent / "data").mkdir(parents=True)
        folder = _folder(spark, tmp_path / parent / "data", rows)
        for job in (
            incremental_jobs.incremental_warehouse_refresh,
            incremental_jobs.merge_late_trips_into_daily,
            stream_jobs.streaming_daily_demand,
        ):
            assert sum(n for (n,) in _rows(job(spark, folder), "total_trips")) == total


def test_reports_on_known_trips(spark, tmp_path):
    folder = _folder(spark, tmp_path, TRIPS)
    monthly = report_jobs.monthly_trips_revenue(spark, folder).collect()
    assert [tuple(r)[-3:] for r in monthly if r["total_trips"]] == [(3, 35.0, pytest.approx(35 / 3, abs=0.01)), (2, 70.0, 35.0)]
    boroughs = {r["borough"]: r["total_trips"] for r in report_jobs.revenue_by_borough(spark, folder).collect()}
    assert boroughs == {"Northgate": 4, "Riverside": 1}
    assert sorted(r["total_trips"] for r in report_jobs.trips_by_hour(spark, folder).collect() if r["total_trips"]) == [1, 1, 1, 2]
    flows = warehouse_jobs.agg_location_flows(spark, folder).collect()
    assert sum(r["total_trips"] for r in flows) == 5 and len(flows) == 3
    routes = _rows(profile_jobs.approx_distinct_routes_by_day(spark, folder), "trips", "distinct_routes")
    assert routes == [(3, 2), (2, 2)]


def test_forecast_jobs_refuse_series_they_cannot_model(spark, tmp_path):
    start = dt.date(2025, 1, 1)
    gap = daily(spark, "Z1", start, [5] * 120)
    series(spark, gap[:50] + gap[51:]).write.parquet(f"{tmp_path}/demand_series.parquet")
    with pytest.raises(SeriesValidationError):
        forecast_jobs.ridge_calendar_revenue(spark, str(tmp_path))
    with pytest.raises(SeriesValidationError):
        forecast_jobs.forecast_daily_demand_job(spark, str(tmp_path), strict=True)


def test_anomalies_by_file(spark, tmp_path):
    # The components of a made-up trip add up to 14.25.
    rows = [
        *[trip(total_amount=14.25)] * 3,
        trip(total_amount=14.254),
        trip(total_amount=14.26),
        trip(total_amount=None),
        trip(total_amount=13.5, cbd_congestion_fee=None),
        *[trip(total_amount=-14.25, payment_type=4, store_and_fwd_flag=None)] * 2,
        trip(total_amount=14.25, source_file="trips_2025-04.parquet"),
    ]
    found = profile_jobs.trip_anomaly_profile(spark, _folder(spark, tmp_path, rows))
    march, april = "trips_2025-03.parquet", "trips_2025-04.parquet"
    assert [tuple(r) for r in found.collect()] == [
        (march, "repeat", 3, 2, 1),
        (march, "reversal", 2, 0, 2),
        (march, "total_mismatch", 3, 1, 2),
        *[(april, pattern, 0, 0, 0) for pattern in ("repeat", "reversal", "total_mismatch")],
    ]


def test_repeats_are_told_by_every_column_but_counted_without_whole_rows(spark):
    rows = [trip(extra=None, tolls_amount=5.0), trip(extra=5.0, tolls_amount=None), *[trip(extra=-0.0, tolls_amount=None)] * 2, trip(extra=0.0, tolls_amount=None)]
    found = anomalies_by_file(trips(spark, rows))
    assert {r["pattern"]: (r["raw_rows"], r["staged_rows"]) for r in found.collect()}["repeat"] == (2, 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any("tolls_amount" in line for line in plan.splitlines() if "Aggregate" in line)
