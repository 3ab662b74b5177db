"""Builds of the warehouse as releases, checks of what is stored, and loads of new files only. All trips are made up."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import trip, trips, zones
from tripmart.functions.expressions import exact_cents_sum
from tripmart.operators.staging import QUARANTINE_COLUMNS
from tripmart.plans import check_jobs, incremental_jobs, warehouse_jobs
from tripmart.sources.schemas import RAW_TRIP_COLUMNS

T = dt.datetime
TRIPS = [
    trip(total_amount=10.0),
    trip(total_amount=20.0, cbd_congestion_fee=None),
    trip(tpep_pickup_datetime=T(2025, 4, 6, 8), tpep_dropoff_datetime=T(2025, 4, 6, 9), total_amount=30.0),
    trip(trip_distance=None, cbd_congestion_fee=None),
    trip(trip_distance=None, cbd_congestion_fee=None),
    trip(tpep_pickup_datetime=T(2024, 3, 4, 10), tpep_dropoff_datetime=T(2024, 3, 4, 9), PULocationID=None, tip_amount=-1.0),
]


@pytest.fixture
def folder(spark, tmp_path):
    trips(spark, TRIPS, 2).write.parquet(f"{tmp_path}/trip_records_2025-03.parquet")
    zones(spark).write.parquet(f"{tmp_path}/zone_lookup.parquet")
    return str(tmp_path)


def _results(df) -> dict[str, str]:
    return {r["test_name"]: r["test_result"] for r in df.collect()}


def test_quarantined_and_staged_trips_are_the_input(spark, folder):
    for _ in range(2):  # a rerun replaces the table
        rejected = warehouse_jobs.quarantine_rejected_trips(spark, folder)
    assert rejected.columns == QUARANTINE_COLUMNS
    assert sorted(r["broken_rules"] for r in rejected.collect()) == [
        *[["distance_not_negative", "distance_at_most_200"]] * 2,
        ["year_2025", "dropoff_not_before_pickup", "tip_not_negative", "pickup_location_present", "duration_1_to_600"],
    ]
    # A build writes both tables; NULL fees become 0 only in the staged one.
    warehouse_jobs.build_warehouse(spark, folder)
    release = warehouse_jobs.releases(spark, folder).current()
    assert sorted(map(repr, release.read("quarantined_trips").select(*QUARANTINE_COLUMNS).collect())) == sorted(map(repr, rejected.collect()))
    staged = warehouse_jobs.current_tables(spark, folder)["stage_trips"]
    assert sorted(map(repr, staged.collect())) == sorted(map(repr, warehouse_jobs.stage_trips(spark, folder).collect()))
    both = staged.select(*RAW_TRIP_COLUMNS).unionByName(rejected.select(*RAW_TRIP_COLUMNS)).drop("cbd_congestion_fee")
    given = trips(spark, TRIPS).drop("cbd_congestion_fee")
    assert both.exceptAll(given).count() == given.exceptAll(both).count() == 0


def test_readers_keep_the_old_release_until_a_build_is_whole(spark, folder, monkeypatch):
    first = warehouse_jobs.build_warehouse(spark, folder)["fact_trip"]
    trips(spark, TRIPS[:1]).write.parquet(f"{folder}/trip_records_2025-04.parquet")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(warehouse_jobs.aggs, "agg_location_flows", stop)
        with pytest.raises(InterruptedError):
            warehouse_jobs.current_tables(spark, folder)
    releases = warehouse_jobs.releases(spark, folder)
    assert releases.current().read("fact_trip").count() == first.count() == 3
    assert warehouse_jobs.current_tables(spark, folder)["fact_trip"].count() == 4
    assert releases.current().read("fact_trip").count() == 4


def test_a_trip_missing_in_storage_fails_the_checks(spark, folder, monkeypatch):
    tables = warehouse_jobs.build_warehouse(spark, folder)
    monkeypatch.setattr(warehouse_jobs, "build_warehouse", None)  # from here on nothing is rebuilt
    assert set(_results(check_jobs.reconciliation_checks(spark, folder)).values()) == {"PASS"}
    columns = {r["column_name"] for r in warehouse_jobs.warehouse_catalog(spark, folder).filter("table_name = 'dim_vendor'").collect()}
    assert columns == set(tables["dim_vendor"].columns)

    kept = tables["fact_trip"].filter("total_amount <> 30.0").collect()
    release = warehouse_jobs.releases(spark, folder).current()
    release.write("fact_trip", spark.createDataFrame(kept, tables["fact_trip"].schema))
    assert _results(check_jobs.reconciliation_checks(spark, folder))["revenue_staging_vs_fact"] == "FAIL"
    assert _results(check_jobs.row_count_checks(spark, folder)) == {"raw_vs_staging_row_count": "PASS", "staging_vs_fact_row_count": "FAIL"}
    assert _results(check_jobs.monthly_revenue_check(spark, folder)) == {"monthly_revenue_2025_03": "PASS", "monthly_revenue_2025_04": "FAIL"}
    suite = _results(check_jobs.validation_suite(spark, folder))
    assert suite["staging_only_2025"] == "PASS" and suite["staging_vs_fact_row_count"] == "FAIL"
    assert len(suite) == 2 + 8 + 5 + 9 + 4 + 2


def test_only_sound_releases_are_published(spark, folder):
    releases = warehouse_jobs.releases(spark, folder)
    layers = warehouse_jobs.Layers(spark, folder)
    release = releases.begin()
    tables = warehouse_jobs.write_tables(release, layers)
    broken = tables | {"fact_trip": tables["fact_trip"].limit(2)}
    assert "staging_vs_fact_row_count" in check_jobs.publish_if_sound(releases, release, broken, layers.raw, "1")
    assert releases.current() is None
    assert check_jobs.publish_if_sound(releases, release, tables, layers.raw, "2") == []
    assert releases.current("2").root == release.root and releases.current("1") is None


def test_a_second_load_opens_no_trip_file(spark, folder, monkeypatch):
    jobs = (incremental_jobs.incremental_warehouse_refresh, incremental_jobs.merge_late_trips_into_daily)
    read = []
    reader = incremental_jobs.read_raw_trips
    monkeypatch.setattr(incremental_jobs, "read_raw_trips", lambda spark, paths, kind: read.append(paths) or reader(spark, paths, kind))
    for total, files in ((3, 2), (3, None), (5, 1)):
        if total == 5:  # a new file, with late trips
            late = trips(spark, TRIPS[:2]).withColumn("source_file", F.lit("trips_2025-05.parquet"))
            late.coalesce(1).write.parquet(f"{folder}/trip_records_2025-05.parquet")
        for job in jobs:
            assert job(spark, folder).agg(F.sum("total_trips")).first()[0] == total
        assert [len(paths) for paths in read] == ([files] * 2 if files else [])
        read.clear()


def test_the_fact_keeps_the_order_in_which_trips_arrive(spark, tmp_path):
    days = [9, 2, 7, 2, 5]
    rows = [trip(tpep_pickup_datetime=T(2025, 3, d, 8), tpep_dropoff_datetime=T(2025, 3, d, 9)) for d in days]
    trips(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/trip_records.parquet")
    zones(spark).write.parquet(f"{tmp_path}/zone_lookup.parquet")
    for fact in (warehouse_jobs.fact_trip(spark, str(tmp_path)), warehouse_jobs.build_warehouse(spark, str(tmp_path))["fact_trip"]):
        stored = fact.select("trip_id", "pickup_date_key").coalesce(1).collect()
        assert [tuple(r) for r in stored] == [(k, 20250300 + d) for k, d in enumerate(days, start=1)]


def test_exact_sums_round_every_value_to_the_cent(spark):
    values = [0.1, 0.2, -7.35, 1.005, 2.675, 1e13 + 0.25, None]
    found = spark.createDataFrame([(v,) for v in values], "v double").agg(exact_cents_sum(F.col("v"))).first()[0]
    assert found == sum(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) for v in values if v is not None)
