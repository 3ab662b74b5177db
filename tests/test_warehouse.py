"""Dimensions, the fact and its dense ids, reports' edge cases and the data checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import trip, trips, zones
from tripmart.operators import checks
from tripmart.operators import dimensions as dims
from tripmart.operators import reports
from tripmart.operators.fact import fact_measures, with_dense_id
from tripmart.operators.staging import stage_trips

T = dt.datetime


def _star(spark, rows):
    z = zones(spark)
    boroughs = dims.dim_borough(z)
    return reports.Star(
        fact_measures(stage_trips(trips(spark, rows))),
        dims.dim_date(spark),
        dims.dim_time(spark),
        dims.dim_location(z, boroughs),
        boroughs,
    )


def test_dim_borough_folds_unmapped_and_orders_by_code_point(spark):
    rows = [tuple(r) for r in dims.dim_borough(zones(spark)).orderBy("borough_key").collect()]
    assert rows == [(1, "Eastfield"), (2, "Harbor Point "), (3, "Northgate"), (4, "Riverside"), (5, "Unknown"), (6, None)]


def test_dim_location_distinct_and_null_borough_dropped(spark):
    z = zones(spark)
    loc = dims.dim_location(z, dims.dim_borough(z))
    ids = sorted(r["location_id"] for r in loc.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 8]
    row6 = loc.filter("location_id = 6").first()
    assert row6["zone_name"] == "N/A" and row6["service_zone"] == "Unknown"


def test_dim_date_and_time(spark):
    d = {r["full_date"]: r for r in dims.dim_date(spark).collect()}
    assert len(d) == 365
    jan5 = d[dt.date(2025, 1, 5)]
    assert (jan5["day_of_week"], jan5["day_name"], jan5["is_weekend"], jan5["season"]) == (0, "Sunday", True, "Winter")
    dec29 = d[dt.date(2025, 12, 29)]
    assert (dec29["week_of_year"], dec29["year_quarter"], dec29["month_name"]) == (1, "2025-Q4", "December")
    assert d[dt.date(2025, 2, 28)]["is_month_end"] and d[dt.date(2025, 3, 1)]["is_month_start"]
    t = {r["hour_24"]: r for r in dims.dim_time(spark).collect()}
    assert (t[7]["time_label"], t[7]["day_period"], t[7]["is_peak_commute_hour"]) == ("07:00", "Morning", True)
    assert (t[21]["day_period"], t[5]["day_period"]) == ("Late Evening", "Night")


def test_code_dimensions_keep_null_code_as_other(spark):
    staged = stage_trips(trips(spark, [trip(payment_type=None), trip(payment_type=3), trip(payment_type=9)]))
    rows = {r["payment_type_code"]: r["payment_type_desc"] for r in dims.dim_payment_type(staged).collect()}
    assert rows == {None: "Other", 3: "No charge", 9: "Other"}


def test_dense_ids_over_many_files_are_the_same_on_every_run(spark, tmp_path):
    spark.range(0, 5000, numPartitions=7).select("id", (F.col("id") % 13).alias("v")).write.parquet(f"{tmp_path}/rows")
    stored = spark.read.parquet(f"{tmp_path}/rows")
    first, again = (with_dense_id(stored).collect() for _ in range(2))
    assert sorted(r["trip_id"] for r in first) == list(range(1, 5001))
    assert {r["id"]: r["trip_id"] for r in first} == {r["id"]: r["trip_id"] for r in again}
    assert first[0]["v"] == first[0]["id"] % 13


def test_tip_rates_mean_of_ratios_and_ratio_of_sums(spark):
    rows = [trip(tip_amount=1.0, fare_amount=10.0), trip(tip_amount=9.0, fare_amount=30.0),
            trip(tip_amount=2.0, fare_amount=0.0)]
    star = _star(spark, rows)
    assert abs(reports.tips_by_payment_type(star).first()["avg_tip_pct_of_fare"] - 0.2) < 1e-12
    assert abs(reports.measures_by_month(star).first()["tip_pct_of_fare"] - 0.3) < 1e-12


def test_distance_bounds_go_to_higher_band(spark):
    rows = [trip(trip_distance=d) for d in (0.99, 1.0, 3.0, 5.0, 10.0)]
    got = [(r["distance_bucket"], r["total_trips"]) for r in reports.distance_buckets(_star(spark, rows)).collect()]
    assert got == [("< 1 mile", 1), ("1-3 miles", 1), ("3-5 miles", 1), ("5-10 miles", 1), ("10+ miles", 1)]


def test_dense_daily_report_has_zero_days(spark):
    out = reports.daily_trips_revenue_dense(_star(spark, [trip()])).collect()
    assert len(out) == 365
    assert sum(r["total_trips"] for r in out) == 1
    assert all(r["total_revenue"] == 0.0 for r in out if r["total_trips"] == 0)


def test_roles_switch_geography(spark):
    rows = [trip(PULocationID=1, DOLocationID=2), trip(PULocationID=1, DOLocationID=3), trip(PULocationID=2, DOLocationID=99)]
    out = {r["borough"]: r for r in reports.pickup_vs_dropoff_by_borough_month(_star(spark, rows)).collect()}
    assert (out["Northgate"]["pickup_trips"], out["Northgate"]["dropoff_trips"]) == (2, None)
    assert (out["Riverside"]["pickup_trips"], out["Riverside"]["dropoff_trips"]) == (1, 2)


def test_duplicate_location_rows_count_twice(spark):
    dup = [(1, "Northgate", "Alder Park", "Core Zone"), (1, "Northgate", "Alder Park East", "Core Zone")]
    z = zones(spark, dup)
    boroughs = dims.dim_borough(z)
    star = reports.Star(fact_measures(stage_trips(trips(spark, [trip(PULocationID=1)]))), dims.dim_date(spark),
                        dims.dim_time(spark), dims.dim_location(z, boroughs), boroughs)
    assert reports.revenue_by_borough(star).first()["total_trips"] == 2


def _check(df, name):
    return {r["test_name"]: r for r in df.collect()}[name]


def test_rule_and_derivation_checks_can_fail(spark):
    staged = stage_trips(trips(spark, [trip(), trip()]))
    bad = staged.withColumn("pickup_year", F.lit(2024)).withColumn("trip_distance", F.lit(-1.0)).withColumn(
        "pickup_hour", F.lit(3)
    ).withColumn("avg_speed_mph", F.lit(1.0)).withColumn("PULocationID", F.lit(None).cast("int"))
    rules = checks.staging_rule_checks(bad)
    assert _check(rules, "staging_only_2025")["failed_rows"] == 2
    assert _check(rules, "staging_non_negative_trip_distance")["test_result"] == "FAIL"
    assert _check(rules, "staging_non_null_locations")["failed_rows"] == 2
    assert _check(checks.staging_rule_checks(staged), "staging_only_2025")["test_result"] == "PASS"
    derived = checks.derivation_checks(bad)
    assert _check(derived, "pickup_hour_derivation")["failed_rows"] == 2
    assert _check(derived, "avg_speed_derivation")["failed_rows"] == 2
    assert _check(derived, "trip_duration_derivation")["failed_rows"] == 0


def test_foreign_keys_count_null_and_unknown_keys(spark):
    star = _star(spark, [trip(), trip(DOLocationID=999), trip(RatecodeID=None),
                         trip(tpep_pickup_datetime=T(2025, 12, 31, 23, 50), tpep_dropoff_datetime=T(2026, 1, 1, 0, 10))])
    staged = stage_trips(trips(spark, [trip(), trip(DOLocationID=999), trip(RatecodeID=None)]))
    out = checks.warehouse_foreign_key_checks(
        star.fact, star.dates, star.times, star.locations, star.boroughs,
        dims.dim_payment_type(staged), dims.dim_rate_code(staged), dims.dim_vendor(staged),
    )
    got = {r["test_name"]: r["failed_rows"] for r in out.collect()}
    assert len(got) == 9
    assert got["fact_dropoff_location_fk"] == 1
    assert got["fact_rate_code_fk"] == 1
    assert got["fact_dropoff_date_fk"] == 1
    assert got["fact_pickup_date_fk"] == 0


def test_reconciliations_and_row_counts_can_fail(spark):
    raw = trips(spark, [trip(), trip(total_amount=20.0), trip(passenger_count=None)])
    staged = stage_trips(raw)
    fact = fact_measures(staged)
    ok = {r["test_name"]: r for r in checks.reconciliation_checks(staged, fact).collect()}
    assert ok["revenue_staging_vs_fact"]["test_result"] == "PASS"
    assert ok["revenue_staging_vs_fact"]["staging_value"] == 33.5
    short = fact.filter(F.col("total_amount") < 15)
    bad = {r["test_name"]: r for r in checks.reconciliation_checks(staged, short).collect()}
    assert bad["revenue_staging_vs_fact"]["failed_rows"] == 1 and bad["revenue_staging_vs_fact"]["diff_value"] == 20.0
    counts = {r["test_name"]: r for r in checks.row_count_checks(raw, staged, short).collect()}
    assert counts["raw_vs_staging_row_count"]["test_result"] == "PASS"
    assert counts["staging_vs_fact_row_count"]["failed_rows"] == 1
    monthly = checks.monthly_revenue_check(staged, short, dims.dim_date(spark)).collect()
    assert [(r["test_name"], r["test_result"]) for r in monthly] == [("monthly_revenue_2025_03", "FAIL")]


def test_fact_trip_job_has_dense_ids(spark, sf001):
    from tripmart.plans.warehouse_jobs import fact_trip

    df = fact_trip(spark, sf001)
    ids = df.agg(F.min("trip_id"), F.max("trip_id"), F.count_distinct("trip_id"), F.count(F.lit(1))).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]


def test_code_dimensions_from_one_scan_equal_separate_builds(spark):
    staged = stage_trips(trips(spark, [trip(payment_type=None, RatecodeID=99, VendorID=7), trip(), trip(payment_type=4)]))
    together = dims.code_dimensions(dims.code_pairs(staged))
    separate = (dims.dim_payment_type(staged), dims.dim_rate_code(staged), dims.dim_vendor(staged))
    for a, b in zip(together, separate):
        assert a.schema == b.schema
        assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_measure_binds_grouping_and_filter_to_the_role(spark):
    rows = [trip(PULocationID=1, DOLocationID=2, total_amount=10.0), trip(PULocationID=1, DOLocationID=3, total_amount=20.0),
            trip(PULocationID=2, DOLocationID=1, total_amount=5.0, payment_type=2)]
    star = _star(spark, rows)
    by_pickup = {r["borough"]: r for r in reports.measure(star, ["trips", "revenue"], ["borough"]).collect()}
    assert (by_pickup["Northgate"]["trips"], by_pickup["Northgate"]["revenue"]) == (2, 30.0)
    riverside_dropoffs = reports.measure(star, ["trips"], ["month_name"], where=F.col("borough") == "Riverside", role="dropoff")
    assert [tuple(r) for r in riverside_dropoffs.collect()] == [("March", 2)]
    cash = reports.measure(star, ["trips", "avg_revenue_per_trip"], ["payment_type_desc"],
                           where=F.col("payment_type_desc") == "Cash").collect()
    assert [tuple(r) for r in cash] == [("Cash", 1, 5.0)]
    total = reports.measure(star, ["trips", "tip_pct_of_fare"]).first()
    assert total["trips"] == 3


def test_measure_filters_on_fact_keys(spark):
    star = _star(spark, [trip(VendorID=1, PULocationID=1), trip(VendorID=2, PULocationID=1), trip(VendorID=2, PULocationID=2)])
    second = F.col("vendor_key") == 2
    assert reports.measure(star, ["trips"], where=second).first()["trips"] == 2
    assert reports.measure(star, ["trips"], where=F.col("vendor_key") == 99).first()["trips"] == 0
    by_borough = reports.measure(star, ["trips"], ["borough"], where=second & (F.col("pickup_location_key") == 1))
    assert [tuple(r) for r in by_borough.collect()] == [("Northgate", 1)]
