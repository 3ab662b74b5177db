"""Sketch accuracy against exact answers, and the shape of the physical plans."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tripmart.plans import profile_jobs, report_jobs
from tripmart.plans.inputs import Layers


def _plan(df) -> str:
    limit = "spark.sql.maxMetadataStringLength"  # by default, long filter lists are cut
    df.sparkSession.conf.set(limit, "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset(limit)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["borough"]: r for r in profile_jobs.approx_trip_quantiles_by_borough(spark, sf001).collect()}
    layers = Layers(spark, sf001)
    geo = layers.star().geography().select("location_key", "borough")
    joined = layers.fact.join(geo, F.col("pickup_location_key") == F.col("location_key")).select(
        "borough", "total_amount", "trip_duration_minutes"
    ).toPandas()
    for borough, g in joined.groupby("borough"):
        for col, prefix in (("total_amount", "total_amount"), ("trip_duration_minutes", "duration")):
            values = np.sort(g[col].to_numpy(dtype=float))
            n = len(values)
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                lo = values[max(0, int(np.ceil((q - 0.01) * n)) - 1)]
                hi = values[min(n - 1, int(np.ceil((q + 0.01) * n)) - 1)]
                v = got[borough][f"{name}_{prefix}"]
                assert lo <= v <= hi, (borough, col, q, lo, v, hi)
        assert got[borough]["trips"] == len(g)


def test_distinct_routes_within_five_percent(spark, sf001):
    got = {r["pickup_date_key"]: r for r in profile_jobs.approx_distinct_routes_by_day(spark, sf001).collect()}
    fact = Layers(spark, sf001).fact
    exact = fact.groupBy("pickup_date_key").agg(
        F.count_distinct("pickup_location_key", "dropoff_location_key").alias("n"), F.count(F.lit(1)).alias("trips")
    ).collect()
    for r in exact:
        assert got[r["pickup_date_key"]]["trips"] == r["trips"]
        assert abs(got[r["pickup_date_key"]]["distinct_routes"] - r["n"]) <= 0.05 * r["n"]


def test_report_plans_push_filters_and_stay_in_the_jvm(spark, sf001):
    for job in (report_jobs.monthly_trips_revenue, report_jobs.revenue_by_borough, report_jobs.top_pickup_zones):
        plan = _plan(job(spark, sf001))
        pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
        assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SortMergeJoin" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(report_jobs.monthly_trips_revenue(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "store_and_fwd_flag" not in schema and "source_file" not in schema and "extra" not in schema


def test_results_do_not_depend_on_partitioning(spark, sf001):
    layers = Layers(spark, sf001)
    one = report_jobs.reports.revenue_by_borough(layers.star())
    spread = Layers(spark, sf001, raw=layers.raw.repartition(13))
    many = report_jobs.reports.revenue_by_borough(spread.star())
    a = [(r[0], r[1], round(r[2], 6)) for r in one.collect()]
    b = [(r[0], r[1], round(r[2], 6)) for r in many.collect()]
    assert a == b


def test_ridge_fit_sends_only_per_series_sums_to_python(spark, sf001):
    from tripmart.operators import ridge
    from tripmart.plans import forecast_jobs

    rows = forecast_jobs._prep(spark, sf001).calendar_rows
    plan = _plan(ridge.fit_ridge(rows, ["series_key"], "total_trips", with_lags=False))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The Python step sits after the per-series aggregate, never directly on the rows.
    before_python = plan.split("MapInPandas")[1]
    assert "HashAggregate" in before_python or "ObjectHashAggregate" in before_python or "SortAggregate" in before_python
