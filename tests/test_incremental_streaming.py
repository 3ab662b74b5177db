"""Restartable loads: streaming rollups, file-by-file daily loads and late-file upserts."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripmart.operators import aggregates as aggs
from tripmart.operators import dimensions as dims
from tripmart.operators.fact import fact_measures
from tripmart.operators.staging import stage_trips
from tripmart.plans.incremental import BoroughDailyMerger, DailyDemandLoader, delivery_files
from tripmart.sources.readers import read_raw_trips, read_zone_lookup
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.rollups import DAILY_DEMAND, QUALITY


def _raw(spark, sf0001):
    return read_raw_trips(spark, os.path.join(sf0001, "trip_records.parquet"))


def test_streaming_rollup_survives_restart_and_counts_once(spark, sf0001):
    raw = _raw(spark, sf0001)
    files = delivery_files(raw)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    output = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"

    def land(names):
        for name in names:
            part = raw.filter(F.col("source_file") == name).coalesce(1)
            part.write.mode("overwrite").parquet(f"{landing}/_staging_{name}")
            src = [f for f in os.listdir(f"{landing}/_staging_{name}") if f.endswith(".parquet")][0]
            shutil.copyfile(f"{landing}/_staging_{name}/{src}", f"{landing}/trip_records_{name}")

    land(files[:5])
    first = DAILY_DEMAND.run(spark, f"{landing}/trip_records_*", output)
    assert first.agg(F.sum("total_trips")).first()[0] > 0
    land(files[5:])
    after_restart = DAILY_DEMAND.run(spark, f"{landing}/trip_records_*", output)
    again = DAILY_DEMAND.run(spark, f"{landing}/trip_records_*", output)
    batch = stage_trips(raw).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue")
    )
    cols = ["pickup_date", "total_trips", "total_revenue"]
    expected = [tuple(r) for r in batch.select(*cols).collect()]
    assert_same_rows([tuple(r) for r in after_restart.select(*cols).collect()], expected, cols)
    assert_same_rows([tuple(r) for r in again.select(*cols).collect()], expected, cols)

    quality = QUALITY.run(spark, f"{landing}/trip_records_*", output + "_quality")
    totals = quality.agg(F.sum("raw_rows"), F.sum("staged_rows")).first()
    assert (totals[0], totals[1]) == (raw.count(), stage_trips(raw).count())


def test_daily_loader_resumes_in_any_order(spark, sf0001):
    raw = _raw(spark, sf0001)
    dates = dims.dim_date(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files = delivery_files(raw)
    order = files[::-1]
    DailyDemandLoader(wh, dates).load_pending(raw, order[:4])
    # A new loader stands for a restart: it finds the loaded files in the manifest.
    loader = DailyDemandLoader(wh, dates)
    assert loader.loaded() == set(order[:4])
    assert loader.load(raw, order[0]) is False
    loader.load_pending(raw, order)
    got = loader.daily_demand()
    expected = aggs.agg_daily_demand(fact_measures(stage_trips(raw)), dates)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)


def test_borough_merge_is_idempotent_and_recovers_from_a_stop(spark, sf0001):
    raw = _raw(spark, sf0001)
    zones = read_zone_lookup(spark, os.path.join(sf0001, "zone_lookup.parquet"))
    dates, boroughs = dims.dim_date(spark), dims.dim_borough(zones)
    locations = dims.dim_location(zones, boroughs)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files = delivery_files(raw)
    merger = BoroughDailyMerger(wh, dates, locations, boroughs)
    merger.merge_all(raw, files[6:])
    # Stop after staging a merge but before committing it.
    merger._stage(raw, files[:1])
    resumed = BoroughDailyMerger(wh, dates, locations, boroughs)
    assert resumed.merge_all(raw, files) == files[1:6]
    assert resumed.merge_all(raw) == []
    got = resumed.stored()
    expected = aggs.agg_daily_borough_demand(fact_measures(stage_trips(raw)), dates, locations, boroughs)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns)
