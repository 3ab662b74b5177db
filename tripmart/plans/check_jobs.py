"""Data-check jobs over the stored warehouse, and the suite that stores all results.

The checks read the tables of the current release as they are stored, so they also find
what went wrong in storage. The warehouse is built only if there is no release of the
present input files. A failing check is a row, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import checks
from tripmart.plans.inputs import Layers
from tripmart.plans.warehouse_jobs import current_tables, warehouse
from tripmart.sources.releases import Release, Releases

Tables = dict[str, DataFrame]


def _foreign_keys(t: Tables) -> DataFrame:
    names = ["fact_trip", "dim_date", "dim_time", "dim_location", "dim_borough", "dim_payment_type", "dim_rate_code", "dim_vendor"]
    return checks.warehouse_foreign_key_checks(*[t[name] for name in names])


def row_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = current_tables(spark, data_dir)
    return checks.row_count_checks(Layers(spark, data_dir).raw, t["stage_trips"], t["fact_trip"])


def staging_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.staging_rule_checks(current_tables(spark, data_dir)["stage_trips"])


def derivation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.derivation_checks(current_tables(spark, data_dir)["stage_trips"])


def foreign_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _foreign_keys(current_tables(spark, data_dir))


def reconciliation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = current_tables(spark, data_dir)
    return checks.reconciliation_checks(t["stage_trips"], t["fact_trip"])


def monthly_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = current_tables(spark, data_dir)
    return checks.monthly_revenue_check(t["stage_trips"], t["fact_trip"], t["dim_date"])


def checks_without_foreign_keys(raw: DataFrame, t: Tables) -> list[DataFrame]:
    """The checks that sound input data always passes."""
    staged, fact = t["stage_trips"], t["fact_trip"]
    return [
        checks.row_count_checks(raw, staged, fact),
        checks.staging_rule_checks(staged),
        checks.derivation_checks(staged),
        checks.reconciliation_checks(staged, fact),
        checks.monthly_revenue_check(staged, fact, t["dim_date"]),
    ]


def validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks over the current release and store one result row per check."""
    t = current_tables(spark, data_dir)
    parts = [*checks_without_foreign_keys(Layers(spark, data_dir).raw, t), _foreign_keys(t)]
    return warehouse(spark, data_dir).write("check_results", checks.validation_suite(parts).coalesce(1))


def publish_if_sound(releases: Releases, release: Release, tables: Tables, raw: DataFrame, inputs: str) -> list[str]:
    """Publish a finished release if its own tables pass the checks; returns the checks that fail.

    Foreign keys do not count, since raw trips break some of them. The results are stored with
    the release. One that fails stays unpublished, so readers keep the release before it.
    """
    results = checks.validation_suite(checks_without_foreign_keys(raw, tables)).coalesce(1)
    failed = release.write("check_results", results).filter("test_result = 'FAIL'").select("test_name").distinct()
    names = sorted(row["test_name"] for row in failed.collect())  # one row for each kind of check and month
    if not names:
        releases.publish(release, inputs)
    return names
