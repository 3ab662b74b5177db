"""Repairing a stored fact day by day.

The fact is stored with one folder for each pickup day. Days are compared by fingerprints
first, so that only the rows of days that differ are shuffled and only their folders are
written again. The report is stored before the repair begins. A repair that was halted can be
run again: days already mended agree, and the others are found once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.fact import FACT_COLUMNS, FACT_MEASURE_COLUMNS
from tripmart.sources.warehouse import Warehouse

DAY = "pickup_date_key"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows whose day is NULL


def store_by_day(wh: Warehouse, name: str, fact: DataFrame) -> DataFrame:
    """Replace table ``name`` with ``fact``, one folder for each pickup day."""
    return wh.write(name, fact.select(*FACT_COLUMNS).hint("rebalance", DAY), partition_by=[DAY])


def _fingerprint(rows: DataFrame, side: str) -> DataFrame:
    """Per day the number of rows and the sum of their hashes, in three parts that cannot overflow."""
    digest = F.xxhash64(*FACT_MEASURE_COLUMNS, *[F.col(c).isNull() for c in FACT_MEASURE_COLUMNS])
    part = F.lit(2**22 - 1)
    sums = [F.sum(F.shiftrightunsigned("_digest", bits).bitwiseAND(part)) for bits in (0, 22, 44)]
    days = rows.select(DAY, digest.alias("_digest")).groupBy(DAY)
    return days.agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.array(*sums).alias(f"{side}_sums"))


def differing_days(stored: DataFrame, correct: DataFrame) -> DataFrame:
    """``pickup_date_key, stored_rows, correct_rows, missing_rows, surplus_rows`` of days that differ.

    Rows are compared on every column but ``trip_id``; NULL equals NULL, and a row counts as often
    as it occurs. A changed row is both missing and surplus.
    """
    a, b = _fingerprint(stored, "stored"), _fingerprint(correct, "correct")
    days = a.join(b.withColumnRenamed(DAY, "_day"), F.col(DAY).eqNullSafe(F.col("_day")), "full")
    days = days.filter(~F.col("stored_sums").eqNullSafe(F.col("correct_sums")) | ~F.col("stored_rows").eqNullSafe(F.col("correct_rows")))
    suspects = [r[0] for r in days.select(F.coalesce(DAY, "_day")).collect()]  # one number for each day

    def side(rows: DataFrame, correct: int) -> DataFrame:
        return rows.filter(_is_among(suspects)).select(*FACT_MEASURE_COLUMNS, F.lit(correct).alias("_correct"))

    kinds = side(stored, 0).unionByName(side(correct, 1)).groupBy(*FACT_MEASURE_COLUMNS).agg(
        F.count_if(F.col("_correct") == 0).alias("_stored"), F.count_if(F.col("_correct") == 1).alias("_correct")
    )
    lack = F.col("_correct") - F.col("_stored")
    found = kinds.groupBy(DAY).agg(
        F.sum("_stored").alias("stored_rows"),
        F.sum("_correct").alias("correct_rows"),
        F.sum(F.greatest(lack, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-lack, F.lit(0))).alias("surplus_rows"),
    )
    return found.filter("missing_rows > 0 OR surplus_rows > 0")


def _is_among(days: list[int | None]) -> Column:
    known = F.coalesce(F.col(DAY).isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col(DAY).isNull() if None in days else known


def repair_days(wh: Warehouse, name: str, correct: DataFrame) -> DataFrame:
    """Make the table ``name`` of ``store_by_day`` equal ``correct``; returns the stored report of what was wrong.

    Only the folders of days that differ are written. A day that should have no rows keeps an
    empty folder.
    """
    stored = wh.read_as(name, correct.select(*FACT_COLUMNS).schema)
    report = wh.write(f"{name}_repairs", differing_days(stored, correct).coalesce(1))
    days = report.select(DAY, "correct_rows").collect()  # one short row for each day
    refill = [r[DAY] for r in days if r["correct_rows"]]
    if refill:
        rows = correct.filter(_is_among(refill)).select(*FACT_COLUMNS).hint("rebalance", DAY)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DAY).parquet(wh.path(name))
    for day in (r[DAY] for r in days if not r["correct_rows"]):
        folder = f"{wh.path(name)}/{DAY}={_NO_DAY if day is None else day}"
        correct.select(*FACT_COLUMNS).drop(DAY).limit(0).write.mode("overwrite").parquet(folder)
    return report
