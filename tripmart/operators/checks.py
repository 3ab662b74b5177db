"""Data checks across the warehouse layers.

Every check returns ``test_name, failed_rows, test_result`` (``PASS`` when no row fails,
else ``FAIL``), optionally with evidence columns, and never raises on a failing check.

* Row rules over one table are evaluated in a single scan (one aggregate of ``count_if``
  columns, then unpivoted).
* Foreign keys are checked in a single scan of the child, which looks each key up in the
  parents' keys. A NULL key matches nothing, so it is an orphan.
* Reconciliations sum two-decimal columns as decimals, so equal data compares equal
  regardless of the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import exact_cents_sum, minute_boundaries_crossed
from tripmart.operators.staging import DEFAULT_LIMITS, CleaningLimits


def _result(failed: Column) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _side_by_side(rows: dict[str, DataFrame]) -> DataFrame:
    """Put several one-row results side by side in one row, columns prefixed by name.

    The rows are unioned with their names and folded by one aggregate, so no join is
    needed to combine them.
    """
    tagged = None
    columns: list[str] = []
    for name, df in rows.items():
        columns = df.columns
        part = df.select(F.lit(name).alias("_name"), *columns)
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(
        *[F.max(F.when(F.col("_name") == n, F.col(c))).alias(f"{n}{c}") for n in rows for c in columns]
    )


def rule_checks(df: DataFrame, violations: dict[str, Column]) -> DataFrame:
    """Count rows where each violation holds (NULL is not a violation); one scan."""
    counts = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(n) for n, v in violations.items()])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(n).cast("long").alias("failed_rows")) for n in violations])
        ).alias("r")
    )
    return stacked.select("r.test_name", "r.failed_rows", _result(F.col("r.failed_rows")).alias("test_result"))


def staging_rule_checks(staged: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS) -> DataFrame:
    """The eight business rules the staged trips must satisfy."""
    return rule_checks(
        staged,
        {
            "staging_only_2025": F.col("pickup_year") != limits.year,
            "staging_valid_datetime_order": F.col("tpep_dropoff_datetime") < F.col("tpep_pickup_datetime"),
            "staging_non_negative_trip_distance": F.col("trip_distance") < 0,
            "staging_non_negative_total_amount": F.col("total_amount") < 0,
            "staging_non_null_locations": F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(),
            "staging_valid_trip_duration_range": ~F.col("trip_duration_minutes").between(
                limits.min_minutes, limits.max_minutes
            ),
            "staging_valid_trip_distance_range": F.col("trip_distance") > limits.max_distance,
            "staging_valid_passenger_count_range": ~F.col("passenger_count").between(
                limits.min_passengers, limits.max_passengers
            ),
        },
    )


def derivation_checks(staged: DataFrame) -> DataFrame:
    """Staged derived columns against the timestamps and measures they come from."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    minutes = F.col("trip_duration_minutes")
    expected_speed = F.col("trip_distance") / (minutes.cast("double") / F.lit(60.0))
    return rule_checks(
        staged,
        {
            "pickup_date_derivation": F.col("pickup_date") != pickup.cast("date"),
            "dropoff_date_derivation": F.col("dropoff_date") != dropoff.cast("date"),
            "pickup_hour_derivation": F.col("pickup_hour") != F.hour(pickup),
            "trip_duration_derivation": minutes != minute_boundaries_crossed(pickup, dropoff),
            "avg_speed_derivation": (minutes > 0) & (F.abs(F.col("avg_speed_mph") - expected_speed) > 0.0001),
        },
    )


def foreign_key_checks(child: DataFrame, keys: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts for several foreign keys of one child table, in one scan of the child.

    ``keys`` holds ``(test_name, child_column, parent, parent_column)``. Each row looks its keys
    up in the parents' distinct keys, which are broadcast if they are small, and one aggregate
    counts those not found. Key values are compared as bigint.
    """
    rows = child.select(*[F.col(column).cast("long").alias(f"_key{k}") for k, (_, column, _, _) in enumerate(keys)])
    for k, (_, _, parent, column) in enumerate(keys):
        found = parent.select(F.col(column).cast("long").alias(f"_key{k}")).distinct().withColumn(f"_found{k}", F.lit(True))
        rows = rows.join(found, f"_key{k}", "left")
    return rule_checks(rows, {name: F.col(f"_found{k}").isNull() for k, (name, _, _, _) in enumerate(keys)})


def warehouse_foreign_key_checks(
    fact: DataFrame,
    dates: DataFrame,
    times: DataFrame,
    locations: DataFrame,
    boroughs: DataFrame,
    payment_types: DataFrame,
    rate_codes: DataFrame,
    vendors: DataFrame,
) -> DataFrame:
    """The nine foreign-key checks of the star schema."""
    fact_keys = foreign_key_checks(
        fact,
        [
            ("fact_pickup_date_fk", "pickup_date_key", dates, "date_key"),
            ("fact_dropoff_date_fk", "dropoff_date_key", dates, "date_key"),
            ("fact_pickup_time_fk", "pickup_time_key", times, "time_key"),
            ("fact_pickup_location_fk", "pickup_location_key", locations, "location_key"),
            ("fact_dropoff_location_fk", "dropoff_location_key", locations, "location_key"),
            ("fact_payment_type_fk", "payment_type_key", payment_types, "payment_type_key"),
            ("fact_rate_code_fk", "rate_code_key", rate_codes, "rate_code_key"),
            ("fact_vendor_fk", "vendor_key", vendors, "vendor_key"),
        ],
    )
    location_keys = foreign_key_checks(
        locations, [("dim_location_borough_fk", "borough_key", boroughs, "borough_key")]
    )
    order = ["fact_pickup_date_fk", "fact_dropoff_date_fk", "fact_pickup_time_fk", "fact_pickup_location_fk",
             "fact_dropoff_location_fk", "dim_location_borough_fk", "fact_payment_type_fk", "fact_rate_code_fk",
             "fact_vendor_fk"]
    pos = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("test_name"))
    return fact_keys.unionByName(location_keys).orderBy(pos)


def row_count_checks(raw: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleaning never adds rows; the fact keeps every staged row."""
    counts = _side_by_side(
        {
            "raw_": raw.agg(F.count(F.lit(1)).alias("rows")),
            "staging_": staged.agg(F.count(F.lit(1)).alias("rows")),
            "fact_": fact.agg(F.count(F.lit(1)).alias("rows")),
        }
    )
    first = counts.select(
        F.lit("raw_vs_staging_row_count").alias("test_name"),
        F.when(F.col("staging_rows") > F.col("raw_rows"), 1).otherwise(0).cast("long").alias("failed_rows"),
        "raw_rows",
        "staging_rows",
        F.lit(None).cast("long").alias("fact_rows"),
    )
    second = counts.select(
        F.lit("staging_vs_fact_row_count").alias("test_name"),
        F.abs(F.col("staging_rows") - F.col("fact_rows")).cast("long").alias("failed_rows"),
        F.lit(None).cast("long").alias("raw_rows"),
        "staging_rows",
        "fact_rows",
    )
    out = first.unionByName(second)
    return out.select("test_name", "failed_rows", _result(F.col("failed_rows")).alias("test_result"),
                      "raw_rows", "staging_rows", "fact_rows")


RECONCILED_COLUMNS = [
    ("revenue_staging_vs_fact", "total_amount"),
    ("tip_amount_staging_vs_fact", "tip_amount"),
    ("trip_distance_staging_vs_fact", "trip_distance"),
    ("cbd_fee_staging_vs_fact", "cbd_congestion_fee"),
]


def reconciliation_checks(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Totals of four columns in staging and in the fact, exact to the cent."""
    both = _side_by_side(
        {
            "s_": staged.agg(*[exact_cents_sum(F.col(c)).alias(c) for _, c in RECONCILED_COLUMNS]),
            "f_": fact.agg(*[exact_cents_sum(F.col(c)).alias(c) for _, c in RECONCILED_COLUMNS]),
        }
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("test_name"),
                    F.round(F.col(f"s_{c}"), 2).alias("sv"),
                    F.round(F.col(f"f_{c}"), 2).alias("fv"),
                )
                for n, c in RECONCILED_COLUMNS
            ]
        )
    )
    out = both.select(rows.alias("r")).select("r.test_name", "r.sv", "r.fv")
    failed = F.when(F.col("sv").eqNullSafe(F.col("fv")), 0).otherwise(1).cast("long")
    return out.select(
        "test_name",
        failed.alias("failed_rows"),
        _result(failed).alias("test_result"),
        F.col("sv").cast("double").alias("staging_value"),
        F.col("fv").cast("double").alias("fact_value"),
        (F.col("sv") - F.col("fv")).cast("double").alias("diff_value"),
    )


def monthly_revenue_check(staged: DataFrame, fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per month in staging against the fact joined to the calendar.

    A full outer join keeps a month missing on one side (it fails). Values are unrounded
    doubles; agreement is judged on exact decimal sums rounded to the cent.
    """
    s = staged.groupBy(F.col("pickup_year").alias("y"), F.col("pickup_month").alias("m")).agg(
        F.sum("total_amount").alias("staging_value"), exact_cents_sum(F.col("total_amount")).alias("s_exact")
    )
    per_day = fact.groupBy("pickup_date_key").agg(
        F.sum("total_amount").alias("v"), exact_cents_sum(F.col("total_amount")).alias("e")
    )
    d = F.broadcast(dates.select("date_key", "year", "month_number"))
    f = (
        per_day.join(d, per_day["pickup_date_key"] == d["date_key"], "inner")
        .groupBy(F.col("year").alias("fy"), F.col("month_number").alias("fm"))
        .agg(F.sum("v").alias("fact_value"), F.sum("e").alias("f_exact"))
    )
    joined = s.join(f, (s["y"] == f["fy"]) & (s["m"] == f["fm"]), "full_outer")
    y = F.coalesce("y", "fy")
    m = F.coalesce("m", "fm")
    agree = F.coalesce(F.round("s_exact", 2) == F.round("f_exact", 2), F.lit(False))
    failed = F.when(agree, 0).otherwise(1).cast("long")
    return joined.select(
        F.concat_ws("", F.lit("monthly_revenue_"), y.cast("string"), F.lit("_"), F.lpad(m.cast("string"), 2, "0")).alias(
            "test_name"
        ),
        failed.alias("failed_rows"),
        _result(failed).alias("test_result"),
        "staging_value",
        "fact_value",
        (F.col("staging_value") - F.col("fact_value")).alias("diff_value"),
    ).orderBy("test_name")


CHECK_RESULT_COLUMNS = ["test_name", "failed_rows", "test_result"]


def validation_suite(parts: list[DataFrame]) -> DataFrame:
    """All check results reduced to ``test_name, failed_rows, test_result``."""
    out = parts[0].select(*CHECK_RESULT_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*CHECK_RESULT_COLUMNS))
    return out
