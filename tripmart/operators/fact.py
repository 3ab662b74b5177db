"""The trip fact: staged trips projected onto keys and measures.

``fact_measures`` is the projection alone (no shuffle), which every report reads.
``fact_trip`` adds the dense surrogate ``trip_id`` 1..N over the stored staged trips. A
row's id is its place in its Parquet file plus the rows of the files before it, in the
order of their names. So ids need no shuffle and no hot key, and are the same whenever the
same files are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.expressions import date_key

FACT_MEASURE_COLUMNS = [
    "pickup_date_key",
    "dropoff_date_key",
    "pickup_time_key",
    "pickup_location_key",
    "dropoff_location_key",
    "payment_type_key",
    "rate_code_key",
    "vendor_key",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "avg_speed_mph",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "cbd_congestion_fee",
    "Airport_fee",
    "total_amount",
]

FACT_COLUMNS = ["trip_id", *FACT_MEASURE_COLUMNS]


def fact_measures(staged: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Staged trips -> fact columns without the surrogate id.

    ``carry`` names staged columns to keep after the fact columns (such as the delivery
    file, for loads that work file by file).
    """
    return staged.select(*_fact_columns(), *carry)


def _fact_columns() -> list[Column | str]:
    return [
        date_key(F.col("pickup_date")).alias("pickup_date_key"),
        date_key(F.col("dropoff_date")).alias("dropoff_date_key"),
        F.col("pickup_hour").alias("pickup_time_key"),
        F.col("PULocationID").alias("pickup_location_key"),
        F.col("DOLocationID").alias("dropoff_location_key"),
        F.col("payment_type").alias("payment_type_key"),
        F.col("RatecodeID").alias("rate_code_key"),
        F.col("VendorID").alias("vendor_key"),
        "passenger_count",
        "trip_distance",
        "trip_duration_minutes",
        "avg_speed_mph",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "cbd_congestion_fee",
        "Airport_fee",
        "total_amount",
    ]


def with_dense_id(stored: DataFrame, columns: list[Column | str] | None = None, id_column: str = "trip_id") -> DataFrame:
    """Number the rows of a stored Parquet table 1..N and project it onto ``columns`` (default: all).

    ``stored`` must read the table directly, without a filter. Counting the rows of each file
    reads no column. The counts are broadcast: one short row for each file of the table, whose
    list the driver holds for every scan anyway.
    """
    file = F.col("_metadata.file_name")
    counts = stored.groupBy(file.alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_file", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"))
    rows = stored.select(file.alias("_file"), F.col("_metadata.row_index").alias("_row"), *(columns or stored.columns))
    names = rows.columns[2:]
    numbered = rows.join(F.broadcast(before), "_file")
    return numbered.select((F.col("_before") + F.col("_row") + 1).cast("long").alias(id_column), *names)


def fact_trip(staged: DataFrame) -> DataFrame:
    """Stored staged trips -> the 23-column fact with a dense ``trip_id``."""
    return with_dense_id(staged, _fact_columns())
