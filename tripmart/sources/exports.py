"""CSV hand-offs between the warehouse and the forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

DAILY_EXPORT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("total_trips", LongType()),
        StructField("total_revenue", DoubleType()),
    ]
)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, NULL as an empty field, replacing ``path``.

    ``single_file`` sorts and writes one part file; use it only for tables with a known
    small bound (one row per day). Otherwise each task writes its own part with a header.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST", enforceSchema=False)
