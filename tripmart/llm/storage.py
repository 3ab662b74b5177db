"""Reading the text tables and cutting lineage in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.locations import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors share."""
    return checkpoint_root(spark).rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path for a new folder of this run under the shared root."""
    return f"{shared_root(spark)}/{kind}-{uuid.uuid4().hex}"


def stored(df: DataFrame, kind: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later jobs start from these files, so a lost executor never sends them back to the texts.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(column: Column) -> Column:
    """The column's own value, computed once where it stands.

    Spark moves a filter on a computed column below the projection and repeats the whole
    expression there, which multiplies the cost of nested array functions. It leaves
    expressions that depend on the row's number where they are.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)
