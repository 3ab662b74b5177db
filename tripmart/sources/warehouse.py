"""A folder of Parquet tables: the warehouse layers, check results and forecast outputs.

Writes replace a table whole (``overwrite``), so rebuilding is idempotent. Reads return the
columns in the order the table was defined with, even when a partition column was moved
to the end of the stored schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class Warehouse:
    """Named Parquet tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored table, read back.

        The table is read back under the schema it was written with, so partition
        columns keep their types and the columns keep their order.
        """
        schema = df.schema
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.select(*columns) if columns else df

    def read_as(self, name: str, schema: StructType) -> DataFrame:
        """A stored table under a declared schema; columns that it does not name are left out."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def tables(self) -> DataFrame:
        """``table_name`` of every stored table directly under the root."""
        names = []
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if status.isDirectory() and not name.startswith(("_", ".")) and self.exists(name):
                    names.append(name)
        return self.spark.createDataFrame([(n,) for n in sorted(names)], "table_name string")

    def describe(self, name: str) -> DataFrame:
        """``column_name, column_type`` of a stored table, in stored order."""
        fields = self.read(name).schema.fields
        return self.spark.createDataFrame(
            [(f.name, f.dataType.simpleString()) for f in fields], "column_name string, column_type string"
        )

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False
