"""Which files an input consists of, and which of them a job has already read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_FILES = "path string, length long, modified timestamp"


def input_files(spark: SparkSession, *patterns: str) -> DataFrame:
    """``path, length, modified`` of every file that matches, in folders too; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(patterns))
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def input_version(spark: SparkSession, *patterns: str) -> str:
    """A text that changes when a matching file is added, removed or rewritten."""
    digest = F.sum(F.xxhash64("path", "length", "modified").cast("decimal(38,0)"))
    row = input_files(spark, *patterns).agg(F.count(F.lit(1)).alias("files"), digest.alias("digest")).first()
    return f"{row['files']}_{row['digest']}"


class FileLedger:
    """The files a job has read, as a stored table of their paths, sizes and change times."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def new_files(self, *patterns: str) -> DataFrame:
        """Matching files that were never read, or have changed since."""
        files = input_files(self.spark, *patterns)
        try:
            read = self.spark.read.schema(_FILES).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return files
        return files.join(read, ["path", "length", "modified"], "left_anti")

    def record(self, files: DataFrame) -> None:
        """Remember files as read; recording one twice does no harm."""
        files.write.mode("append").parquet(self.path)
