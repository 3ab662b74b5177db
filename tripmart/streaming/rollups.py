"""Streaming rollups of raw trip rows with exactly-once, restartable progress.

A rollup reads trip files as a stream (``readStream`` over Parquet with the declared raw
schema), and for every micro-batch aggregates the batch into additive partials per key
(counts and sums). ``foreachBatch`` writes each batch's partials into its own
``batch_id`` partition with dynamic partition overwrite:

* the stream's checkpoint (offsets and commits) records which files each batch holds,
  so after a stop or an executor loss a batch is replayed with the same rows and its
  partition is simply rewritten - every row counts exactly once;
* no state store and no watermark are involved, so a late row is never dropped: its
  partial adds to its own day or hour window whenever it arrives;
* the current result is the sum of all partials per key, a small aggregate.

The stream's checkpoint lives in the output folder (``_checkpoint``), next to the
partials it describes, so progress and results are always kept or replaced together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.staging import DEFAULT_LIMITS, passes_all_rules
from tripmart.sources.schemas import RAW_TRIP_SCHEMA


@dataclass
class Rollup:
    """A streaming rollup: key columns, additive partials and the final columns."""

    name: str
    prepare: Callable[[DataFrame], DataFrame]
    keys: list[str]
    partials: dict[str, Callable[[], Column]]
    finals: Callable[[], list[Column]]

    def run(
        self, spark: SparkSession, source: str, output: str, max_bytes_per_trigger: int = 64 << 30
    ) -> DataFrame:
        """Process every file that the path pattern ``source`` leads to; return the result.

        A pattern may match files and folders of files. A micro-batch takes new files up to
        ``max_bytes_per_trigger``, so many small files make few batches.
        """
        digest = hashlib.sha1(output.encode()).hexdigest()[:16]
        # The stream's progress lives beside its output, so the two always move together.
        checkpoint = f"{output.rstrip('/')}/_checkpoint"
        partial_path = f"{output.rstrip('/')}/partials"
        stream = (
            spark.readStream.schema(RAW_TRIP_SCHEMA)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(source)
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            agg = self.prepare(batch).groupBy(*self.keys).agg(*[fn().alias(n) for n, fn in self.partials.items()])
            (
                agg.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(partial_path)
            )

        query = (
            stream.writeStream.queryName(f"{self.name}_{digest}")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result(spark, partial_path)

    def result(self, spark: SparkSession, partial_path: str) -> DataFrame:
        try:
            partials = spark.read.parquet(partial_path)
        except Exception:
            partials = None
        if partials is None:
            return spark.createDataFrame([], self._empty_schema(spark))
        totals = partials.groupBy(*self.keys).agg(*[F.sum(n).alias(n) for n in self.partials])
        return totals.select(*self.keys, *self.finals())

    def _empty_schema(self, spark: SparkSession):
        empty = spark.createDataFrame([], RAW_TRIP_SCHEMA)
        agg = self.prepare(empty).groupBy(*self.keys).agg(*[fn().alias(n) for n, fn in self.partials.items()])
        return agg.select(*self.keys, *self.finals()).schema


def _staged_only(df: DataFrame) -> DataFrame:
    return df.filter(passes_all_rules(DEFAULT_LIMITS))


DAILY_DEMAND = Rollup(
    name="daily_demand",
    prepare=lambda df: _staged_only(df).select(
        F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"), "total_amount"
    ),
    keys=["pickup_date"],
    partials={"n": lambda: F.count(F.lit(1)), "revenue": lambda: F.sum("total_amount")},
    finals=lambda: [F.col("n").cast("long").alias("total_trips"), F.col("revenue").alias("total_revenue")],
)

ZONE_HOURLY = Rollup(
    name="zone_hourly",
    prepare=lambda df: _staged_only(df).select(
        F.window("tpep_pickup_datetime", "1 hour").start.alias("window_start"), "PULocationID", "total_amount"
    ),
    keys=["window_start", "PULocationID"],
    partials={"n": lambda: F.count(F.lit(1)), "revenue": lambda: F.sum("total_amount")},
    finals=lambda: [F.col("n").cast("long").alias("trips"), F.col("revenue").alias("revenue")],
)

QUALITY = Rollup(
    name="quality",
    prepare=lambda df: df.select("source_file", F.coalesce(passes_all_rules(DEFAULT_LIMITS), F.lit(False)).alias("ok")),
    keys=["source_file"],
    partials={"raw": lambda: F.count(F.lit(1)), "staged": lambda: F.count_if(F.col("ok"))},
    finals=lambda: [
        F.col("raw").cast("long").alias("raw_rows"),
        F.col("staged").cast("long").alias("staged_rows"),
        (F.col("raw") - F.col("staged")).cast("long").alias("rejected_rows"),
    ],
)
