"""Incremental loads of delivery files into stored daily aggregates.

Trip files arrive monthly, and about 2% of a file's rows belong to earlier months. Two
loaders keep aggregates current without rebuilding from all files:

``DailyDemandLoader``
    Keeps one additive partial aggregate per delivery file (counts and sums per pickup
    day) in a table partitioned by file, and a manifest of loaded files. Loading files
    overwrites only their own partitions and then records them, so a load interrupted at
    any point can simply be repeated: every file still counts once. The daily aggregate
    is the sum of the partials, so late rows update the day they belong to whatever the
    order.

``BoroughDailyMerger``
    Upserts files into a stored ``agg_daily_borough_demand`` partitioned by month, all
    pending ones at once. The merged rows of the months they touch are first written to a
    staging folder, with the names of the files, and recorded as staged; they then replace
    exactly those month partitions (dynamic partition overwrite) and the files are recorded
    as committed. Rows of other months are not rewritten. Repeating either step after a stop
    gives the same table, and merging a committed file again is a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.locations import cut_lineage
from tripmart.operators import aggregates as aggs
from tripmart.operators.fact import fact_measures
from tripmart.operators.staging import DEFAULT_LIMITS, CleaningLimits, stage_trips
from tripmart.sources.schemas import RAW_TRIP_SCHEMA
from tripmart.sources.warehouse import Warehouse


def delivery_files(raw: DataFrame) -> list[str]:
    """Names of the delivery files present in ``raw``, sorted: a few for each input file that is new."""
    return sorted(r[0] for r in raw.select("source_file").distinct().collect())


class _Manifest:
    """Which delivery files reached which phase, as one marker file per (file, phase).

    Markers are created directly on the warehouse file system: recording a phase is a
    single small file creation, not a Spark job, and listing the folder reads them all.
    File names are hex-encoded so any delivery name is a safe path.
    """

    def __init__(self, wh: Warehouse, name: str):
        self.wh = wh
        self.root = wh.path(name)

    def _fs(self):
        sc = self.wh.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.root)
        return sc._jvm, path, path.getFileSystem(sc._jsc.hadoopConfiguration())

    def phases(self) -> dict[str, set[str]]:
        jvm, root, fs = self._fs()
        out: dict[str, set[str]] = {}
        if not fs.exists(root):
            return out
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if "=" not in name or name.startswith("."):
                continue
            phase, encoded = name.split("=", 1)
            out.setdefault(bytes.fromhex(encoded).decode("utf-8"), set()).add(phase)
        return out

    def record(self, source_file: str, phase: str) -> None:
        jvm, root, fs = self._fs()
        marker = jvm.org.apache.hadoop.fs.Path(root, f"{phase}={source_file.encode('utf-8').hex()}")
        fs.create(marker, True).close()


class DailyDemandLoader:
    """Load delivery files one at a time into the daily demand aggregate."""

    def __init__(self, wh: Warehouse, dates: DataFrame, limits: CleaningLimits = DEFAULT_LIMITS, prefix: str = "incremental"):
        self.wh = wh
        self.dates = dates
        self.limits = limits
        self.partials_name = f"{prefix}/daily_partials"
        self.manifest = _Manifest(wh, f"{prefix}/daily_loaded_files")

    def loaded(self) -> set[str]:
        return {f for f, phases in self.manifest.phases().items() if "loaded" in phases}

    def _write_partials(self, rows: DataFrame) -> None:
        fact = fact_measures(stage_trips(rows, self.limits), carry=["source_file"])
        partial = aggs.daily_partials(fact, "source_file")
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_file")
            .parquet(self.wh.path(self.partials_name))
        )

    def load(self, raw: DataFrame, source_file: str) -> bool:
        """Load one file's rows; returns False when the file was already loaded."""
        if source_file in self.loaded():
            return False
        self._write_partials(raw.filter(F.col("source_file") == source_file))
        self.manifest.record(source_file, "loaded")
        return True

    def load_pending(self, raw: DataFrame, files: list[str] | None = None) -> list[str]:
        """Load every file not yet loaded; returns those loaded now.

        The pending files are read in one pass, but each still lands as its own unit: its
        partials replace exactly its own partition, and it is recorded as loaded only
        after the write. A stop before the record leaves the file pending, and loading it
        again rewrites the same partition, so no file is ever counted twice.
        """
        done = self.loaded()
        pending = [f for f in (files if files is not None else delivery_files(raw)) if f not in done]
        if not pending:
            return []
        self._write_partials(raw.filter(F.col("source_file").isin(pending)))
        for f in pending:
            self.manifest.record(f, "loaded")
        return pending

    def daily_demand(self) -> DataFrame:
        """The daily aggregate over all loaded files (``agg_daily_demand`` columns)."""
        loaded = list(self.loaded())
        if loaded:
            partials = self.wh.read(self.partials_name).filter(F.col("source_file").isin(loaded))
        else:
            nothing = self.wh.spark.createDataFrame([], RAW_TRIP_SCHEMA)
            partials = aggs.daily_partials(fact_measures(stage_trips(nothing), carry=["source_file"]), "source_file")
        return aggs.finish_daily(partials, self.dates)


BOROUGH_DAILY_COLUMNS = ["date_key", "full_date", "borough", "total_trips"]


class BoroughDailyMerger:
    """Upsert delivery files into a stored daily borough demand table."""

    def __init__(
        self,
        wh: Warehouse,
        dates: DataFrame,
        locations: DataFrame,
        boroughs: DataFrame,
        limits: CleaningLimits = DEFAULT_LIMITS,
        prefix: str = "incremental",
    ):
        self.wh = wh
        self.dates = dates
        self.locations = locations
        self.boroughs = boroughs
        self.limits = limits
        self.table = f"{prefix}/agg_daily_borough_demand"
        self.staging = f"{prefix}/borough_merge_staging"
        self.manifest = _Manifest(wh, f"{prefix}/borough_merged_files")

    def stored(self) -> DataFrame | None:
        if not self.wh.exists(self.table):
            return None
        return self.wh.read(self.table, BOROUGH_DAILY_COLUMNS)

    def current(self) -> DataFrame:
        """The stored table; without rows before the first merge."""
        stored = self.stored()
        if stored is None:
            nothing = self.wh.spark.createDataFrame([], RAW_TRIP_SCHEMA)
            return self.file_deltas(nothing).select(*BOROUGH_DAILY_COLUMNS)
        return stored

    def file_deltas(self, raw: DataFrame) -> DataFrame:
        """What merging each delivery file adds: ``source_file`` + the table's columns."""
        fact = fact_measures(stage_trips(raw, self.limits), carry=["source_file"])
        return aggs.agg_daily_borough_demand(fact, self.dates, self.locations, self.boroughs, "source_file")

    def _stage(self, raw: DataFrame, files: list[str]) -> str:
        """Write what the table's months will hold with these files merged; returns the batch's name."""
        batch = uuid.uuid4().hex
        delta = self.file_deltas(raw.filter(F.col("source_file").isin(files)))
        delta = delta.groupBy("date_key", "full_date", "borough").agg(F.sum("total_trips").alias("total_trips"))
        delta = cut_lineage(delta.withColumn("month_key", (F.col("date_key") / 100).cast("int")))
        merged, current = delta, self.stored()
        if current is not None:
            months = delta.select("month_key").distinct()
            same_months = current.withColumn("month_key", (F.col("date_key") / 100).cast("int")).join(months, "month_key", "left_semi")
            merged = delta.unionByName(same_months).groupBy("date_key", "full_date", "borough", "month_key")
            merged = merged.agg(F.sum("total_trips").alias("total_trips"))
        merged.write.parquet(self.wh.path(f"{self.staging}/{batch}/rows"))
        names = self.wh.spark.createDataFrame([(f,) for f in files], "source_file string")
        names.write.parquet(self.wh.path(f"{self.staging}/{batch}/files"))
        self.manifest.record(batch, "staged")
        return batch

    def _commit(self, batch: str) -> None:
        staged = self.wh.read(f"{self.staging}/{batch}/rows")
        (
            staged.select(*BOROUGH_DAILY_COLUMNS, "month_key")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_key")
            .parquet(self.wh.path(self.table))
        )
        for row in self.wh.read(f"{self.staging}/{batch}/files").collect():
            self.manifest.record(row["source_file"], "merged")
        self.manifest.record(batch, "committed")

    def merge_all(self, raw: DataFrame, files: list[str] | None = None) -> list[str]:
        """Merge every file not yet merged in one upsert; returns those merged now."""
        # Finish a merge that was staged but not committed before starting another.
        for batch, phases in self.manifest.phases().items():
            if "staged" in phases and "committed" not in phases:
                self._commit(batch)
        merged = {f for f, phases in self.manifest.phases().items() if "merged" in phases}
        pending = [f for f in (files if files is not None else delivery_files(raw)) if f not in merged]
        if pending:
            self._commit(self._stage(raw, pending))
        return pending
