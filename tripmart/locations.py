"""Where jobs write: the warehouse root and the checkpoint root.

Both come from the session so that a cluster points every job at shared storage:

* the warehouse root is ``spark.tripmart.warehouse.dir`` when set, else a ``tripmart`` folder
  under ``spark.sql.warehouse.dir``;
* the checkpoint root is ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder),
  else a folder under the warehouse root.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.tripmart.warehouse.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts if p]])


def dataset_tag(data_dir: str) -> str:
    """A folder-safe name for an input folder: its last part and a digest of the full path.

    Two folders never share tables, also when their last parts are equal.
    """
    path = os.path.normpath(data_dir)
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(path)) or "data"
    return f"{base}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def warehouse_root(spark: SparkSession, data_dir: str | None = None) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "tripmart")
    return _join(root, dataset_tag(data_dir)) if data_dir else root


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    A session without one gets a ``_checkpoints`` folder under the warehouse root, which
    is shared storage like the warehouse itself; it is registered with the SparkContext
    so that ``DataFrame.checkpoint`` uses it too.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(warehouse_root(spark), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return _join(checkpoint_root(spark), "tripmart", *parts)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the session's checkpoint folder and read it back.

    Used for small intermediate tables that several branches of a job reuse (prepared
    series, fitted models): later stages start from stored files instead of recomputing
    the whole lineage, and a lost executor does not send them back to the inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
