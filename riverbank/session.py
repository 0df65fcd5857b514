"""Session-derived locations.

Jobs that write tables, raw files or checkpoints need storage that every
executor sees. The cluster names such a folder in ``spark.checkpoint.dir``;
jobs read it from the session rather than inventing a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from riverbank.catalog import Lakehouse, normalise_path


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can read and write"
        )
    return root.rstrip("/")


def work_lakehouse(spark: SparkSession, purpose: str) -> Lakehouse:
    """A fresh lakehouse root under the shared folder for one run of a job."""
    run = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return Lakehouse(normalise_path(f"{shared_root(spark)}/riverbank/{run}"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder when no directory is set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/riverbank/rdd-checkpoints")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
