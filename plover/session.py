"""Session-level helpers: table access and shared work folders."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate or output tables put them below this
    folder, which every executor can reach and which survives executor loss.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for the cluster "
            "(or call SparkContext.setCheckpointDir) before running jobs that write"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new folder for one run of ``job``: below ``out_dir`` when given,
    else below the shared root.  Runs never write into an earlier run's
    folder and nothing is deleted: a rerun publishes a complete new copy
    beside the old one (older runs are left to the data retention policy).
    Names sort by start time."""
    base = (out_dir or f"{shared_root(spark)}/plover/{job}").rstrip("/")
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point it at the shared root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/plover/checkpoints")


def input_partitions(df: DataFrame) -> int | None:
    """Partitions the plan would produce, or None where the session does not
    expose them (e.g. a remote Spark Connect session)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:  # the RDD view is unavailable on remote sessions
        return None
