"""Session helpers: where this library writes its tables, and lineage cuts."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_PREFIX = "shelfjoin"
LONG_TEXTS = {"compression": "zstd"}  # options of write_table for descriptions and the like, which Snappy hardly shrinks


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every table this library writes lives under it, so all executors see the
    same files and a lost executor never takes written stage output with it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-machine session: its own disk is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfjoin-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing in it exists yet."""
    return f"{shared_dir(spark)}/{_PREFIX}/{job}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *identity: object) -> str:
    """A folder that is the same for every run of ``job`` over the same inputs.

    Used by jobs that resume after a stop: a rerun finds the progress that
    the earlier run left behind.
    """
    digest = hashlib.sha1("\x1f".join(map(str, identity)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{_PREFIX}/{job}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a result is read by several branches or must keep the same
    row order and partitioning across two passes (row numbering).
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    # Cached while the checkpoint is written, so the input is computed once
    # rather than once for the count and again for the checkpoint files.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, with the writer's ``options``, and return the table read back."""
    df.write.mode(mode).options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
