"""Where the jobs keep intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged inputs and tables written to cut lineage
    all live below it, so that they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; streaming and staged jobs need a shared folder"
            )
        # A single-machine session has no shared folder to name: use a fresh local one.
        root = tempfile.mkdtemp(prefix="windrose-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used after an expensive per-row parse that several outputs filter on:
    without the cut, filters on derived columns are pushed below the
    projections and the parse expressions are inlined into every filter.
    The reliable checkpoint also survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
