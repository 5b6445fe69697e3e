"""Cutting the lineage of working tables through the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared folder for checkpoints."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir`` for reliable checkpoints."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(root)


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder, so that later steps and lost executors don't start over."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
