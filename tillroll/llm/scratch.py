"""Working tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below the session's ``spark.checkpoint.dir``.

    Where the setting is missing, a local session gets a temporary folder of
    its own; on a cluster this is an error, since executors share no local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The result has no lineage, so a lost executor costs no recomputation, and
    its size is known to the optimizer.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_outputs(df: DataFrame, packed: str, **outputs) -> DataFrame:
    """Unpack the struct column ``packed`` and add ``outputs``; an output replaces a column of the same name."""
    taken = {name.lower() for name in outputs}
    df = df.select(packed, F.struct(*[c.alias(name) for name, c in outputs.items()]).alias("outputs"))
    own = [f.name for f in df.schema[packed].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col(packed).getField(name).alias(name) for name in own], *[F.col("outputs").getField(name).alias(name) for name in outputs])
