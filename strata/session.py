"""Session helpers: lineage cuts and scratch space that survive executor loss."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` or from an earlier
    ``setCheckpointDir``.  Only a local-mode session without either gets a
    fresh folder of its own; a cluster session must name a shared folder,
    because reliable checkpoints have to outlive any one executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running iterative jobs on a cluster")
        conf = tempfile.mkdtemp(prefix="strata-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for job outputs."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder
    and continue from that table.

    The lineage ends at the table, so a lost executor only re-reads files,
    and later plans see the table's real size.  (A plain ``checkpoint()``
    keeps the source plan's size estimate; iterative joins multiply such
    estimates until planning itself stalls.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, "cut")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
