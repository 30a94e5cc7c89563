"""Where jobs keep their durable outputs and lineage cuts.

Every job that writes a table, a quarantine or a model writes under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system visible to
all executors), unless the caller passes an explicit path. Nothing here creates
a session or changes its settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job output and lineage cuts.

    The session's checkpoint folder (``spark.checkpoint.dir``) when set,
    otherwise a folder under the session's warehouse directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/recsmith-work"


def output_path(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``; ``out_dir`` wins when given."""
    if out_dir:
        return out_dir.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/recsmith-out/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, in the shared folder.

    Used where a plan must be computed exactly once (sampled range boundaries,
    ids taken from partition positions) or where an iterative job would
    otherwise grow its lineage every round. A reliable checkpoint when the
    session has a checkpoint folder, else a Parquet table written under
    ``checkpoint_root`` and read back.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{checkpoint_root(spark).rstrip('/')}/recsmith-tmp/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (failing if it exists) and read it back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
