"""Session-level settings the jobs rely on: where tables and checkpoints live."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame reliably in the checkpoint folder, ending its lineage.

    A reliable checkpoint survives the loss of the executors that computed it. The
    folder is the session's ``spark.checkpoint.dir``; a session that names none gets a
    checkpoint folder inside its warehouse directory.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        spark.sparkContext.setCheckpointDir(warehouse_root(spark) + "/_checkpoints")
    return df.checkpoint(eager=True)


def warehouse_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder of the warehouse's tables: the argument, else a folder under the session's warehouse dir."""
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.stockyard.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/stockyard"


def fresh_run_root(spark: SparkSession, explicit: str | None = None) -> str:
    """A new, unique warehouse folder for one self-contained job run."""
    if explicit:
        return explicit.rstrip("/")
    return f"{warehouse_root(spark)}/run-{uuid.uuid4().hex[:12]}"
