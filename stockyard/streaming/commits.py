"""An append-only commit log for idempotent micro-batch sinks.

Each micro-batch writes its output to a fresh attempt folder and then appends one
commit row naming it. A batch replayed after a failure writes a new attempt and a new
commit; readers take the latest commit per batch, so every batch is visible exactly
once and nothing has to be deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id long, attempt string, committed_ms long, detail string"


def new_attempt(batch_id: int) -> str:
    """A fresh attempt name for a batch; it sorts by batch."""
    return f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def attempt_path(root: str, name: str, attempt: str) -> str:
    """Folder of one attempt's output of table ``name``; ``attempt`` becomes a partition column."""
    return f"{root.rstrip('/')}/{name}/attempt={attempt}"


def read_committed(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Rows of table ``name`` written by visible commits only.

    The table is read once; the commit log (one row per batch) selects the attempts.
    """
    visible = commits(spark, root).select("attempt")
    try:
        df = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    # The log grows by one row per micro-batch; the planner broadcasts it while it is
    # under the broadcast threshold and shuffles beyond that.
    return df.join(visible, "attempt", "left_semi").drop("attempt")


def commit(spark: SparkSession, root: str, batch_id: int, attempt: str, detail: str = "") -> None:
    row = [(int(batch_id), attempt, int(time.time() * 1000), detail)]
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_commits")


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The visible commit of each batch (the latest one written)."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits")
        log.limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise
    w = Window.partitionBy("batch_id").orderBy(F.desc("committed_ms"), F.desc("attempt"))
    return log.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def last_commit_before(spark: SparkSession, root: str, batch_id: int):
    """The visible commit of the latest batch before ``batch_id``, or None."""
    rows = commits(spark, root).filter(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).limit(1).collect()
    return rows[0] if rows else None


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return commits(spark, root).filter(F.col("batch_id") == batch_id).limit(1).count() > 0
