"""Company history kept current as profile rows arrive.

Profile files are read as a stream. A feed may be spread over any number of files, arrive
in any order and repeat rows. Every micro-batch keeps the rows whose ``profile_id`` is new,
builds the history of the companies they name again from all rows kept so far, and
commits rows and history together. A batch that was committed before a restart is
skipped, so no row is applied twice or lost.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard import schemas
from stockyard.operators import prepare as P
from stockyard.operators import scd
from stockyard.session import cut_lineage
from stockyard.streaming import commits as C

LATE_SCHEMA = "profile_id long, feed_date date, symbol string"


def _process(spark: SparkSession, out_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        if C.is_committed(spark, out_dir, batch_id):
            return
        newest = json.loads(prev["detail"])["newest_feed"] if (prev := C.last_commit_before(spark, out_dir, batch_id)) else None
        clean = P.clean_profiles(batch)
        rows = C.read_committed(spark, out_dir, "profile_rows", clean.schema)
        new = cut_lineage(clean.dropDuplicates(["profile_id"]).join(rows.select("profile_id"), "profile_id", "left_anti").select(*clean.columns))
        late = new.filter(F.col("feed_date") <= F.lit(newest).cast("date"))
        attempt = C.new_attempt(batch_id)
        scd.merge_profile_rows(current_history(spark, out_dir), rows, new).write.parquet(C.attempt_path(out_dir, "history", attempt))
        new.write.parquet(C.attempt_path(out_dir, "profile_rows", attempt))
        late.select("profile_id", "feed_date", "symbol").write.parquet(C.attempt_path(out_dir, "late_rows", attempt))
        last, added = new.agg(F.max("feed_date"), F.count("*")).first()
        C.commit(spark, out_dir, batch_id, attempt, json.dumps({
            "newest_feed": max(filter(None, [newest, last and last.isoformat()]), default=None),
            "new_rows": added, "repeated_rows": clean.count() - added, "late_rows": late.count(),
        }))

    return run


def start_history_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    source = spark.readStream.schema(schemas.COMPANY_PROFILES).option(
        "maxFilesPerTrigger", max_files_per_trigger
    ).parquet(landing_dir)
    writer = source.writeStream.foreachBatch(_process(spark, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """The history committed by the latest batch (empty before any)."""
    last = C.last_commit_before(spark, out_dir, 1 << 62)
    if last is None:
        return scd.empty_history(spark)
    return spark.read.schema(scd.HISTORY_SCHEMA).parquet(C.attempt_path(out_dir, "history", last["attempt"]))


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Profile rows that arrived after their feed or a later one was applied."""
    return C.read_committed(spark, out_dir, "late_rows", LATE_SCHEMA)


def arrival_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per committed batch: rows that were new, repeated, and late."""
    counts = F.from_json("detail", "new_rows long, repeated_rows long, late_rows long").alias("_counts")
    return C.commits(spark, out_dir).select("batch_id", counts).select("batch_id", "_counts.*").orderBy("batch_id")
