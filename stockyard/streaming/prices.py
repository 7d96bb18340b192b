"""Continuous price ingest into the fact table.

Landed delivery files are read as a stream in arrival order. Each micro-batch is
staged, resolved against the company history as a static lookup, and appended to the
warehouse's fact table and its rejected prices. The batch's number is stored by the same log
entry that makes its rows current, so a stop and restart at any point neither loses nor
repeats rows, and reports over the stored warehouse see each row once. Late bars are loaded
like the others: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockyard import schemas
from stockyard.operators import facts as FX
from stockyard.operators import prepare as P
from stockyard.sources.tables import TableStore

# Bits of a streamed row's key that hold its position inside its file.
ROW_BITS = 40
# Micro-batches that take in all files found at the start, unless a number of files is given.
BACKLOG_BATCHES = 8


REPORT_COLUMNS = ["input_rows", "loaded_rows", "rejected_rows", "unpriced_rows", "replayed_rows"]
BATCH_SCHEMA = f"batch_id long, next_file long, {', '.join(f'{c} long' for c in REPORT_COLUMNS)}"


def _batches(store: TableStore) -> DataFrame:
    """One row per micro-batch that is part of the warehouse."""
    return store.read("price_batches") if store.exists("price_batches") else store.spark.createDataFrame([], BATCH_SCHEMA)


def _with_keys(batch: DataFrame, files: list[str], first_file: int) -> DataFrame:
    """The batch with a key per row, from the number of its file and its place there.

    A batch names at most ``maxFilesPerTrigger`` files, so their list is small. Files count
    from 1, which keeps the keys above those of facts that were loaded at once.
    """
    listing = batch.sparkSession.createDataFrame([(f, first_file + i) for i, f in enumerate(files)], "_file string, _ordinal long")
    key = F.shiftleft(F.col("_ordinal"), ROW_BITS) + F.col("_row")
    keyed = batch.join(F.broadcast(listing), "_file", "left").withColumn("landing_key", key)
    return keyed.drop("_file", "_row", "_ordinal")


def _process(spark: SparkSession, history: DataFrame, warehouse_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, warehouse_dir)
        done = _batches(store)
        repeated, first_file = done.agg(F.count_if(F.col("batch_id") == batch_id), F.coalesce(F.max("next_file"), F.lit(1))).first()
        if repeated:
            return
        # Counts and the range of ids need one column only; whole rows are read once, by the write.
        found = batch.groupBy("_file").agg(F.count("*").alias("rows"), F.min("record_id").alias("first"), F.max("record_id").alias("last"))
        files = {r["_file"]: r for r in found.collect()}
        rows, next_file = sum(r["rows"] for r in files.values()), first_file + len(files)
        classified = FX.classify_staged(P.stage_prices(_with_keys(batch, sorted(files), first_file)), history)
        written = store.write_together(FX.routed_rows(classified), {"fact": FX.FACT_COLUMNS, "rejected_prices": FX.REJECTED_COLUMNS}, ["year"])
        loaded, rejected = (store.read_version(written[name]).count() for name in ("fact", "rejected_prices"))
        versions = {name: store.appended(name, version) for name, version in written.items()}
        # Every row beyond the first of its record_id, in any batch, is a replay.
        new = batch.select("record_id").distinct()
        ids = [i for r in files.values() for i in (r["first"], r["last"]) if i is not None]
        if ids and store.exists("streamed_records"):
            # Ids mostly rise from delivery to delivery, so the range lets the scan skip files of earlier batches.
            seen = store.read("streamed_records").filter(F.col("record_id").between(min(ids), max(ids)))
            new = new.join(seen, "record_id", "left_anti")
        added = store.write_version("streamed_records", new)
        versions["streamed_records"] = store.appended("streamed_records", added)
        replayed = rows - store.read_version(added, "streamed_records").count()
        counts = (batch_id, next_file, rows, loaded, rejected, rows - loaded - rejected, replayed)
        versions["price_batches"] = store.write_version("price_batches", done.union(spark.createDataFrame([counts], BATCH_SCHEMA)).coalesce(1))
        store.commit(versions)

    return run


def _files_per_batch(spark: SparkSession, landing_dir: str) -> int:
    """Files to take at a time, so that a backlog of any size costs few micro-batches."""
    try:
        files = len(spark.read.schema(schemas.PRICE_FEED).parquet(landing_dir).inputFiles())
    except AnalysisException as exc:  # nothing has landed yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        files = 0
    return max(1, -(-files // BACKLOG_BATCHES))


def start_price_ingest(
    spark: SparkSession,
    landing_dir: str,
    history: DataFrame,
    warehouse_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are drained.

    Every micro-batch has a fixed cost, so by default it takes a share of the landed files, one at least.
    """
    source = (
        spark.readStream.schema(schemas.PRICE_FEED)
        .option("maxFilesPerTrigger", max_files_per_trigger or _files_per_batch(spark, landing_dir))
        .parquet(landing_dir)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    )
    # The lookup is the open company versions: one row per company, held by each task.
    lookup = history.cache()
    writer = source.writeStream.foreachBatch(_process(spark, lookup, warehouse_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per micro-batch: rows read, loaded, rejected, without a usable close, and replayed."""
    return _batches(TableStore(spark, warehouse_dir)).select("batch_id", *REPORT_COLUMNS).orderBy("batch_id")
