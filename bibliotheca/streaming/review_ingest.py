"""Incremental, restartable load of newly landed review deliveries.

The delivery log (a Parquet folder that grows by appended files, one row per
landing: ``file_name, landed_at, size_bytes, body``) is read as a file stream.
Spark's checkpoint records which log files were processed, so a rerun only
sees new landings. Each micro-batch is handled in landing-hour order:

* a delivery whose name and body (SHA-256) were loaded before adds nothing,
  so a replayed micro-batch or a re-delivered file never loads twice, while a
  changed body under a loaded name is loaded again;
* every hour before the first hour holding a malformed delivery is appended
  in one atomic commit; then the micro-batch fails, Spark does not mark it
  done, and the job stops with an error. The next run replays it, skips the
  hours already loaded and stops at the same file until it is repaired.

Bodies are parsed once per micro-batch; only a failing micro-batch rewrites
its pending rows without the rejected hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.plans.review_ingest import (IngestError, commit, loaded_deliveries, loaded_landings, pending_part,
                                             raw_rows_with_lineage, write_pending)
from bibliotheca.sources import fs
from bibliotheca.sources.stage import file_listing, parse_bodies, read_stage_folder

DELIVERY_SCHEMA = "file_name string, landed_at timestamp_ntz, size_bytes bigint, body string"


def _process_batch(batch: DataFrame, raw_table: str, loaded_at) -> None:
    spark = batch.sparkSession
    run_time = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    d = (batch.select("file_name", "landed_at", "size_bytes", "body")
         .withColumn("body_sha256", F.sha2("body", 256)))
    fresh = d.join(loaded_deliveries(spark, raw_table), ["file_name", "body_sha256"], "left_anti")
    # Within the micro-batch, a same-name same-body landing after the first is a re-delivery.
    first = fresh.groupBy("file_name", "body_sha256").agg(F.min("landed_at").alias("landed_at"))
    again = d.join(first, ["file_name", "body_sha256", "landed_at"], "left_anti")
    fresh = fresh.join(first, ["file_name", "body_sha256", "landed_at"], "left_semi")
    # a known body that lands again adds no document, only the note that it landed
    landed = again.select("file_name", "landed_at", "body_sha256", F.lit(None).cast("string").alias("parse_error"),
                          F.array().cast("array<variant>").alias("documents"))
    parsed = parse_bodies(fresh).select(landed.columns).unionByName(landed)
    pending = write_pending(raw_rows_with_lineage(parsed, run_time), raw_table)
    errors = pending_part(spark, pending, "error")
    if errors is None:
        commit(spark, pending, raw_table)
        return
    # Keep only the hours before the first malformed delivery; the rest of the batch waits.
    hour = F.date_trunc("hour", "_stg_landed_at")
    bad = errors.orderBy("_stg_landed_at", "_stg_file_name").select(
        hour.alias("h"), "_stg_file_name", "_error").first()
    kept = spark.read.parquet(pending).where((hour < F.lit(bad.h)) & (F.col("kind") != "error"))
    kept_pending = write_pending(kept, raw_table)
    fs.delete_own(spark, pending)
    refused = IngestError(f"malformed delivery in hour {bad.h}: {bad._stg_file_name}: {bad._error}")
    refused.loaded_before = any(d.startswith("kind=") for d in fs.list_dirs(spark, kept_pending))
    commit(spark, kept_pending, raw_table)
    raise refused


def ingest_stage_folder(spark: SparkSession, stage_path: str, raw_table: str, loaded_at: dt.datetime | None = None) -> None:
    """Load the files of a stage folder that are new or were written again since the last run.

    A stream of files takes each name once. This compares the folder's listing
    with what the raw table has loaded, by name and modification time, and
    reads only the files that differ. The table itself is the record of what
    is done, so a run that stops is simply run again.
    """
    listed = file_listing(spark, stage_path)
    loaded = loaded_landings(spark, raw_table)
    fresh = [r.path for r in listed.join(loaded, ["file_name", "landed_at"], "left_anti").select("path").collect()]
    if fresh:
        _process_batch(read_stage_folder(spark, fresh), raw_table, loaded_at)


def delivery_log_stream(spark: SparkSession, delivery_log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of a delivery log (a Parquet folder growing by appended files) as a stream."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(delivery_log)


def incremental_ingest(spark: SparkSession, source: str, raw_table: str, checkpoint: str,
                       loaded_at: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                       source_format: str = "delivery_log") -> None:
    """Load all deliveries landed since the last run, then stop.

    ``source`` is a delivery log (``source_format="delivery_log"``) or a stage
    folder of JSON files (``source_format="stage_folder"``, which needs no
    checkpoint). Raises
    :class:`IngestError` (after committing the hours before it) when a
    malformed delivery is met.
    """
    if source_format == "stage_folder":
        ingest_stage_folder(spark, source, raw_table, loaded_at)
        return
    if source_format == "delivery_log":
        stream = delivery_log_stream(spark, source, max_files_per_trigger)
    else:
        raise ValueError(f"unknown source format {source_format!r}")
    refused: list[IngestError] = []

    def load(deliveries: DataFrame, _batch_id: int) -> None:
        try:
            _process_batch(deliveries, raw_table, loaded_at)
        except IngestError as exc:
            refused.append(exc)  # the stream's own error holds only a traceback as text
            raise

    query = (stream.writeStream
             .foreachBatch(load)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    try:
        query.awaitTermination()
    except Exception as exc:
        if refused:
            raise refused[0] from exc
        raise
    finally:
        if query.isActive:
            query.stop()
