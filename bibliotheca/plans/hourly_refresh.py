"""The hourly review job: incremental ingest, then a staging rebuild, both logged.

A run takes all pending hours before the first one with a malformed file. That
hour is then a run of its own, which fails and leaves both the raw and the
staging table as they were. Each run appends two rows to the run log (ingest, then flatten; the flatten is SKIPPED with no
completion time when the ingest failed), in the same shape as the task run
extract so the run-history reports read either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession, functions as F

from bibliotheca.plans.review_ingest import IngestError, staging_refresh
from bibliotheca.sources import fs
from bibliotheca.streaming.review_ingest import incremental_ingest

INGEST_TASK = "TASK_INGEST_REVIEWS"
FLATTEN_TASK = "TASK_FLATTEN_REVIEWS"
RUN_LOG_SCHEMA = ("run_id bigint, name string, state string, scheduled_time timestamp_ntz, "
                  "completed_time timestamp_ntz, error_message string")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def append_runs(spark: SparkSession, run_log: str, runs: list[tuple]) -> None:
    """Append run rows ``(name, state, scheduled, completed, error)``; ids continue the log."""
    last = 0
    if fs.exists(spark, run_log):
        last = spark.read.parquet(run_log).agg(F.max("run_id")).first()[0] or 0
    rows = [(last + i + 1, *r) for i, r in enumerate(runs)]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(run_log)


def hourly_review_job(spark: SparkSession, delivery_log: str, raw_table: str, staging_table: str,
                      checkpoint: str, run_log: str, scheduled_time: dt.datetime | None = None) -> bool:
    """Load and rebuild until nothing is pending or a run fails; returns whether all runs succeeded."""
    scheduled = scheduled_time or _now().replace(minute=0, second=0)
    failure, loaded = None, True
    try:
        incremental_ingest(spark, delivery_log, raw_table, checkpoint, loaded_at=_now())
    except Exception as exc:
        failure, loaded = str(exc), isinstance(exc, IngestError) and exc.loaded_before
    ingest_done = _now()
    runs = []
    if loaded:
        runs.append((INGEST_TASK, "SUCCEEDED", scheduled, ingest_done, None))
        try:
            staging_refresh(spark, raw_table, staging_table, flattened_at=_now())
            runs.append((FLATTEN_TASK, "SUCCEEDED", scheduled, _now(), None))
        except Exception as exc:
            runs.append((FLATTEN_TASK, "FAILED", scheduled, _now(), str(exc)))
    if failure:
        runs += [(INGEST_TASK, "FAILED", scheduled, ingest_done, failure), (FLATTEN_TASK, "SKIPPED", scheduled, None, None)]
    append_runs(spark, run_log, runs)
    return all(r[1] == "SUCCEEDED" for r in runs)
