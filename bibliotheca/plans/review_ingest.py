"""Batch loads of the review stage into the raw review table, and the staging refresh.

The raw review table is an append-only Parquet dataset. Each load is one
folder ``batch=<id>`` partitioned by ``kind``:

* ``kind=doc`` - one row per document: ``raw_data`` (VARIANT),
  ``_stg_file_name``, ``_stg_loaded_at``, plus ``_stg_landed_at`` and
  ``_stg_body_sha256`` for lineage;
* ``kind=delivery`` - one marker row per loaded delivery (name, landing time,
  body hash), so re-deliveries are recognised by reading these small rows
  instead of every document;
* ``kind=error`` - one row per malformed delivery with the reason (the
  quarantine).

A load is written in a single pass into a hidden pending folder and moved
into the table with one rename once the Spark job has committed and the load's
checks passed, so a failed or refused load leaves nothing behind and a reader
never sees part of a load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.operators.reviews import staging_rows
from bibliotheca.sources import fs
from bibliotheca.sources.snapshots import write_snapshot
from bibliotheca.sources.stage import documents_of, parse_bodies, staged_files

RAW_SCHEMA = ("raw_data variant, _stg_file_name string, _stg_loaded_at timestamp_ntz, "
              "_stg_landed_at timestamp_ntz, _stg_body_sha256 string")


class IngestError(RuntimeError):
    """A load was aborted because a staged file is malformed.

    ``loaded_before`` says whether the load added the hours before that file.
    """

    loaded_before = False


def _ts(value) -> str:
    return value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)


RAW_COLUMNS = [c.split(" ")[0] for c in RAW_SCHEMA.split(", ")]


def _batches(spark: SparkSession, table: str) -> bool:
    return any(d.startswith("batch=") for d in fs.list_dirs(spark, table))


def _read_kind(spark: SparkSession, table: str, kind: str) -> DataFrame | None:
    if not _batches(spark, table):
        return None
    return spark.read.parquet(table).where(F.col("kind") == kind)


def read_raw(spark: SparkSession, raw_table: str) -> DataFrame:
    """The raw review documents (empty with the right schema when nothing was loaded yet)."""
    df = _read_kind(spark, raw_table, "doc")
    return spark.createDataFrame([], RAW_SCHEMA) if df is None else df.select(*RAW_COLUMNS)


def read_quarantine(spark: SparkSession, raw_table: str) -> DataFrame:
    """Malformed deliveries set aside by loads: file name, landing time, reason, load time."""
    df = _read_kind(spark, raw_table, "error")
    if df is None:
        return spark.createDataFrame(
            [], "file_name string, landed_at timestamp_ntz, error string, quarantined_at timestamp_ntz")
    return df.select(F.col("_stg_file_name").alias("file_name"), F.col("_stg_landed_at").alias("landed_at"),
                     F.col("_error").alias("error"), F.col("_stg_loaded_at").alias("quarantined_at"))


def loaded_deliveries(spark: SparkSession, raw_table: str) -> DataFrame:
    """(file_name, body_sha256) of every delivery loaded so far, from the marker rows only."""
    df = _read_kind(spark, raw_table, "delivery")
    if df is None:
        return spark.createDataFrame([], "file_name string, body_sha256 string")
    return df.select(F.col("_stg_file_name").alias("file_name"),
                     F.col("_stg_body_sha256").alias("body_sha256")).distinct()


def loaded_landings(spark: SparkSession, raw_table: str) -> DataFrame:
    """(file_name, landed_at) of every delivery loaded so far."""
    df = _read_kind(spark, raw_table, "delivery")
    if df is None:
        return spark.createDataFrame([], "file_name string, landed_at timestamp_ntz")
    return df.select(F.col("_stg_file_name").alias("file_name"), F.col("_stg_landed_at").alias("landed_at")).distinct()


def raw_rows_with_lineage(parsed: DataFrame, loaded_at) -> DataFrame:
    """Documents, delivery markers and error markers of parsed deliveries, in one pass.

    Each well-formed delivery explodes into its documents followed by one
    NULL element (its delivery marker); a malformed delivery has no
    documents, so ``explode_outer`` gives it one row, its error marker.
    """
    marked = F.concat("documents", F.array(F.lit(None).cast("variant")))
    rows = parsed.select("file_name", "landed_at", "body_sha256", "parse_error",
                         F.explode_outer(marked).alias("raw_data"))
    kind = (F.when(F.col("parse_error").isNotNull(), "error")
            .when(F.col("raw_data").isNull(), "delivery").otherwise("doc"))
    return rows.select("raw_data", F.col("file_name").alias("_stg_file_name"),
                       F.lit(_ts(loaded_at)).cast("timestamp_ntz").alias("_stg_loaded_at"),
                       F.col("landed_at").alias("_stg_landed_at"),
                       F.col("body_sha256").alias("_stg_body_sha256"),
                       F.col("parse_error").alias("_error"), kind.alias("kind"))


def pending_folder(table: str) -> str:
    return f"{table.rstrip('/')}/_pending-{uuid.uuid4().hex}"


def write_pending(rows: DataFrame, table: str) -> str:
    """Write a load's rows into a hidden folder of the table, split by ``kind``."""
    pending = pending_folder(table)
    rows.write.partitionBy("kind").parquet(pending)
    return pending


def pending_part(spark: SparkSession, pending: str, kind: str) -> DataFrame | None:
    path = f"{pending}/kind={kind}"
    return spark.read.parquet(path) if fs.exists(spark, path) else None


def commit(spark: SparkSession, pending: str, table: str) -> int:
    """Move a pending load into the table with one rename; return its documents.

    A load without rows is left out: a batch folder without data files could
    not be read.
    """
    if not fs.exists(spark, pending) or not any(d.startswith("kind=") for d in fs.list_dirs(spark, pending)):
        return 0
    docs = pending_part(spark, pending, "doc")
    n = docs.count() if docs is not None else 0
    fs.rename(spark, pending, f"{table.rstrip('/')}/batch={uuid.uuid4().hex}")
    return n


def _with_hash(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("body_sha256", F.sha2(F.col("body"), 256))


def _errors_summary(errors: DataFrame) -> str:
    first = errors.orderBy("_stg_landed_at", "_stg_file_name").select("_stg_file_name", "_error").first()
    return f"{errors.count()} malformed delivery(ies), first {first[0]}: {first[1]}"


def raw_ingest(deliveries: DataFrame, raw_table: str, loaded_at) -> int:
    """Load every staged file (latest delivery per name); all or nothing.

    Bodies are parsed once, during the write. When any staged file is
    malformed the pending load is discarded and :class:`IngestError` is
    raised, so nothing is appended.
    """
    spark = deliveries.sparkSession
    parsed = parse_bodies(_with_hash(staged_files(deliveries)))
    pending = write_pending(raw_rows_with_lineage(parsed, loaded_at), raw_table)
    errors = pending_part(spark, pending, "error")
    if errors is not None:
        message = _errors_summary(errors)
        fs.delete_own(spark, pending)
        raise IngestError(f"{message}; nothing loaded")
    return commit(spark, pending, raw_table)


def quarantine_ingest(deliveries: DataFrame, raw_table: str, loaded_at) -> int:
    """Load the well-formed staged files and set malformed ones aside with the reason.

    Every staged file is either loaded or quarantined, in the same commit;
    read the quarantine with :func:`read_quarantine`.
    """
    spark = deliveries.sparkSession
    parsed = parse_bodies(_with_hash(staged_files(deliveries)))
    return commit(spark, write_pending(raw_rows_with_lineage(parsed, loaded_at), raw_table), raw_table)


def staging_refresh(spark: SparkSession, raw_table: str, staging_table: str, flattened_at) -> int:
    """Rebuild the staging table from all raw documents; replaced as a whole.

    The new staging version becomes current only after it is fully written,
    so a failed refresh leaves the earlier staging table readable.
    """
    raw = read_raw(spark, raw_table)
    return write_snapshot(staging_rows(raw, _ts(flattened_at)), staging_table)


def documents_for_reports(deliveries: DataFrame) -> DataFrame:
    """Documents as the quarantine load would load them, without writing them."""
    return documents_of(parse_bodies(staged_files(deliveries)))
