"""Versioned library tables: replaced or appended to all at once, with a contract of their own.

A table is a folder of immutable parts. ``v-<version>`` holds a whole table;
``a-<version>-<time>`` holds rows added to that version since. Every write goes
to a hidden ``_pending-*`` folder (Spark skips names starting with ``_``) and is
moved to its place with one rename after the Spark job has committed, so a
failed write changes nothing and readers never see half of one. Readers take
the highest version and what was added to it. Adding a row writes one small
folder, however large the table is.

``_contract`` holds the table's declared columns and rules, one file per
change. Columns that it names and older parts lack read as NULL, so adding a
column rewrites no data.

This replaces ``INSERT``, ``UPDATE``, ``TRUNCATE`` and ``ALTER`` on Parquet
tables, which Spark does not support in place, and lets a job overwrite a
table it is reading from.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, types as T

from bibliotheca.contracts import TableContract
from bibliotheca.sources import fs

_PREFIX = "v-"
_CONTRACT = "_contract"


class TableReplaced(RuntimeError):
    """Rows were to be added to a version that another job has replaced meanwhile. They are not in the table."""


def versions(spark: SparkSession, table: str) -> list[str]:
    return sorted(d for d in fs.list_dirs(spark, table) if d.startswith(_PREFIX))


def parts(spark: SparkSession, table: str) -> list[str]:
    """Folders of the current version: the whole table as last written, then what was added. Empty without a table."""
    root, found = table.rstrip("/"), fs.list_dirs(spark, table)
    current = max((d for d in found if d.startswith(_PREFIX)), default=None)
    if current is None:
        return []
    return [f"{root}/{current}", *(f"{root}/{d}" for d in sorted(found) if d.startswith(f"a-{current[len(_PREFIX):]}-"))]


def outdated_versions(spark: SparkSession, table: str, keep: int) -> list[str]:
    """Folders that hold no part of the newest ``keep`` versions, and so may be removed once nobody reads them."""
    root, old = table.rstrip("/"), {d[len(_PREFIX):] for d in versions(spark, table)[:-keep]}
    return [f"{root}/{d}" for d in fs.list_dirs(spark, table) if d[:2] in (_PREFIX, "a-") and d[2:].split("-")[0] in old]


def snapshot_exists(spark: SparkSession, table: str) -> bool:
    return bool(versions(spark, table))


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The table as it is now, with the columns and comments of its contract."""
    folders = parts(spark, table)
    if not folders:
        raise FileNotFoundError(f"no snapshot at {table}")
    whole, contract = spark.read.parquet(folders[0]), read_contract(spark, table)
    if len(folders) == 1 and contract is None:
        return whole
    return spark.read.schema(_with_contract(whole.schema, contract)).parquet(*folders)


def _with_contract(schema: T.StructType, contract: TableContract | None) -> T.StructType:
    if contract is None:
        return schema
    comments = {c.lower(): {"comment": text} for c, text in contract.comments}
    have = {f.name.lower() for f in schema}
    added = [T.StructType.fromDDL(f"`{c}` {kind}")[0] for c, kind in contract.columns if c.lower() not in have]
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata | comments.get(f.name.lower(), {}))
                         for f in [*schema, *added]])


def _write_pending(frames: Iterable[DataFrame], table: str) -> tuple[SparkSession, str]:
    pending = f"{table.rstrip('/')}/_pending-{uuid.uuid4().hex}"
    spark = None
    try:
        for df in frames:
            spark = df.sparkSession
            df.write.mode("append").parquet(pending)
    except Exception:
        if spark:
            fs.delete_own(spark, pending)
        raise
    return spark, pending


def write_snapshot(df: DataFrame, table: str, count_rows: bool = True) -> int | None:
    """Replace the contents of ``table`` with ``df``; return the rows written.

    The frame is computed once, by the write. The row count is then read from
    the new files' Parquet footers, which costs no data scan.
    """
    return write_snapshot_from([df], table, count_rows)


def write_snapshot_from(frames: Iterable[DataFrame], table: str, count_rows: bool = True, expected: int | None = None) -> int | None:
    """Like :func:`write_snapshot`, for rows that come as several frames, written one after another.

    If they aren't as many as ``expected``, the table stays as it was.
    """
    spark, pending = _write_pending(frames, table)
    existing = versions(spark, table)
    last = int(existing[-1][len(_PREFIX):]) if existing else 0
    number = max(last + 1, int(time.time() * 1000))
    rows = spark.read.parquet(pending).count() if count_rows else None
    if expected is not None and rows != expected:
        fs.delete_own(spark, pending)
        raise ValueError(f"{table}: {rows} row(s) written instead of {expected}; the source has changed")
    fs.rename(spark, pending, f"{table.rstrip('/')}/{_PREFIX}{number:016d}")
    return rows


def append_rows(df: DataFrame, table: str) -> int:
    """Add rows to ``table`` and return how many; the rows it has stay where they are."""
    spark = df.sparkSession
    existing = versions(spark, table)
    if not existing:
        raise FileNotFoundError(f"no snapshot at {table}")
    _, pending = _write_pending([df], table)
    rows = spark.read.parquet(pending).count()
    fs.rename(spark, pending, f"{table.rstrip('/')}/a-{existing[-1][len(_PREFIX):]}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    if versions(spark, table)[-1] != existing[-1]:
        raise TableReplaced(f"{table} was replaced while {rows} row(s) were added; add them again")
    return rows


def read_contract(spark: SparkSession, table: str) -> TableContract | None:
    """The contract stored with a table, or None."""
    folder = f"{table.rstrip('/')}/{_CONTRACT}"
    changes = [f for f in fs.list_files(spark, folder) if f.endswith(".json")]
    return TableContract.from_json(fs.read_text(spark, f"{folder}/{changes[-1]}")) if changes else None


def store_contract(spark: SparkSession, table: str, contract: TableContract) -> None:
    """Make ``contract`` the table's from now on. Earlier ones stay as its history."""
    fs.write_text(spark, f"{table.rstrip('/')}/{_CONTRACT}/{time.time_ns():020d}.json", contract.to_json())
