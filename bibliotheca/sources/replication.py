"""Replicating operational tables to a raw layer, behind a schema-drift gate.

Each table goes to its own versioned snapshot (:mod:`bibliotheca.sources.snapshots`)
with upper-cased column names. Before a table is written its existing target
schema is compared with the source's, by name and case-insensitively: a source
column the target lacks is drift, and the load is refused with the DDL that
would add the column. Dropped target columns, extra target columns and type
changes are not drift. The comparison reads only schemas, never data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, types as T

from bibliotheca.contracts import TableContract
from bibliotheca.sources.extract import LIBRARY_TABLES, read_table, upper_case_columns
from bibliotheca.sources.readers import KeyRange, Reader, key_ranges
from bibliotheca.sources.snapshots import (read_contract, read_snapshot, snapshot_exists, store_contract, write_snapshot,
                                           write_snapshot_from)


class DriftError(RuntimeError):
    """A load was refused because the target lacks source columns."""

    def __init__(self, table: str, missing: list[tuple[str, str, str]]):
        self.table = table
        self.missing = missing
        ddl = "\n".join(d for _, _, d in missing)
        super().__init__(f"schema drift in {table}: target lacks "
                         f"{', '.join(c for c, _, _ in missing)}; apply:\n{ddl}")


def warehouse_type(data_type: T.DataType) -> str:
    """The type named in the advice DDL for a source column type."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "NUMBER"
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return "FLOAT"
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP_NTZ"
    return "VARCHAR"


def add_column_ddl(table: str, column: str, data_type: str) -> str:
    return f'ALTER TABLE {table.upper()} ADD COLUMN "{column.upper()}" {data_type};'


def missing_columns(table: str, source: T.StructType, target: T.StructType | None) -> list[tuple[str, str, str]]:
    """Source columns absent from the target: ``(COLUMN, data_type, ddl)``, in source order."""
    if target is None:
        return []
    have = {f.name.lower() for f in target.fields}
    out = []
    for f in source.fields:
        if f.name.lower() not in have:
            wt = warehouse_type(f.dataType)
            out.append((f.name.upper(), wt, add_column_ddl(table, f.name, wt)))
    return out


def _target_schema(spark: SparkSession, target: str) -> T.StructType | None:
    return read_snapshot(spark, target).schema if snapshot_exists(spark, target) else None


DRIFT_SCHEMA = "table string, column string, data_type string, ddl string"


def schema_drift_report(spark: SparkSession, sources: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Columns each source table has and its raw snapshot lacks; nothing is written.

    The report is built from schemas alone (one row per missing column), so
    it costs no data scan however large the tables are.
    """
    rows = []
    for table, df in sources.items():
        tgt = _target_schema(spark, f"{target_root.rstrip('/')}/{table}")
        for col, wt, ddl in missing_columns(table, df.schema, tgt):
            rows.append((table.lower(), col, wt, ddl))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


def snapshot_load(df: DataFrame, target: str) -> int:
    """Replace the target snapshot with all rows of ``df``; return the rows written."""
    return write_snapshot(df, target)


def drift_gated_load(df: DataFrame, table: str, target: str) -> int:
    """Load ``df`` into ``target`` only when the target lacks none of its columns.

    On drift nothing is written and :class:`DriftError` lists the missing
    columns with their DDL.
    """
    spark = df.sparkSession
    missing = missing_columns(table, df.schema, _target_schema(spark, target))
    if missing:
        raise DriftError(table, missing)
    return snapshot_load(df, target)


def add_columns(spark: SparkSession, target: str, columns: Iterable[tuple[str, str, str | None]]) -> DataFrame:
    """Add nullable columns to a snapshot table: old rows read NULL in them.

    Each column is ``(name, type, comment)``. Only the table's contract
    changes: no row is written, and readers get the columns, with their
    comments as metadata, from there. Adding a column that already exists
    fails and changes nothing. Returns the evolved snapshot as read back.
    """
    current = read_snapshot(spark, target)
    contract = read_contract(spark, target) or TableContract(target.rstrip("/").rsplit("/", 1)[-1], ())
    contract = replace(contract, columns=tuple((f.name, f.dataType.simpleString()) for f in current.schema))
    for name, kind, comment in columns:
        contract = contract.with_column(name, kind, comment)
    store_contract(spark, target, contract)
    return read_snapshot(spark, target)


def apply_ddl_columns(spark: SparkSession, target: str, error: DriftError) -> DataFrame:
    """Apply the DDL reported by a refused load: add each missing column to the target."""
    spark_type = {"NUMBER": "bigint", "FLOAT": "double", "BOOLEAN": "boolean",
                  "TIMESTAMP_NTZ": "timestamp_ntz", "VARCHAR": "string"}
    return add_columns(spark, target, [(c, spark_type[t], None) for c, t, _ in error.missing])


@dataclass
class TableOutcome:
    table: str
    rows: int | None
    status: str


REPORT_SCHEMA = "table string, rows bigint, status string"


def replicate_tables(spark: SparkSession, extract_dir: str, target_root: str,
                     tables: Iterable[str] = LIBRARY_TABLES, only: str | None = None) -> tuple[DataFrame, bool]:
    """Copy tables in order to ``target_root/<table>``; stop at the first drift.

    Returns the report (``table, rows, status``; rows NULL on drift) and
    whether every attempted table loaded. Earlier loads stay when a later
    table drifts; later tables are not attempted.
    """
    outcomes: list[TableOutcome] = []
    ok = True
    for table in tables:
        if only and table != only:
            continue
        src = upper_case_columns(read_table(spark, extract_dir, table))
        target = f"{target_root.rstrip('/')}/{table}"
        try:
            rows = drift_gated_load(src, table, target)
            outcomes.append(TableOutcome(table, rows, "loaded"))
        except DriftError:
            outcomes.append(TableOutcome(table, None, "drift"))
            ok = False
            break
    report = spark.createDataFrame([(o.table, o.rows, o.status) for o in outcomes], REPORT_SCHEMA)
    return report, ok


#: The key by which a table is read in ranges, where it isn't ``id``.
RANGE_KEYS = {"book_authors": "book_id"}
#: Ranges that one job reads side by side.
_RANGES_AT_ONCE = 100
RANGE_SCHEMA = "table string, range int, first_key bigint, last_key bigint, rows bigint"


def _one_read(read: Reader, table: str, key: str, keys: KeyRange) -> DataFrame:
    """The rows of a range, read by two tasks at most: files would otherwise give each range as many as the whole table.

    Not by one, since Spark runs a union of frames with one task each as a single task.
    """
    return upper_case_columns(read(table, None, (key, keys.first, keys.last))).coalesce(2)


def replicate_in_ranges(spark: SparkSession, read: Reader, target_root: str, range_rows: int = 100_000,
                        tables: Iterable[str] = LIBRARY_TABLES) -> DataFrame:
    """Copy the tables that ``read`` reaches to ``target_root/<table>``, in parallel reads of similar size.

    Ranges are planned from the keys alone (:func:`key_ranges`) and each is
    read apart, so that one connection never has to carry a whole table. A
    table appears once all its ranges are written; a drifted one is refused,
    and so is one whose rows change in number while it is read. Returns one
    row per range: ``table, range, first_key, last_key, rows``.
    """
    report = []
    for table in tables:
        target, key = f"{target_root.rstrip('/')}/{table}", RANGE_KEYS.get(table, "id")
        empty = upper_case_columns(read(table, None, None)).limit(0)
        if missing := missing_columns(table, empty.schema, _target_schema(spark, target)):
            raise DriftError(table, missing)
        ranges = key_ranges(read(table, [key], None), range_rows)
        groups = [ranges[at:at + _RANGES_AT_ONCE] for at in range(0, len(ranges), _RANGES_AT_ONCE)]
        frames = (reduce(DataFrame.union, [_one_read(read, table, key, r) for r in group]) for group in groups)
        write_snapshot_from(frames if ranges else [empty], target, expected=sum(r.rows for r in ranges))
        report += [(table, i, r.first, r.last, r.rows) for i, r in enumerate(ranges, 1)]
    return spark.createDataFrame(report, RANGE_SCHEMA)
