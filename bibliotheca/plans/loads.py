"""Jobs that change library tables: appends, penalty runs and settlements.

Every job validates the whole input first and then replaces the table or adds
to it in one step (:mod:`bibliotheca.sources.snapshots`), so a job either makes
its whole change or none.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.contracts import CONTRACTS, TableContract
from bibliotheca.operators.audits import constraint_audit_all, row_violations, too_long
from bibliotheca.operators.identity import apply_defaults, backfill_phones, max_id
from bibliotheca.operators.penalties import account_statements, issue_late_penalties, settle_outcomes, settled_penalties
from bibliotheca.session import stored, work_dir
from bibliotheca.sources.snapshots import append_rows, read_contract, read_snapshot, store_contract, write_snapshot


class BatchRejected(ValueError):
    """A batch broke a rule and the target is unchanged. ``violations`` is the folder that lists every violation."""

    def __init__(self, what: str, count: int, violations: str) -> None:
        super().__init__(f"{what}: {count} violation(s), listed in {violations}")
        self.violations = violations


def _refuse_if_any(found: DataFrame, what: str) -> None:
    folder = work_dir(found.sparkSession, "violations")
    found.write.parquet(folder)
    count = found.sparkSession.read.schema(found.schema).parquet(folder).count()
    if count:
        raise BatchRejected(what, count, folder)


def batch_violations(table: str, batch: DataFrame, parents: dict[str, DataFrame],
                     contract: TableContract | None = None) -> DataFrame:
    """Rows of a new batch that break the table's declared rules: ``rule, position``.

    Per-row rules (NOT NULL except the identity column, allowed values, row
    checks, widths and amounts) come from one scan; each reference is an
    anti-join of the batch's distinct values against the parent's ids.
    """
    c = contract or CONTRACTS[table]
    c = replace(c, not_null=tuple(x for x in c.not_null if x != "id"))
    per_row = (row_violations(table, batch.withColumnRenamed("position", "id"), {"not_null", "domain", "check",
                                                                                  "width"}, c)
               .select("rule", F.col("id").alias("position")))
    frames = [per_row]
    for col, parent in c.foreign_keys:
        if col not in batch.columns or parent not in parents:
            continue
        ids = parents[parent].select(F.col("id").alias(col))
        frames.append(batch.where(F.col(col).isNotNull()).join(ids, col, "left_anti")
                      .select(F.lit(f"foreign_key:{col}").alias("rule"), "position"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bulk_append(table: str, table_path: str, batch: DataFrame, parents: dict[str, DataFrame], as_of,
                contract: TableContract | None = None) -> DataFrame:
    """Append a batch given without ids to a snapshot table; all rows or none. Only the new rows are written.

    ``batch`` carries ``position`` (1..n, the insertion order) and some of the
    table's columns. Omitted columns get their defaults (an explicit NULL
    stays NULL), ids continue after the table's largest id in position order,
    and the whole batch is refused, with every violation listed in a table, if
    any row breaks a declared rule. Returns the new snapshot.
    """
    spark = batch.sparkSession
    c = contract or CONTRACTS[table]
    filled = apply_defaults(batch, [("position", "bigint")] + [x for x in c.columns if x[0] != "id"],
                            dict(c.defaults), as_of)
    _refuse_if_any(batch_violations(table, filled, parents, c), f"{table} batch refused")
    current = read_snapshot(spark, table_path)
    new_rows = filled.select((max_id(current) + F.col("position")).cast("bigint").alias("id"),
                             *[x for x in c.column_names if x != "id"])
    append_rows(new_rows, table_path)
    return read_snapshot(spark, table_path)


def bulk_append_loans(loans_table: str, batch: DataFrame, copies: DataFrame, users: DataFrame,
                      librarians: DataFrame, as_of) -> DataFrame:
    """Append new loans (``loan_date`` defaults to ``as_of``) checked against copies, users and librarians."""
    return bulk_append("loans", loans_table, batch,
                       {"copies": copies, "users": users, "librarians": librarians}, as_of)


def issue_penalties_job(loans: DataFrame, penalties_table: str, as_of) -> DataFrame:
    """Issue missing late-return penalties and append them to the penalties snapshot."""
    spark = loans.sparkSession
    current = read_snapshot(spark, penalties_table)
    new = issue_late_penalties(loans, current, as_of)
    append_rows(new, penalties_table)
    return new


def settle_job(penalties_table: str, payments: DataFrame, outcomes_table: str, as_of,
               strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Settle a batch of payment requests.

    Writes the outcomes table, then the new penalties snapshot derived from
    the written outcomes (so fees are computed once). In strict mode any
    outcome other than ``paid`` fails the job before anything is written.
    """
    spark = payments.sparkSession
    penalties = read_snapshot(spark, penalties_table)
    outcomes = settle_outcomes(penalties, payments, as_of)
    if strict:
        _refuse_if_any(outcomes.where(F.col("outcome") != "paid"), "settlement refused")
    write_snapshot(outcomes, outcomes_table)
    written = read_snapshot(spark, outcomes_table)
    write_snapshot(settled_penalties(penalties, written, as_of), penalties_table)
    return written, read_snapshot(spark, penalties_table)


def close_penalty_period(loans: DataFrame, penalties_table: str, payments: DataFrame, outcomes_table: str, as_of) -> DataFrame:
    """Issue the penalties due, settle the payment requests, and return each borrower's statement of account.

    Requests may pay penalties that this run issues. The penalties table is
    replaced last, by one version with both changes, so a run that fails leaves
    it as it was and can be repeated.
    """
    spark = loans.sparkSession
    current = read_snapshot(spark, penalties_table)
    issued = stored(issue_late_penalties(loans, current, as_of), "issued-penalties")
    penalties = current.unionByName(issued)
    write_snapshot(settle_outcomes(penalties, payments, as_of), outcomes_table, count_rows=False)
    outcomes = read_snapshot(spark, outcomes_table)
    unpaid = current.where(~F.col("paid")).withColumn("issued", F.lit(False)).unionByName(issued.withColumn("issued", F.lit(True)))
    statements = stored(account_statements(unpaid, outcomes, loans, as_of), "account-statements")
    write_snapshot(settled_penalties(penalties, outcomes, as_of), penalties_table, count_rows=False)
    return statements


def backfill_phones_job(spark: SparkSession, users_table: str, seed: int) -> DataFrame:
    """Write a users snapshot whose NULL phones are filled with made-up numbers."""
    users = read_snapshot(spark, users_table)
    write_snapshot(backfill_phones(users, seed), users_table)
    return read_snapshot(spark, users_table)


def widen_column(spark: SparkSession, table: str, table_path: str, column: str, limit: int) -> DataFrame:
    """Raise a text column's length limit in the table's own contract, where later audits find it.

    No value is touched. Returns the rows that still break the limit: ``id``, the text and its ``length``.
    """
    contract = read_contract(spark, table_path) or CONTRACTS[table]
    store_contract(spark, table_path, contract.with_width(column, limit))
    return too_long(read_snapshot(spark, table_path), column, limit)


def stored_contracts(spark: SparkSession, tables: dict[str, str]) -> dict[str, TableContract]:
    """The rules that hold for snapshot tables (name to path): each one's own contract, or else the declared one."""
    return {name: read_contract(spark, path) or CONTRACTS[name] for name, path in tables.items()}


def audit_job(tables: dict[str, DataFrame], violations_table: str,
              contracts: dict[str, TableContract] = CONTRACTS) -> tuple[DataFrame, bool]:
    """Write every rule violation of every table; the run fails when there is any."""
    spark = next(iter(tables.values())).sparkSession
    n = write_snapshot(constraint_audit_all(tables, contracts), violations_table)
    return read_snapshot(spark, violations_table), n == 0


def pay_penalty(spark: SparkSession, penalties_table: str, outcomes_table: str, penalty_id: int, as_of):
    """Settle one penalty at ``as_of``, refusing an unknown, already paid or overflowing one.

    The one-request case of :func:`settle_job` in strict mode: nothing is
    written when the request would not be paid. Returns the outcome row
    (base fee and total charged).
    """
    request = spark.createDataFrame([(1, penalty_id)], "request_id bigint, penalty_id bigint")
    outcomes, _ = settle_job(penalties_table, request, outcomes_table, as_of, strict=True)
    return outcomes.first()
