"""Identity assignment, defaults and phone backfill."""

import datetime as dt
import re

from pyspark.sql import functions as F

from bibliotheca.contracts import CONTRACTS
from bibliotheca.operators.identity import apply_defaults, assign_identity, backfill_phones


def test_assign_identity_is_dense_and_partition_independent(spark):
    batch = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("position"))
    a = {r.position: r.id for r in assign_identity(batch, "position", 100).collect()}
    b = {r.position: r.id for r in assign_identity(batch.repartition(13), "position", 100, ranges=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))
    assert all(a[p] < a[q] for p, q in zip(sorted(a), sorted(a)[1:]))


def test_apply_defaults_keeps_explicit_nulls(spark):
    batch = spark.createDataFrame([(1, "Ana", None, None, None), (2, "Luis", dt.date(1990, 1, 1), "l@x", "1")],
                                  "id bigint, name string, birth_date date, email string, phone string")
    c = CONTRACTS["users"]
    out = apply_defaults(batch, list(c.columns), dict(c.defaults), "2026-12-31").orderBy("id").collect()
    assert out[0].registered_at == dt.date(2026, 12, 31) and out[0].status == "active" and out[0].email is None
    assert list(out[0].asDict()) == c.column_names
    present = batch.withColumn("status", F.lit(None).cast("string"))
    kept = apply_defaults(present, list(c.columns), dict(c.defaults), "2026-12-31").collect()
    assert all(r.status is None for r in kept)


def test_backfill_phones(spark):
    # Made-up users for the test.
    users = spark.createDataFrame([(i, None if i % 3 else "+57 3001234567") for i in range(600)],
                                  "id bigint, phone string")
    a = {r.id: r.phone for r in backfill_phones(users, 11).collect()}
    b = {r.id: r.phone for r in backfill_phones(users.repartition(7), 11).collect()}
    assert a == b
    assert all(a[i] == "+57 3001234567" for i in range(0, 600, 3))
    filled = [a[i] for i in range(600) if i % 3]
    assert all(re.fullmatch(r"\+57 3(00|10|15|21)\d{7}", p) for p in filled)
    assert {p[4:7] for p in filled} == {"300", "310", "315", "321"}
    other = {r.id: r.phone for r in backfill_phones(users, 12).collect()}
    assert other != a


def test_bulk_append_all_or_nothing(spark):
    import pytest
    from bibliotheca.plans.loads import BatchRejected, bulk_append_loans
    from bibliotheca.session import work_dir
    from bibliotheca.sources.snapshots import read_snapshot, write_snapshot

    d = dt.date(2026, 1, 1)
    loans = spark.createDataFrame([(5, 1, 1, 1, d, d, None)], "id bigint, copy_id bigint, user_id bigint, "
                                  "librarian_id bigint, loan_date date, due_date date, returned_at date")
    table = work_dir(spark, "loans")
    write_snapshot(loans, table)
    parents = {n: spark.createDataFrame([(1,)], "id bigint") for n in ("copies", "users", "librarians")}
    good = spark.createDataFrame([(1, 1, 1, 1, dt.date(2027, 1, 14), None), (2, 1, 1, 1, dt.date(2027, 1, 14), None)],
                                 "position bigint, copy_id bigint, user_id bigint, librarian_id bigint, "
                                 "due_date date, returned_at date")
    bad = spark.createDataFrame([(1, 1, 1, None, dt.date(2027, 1, 14), None), (2, 9, 1, 1, dt.date(2026, 1, 1), None)],
                                "position bigint, copy_id bigint, user_id bigint, librarian_id bigint, "
                                "due_date date, returned_at date")
    with pytest.raises(BatchRejected) as err:
        bulk_append_loans(table, bad, parents["copies"], parents["users"], parents["librarians"], "2026-12-31")
    assert err.value.violations in str(err.value)
    assert {tuple(r) for r in spark.read.parquet(err.value.violations).select("rule", "position").collect()} >= {
        ("not_null:librarian_id", 1), ("foreign_key:copy_id", 2), ("check:due_after_loan", 2)}
    many = spark.range(1, 31).selectExpr("id as position", "9L as copy_id", "1L as user_id", "1L as librarian_id",
                                         "date'2027-01-14' as due_date", "cast(null as date) as returned_at")
    with pytest.raises(BatchRejected) as err:
        bulk_append_loans(table, many, parents["copies"], parents["users"], parents["librarians"], "2026-12-31")
    assert spark.read.parquet(err.value.violations).count() == 30
    assert read_snapshot(spark, table).count() == 1
    out = bulk_append_loans(table, good, parents["copies"], parents["users"], parents["librarians"], "2026-12-31")
    rows = {r.id: r for r in out.collect()}
    assert sorted(rows) == [5, 6, 7] and rows[6].loan_date == dt.date(2026, 12, 31)
    explicit = good.withColumn("loan_date", F.lit(None).cast("date"))
    with pytest.raises(BatchRejected):                    # an explicit NULL loan_date stays NULL and is refused
        bulk_append_loans(table, explicit, parents["copies"], parents["users"], parents["librarians"], "2026-12-31")


def test_numbering_sorts_rows_once(spark):
    rows = spark.range(500).selectExpr("id * 7 % 500 as place")
    numbered = assign_identity(rows, "place", 10, ranges=6)
    assert all(r.id == r.place + 11 for r in numbered.collect())
    assert "row_number" not in numbered._jdf.queryExecution().optimizedPlan().toString()
