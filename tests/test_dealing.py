"""Reports over large tables are dealt out to as many tasks as their rows need, with the same results."""

import pytest
from pyspark.sql import functions as F

from bibliotheca.operators import audits, dealing, loans as L, penalties as P


@pytest.fixture
def loans(spark):
    # made up for the test: 300 loans, of which 30 are in the extract twice
    rows = spark.range(300).selectExpr(
        "id", "id % 40 as copy_id", "id % 7 as user_id", "date_add(date'2026-01-01', cast(id % 200 as int)) as loan_date",
    ).selectExpr("*", "date_add(loan_date, 14) as due_date",
                 "if(id % 5 = 0, null, date_add(loan_date, cast(10 + id % 9 as int))) as returned_at")
    return rows.union(rows.where("id < 30"))


@pytest.fixture
def penalties(spark):
    # made up for the test; the last 20 belong to unknown loans
    return spark.range(100).selectExpr("id", "id * 3 + if(id < 80, 0, 1000) as loan_id", "date'2026-11-01' as issued_at",
                                       "cast(5 as decimal(8,2)) as base_fee", "id % 4 = 0 as paid")


@pytest.fixture
def dealt_out(monkeypatch, capsys):
    def check(report, shuffles):
        expected = sorted(map(str, report().collect()))
        monkeypatch.setattr(dealing, "ROWS_PER_TASK", 5)
        rows = report()
        capsys.readouterr()
        rows.explain()
        assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == shuffles
        assert expected and sorted(map(str, rows.collect())) == expected
    return check


def test_account_statements(loans, penalties, dealt_out):
    outcomes = penalties.where("id % 4 = 1").select(F.col("id").alias("penalty_id"), F.lit("paid").alias("outcome"),
                                                    F.col("base_fee").alias("total_fee"))
    due = penalties.where("not paid").withColumn("issued", F.col("id") > 50)
    dealt_out(lambda: P.account_statements(due, outcomes, loans, "2027-01-10"), 3)


def test_outstanding_fees_by_user(loans, penalties, dealt_out):
    # loans by id, then penalties, then what each user owes
    dealt_out(lambda: P.outstanding_fees_by_user(penalties, loans, "2026-12-31"), 3)


def test_overdue_replacement_exposure(spark, loans, dealt_out):
    copies = spark.range(35).selectExpr("id", "id % 20 as edition_id")
    editions = spark.range(18).selectExpr("id", "cast(id + 10 as decimal(8,2)) as replacement_cost")
    dealt_out(lambda: P.overdue_replacement_exposure(loans, copies, editions, "2026-12-31"), 3)


def test_user_loan_summary(loans, dealt_out):
    # loans by id, then what each task counted by user
    dealt_out(lambda: L.user_loan_summary(loans), 2)


def test_top_books_by_loans(spark, loans, dealt_out):
    copies = spark.range(35).selectExpr("id", "id % 20 as edition_id")
    editions = spark.range(18).selectExpr("id", "id % 9 as book_id")
    books = spark.range(8).selectExpr("id", "concat('Book ', id) as title")
    dealt_out(lambda: L.top_books_by_loans(loans, copies, editions, books, 5), 3)


def test_copy_utilization(spark, loans, dealt_out):
    # the loans are counted and, apart from that, cut into blocks of days
    dealt_out(lambda: L.copy_utilization(loans, spark.range(45), "2026-02-01", "2026-06-30"), 3)


def test_unique_key_audit(loans, dealt_out):
    dealt_out(lambda: audits.unique_key_audit({"loans": loans}), 1)


def test_missing_parents(spark, loans, dealt_out):
    dealt_out(lambda: audits.missing_parents("loans", loans, "copy_id", spark.range(35)), 1)


def test_large_group_is_summed_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    # made up for the test: nine of ten rows belong to one user, some to none
    rows = spark.range(2000).selectExpr("id", "if(id % 10 > 0, 17, nullif(id % 70, 0)) as user_id",
                                        "cast(if(id % 3 = 0, null, id) as decimal(8,2)) as fee")
    sums = {"n": F.count("*"), "total": F.sum("fee").cast("decimal(28,2)")}
    got = dealing.summed_by(rows, "user_id", "id", 2000, **sums)
    plain = rows.groupBy("user_id").agg(*[c.alias(k) for k, c in sums.items()])
    assert got.dtypes == plain.dtypes and sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
    tasks = dealing.dealt_in_slices(rows.where("user_id = 17"), "id", 2000).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 20 and max(t["count"] for t in tasks) < 200
