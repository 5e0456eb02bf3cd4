"""A fresh library keeps every rule, and each row left out has a reason."""

import pytest
from pyspark.sql import functions as F

from bibliotheca.contracts import CONTRACTS
from bibliotheca.operators.audits import constraint_audit_all
from bibliotheca.session import stored
from bibliotheca.plans import extract_jobs
from bibliotheca.plans.library_load import load_library
from bibliotheca.sources.extract import LIBRARY_TABLES, read_table
from bibliotheca.sources.snapshots import read_snapshot
from tests.helpers import data_dir
from tests.test_audits import tables


def test_reasons_of_planted_faults(spark, tmp_path):
    rows = tables(spark, faults=True)
    # made-up rows below refused ones, and two that share a code with each other only
    rows["copies"] = rows["copies"].union(spark.sql(
        "select * from values (4L, 2L, 'INV-4', 'available', date'2026-01-01', null), (6L, 1L, 'INV-5', 'available', date'2026-01-01', null), "
        "(5L, 1L, 'INV-5', 'available', date'2026-01-01', null)"))
    rows["loans"] = rows["loans"].union(spark.sql("select 3L, 4L, 4L, 1L, date'2026-01-01', date'2026-01-01', null"))
    rows["penalties"] = rows["penalties"].union(spark.sql("select 3L, 3L, 'late return', date'2026-01-01', 5.00, null, false, null"))
    got = {(r.table, r.key): r.rules for r in load_library(rows, str(tmp_path)).collect()}
    assert got == {
        ("authors", "2"): ["not_null:name"], ("books", "3"): ["width:title"], ("book_authors", "5,1"): ["foreign_key:book_id"],
        ("editions", "2"): ["width:replacement_cost"], ("copies", "3"): ["domain:status", "foreign_key:edition_id"],
        ("copies", "4"): ["foreign_key:edition_id"], ("copies", "6"): ["unique:inventory_code"],
        ("users", "4"): ["domain:status", "width:phone"], ("loans", "2"): ["check:due_after_loan", "not_null:librarian_id"],
        ("loans", "3"): ["foreign_key:copy_id", "foreign_key:user_id"], ("penalties", "2"): ["check:paid_has_fee"],
        ("penalties", "3"): ["foreign_key:loan_id"]}
    assert {r.id for r in read_snapshot(spark, f"{tmp_path}/users").collect()} == {1, 2, 3, 5}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_library_holds_all_rows_that_fit_together(spark, tmp_path, scale):
    refused = extract_jobs.constrained_load(spark, data_dir(scale), target=str(tmp_path)).cache()
    library = {t: read_snapshot(spark, f"{tmp_path}/{t}") for t in LIBRARY_TABLES}
    assert constraint_audit_all(library).count() == 0
    for name in LIBRARY_TABLES:
        given, out = read_table(spark, data_dir(scale), name).distinct(), refused.where(F.col("table") == name)
        assert library[name].columns == given.columns and library[name].count() + out.count() == given.count()
        if not CONTRACTS[name].has_id:
            continue
        left_out = given.join(out.select(F.col("key").cast("long").alias("id"), "rules"), "id")
        assert left_out.count() == out.count()
        # a row refused for a reference or a shared value alone would break that rule in the library
        for column, parent in CONTRACTS[name].foreign_keys:
            named = left_out.where(F.array_contains("rules", f"foreign_key:{column}"))
            assert named.join(library[parent].select(F.col("id").alias(column)), column, "left_semi").count() == 0
        for column in CONTRACTS[name].unique:
            named = left_out.where(F.array_contains("rules", f"unique:{column}"))
            first = library[name].select(column, F.col("id").alias("first"))
            assert named.join(first, column).where("first < id").count() == named.count()


def test_rows_are_not_shuffled_to_find_a_few_missing_parents(spark):
    from bibliotheca.plans.library_load import _without_parent

    parents = stored(spark.range(1, 50_000), "parents")
    rows = stored(spark.range(50_000).selectExpr("id", "id as user_id", "array('not_null:x') as _broken"), "children")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        judged = _without_parent(rows, "user_id", rows, parents)
        assert "BroadcastHashJoin" in judged._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in judged.where("size(_broken) > 1").collect()] == [(0, 0, ["not_null:x", "foreign_key:user_id"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
