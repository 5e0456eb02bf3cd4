"""Masking policies and role views."""

import pytest
from pyspark.sql import functions as F

from bibliotheca.plans.access import GRANTS, AccessDenied, masked_users, publish_role_views, role_view
from bibliotheca.sources.snapshots import read_snapshot
from bibliotheca.session import work_dir

# Made-up contact data for the test.
USERS = [(1, "Ana", "a@x.org", "+57 3001234567"), (2, "Bea", None, None), (3, "Cid", "c@x.org", "123")]


def users(spark):
    return spark.createDataFrame(USERS, "id bigint, name string, email string, phone string")


def test_role_masks(spark):
    u = users(spark)
    assert [tuple(r) for r in masked_users(u, "data engineer").collect()] == [(n, e, p) for _, n, e, p in USERS]
    assert [tuple(r) for r in masked_users(u, "data analyst").collect()] == [
        ("Ana", "*** email protegido ***", "+57 30-****"), ("Bea", "*** email protegido ***", None),
        ("Cid", "*** email protegido ***", "123-****")]
    full = [("Ana", "*** email protegido ***", "***-***-****"), ("Bea", "*** email protegido ***", "***-***-****"),
            ("Cid", "*** email protegido ***", "***-***-****")]
    for role in ("business manager", "intern", "ACCOUNTADMIN"):
        assert [tuple(r) for r in masked_users(u, role).collect()] == full


def test_mask_before_filter(spark):
    view = role_view({"users": users(spark)}, "data_analyst", "users")
    assert view.where(F.col("email") == "a@x.org").count() == 0


def test_grants_and_publish(spark):
    tables = {t: users(spark) if t == "users" else spark.range(3) for t in GRANTS["data_engineer"]}
    with pytest.raises(AccessDenied):
        role_view(tables, "data_analyst", "book_authors")
    with pytest.raises(AccessDenied):
        role_view(tables, "business_manager", "loans")
    with pytest.raises(AccessDenied):
        role_view(tables, "intern", "users")
    root = work_dir(spark, "roles")
    manifest = {(r.role, r.table): r.masked_columns for r in publish_role_views(spark, tables, root).collect()}
    assert len(manifest) == 9 + 6 + 1
    assert manifest[("data_engineer", "users")] == [] and manifest[("data_analyst", "users")] == ["email", "phone"]
    published = read_snapshot(spark, f"{root}/business_manager/users").orderBy("id").collect()
    assert [r.phone for r in published] == ["***-***-****"] * 3 and [r.id for r in published] == [1, 2, 3]
