"""Each declared rule finds a planted fault; clean data passes every audit."""

import datetime as dt
import re
from decimal import Decimal

from bibliotheca.operators import audits

D = dt.date(2026, 1, 1)


def tables(spark, faults: bool):
    # Made-up library rows for the test; with ``faults`` one row breaks each rule.
    authors = [(1, "Ana", None, None, None, None, None, None)]
    books = [(1, "Libro", "978", "es"), (2, "Otro", "979", "en")]
    ba = [(1, 1), (2, 1)]
    editions = [(1, 1, "Pub", 2020, 100, "es", Decimal("10.00"))]
    copies = [(1, 1, "INV-1", "available", D, "A1"), (2, 1, "INV-2", "loaned", D, None)]
    users = [(1, "U", D, "active", None, None, "+57 3001234567"), (2, "V", D, "inactive", None, None, None),
             (3, "W", D, "active", None, None, None)]
    libs = [(1, "L", D, "active", "l@x", None)]
    loans = [(1, 1, 1, 1, D, D, None)]
    pens = [(1, 1, "late return", D, Decimal("5.00"), None, False, None)]
    if faults:
        authors.append((2, None, None, None, None, None, None, None))              # not_null:name
        books.append((3, "T" * 256, "978", None))                                   # width:title, unique:isbn
        ba += [(1, 1), (5, 1)]                                                      # unique pair, foreign_key:book_id
        copies.append((3, 9, "INV-1", "LOANED", D, None))                           # fk edition, unique code, domain
        users.append((4, "X", D, "Active", None, "dup@x", "+57 300123456789012345"))  # domain, width:phone
        users.append((5, "Y", D, "active", None, "dup@x", None))                   # unique:email
        loans += [(2, 1, 1, None, D, D - dt.timedelta(days=1), None), (2, 1, 1, None, D, D - dt.timedelta(days=1), None)]
        pens.append((2, 1, "late return", D, Decimal("5.00"), None, True, None))   # check:paid_has_fee
        editions.append((2, 1, "Pub", 2020, 1, "es", Decimal("1000000.00")))      # width:replacement_cost
    schemas = {
        "authors": "id bigint, name string, place_of_birth string, nationality string, birth_date date, "
                   "death_date date, website string, goodreads_url string",
        "books": "id bigint, title string, isbn string, original_language string",
        "book_authors": "book_id bigint, author_id bigint",
        "editions": "id bigint, book_id bigint, publisher string, release_year smallint, page_count int, "
                    "language string, replacement_cost decimal(18,2)",
        "copies": "id bigint, edition_id bigint, inventory_code string, status string, acquired_at date, "
                  "physical_location string",
        "users": "id bigint, name string, registered_at date, status string, birth_date date, email string, phone string",
        "librarians": "id bigint, name string, hired_at date, status string, email string, role string",
        "loans": "id bigint, copy_id bigint, user_id bigint, librarian_id bigint, loan_date date, due_date date, "
                 "returned_at date",
        "penalties": "id bigint, loan_id bigint, reason string, issued_at date, base_fee decimal(8,2), "
                     "total_fee decimal(8,2), paid boolean, paid_at date",
    }
    data = dict(authors=authors, books=books, book_authors=ba, editions=editions, copies=copies, users=users,
                librarians=libs, loans=loans, penalties=pens)
    return {t: spark.createDataFrame(data[t], schemas[t]) for t in schemas}


def test_clean_data_passes(spark):
    assert audits.constraint_audit_all(tables(spark, False)).count() == 0


def test_every_planted_fault_is_found(spark):
    t = tables(spark, True)
    got = {(r.table, r.rule, r.key, r.rows) for r in audits.constraint_audit_all(t).collect()}
    assert got == {
        ("authors", "not_null:name", "2", 1),
        ("books", "width:title", "3", 1),
        ("books", "unique:isbn", "978", 2),
        ("book_authors", "unique:book_id,author_id", "1,1", 2),
        ("book_authors", "foreign_key:book_id", "5", 1),
        ("copies", "foreign_key:edition_id", "9", 1),
        ("copies", "unique:inventory_code", "INV-1", 2),
        ("copies", "domain:status", "3", 1),
        ("users", "domain:status", "4", 1),
        ("users", "width:phone", "4", 1),
        ("users", "unique:email", "dup@x", 2),
        ("loans", "not_null:librarian_id", "2", 2),
        ("loans", "check:due_after_loan", "2", 2),
        ("loans", "unique:id", "2", 2),
        ("penalties", "check:paid_has_fee", "2", 1),
        ("editions", "width:replacement_cost", "2", 1),
    }
    nn = {tuple(r) for r in audits.not_null_audit(t).collect()}
    assert nn == {("authors", "name", 2), ("loans", "librarian_id", 2)}
    assert {tuple(r) for r in audits.domain_audit({k: t[k] for k in ("copies", "users", "librarians")}).collect()} \
        == {("copies", 3, "LOANED"), ("users", 4, "Active")}
    assert {tuple(r) for r in audits.row_check_audit({k: t[k] for k in ("loans", "penalties")}).collect()} \
        == {("loans", "due_after_loan", 2), ("penalties", "paid_has_fee", 2)}


def test_width_limits_for_phone(spark):
    from bibliotheca.contracts import CONTRACTS, USERS_PHONE_OLD_WIDTH
    users = tables(spark, False)["users"]
    narrow = CONTRACTS["users"].with_width("phone", USERS_PHONE_OLD_WIDTH)
    old = audits.row_violations("users", users, {"width"}, narrow).collect()
    assert [(r.column, r.id) for r in old] == [("phone", 1)]       # 14 characters break the old limit
    assert audits.row_violations("users", users, {"width"}).count() == 0


def test_a_widened_column_holds_for_later_audits(spark):
    from bibliotheca.plans.loads import stored_contracts, widen_column
    from bibliotheca.session import work_dir
    from bibliotheca.sources.snapshots import parts, read_snapshot, write_snapshot

    path = work_dir(spark, "users")
    write_snapshot(tables(spark, True)["users"], path)
    before = parts(spark, path)
    assert [tuple(r) for r in widen_column(spark, "users", path, "phone", 18).collect()] == [(4, "+57 300123456789012345", 22)]
    assert widen_column(spark, "users", path, "phone", 30).count() == 0 and parts(spark, path) == before
    users = {"users": read_snapshot(spark, path)}
    assert audits.width_audit(users).count() == 1
    assert audits.width_audit(users, stored_contracts(spark, {"users": path})).count() == 0


def test_references_of_a_table_are_read_in_one_scan(spark, tmp_path, capsys):
    for name, rows in tables(spark, True).items():
        rows.write.parquet(f"{tmp_path}/{name}")
    audits.foreign_key_audit({t: spark.read.parquet(f"{tmp_path}/{t}") for t in tables(spark, False)}).explain()
    scans = [line.split("ReadSchema: ")[1] for line in capsys.readouterr().out.splitlines() if "ReadSchema: " in line]
    assert [s for s in scans if "librarian_id" in s] == ["struct<copy_id:bigint,user_id:bigint,librarian_id:bigint>"]


def _grouped_by(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.findall(r"Aggregate \[([^\]]*)\]", plan)


def test_keys_and_references_are_counted_by_numbers(spark):
    users = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b")], "id bigint, email string")
    repeats = audits.unique_key_audit({"users": users}, {"users": [("id",), ("email",)]})
    assert sorted(map(tuple, repeats.collect())) == [("users", "email", "b", 2), ("users", "id", "1", 2)]
    assert [len(keys.split(",")) for keys in _grouped_by(repeats)] == [2]
    missing = audits.missing_parents("loans", spark.createDataFrame([(1,), (3,), (3,), (None,)], "user_id bigint"), "user_id", users)
    assert list(map(tuple, missing.collect())) == [("loans", "user_id", 3, 2)]
    # parents are looked up as they are, without an aggregation of their own
    assert len(_grouped_by(missing)) == 1
