"""Snapshots, replication and the schema-drift gate."""

import pytest
from pyspark.sql import functions as F

from bibliotheca.session import work_dir
from bibliotheca.sources import replication as rep
from bibliotheca.sources.extract import read_table, table_extract
from bibliotheca.sources.readers import key_ranges
from bibliotheca.sources.snapshots import (append_rows, outdated_versions, parts, read_contract, read_snapshot, versions,
                                           write_snapshot)
from tests.helpers import data_dir, normalise

SF = "sf0.001"


def test_table_extract_keeps_everything(spark):
    src = read_table(spark, data_dir(SF), "loans")
    out = table_extract(spark, data_dir(SF), "loans")
    assert out.columns == [c.upper() for c in src.columns]
    assert [f.dataType for f in out.schema] == [f.dataType for f in src.schema]
    assert normalise(out.collect()) == normalise(src.collect())


def test_snapshot_replace_and_failed_write(spark):
    target = work_dir(spark, "snap")
    df = read_table(spark, data_dir(SF), "loans")
    assert write_snapshot(df, target) == df.count()
    assert write_snapshot(df.limit(10), target) == 10
    assert read_snapshot(spark, target).count() == 10
    bad = df.select((F.col("id") / F.lit(0)).alias("boom"))  # division by zero fails under ANSI mode
    with pytest.raises(Exception):
        write_snapshot(bad, target)
    assert read_snapshot(spark, target).count() == 10 and len(versions(spark, target)) == 2


def test_drift_gate_refuses_then_loads_after_ddl(spark):
    target = work_dir(spark, "authors")
    src = table_extract(spark, data_dir(SF), "authors")
    write_snapshot(src.drop("GOODREADS_URL").limit(5), target)
    with pytest.raises(rep.DriftError) as err:
        rep.drift_gated_load(src, "authors", target)
    assert err.value.missing == [("GOODREADS_URL", "VARCHAR", 'ALTER TABLE AUTHORS ADD COLUMN "GOODREADS_URL" VARCHAR;')]
    assert read_snapshot(spark, target).count() == 5
    evolved = rep.apply_ddl_columns(spark, target, err.value)
    assert evolved.where(F.col("GOODREADS_URL").isNotNull()).count() == 0 and evolved.count() == 5
    assert rep.drift_gated_load(src, "authors", target) == src.count()


def test_extra_target_columns_and_type_changes_are_not_drift(spark):
    target = work_dir(spark, "users")
    src = table_extract(spark, data_dir(SF), "users")
    write_snapshot(src.withColumn("EXTRA", F.lit(1)).withColumn("ID", F.col("ID").cast("string")), target)
    assert rep.drift_gated_load(src, "users", target) == src.count()
    assert rep.drift_gated_load(src, "users", work_dir(spark, "absent")) == src.count()


def test_drift_report_types(spark):
    root = work_dir(spark, "layer")
    src = spark.createDataFrame([(1, 1.5, True, "x")], "a bigint, b double, c boolean, d string") \
        .withColumn("e", F.current_date()).withColumn("f", F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    write_snapshot(src.select("a"), f"{root}/t")
    rows = {r.column: (r.data_type, r.ddl) for r in rep.schema_drift_report(spark, {"t": src}, root).collect()}
    assert rows == {"B": ("FLOAT", 'ALTER TABLE T ADD COLUMN "B" FLOAT;'),
                    "C": ("BOOLEAN", 'ALTER TABLE T ADD COLUMN "C" BOOLEAN;'),
                    "D": ("VARCHAR", 'ALTER TABLE T ADD COLUMN "D" VARCHAR;'),
                    "E": ("VARCHAR", 'ALTER TABLE T ADD COLUMN "E" VARCHAR;'),
                    "F": ("TIMESTAMP_NTZ", 'ALTER TABLE T ADD COLUMN "F" TIMESTAMP_NTZ;')}
    assert rep.schema_drift_report(spark, {"u": src}, root).count() == 0


def test_replicate_stops_at_first_drift(spark):
    root = work_dir(spark, "raw")
    d = data_dir(SF)
    write_snapshot(table_extract(spark, d, "editions").drop("LANGUAGE"), f"{root}/editions")
    report, ok = rep.replicate_tables(spark, d, root)
    got = [(r.table, r.rows, r.status) for r in report.collect()]
    assert not ok
    assert [g[0] for g in got] == ["authors", "books", "book_authors", "editions"]
    assert got[-1] == ("editions", None, "drift")
    assert got[0][1] == read_table(spark, d, "authors").count()
    assert normalise(read_snapshot(spark, f"{root}/books").collect()) == \
        normalise(read_table(spark, d, "books").collect())
    only, ok = rep.replicate_tables(spark, d, root, only="loans")
    assert ok and [r.table for r in only.collect()] == ["loans"]


def test_add_columns_records_comments(spark):
    target = work_dir(spark, "authors6")
    write_snapshot(read_table(spark, data_dir(SF), "authors").select("id", "name"), target)
    out = rep.add_columns(spark, target, [("website", "string", "official site")])
    assert out.columns == ["id", "name", "website"]
    assert out.schema["website"].metadata.get("comment") == "official site"
    with pytest.raises(ValueError):
        rep.add_columns(spark, target, [("website", "string", None)])


def test_adding_rows_writes_one_small_part(spark):
    target = work_dir(spark, "parts")
    write_snapshot(spark.range(1000).repartition(4), target)
    before = parts(spark, target)
    assert append_rows(spark.range(1000, 1001), target) == 1
    assert parts(spark, target)[:-1] == before and spark.read.parquet(parts(spark, target)[-1]).count() == 1
    bad = spark.range(1).select((F.col("id") / F.lit(0)).cast("long").alias("id"))
    with pytest.raises(Exception):
        append_rows(bad, target)
    assert sorted(r.id for r in read_snapshot(spark, target).collect()) == list(range(1001))
    write_snapshot(spark.range(3), target)                      # replaces what was added too
    assert read_snapshot(spark, target).count() == 3
    with pytest.raises(FileNotFoundError):
        append_rows(spark.range(1), work_dir(spark, "absent"))


def test_an_added_column_rewrites_nothing_and_takes_new_rows(spark):
    target = work_dir(spark, "authors7")
    write_snapshot(spark.createDataFrame([(1, "Ana")], "id bigint, name string"), target)
    before = parts(spark, target)
    rep.add_columns(spark, target, [("website", "string", "official site")])
    assert parts(spark, target) == before and read_contract(spark, target).comments == (("website", "official site"),)
    append_rows(spark.createDataFrame([(2, "Bea", "b.org")], "id bigint, name string, website string"), target)
    assert sorted(map(tuple, read_snapshot(spark, target).collect())) == [(1, "Ana", None), (2, "Bea", "b.org")]


def test_outdated_versions_with_their_parts(spark):
    target = work_dir(spark, "old")
    made = []
    for i in range(4):
        write_snapshot(spark.range(i), target)
        append_rows(spark.range(1), target)
        made.append(set(parts(spark, target)))
    assert set(outdated_versions(spark, target, 3)) == made[0]
    assert outdated_versions(spark, target, 4) == []


def test_ranges_are_even_for_uneven_keys(spark):
    # Made-up keys: a dense run, one key with many rows, and a few spread over the whole range of 64 bits.
    keys = [*range(5000), *[7_000_000] * 900, *[2**62 + i * 10**12 for i in range(700)], -2**63, 2**63 - 1]
    rows = spark.createDataFrame([(k,) for k in keys], "id bigint")
    got = key_ranges(rows, 300)
    assert sum(r.rows for r in got) == len(keys) and len(got) <= 2 * -(-len(keys) // 300)
    assert all(a.last < b.first for a, b in zip(got, got[1:]))
    assert all(r.rows <= 450 or r.first == r.last for r in got)
    assert all(r.rows == sum(r.first <= k <= r.last for k in keys) for r in got)
    assert key_ranges(rows.limit(0), 300) == []
    with pytest.raises(ValueError):
        key_ranges(rows.selectExpr("nullif(id, 3) as id"), 300)


def test_replication_reaches_its_source_through_the_reader_alone(spark):
    sources, asked = {"users": spark.range(1000).selectExpr("id * id as id", "'x' as name"), "loans": spark.range(0).selectExpr("id", "1 as n")}, []

    def read(table, columns, bounds):
        asked.append((table, columns, bounds))
        rows = sources[table]
        rows = rows.where(F.col(bounds[0]).between(*bounds[1:])) if bounds else rows
        return rows.select(*columns) if columns else rows

    root = work_dir(spark, "ranges")
    report = rep.replicate_in_ranges(spark, read, root, 100, ["users", "loans"]).collect()
    assert sum(r.rows for r in report) == 1000 and {r.table for r in report} == {"users"} and len(report) <= 20
    assert [b for _, _, b in asked if b] == [("id", r.first_key, r.last_key) for r in report]
    assert sorted(r.ID for r in read_snapshot(spark, f"{root}/users").collect()) == [i * i for i in range(1000)]
    assert read_snapshot(spark, f"{root}/loans").count() == 0


def test_warehouse_refresh_publishes_new_tables_and_keeps_views_on_drift(spark):
    from bibliotheca.plans.warehouse import refresh_warehouse

    root = work_dir(spark, "warehouse")
    # Made-up contact data for the test.
    users = spark.createDataFrame([(1, "a@x.org", "+57 3001234567")], "id bigint, email string, phone string")
    sources = {"users": users, "loans": spark.range(4)}
    for _ in range(3):
        first = refresh_warehouse(spark, sources, f"{root}/raw", f"{root}/views", keep=2)
    assert {(r.role, r.table, r.rows, tuple(r.masked_columns)) for r in first.collect()} == {
        ("data_engineer", "users", 1, ()), ("data_engineer", "loans", 4, ()), ("data_analyst", "users", 1, ("email", "phone")),
        ("data_analyst", "loans", 4, ()), ("business_manager", "users", 1, ("email", "phone"))}
    old = read_snapshot(spark, f"{root}/raw/_outdated").collect()
    assert sorted(r.folder for r in old) == sorted(f"{root}/raw/{t}/{versions(spark, f'{root}/raw/{t}')[0]}" for t in sources)
    later = refresh_warehouse(spark, sources | {"fines": spark.range(2)}, f"{root}/raw", f"{root}/views")
    assert ("data_engineer", "fines", 2) in {(r.role, r.table, r.rows) for r in later.collect()}
    assert read_snapshot(spark, f"{root}/views/data_analyst/users").first().PHONE == "+57 30-****"
    published = parts(spark, f"{root}/views/data_analyst/users")
    with pytest.raises(rep.DriftError):
        refresh_warehouse(spark, {"users": users.withColumn("new", F.lit(1))}, f"{root}/raw", f"{root}/views")
    assert parts(spark, f"{root}/views/data_analyst/users") == published


def test_each_range_is_read_by_few_tasks(spark):
    rows = spark.range(1000).repartition(6)
    read = lambda table, columns, bounds: rows.where(F.col(bounds[0]).between(*bounds[1:])) if bounds else rows
    root = work_dir(spark, "tasks")
    ranges = rep.replicate_in_ranges(spark, read, root, 100, ["users"]).count()
    assert ranges <= len(read_snapshot(spark, f"{root}/users").inputFiles()) <= 2 * ranges
