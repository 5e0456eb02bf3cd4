"""Analytics without reference SQL: components, quantiles and the risk model."""

import datetime as dt
from collections import defaultdict

import re

import pytest
from pyspark.sql import functions as F

from bibliotheca.operators.penalties import unpenalized_late_returns
from bibliotheca.operators import catalog, loans as L
from tests.helpers import data_dir


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_book = defaultdict(list)
    for b, a in pairs:
        by_book[b].append(a)
        find(a)
    for authors in by_book.values():
        for a in authors[1:]:
            ra, rb = find(authors[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {a: find(a) for a in parent}
    members = defaultdict(list)
    for a, c in comp.items():
        members[c].append(a)
    return {a: (min(members[c]), len(members[c])) for a, c in comp.items()}


def test_components_small_chain(spark):
    # a long chain needs several rounds: authors 1-2 share book 10, 2-3 book 11, ...
    pairs = [(10 + i, i) for i in range(1, 40)] + [(10 + i, i + 1) for i in range(1, 40)] + [(99, 500), (99, 500)]
    df = spark.createDataFrame(pairs, "book_id bigint, author_id bigint")
    got = {r.author_id: (r.component_id, r.component_size) for r in catalog.coauthor_components(df).collect()}
    assert got == union_find(pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    folder = data_dir(scale)
    ba = spark.read.parquet(f"{folder}/book_authors.parquet")
    pairs = [(r.book_id, r.author_id) for r in ba.collect()]
    got = {r.author_id: (r.component_id, r.component_size) for r in catalog.coauthor_components(ba).collect()}
    assert got == union_find(pairs)


def test_duration_percentiles_rank_error(spark):
    loans = spark.read.parquet(f"{data_dir('sf0.01')}/loans.parquet")
    got = {r.year: r for r in L.loan_duration_percentiles(loans).collect()}
    rows = L.unique_loans(loans).where("returned_at is not null") \
        .select(F.year("loan_date").alias("y"), F.datediff("returned_at", "loan_date").alias("d")).collect()
    by_year = defaultdict(list)
    for r in rows:
        by_year[r.y].append(r.d)
    assert set(got) == set(by_year)
    for y, ds in by_year.items():
        ds.sort()
        n = len(ds)
        assert got[y].loans == n
        for q, v in ((0.5, got[y].p50), (0.9, got[y].p90), (0.99, got[y].p99)):
            lo = sum(1 for x in ds if x < v)
            hi = sum(1 for x in ds if x <= v)
            target = q * n
            assert v in ds and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_renewal_chains_do_not_depend_on_blocks(spark, monkeypatch):
    loans = spark.read.parquet(f"{data_dir('sf0.01')}/loans.parquet")
    monkeypatch.setattr(L, "CHAIN_BLOCK_DAYS", 100_000)
    whole = {tuple(r) for r in L.loan_renewal_chains(loans).collect()}
    monkeypatch.setattr(L, "CHAIN_BLOCK_DAYS", 2)
    split = {tuple(r) for r in L.loan_renewal_chains(loans).collect()}
    assert whole == split and len(whole) > 0


@pytest.mark.parametrize("report", ["overdue", "open", "late"])
def test_loan_filters_reach_the_scan(spark, report):
    loans = spark.read.parquet(f"{data_dir('sf0.001')}/loans.parquet")
    keys = loans.select("copy_id").limit(3)
    df = {"overdue": lambda: L.overdue_open_loans(loans, "2026-12-31"), "open": lambda: L.open_loans_by_copy(loans, keys),
          "late": lambda: unpenalized_late_returns(loans, spark.createDataFrame([], "loan_id long"), "2026-12-31")}[report]()
    plan = df._jdf.queryExecution().simpleString()
    assert re.search(r"PushedFilters: \[[^\]]*returned_at", plan)


def test_repeated_loans_are_dropped_after_they_are_dealt_out(spark):
    loans = spark.range(50).selectExpr("id % 20 as id", "id % 20 + 1 as copy_id")
    once = L.unique_loans(loans)
    assert once.columns == loans.columns and sorted(map(tuple, once.collect())) == [(i, i + 1) for i in range(20)]
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString()
