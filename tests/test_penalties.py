"""Fees, issuing and settlement."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from bibliotheca.functions.fees import fee_overflows, penalty_fee
from bibliotheca.operators import penalties as P
from bibliotheca.plans import extract_jobs
from bibliotheca.sources.extract import read_table
from bibliotheca.sources.snapshots import read_snapshot
from tests.helpers import data_dir

ISSUED = dt.date(2021, 1, 1)


def exact_fee(base: Decimal, days: int):
    d = days - 7
    if d <= 0:
        return base
    with localcontext() as c:
        c.prec = 3000
        v = (base * Decimal("1.05") ** (d // 7)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if v < Decimal("1e16") else None


def fees(spark, cases):
    df = spark.createDataFrame([(b, ISSUED, None if d is None else ISSUED + dt.timedelta(days=d)) for b, d in cases],
                               "base decimal(8,2), issued date, pay date")
    return df.select(penalty_fee(F.col("base"), F.col("issued"), F.col("pay")).alias("fee"),
                     fee_overflows(F.col("base"), F.col("issued"), F.col("pay")).alias("over")).collect()


def test_fee_table(spark):
    cases = [(Decimal("5.00"), d) for d in (-1, 0, 7, 8, 13, 14, 20, 21, 28, 371, 1757, 1764)]
    cases += [(Decimal("1.90"), 14), (Decimal("5.00"), None), (None, 30)]
    got = [(r.fee, r.over) for r in fees(spark, cases)]
    D = Decimal
    assert got == [(D("5.00"), False)] * 5 + [(D("5.25"), False)] * 2 + [
        (D("5.51"), False), (D("5.79"), False), (D("63.21"), False), (D("991504.69"), False),
        (D("1041079.92"), True), (D("2.00"), False), (None, None), (None, None)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 99_999_999), st.integers(-30, 7000)), min_size=1, max_size=200))
def test_fee_is_exact(spark, cases):
    inputs = [(Decimal(c) / 100, d) for c, d in cases]
    got = fees(spark, inputs)
    for (b, d), r in zip(inputs, got):
        assert r.fee == exact_fee(b, d)


def penalties_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, loan_id bigint, reason string, issued_at date, "
                                       "base_fee decimal(8,2), total_fee decimal(8,2), paid boolean, paid_at date")


def loans_df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, copy_id bigint, user_id bigint, librarian_id bigint, "
                                       "loan_date date, due_date date, returned_at date")


D0 = dt.date(2026, 1, 1)


def test_issue_late_penalties(spark):
    d = lambda n: D0 + dt.timedelta(days=n)
    loans = loans_df(spark, [
        (1, 1, 1, 1, d(0), d(14), d(14)),   # on the due date: none
        (2, 1, 1, 1, d(0), d(14), d(15)),   # one day late: one
        (2, 1, 1, 1, d(0), d(14), d(15)),   # repeated extract row of loan 2
        (3, 1, 1, 1, d(0), d(14), None),    # open: none
        (4, 1, 1, 1, d(0), d(14), d(30)),   # late, already penalised with another wording
        (5, 1, 1, 1, d(0), d(14), d(40)),   # late, only a 'damaged copy' penalty
    ])
    pen = penalties_df(spark, [(10, 4, " Late Return ", d(31), Decimal("5.00"), None, False, None),
                               (11, 5, "damaged copy", d(41), Decimal("20.00"), None, False, None)])
    new = P.issue_late_penalties(loans, pen, "2026-12-31").orderBy("id").collect()
    assert [(r.id, r.loan_id, r.reason, r.base_fee, r.paid) for r in new] == [
        (12, 2, "late return", Decimal("5.00"), False), (13, 5, "late return", Decimal("5.00"), False)]
    again = P.issue_late_penalties(loans, pen.unionByName(spark.createDataFrame(new, pen.schema)), "2026-12-31")
    assert again.count() == 0


def test_settlement_outcomes(spark):
    issued = dt.date(2026, 12, 1)
    pen = penalties_df(spark, [
        (1, 1, "late return", issued, Decimal("5.00"), None, False, None),
        (2, 2, "late return", issued, Decimal("5.00"), Decimal("5.00"), True, issued),
        (3, 3, "late return", dt.date(2021, 1, 1), Decimal("5.00"), None, False, None),
        (4, 4, "late return", issued, Decimal("7.50"), None, False, None)])
    pay = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 99), (5, None), (6, 3), (7, 3), (8, 4)],
                                "request_id bigint, penalty_id bigint")
    as_of = "2027-01-10"  # 40 days after issue: four weeks of interest, 5.00 -> 6.08
    out = {r.request_id: r for r in P.settle_outcomes(pen, pay, as_of).collect()}
    assert {k: v.outcome for k, v in out.items()} == {
        1: "paid", 2: "already_paid", 3: "already_paid", 4: "not_found", 5: "not_found",
        6: "overflow", 7: "overflow", 8: "paid"}
    assert out[1].total_fee == Decimal("6.08") and out[4].base_fee is None and out[2].total_fee is None
    assert out[6].total_fee > Decimal("999999.99")
    new = {r.id: r for r in P.settled_penalties(pen, P.settle_outcomes(pen, pay, as_of), as_of).collect()}
    assert new[1].paid and new[1].paid_at == dt.date(2027, 1, 10) and new[1].total_fee == Decimal("6.08")
    assert new[2].paid_at == issued and new[2].total_fee == Decimal("5.00")
    assert not new[3].paid and new[3].total_fee is None
    assert new[4].paid


def test_reports(spark):
    d = dt.date(2026, 10, 1)
    pen = penalties_df(spark, [
        (1, 1, "late return", d, Decimal("5.00"), None, False, None),
        (2, 2, "late return", dt.date(2021, 1, 1), Decimal("5.00"), None, False, None),
        (3, 3, "late return", d, Decimal("5.00"), Decimal("5.00"), True, d + dt.timedelta(days=30)),
        (4, 9, "late return", d, Decimal("5.00"), None, False, None)])
    loans = loans_df(spark, [(1, 1, 7, 1, d, d, d), (2, 1, 7, 1, d, d, d), (3, 1, 8, 1, d, d, d)])
    owed = {r.user_id: r for r in P.outstanding_fees_by_user(pen, loans, "2026-12-31").collect()}
    assert owed[7].unpaid_penalties == 2 and owed[None].unpaid_penalties == 1
    aging = {r.bucket: r.penalties for r in P.penalty_aging(pen, "2026-12-31").collect()}
    assert aging == {"91-365": 2, "366+": 1}
    over = P.fee_overflow_report(pen, "2027-01-10").collect()
    assert [(r.id, r.weeks) for r in over] == [(2, 313)]
    recheck = P.penalty_total_recheck(pen).collect()
    # paid 30 days after issue: three weeks of interest, so 5.79 was due, not 5.00
    assert [(r.id, r.expected) for r in recheck] == [(3, Decimal("5.79"))]


def test_penalty_jobs_match_sequential_python(spark):
    """Settlement and fee reports agree with a one-request-at-a-time reading in exact decimals."""
    from collections import defaultdict

    import pyarrow.parquet as pq

    from tests.helpers import data_dir

    folder = data_dir("sf0.01")
    pens = pq.read_table(f"{folder}/penalties.parquet").to_pylist()
    pays = pq.read_table(f"{folder}/penalty_payments.parquet").to_pylist()
    loans = pq.read_table(f"{folder}/loans.parquet").to_pylist()
    pen_df = spark.read.parquet(f"{folder}/penalties.parquet")
    pay_df = spark.read.parquet(f"{folder}/penalty_payments.parquet")
    loan_df = spark.read.parquet(f"{folder}/loans.parquet")

    def fee(p, day):
        return exact_fee(p["base_fee"], (day - p["issued_at"]).days)

    limit = Decimal("999999.99")
    as_of = dt.date(2027, 1, 10)
    state = {p["id"]: dict(p) for p in pens}
    want = {}
    for r in sorted(pays, key=lambda r: r["request_id"]):
        pid = r["penalty_id"]
        p = state.get(pid) if pid is not None else None
        if p is None:
            want[r["request_id"]] = ("not_found", None, None)
        elif p["paid"]:
            want[r["request_id"]] = ("already_paid", p["base_fee"], None)
        else:
            f = fee(p, as_of)
            if f is None or f > limit:
                want[r["request_id"]] = ("overflow", p["base_fee"], f)
            else:
                want[r["request_id"]] = ("paid", p["base_fee"], f)
                p.update(paid=True, total_fee=f, paid_at=as_of)
    outcomes = P.settle_outcomes(pen_df, pay_df, str(as_of))
    got = {r.request_id: (r.outcome, r.base_fee, r.total_fee) for r in outcomes.collect()}
    assert got == want
    assert {o for o, _, _ in want.values()} == {"paid", "not_found", "already_paid", "overflow"}
    snap = {r.id: (r.total_fee, r.paid, r.paid_at) for r in P.settled_penalties(pen_df, outcomes, str(as_of)).collect()}
    assert snap == {i: (p["total_fee"], p["paid"], p["paid_at"]) for i, p in state.items()}

    day = dt.date(2026, 12, 31)
    accrued = {r.id: (r.fee, r.overflow) for r in P.accrue_penalty_fees(pen_df, str(day)).collect()}
    assert accrued == {p["id"]: (fee(p, day), fee(p, day) is None or fee(p, day) > limit) for p in pens}
    over = {r.id for r in P.fee_overflow_report(pen_df, str(day)).collect()}
    assert over == {p["id"] for p in pens if not p["paid"] and (fee(p, day) is None or fee(p, day) > limit)}
    owner = {l["id"]: l["user_id"] for l in loans}
    due = defaultdict(lambda: [0, Decimal(0)])
    for p in pens:
        if not p["paid"]:
            u = owner.get(p["loan_id"])
            due[u][0] += 1
            due[u][1] += fee(p, day) or 0
    got = {r.user_id: (r.unpaid_penalties, r.amount_due) for r in P.outstanding_fees_by_user(pen_df, loan_df, str(day)).collect()}
    assert got == {u: (n, a) for u, (n, a) in due.items()}
    recheck = {r.id: r.expected for r in P.penalty_total_recheck(pen_df).collect()}
    assert recheck == {p["id"]: fee(p, p["paid_at"]) for p in pens
                       if p["paid"] and p["paid_at"] is not None and p["total_fee"] != fee(p, p["paid_at"])}


def test_pay_one_penalty(spark):
    from bibliotheca.plans.loads import BatchRejected, pay_penalty
    from bibliotheca.session import work_dir
    from bibliotheca.sources.snapshots import read_snapshot, write_snapshot

    issued = dt.date(2026, 12, 1)
    root = work_dir(spark, "pay")
    write_snapshot(penalties_df(spark, [(1, 1, "late return", issued, Decimal("5.00"), None, False, None)]),
                   f"{root}/penalties")
    row = pay_penalty(spark, f"{root}/penalties", f"{root}/outcomes", 1, "2026-12-20")
    assert (row.outcome, row.total_fee) == ("paid", Decimal("5.25"))
    for pid in (1, 99):                                   # already paid, then unknown: refused, nothing written
        with pytest.raises(BatchRejected):
            pay_penalty(spark, f"{root}/penalties", f"{root}/outcomes", pid, "2026-12-21")
    (p,) = read_snapshot(spark, f"{root}/penalties").collect()
    assert p.paid and p.paid_at == dt.date(2026, 12, 20) and p.total_fee == Decimal("5.25")


def test_settled_revenue_counts_paid_penalties_only(spark):
    from bibliotheca.operators.penalties import settled_fee_revenue

    issued, fee = dt.date(2026, 1, 1), Decimal("5.00")
    rows = [(1, 1, "late return", issued, fee, Decimal("5.25"), True, dt.date(2026, 3, 2)),
            (2, 2, " Late Return ", issued, fee, Decimal("6.00"), True, dt.date(2026, 3, 30)),
            (3, 3, "late return", issued, fee, None, True, None),
            (4, 4, "late return", issued, fee, None, False, None)]
    assert {tuple(r) for r in settled_fee_revenue(penalties_df(spark, rows)).collect()} == {
        (dt.date(2026, 3, 1), "late return", 2, Decimal("11.25")), (None, "late return", 1, Decimal("0.00"))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_month_close_against_one_request_after_another(spark, tmp_path, scale):
    folder, as_of = data_dir(scale), dt.date(2027, 1, 10)
    rows = lambda name: read_table(spark, folder, name).collect()
    loans = {r.id: r for r in rows("loans")}
    open_, paid_before = {r.id: r for r in rows("penalties") if not r.paid}, {r.id for r in rows("penalties") if r.paid}
    accounts = {}
    account = lambda loan: accounts.setdefault(loans[loan].user_id if loan in loans else None, [0, 0, 0, 0, Decimal(0), Decimal(0)])
    for p in open_.values():
        account(p.loan_id)[0] += 1
    fee = {i: (p.loan_id, exact_fee(p.base_fee, (as_of - p.issued_at).days)) for i, p in open_.items()}
    had = {p.loan_id for p in rows("penalties") if p.reason and p.reason.strip().lower() == "late return"}
    late = sorted(i for i, r in loans.items() if r.returned_at and r.due_date and r.returned_at > r.due_date and i not in had)
    for number, loan in enumerate(late, max([*open_, *paid_before]) + 1):
        account(loan)[1] += 1
        fee[number] = (loan, Decimal("5.00"))
    for request in sorted(rows("penalty_payments"), key=lambda r: r.request_id):
        if (due := fee.get(request.penalty_id)) and due[1] is not None and due[1] < 1_000_000:
            account(due[0])[2] += 1
            account(due[0])[4] += due[1]
            del fee[request.penalty_id]
    for loan, amount in fee.values():
        account(loan)[3] += 1
        account(loan)[5] += amount or 0
    table = str(tmp_path / "penalties")
    got = {r.user_id: list(r)[1:] for r in extract_jobs.penalty_month_close(spark, folder, target=table).collect()}
    assert got == accounts and len(late) > 0
    after = read_snapshot(spark, table)
    assert after.where("not paid").count() == len(fee) and after.count() == len(open_) + len(paid_before) + len(late)
