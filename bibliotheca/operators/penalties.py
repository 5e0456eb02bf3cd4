"""Issuing, pricing and settling late-return penalties.

Prices come from :func:`bibliotheca.functions.fees.penalty_fee`, exact decimal
arithmetic throughout. Settlement processes a whole batch of payment requests
at once but with the outcome a one-by-one processing in ``request_id`` order
would give; no per-request loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from bibliotheca.functions.text import fold_case, strip_ws
from bibliotheca.functions.fees import STORED_FEE_MAX, fee_overflows, penalty_fee
from bibliotheca.operators.dealing import summed_by
from bibliotheca.operators.identity import assign_identity, max_id
from bibliotheca.operators.loans import unique_loans

LATE_REASON = "late return"
LATE_BASE_FEE = "5.00"

PENALTY_COLUMNS = ("id", "loan_id", "reason", "issued_at", "base_fee", "total_fee", "paid", "paid_at")


def _date(d) -> Column:
    return d if isinstance(d, Column) else F.lit(str(d)).cast("date")


def _fee(payment_date) -> Column:
    return penalty_fee(F.col("base_fee"), F.col("issued_at"), payment_date)


def accrue_penalty_fees(penalties: DataFrame, payment_date) -> DataFrame:
    priced = penalties.select("id", "base_fee", "issued_at", _fee(payment_date).alias("fee"))
    return priced.withColumn(
        "overflow", fee_overflows(F.col("base_fee"), F.col("issued_at"), payment_date, F.col("fee")))


def issue_late_penalties(loans: DataFrame, penalties: DataFrame, as_of) -> DataFrame:
    """New 'late return' penalties for late returns that have none yet.

    Ids continue after the largest existing penalty id in loan_id order.
    """
    already = (penalties.where(fold_case(strip_ws("reason")) == LATE_REASON)
               .select(F.col("loan_id").alias("id")))
    late = (unique_loans(loans.where(F.col("returned_at") > F.col("due_date")))
            .join(already, "id", "left_anti")
            .select(F.col("id").alias("loan_id")))
    numbered = assign_identity(late, "loan_id", max_id(penalties))
    return numbered.select(
        "id", "loan_id", F.lit(LATE_REASON).alias("reason"), _date(as_of).alias("issued_at"),
        F.lit(LATE_BASE_FEE).cast("decimal(8,2)").alias("base_fee"),
        F.lit(None).cast("decimal(8,2)").alias("total_fee"),
        F.lit(False).alias("paid"), F.lit(None).cast("date").alias("paid_at"))


def settle_outcomes(penalties: DataFrame, payments: DataFrame, as_of) -> DataFrame:
    """Outcome of each payment request: paid, not_found, already_paid or overflow.

    Rules, in order: an unknown or NULL penalty id is ``not_found``; a penalty
    paid before the batch is ``already_paid``; a fee above DECIMAL(8,2) is
    ``overflow`` (the penalty stays unpaid, so every request for it overflows);
    otherwise the first request for the penalty by ``request_id`` pays it and
    later ones are ``already_paid``. The first request per penalty is found
    with a map-side-combined ``min`` rather than a window, so a penalty with
    very many requests does not gather on one task.
    """
    fee = _fee(as_of)
    pen = penalties.select(F.col("id").alias("penalty_id"), "base_fee", "paid", fee.alias("fee"))
    req = payments.select("request_id", "penalty_id")
    j = req.join(pen, "penalty_id", "left")
    known = F.col("penalty_id").isNotNull() & F.col("paid").isNotNull()
    over = F.col("fee").isNull() | (F.col("fee") > F.lit(str(STORED_FEE_MAX)).cast("decimal(8,2)"))
    payable = known & ~F.col("paid") & ~over
    first = (j.where(payable).groupBy("penalty_id").agg(F.min("request_id").alias("_first")))
    j = j.join(first, "penalty_id", "left")
    outcome = (F.when(~known, "not_found")
               .when(F.col("paid"), "already_paid")
               .when(over, "overflow")
               .when(F.col("request_id") == F.col("_first"), "paid")
               .otherwise("already_paid"))
    j = j.withColumn("outcome", outcome)
    return j.select("request_id", "penalty_id", "outcome",
                    F.when(known, F.col("base_fee")).alias("base_fee"),
                    F.when(F.col("outcome").isin("paid", "overflow"), F.col("fee")).alias("total_fee"))


def settled_penalties(penalties: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """The new penalties table: paid requests mark their penalty paid at ``as_of``."""
    paid = (outcomes.where(F.col("outcome") == "paid")
            .select(F.col("penalty_id").alias("id"), F.col("total_fee").alias("_fee"), F.lit(True).alias("_hit")))
    j = penalties.join(paid, "id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        "id", "loan_id", "reason", "issued_at", "base_fee",
        F.when(hit, F.col("_fee").cast("decimal(8,2)")).otherwise(F.col("total_fee")).alias("total_fee"),
        F.when(hit, F.lit(True)).otherwise(F.col("paid")).alias("paid"),
        F.when(hit, _date(as_of)).otherwise(F.col("paid_at")).alias("paid_at"))


def penalty_total_recheck(penalties: DataFrame) -> DataFrame:
    expected = _fee(F.col("paid_at"))
    return (penalties.where(F.col("paid") & F.col("paid_at").isNotNull())
            .select("id", "paid_at", "total_fee", expected.alias("expected"))
            .where(F.col("total_fee").isNull() | ~F.col("total_fee").eqNullSafe(F.col("expected"))))


def outstanding_fees_by_user(penalties: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    owners = unique_loans(loans).select(F.col("id").alias("loan_id"), "user_id")
    unpaid = penalties.where(~F.col("paid")).select("id", "loan_id", _fee(as_of).alias("fee"))
    return summed_by(unpaid.join(owners, "loan_id", "left"), "user_id", "id", penalties.count(),
                     unpaid_penalties=F.count("*"), amount_due=F.sum("fee").cast("decimal(28,2)"))


def penalty_aging(penalties: DataFrame, as_of) -> DataFrame:
    age = F.datediff(_date(as_of), F.col("issued_at"))
    bucket = F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365").otherwise("366+")
    return (penalties.where(~F.col("paid"))
            .select(bucket.alias("bucket"), "base_fee", _fee(as_of).alias("fee"))
            .groupBy("bucket")
            .agg(F.count("*").alias("penalties"),
                 F.sum("base_fee").cast("decimal(28,2)").alias("base_total"),
                 F.sum("fee").cast("decimal(28,2)").alias("accrued_total")))


def fee_overflow_report(penalties: DataFrame, as_of) -> DataFrame:
    fee = _fee(as_of)
    ov = fee_overflows(F.col("base_fee"), F.col("issued_at"), as_of)
    return (penalties.where(~F.col("paid"))
            .select("id", "loan_id", "issued_at",
                    F.floor((F.datediff(_date(as_of), F.col("issued_at")) - 7) / 7).cast("int").alias("weeks"),
                    fee.alias("fee"), ov.alias("_ov"))
            .where(F.col("_ov"))
            .drop("_ov"))


def overdue_replacement_exposure(loans: DataFrame, copies: DataFrame, editions: DataFrame, as_of) -> DataFrame:
    a = _date(as_of)
    late = loans.where(F.col("returned_at").isNull() & (F.col("due_date") < a))
    n_late = late.count()
    overdue = unique_loans(late, n_late).select("id", "user_id", "copy_id")
    cost = (copies.select(F.col("id").alias("copy_id"), "edition_id")
            .join(editions.select(F.col("id").alias("edition_id"), "replacement_cost"), "edition_id")
            .select("copy_id", "replacement_cost"))
    return summed_by(overdue.join(cost, "copy_id", "left"), "user_id", "id", n_late,
                     overdue_loans=F.count("*"), priced_loans=F.count("replacement_cost"),
                     replacement_total=F.coalesce(F.sum("replacement_cost"), F.lit(0)).cast("decimal(28,2)"))


def unpenalized_late_returns(loans: DataFrame, penalties: DataFrame, cutoff) -> DataFrame:
    c = _date(cutoff)
    penalized = penalties.select(F.col("loan_id").alias("id"))
    return (unique_loans(loans.where((F.col("returned_at") > F.col("due_date")) & (F.col("returned_at") < c)))
            .join(penalized, "id", "left_anti")
            .select(F.col("id").alias("loan_id"), "user_id", "due_date", "returned_at",
                    F.datediff("returned_at", "due_date").alias("days_late")))


def penalty_issue_backlog(loans: DataFrame, penalties: DataFrame) -> DataFrame:
    """Late returns per return month, and how many still lack a 'late return' penalty.

    Watches the monthly issuing runs: a month whose backlog does not fall to
    zero after its run points at a run that failed or skipped loans.
    """
    issued = (penalties.where(fold_case(strip_ws("reason")) == LATE_REASON)
              .select(F.col("loan_id").alias("id")).distinct().withColumn("_has", F.lit(True)))
    late = (unique_loans(loans.where(F.col("returned_at") > F.col("due_date")))
            .join(issued, "id", "left"))
    return (late.groupBy(F.trunc("returned_at", "month").alias("month"))
            .agg(F.count("*").alias("late_returns"),
                 F.count_if(F.col("_has").isNull()).alias("without_penalty")))


def settled_fee_revenue(penalties: DataFrame) -> DataFrame:
    """Count and total of the paid penalties per payment month and reason (case and outer white space ignored).

    Follows fee income after each settlement. Paid penalties without a payment
    date have the month NULL; one without a recorded total adds nothing.
    """
    return (penalties.where("paid")
            .groupBy(F.trunc("paid_at", "month").alias("month"), fold_case(strip_ws("reason")).alias("reason"))
            .agg(F.count("*").alias("penalties"),
                 F.coalesce(F.sum("total_fee"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))


def account_statements(open_penalties: DataFrame, outcomes: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    """What a penalty run did to each borrower's account, and what they still owe at ``as_of``.

    ``open_penalties`` are all penalties that were unpaid before the run or
    issued by it, told apart by ``issued``. Penalties of unknown loans are one
    account with ``user_id`` NULL.
    """
    paid = outcomes.where(F.col("outcome") == "paid").select(F.col("penalty_id").alias("id"), F.col("total_fee").alias("_paid"))
    owners = unique_loans(loans).select(F.col("id").alias("loan_id"), "user_id")
    settled = F.col("_paid").isNotNull()
    total = lambda fee: F.coalesce(F.sum(fee), F.lit(0)).cast("decimal(28,2)")
    priced = (open_penalties.select("id", "loan_id", "issued", _fee(as_of).alias("_fee"))
              .join(paid, "id", "left").join(owners, "loan_id", "left"))
    return summed_by(priced, "user_id", "id", open_penalties.count(),
                     unpaid_before=F.count_if(~F.col("issued")), issued=F.count_if("issued"),
                     settled=F.count_if(settled), unpaid_after=F.count_if(~settled),
                     amount_settled=total("_paid"), amount_due=total(F.when(~settled, F.col("_fee"))))
