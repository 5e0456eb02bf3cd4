"""Exact late-fee arithmetic.

The fee of a penalty paid on ``payment_date``: with
``d = (payment_date - issued_at) - 7`` days, the fee is the base itself while
``d <= 0`` (a week of grace; payment before issue included) and otherwise
``base * 1.05 ** floor(d / 7)`` rounded half-up to cents, once, at the end. So
interest first shows on day 14. Any NULL argument gives NULL.

``pow`` in Spark returns a double, which is a cent off in some cases (1.90
after one week of interest gives 1.99 instead of 2.00). The compound factors
are therefore generated here, exactly, with Python's ``decimal`` and handed to
Spark as a literal ``DECIMAL`` array; the multiplication and the rounding stay
in Spark's exact decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, localcontext

from pyspark.sql import Column, functions as F

#: Daily grace before interest, days per interest period, and the rate per period.
GRACE_DAYS = 7
PERIOD_DAYS = 7
RATE = Decimal("1.05")

#: Largest amount that fits the stored DECIMAL(8,2) fee columns.
STORED_FEE_MAX = Decimal("999999.99")

# Factors for 0..377 weeks fit DECIMAL(36,28) (1.05**377 < 10**8); weeks
# 378..943 go to a second table in DECIMAL(38,18) (1.05**943 < 10**20). Past
# week 377 no positive DECIMAL(8,2) fee fits DECIMAL(8,2) any more, so the
# second table only serves overflow reports.
_FINE_WEEKS = 378
_COARSE_WEEKS = 944


def _factors(first: int, last: int, places: int) -> list[str]:
    with localcontext() as ctx:
        ctx.prec = 1000
        q = Decimal(1).scaleb(-places)
        return [str((RATE ** w).quantize(q)) for w in range(first, last)]


def _factor_array(first: int, last: int, decimal_type: str) -> Column:
    """The factors as one literal array; each text is cast exactly to the decimal type.

    Built as a single SQL expression: one call into the JVM instead of one
    per element, and a single literal for the optimizer to fold.
    """
    places = int(decimal_type.split(",")[1].rstrip(")"))
    texts = ", ".join(f"'{v}'" for v in _factors(first, last, places))
    return F.expr(f"CAST(ARRAY({texts}) AS ARRAY<{decimal_type.upper()}>)")


_FINE = None
_COARSE = None


def _tables() -> tuple[Column, Column]:
    global _FINE, _COARSE
    if _FINE is None:
        _FINE = _factor_array(0, _FINE_WEEKS, "decimal(36,28)")
        _COARSE = _factor_array(_FINE_WEEKS, _COARSE_WEEKS, "decimal(38,18)")
    return _FINE, _COARSE


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, (dt.date, str)):
        return F.lit(str(d)).cast("date")
    raise TypeError(f"not a date: {d!r}")


def interest_weeks(issued_at: Column, payment_date) -> Column:
    """Full weeks of interest: ``floor((payment - issued - 7) / 7)``, at least 0."""
    d = F.datediff(_as_date(payment_date), issued_at) - GRACE_DAYS
    return F.when(d > 0, F.floor(d / PERIOD_DAYS)).otherwise(F.lit(0)).cast("int")


def penalty_fee(base_fee: Column, issued_at: Column, payment_date) -> Column:
    """The fee as ``DECIMAL(18,2)``; NULL when an argument is NULL or the fee exceeds that type."""
    fine, coarse = _tables()
    pay = _as_date(payment_date)
    d = F.datediff(pay, issued_at) - GRACE_DAYS
    w = F.floor(d / PERIOD_DAYS).cast("int")
    fine_fee = F.round(base_fee * F.try_element_at(fine, w + 1), 2)
    coarse_fee = F.round(base_fee * F.try_element_at(coarse, w - _FINE_WEEKS + 1), 2)
    # A fee too large even for DECIMAL(18,2) becomes NULL instead of failing the job.
    accrued = (F.when(w < _FINE_WEEKS, fine_fee.try_cast("decimal(18,2)"))
               .otherwise(coarse_fee.try_cast("decimal(18,2)")))
    return (F.when(base_fee.isNull() | issued_at.isNull() | pay.isNull(), F.lit(None).cast("decimal(18,2)"))
            .when(d <= 0, base_fee.cast("decimal(18,2)"))
            .otherwise(accrued))


def fee_overflows(base_fee: Column, issued_at: Column, payment_date, fee: Column | None = None) -> Column:
    """TRUE when the fee no longer fits DECIMAL(8,2); NULL when an argument is NULL."""
    fee = penalty_fee(base_fee, issued_at, payment_date) if fee is None else fee
    pay = _as_date(payment_date)
    any_null = base_fee.isNull() | issued_at.isNull() | pay.isNull()
    return (F.when(any_null, F.lit(None).cast("boolean"))
            .when(fee.isNull(), F.lit(True))
            .otherwise(fee > F.lit(str(STORED_FEE_MAX)).cast("decimal(8,2)")))
