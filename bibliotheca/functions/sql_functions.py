"""The fee and mask rules as SQL functions, for callers who write Spark SQL.

``register_sql_functions(spark)`` defines session-scoped SQL functions
(``CREATE TEMPORARY FUNCTION ... RETURN``) whose bodies are the same
expressions the DataFrame jobs use, so a SQL report can write
``penalty_fee(base_fee, issued_at, DATE'2027-01-10')`` or
``mask_phone(phone, 'data_analyst')``. Being SQL expressions, they are
inlined into the plan and compiled with it; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from bibliotheca.functions import fees, masking


def _array_sql(values: list[str], decimal_type: str) -> str:
    return "ARRAY(" + ", ".join(f"CAST('{v}' AS {decimal_type})" for v in values) + ")"


def penalty_fee_sql() -> str:
    fine = _array_sql(fees._factors(0, fees._FINE_WEEKS, 28), "DECIMAL(36,28)")
    coarse = _array_sql(fees._factors(fees._FINE_WEEKS, fees._COARSE_WEEKS, 18), "DECIMAL(38,18)")
    d = f"(datediff(payment_date, issued_at) - {fees.GRACE_DAYS})"
    w = f"CAST(floor({d} / {fees.PERIOD_DAYS}) AS INT)"
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION penalty_fee(base_fee DECIMAL(8,2), issued_at DATE, payment_date DATE)
RETURNS DECIMAL(18,2)
RETURN CASE
  WHEN base_fee IS NULL OR issued_at IS NULL OR payment_date IS NULL THEN CAST(NULL AS DECIMAL(18,2))
  WHEN {d} <= 0 THEN CAST(base_fee AS DECIMAL(18,2))
  WHEN {w} < {fees._FINE_WEEKS} THEN try_cast(round(base_fee * try_element_at({fine}, {w} + 1), 2) AS DECIMAL(18,2))
  ELSE try_cast(round(base_fee * try_element_at({coarse}, {w} - {fees._FINE_WEEKS} + 1), 2) AS DECIMAL(18,2))
END"""


def _role_sql() -> str:
    return "lower(replace(trim(role), ' ', '_'))"


def mask_phone_sql() -> str:
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION mask_phone(phone STRING, role STRING)
RETURNS STRING
RETURN CASE {_role_sql()}
  WHEN '{masking.DATA_ENGINEER}' THEN phone
  WHEN '{masking.DATA_ANALYST}' THEN concat(substring(phone, 1, 6), '{masking.PARTIAL_PHONE_SUFFIX}')
  ELSE '{masking.FULL_PHONE_MASK}'
END"""


def mask_email_sql() -> str:
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION mask_email(email STRING, role STRING)
RETURNS STRING
RETURN CASE {_role_sql()} WHEN '{masking.DATA_ENGINEER}' THEN email ELSE '{masking.EMAIL_MASK}' END"""


def register_sql_functions(spark: SparkSession) -> None:
    for statement in (penalty_fee_sql(), mask_phone_sql(), mask_email_sql()):
        spark.sql(statement)
