"""SQL functions agree with the DataFrame expressions they restate."""

from decimal import Decimal

from pyspark.sql import functions as F

from bibliotheca.functions.fees import penalty_fee
from bibliotheca.functions.masking import email_policy, phone_policy
from bibliotheca.functions.sql_functions import register_sql_functions
from tests.helpers import data_dir


def test_penalty_fee_sql_matches(spark):
    register_sql_functions(spark)
    pen = spark.read.parquet(f"{data_dir('sf0.01')}/penalties.parquet")
    for day in ("2026-12-31", "2027-01-10", "2040-01-01"):
        df = pen.select(penalty_fee(F.col("base_fee"), F.col("issued_at"), day).alias("a"),
                        F.expr(f"penalty_fee(base_fee, issued_at, DATE'{day}')").alias("b"))
        assert df.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert spark.sql("SELECT penalty_fee(1.90, DATE'2026-01-01', DATE'2026-01-15') f").first().f == Decimal("2.00")


def test_mask_sql_matches(spark):
    register_sql_functions(spark)
    users = spark.read.parquet(f"{data_dir('sf0.01')}/users.parquet")
    for role in ("data engineer", "data_analyst", "business manager", "intern"):
        df = users.select(phone_policy(F.col("phone"), role).alias("p"), email_policy(F.col("email"), role).alias("e"),
                          F.expr(f"mask_phone(phone, '{role}')").alias("sp"),
                          F.expr(f"mask_email(email, '{role}')").alias("se"))
        assert df.where(~F.col("p").eqNullSafe(F.col("sp")) | ~F.col("e").eqNullSafe(F.col("se"))).count() == 0
