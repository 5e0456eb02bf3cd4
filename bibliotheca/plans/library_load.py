"""Loading a fresh library from extracts that break its rules here and there.

Rows that fit together are accepted, the others set aside with every reason.
Tables are judged parents first, each against the parents already accepted, so
a refused book takes its editions, their copies and the loans of those with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from bibliotheca.contracts import CONTRACTS, TableContract
from bibliotheca.operators.audits import broken_row_rules
from bibliotheca.session import stored
from bibliotheca.sources.snapshots import read_snapshot, write_snapshot

#: Where a library lists the rows that were not let in.
REFUSED = "_refused"


def load_library(tables: Mapping[str, DataFrame], library: str, contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Write the acceptable rows of every table as a snapshot ``<library>/<table>``; return the refused rows.

    They are ``table, key, rules``, also kept in ``<library>/_refused``. Exactly
    repeated rows count as one. A reference holds if its parent was accepted.
    Of the rows that share a unique value and break no other rule, the one with
    the smallest id is accepted. ``contracts`` lists parents before children.
    """
    root, refused = library.rstrip("/"), []
    spark = next(iter(tables.values())).sparkSession
    for name in (t for t in contracts if t in tables):
        contract = contracts[name]
        rows = tables[name].distinct().withColumn("_broken", broken_row_rules(contract, tables[name]))
        for column, parent in contract.foreign_keys:
            rows = _without_parent(rows, column, tables[name], read_snapshot(spark, f"{root}/{parent}"))
        for columns in (contract.primary_key, *((c,) for c in contract.unique)):
            rows = _sharing(stored(rows, f"judged-{name}"), columns, contract.primary_key, tables[name].columns)
        judged = stored(rows, f"judged-{name}")
        write_snapshot(judged.where(F.size("_broken") == 0).drop("_broken"), f"{root}/{name}", count_rows=False)
        key = F.array_join(F.array(*[F.col(c).cast("string") for c in contract.primary_key]), ",", "")
        refused.append(judged.where(F.size("_broken") > 0).select(
            F.lit(name).alias("table"), (key if len(contract.primary_key) > 1 else F.col("id").cast("string")).alias("key"),
            F.array_sort("_broken").alias("rules")))
    every = refused[0]
    for more in refused[1:]:
        every = every.unionByName(more)
    write_snapshot(every, f"{root}/{REFUSED}", count_rows=False)
    return read_snapshot(spark, f"{root}/{REFUSED}")


def _break(rows: DataFrame, broken: Column, rule: str) -> DataFrame:
    return rows.withColumn("_broken", F.when(broken, F.array_append("_broken", F.lit(rule))).otherwise(F.col("_broken")))


def _without_parent(rows: DataFrame, column: str, table: DataFrame, parent: DataFrame) -> DataFrame:
    """Mark the rows whose parent is missing.

    The missing ids are stored first: usually they are few, and Spark then
    sends them to the rows instead of shuffling whole rows for each reference.
    """
    known = parent.select(F.col("id").alias(column))
    missing = stored(table.select(column).dropna().distinct().join(known, column, "left_anti"), "missing-parents")
    joined = rows.join(missing.withColumn("_missing", F.lit(True)), column, "left")
    return _break(joined, F.col("_missing").isNotNull(), f"foreign_key:{column}").select(rows.columns)


def _sharing(rows: DataFrame, columns: tuple[str, ...], primary_key: tuple[str, ...], order: list[str]) -> DataFrame:
    """Of the otherwise good rows with one unique value, all but the first break its rule.

    The first has the smallest id; rows with one id go by a hash of all they
    hold. Only values that several rows share are joined back, stored first so
    that Spark knows how few they are.
    """
    place = F.xxhash64(*order) if columns == primary_key else F.col("id")
    good = F.size("_broken") == 0
    shared = (rows.where(good).dropna(subset=list(columns)).groupBy(*columns)
              .agg(F.min(place).alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    return _break(rows.join(stored(shared, "shared-values"), list(columns), "left"), good & (place > F.col("_first")),
                  f"unique:{','.join(columns)}").select(rows.columns)
