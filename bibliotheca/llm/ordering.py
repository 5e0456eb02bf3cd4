"""Running totals over whole tables without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Bits of the row hash that name a chunk: each chunk is summed apart, then chunks in order.
CHUNK_BITS = 12


def with_running_total(rows: DataFrame, value: Column, name: str, by: list[str] = (), hash_col: str = "row_hash") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one, within equal ``by`` columns.

    Rows go by ``hash_col``, a 64-bit hash of what tells them apart, so the
    order is the same however the table is split. ``by`` columns hold no NULL.
    """
    by = list(by)
    cut = rows.withColumn("_chunk", F.shiftright(hash_col, 64 - CHUNK_BITS)).withColumn("_value", value)
    totals = cut.groupBy(*by, "_chunk").agg(F.sum("_value").alias("_total"))
    before = F.sum("_total").over(Window.partitionBy(*by).orderBy("_chunk")) - F.col("_total")
    inside = F.sum("_value").over(Window.partitionBy(*by, "_chunk").orderBy(hash_col)
                                  .rowsBetween(Window.unboundedPreceding, 0)) - F.col("_value")
    return (cut.withColumn("_inside", inside)
            .join(totals.select(*by, "_chunk", before.alias("_before")), [*by, "_chunk"])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_chunk", "_value", "_inside", "_before"))
