"""Reproducible shuffle into shards of equal counts.

Every row has a global number. A Feistel network permutes the numbers below
the next power of four; numbers that land beyond the table walk on along their
cycle until they land inside. The permuted number gives shard and slot, so
both can be computed for any row number without moving data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from bibliotheca.llm.ordering import with_running_total
from bibliotheca.llm.words import mix

ROUNDS = 4


def permuted(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Where the shuffle of ``size`` rows puts each of the row ``numbers``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(seed * ROUNDS + 1))
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards differ by one row at most. The result depends on the rows' content,
    ``shards`` and ``seed`` alone; repeated rows are interchangeable. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    size = rows.count()
    rows = rows.drop("shard", "slot")

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), size, seed))

    hashed = rows.select(F.struct(*rows.columns).alias("row"), F.xxhash64(*rows.columns).alias("row_hash"))
    numbered = with_running_total(hashed, F.lit(1).cast("long"), "_number")
    return (numbered.withColumn("_place", place("_number"))
            .select("row.*", (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot")))
