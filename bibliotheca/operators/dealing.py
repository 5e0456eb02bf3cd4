"""Deal large tables out to as many tasks as their rows need.

Adaptive execution joins shuffle partitions until little more than one is left
for each core, so the rows of a task, and the memory it sorts or counts them
in, would grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Rows that a task sorts or counts at a time; each takes about 150 bytes of its memory.
ROWS_PER_TASK = 500_000

#: Slices that make up the rows of a task; many, so that tasks get about the same number of rows.
SLICES_PER_TASK = 100


def dealt_by(rows: DataFrame, *keys: str, n_rows: int | None = None) -> DataFrame:
    """Shuffle rows by key into partitions of about ``ROWS_PER_TASK`` rows at most.

    ``n_rows`` is their number, if known; Parquet files give it without being
    read. Few rows keep the session's own partitions, which may be joined.
    """
    session = rows.sparkSession
    needed = -(-(rows.count() if n_rows is None else n_rows) // ROWS_PER_TASK)
    if needed <= session.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    # with fewer partitions than the session's, a join would shuffle the rows again
    return rows.repartition(max(needed, int(session.conf.get("spark.sql.shuffle.partitions"))), *keys)


def dealt_in_slices(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Deal rows out by slices of ``key``, numbered in a new column ``_slice``.

    Grouping by ``_slice`` and any other column needs no further shuffle. So a
    value that many rows share is first reduced in all tasks, and the groups
    can then be dealt out by that value alone.
    """
    n_slices = max(1, n_rows * SLICES_PER_TASK // ROWS_PER_TASK)
    return dealt_by(rows.withColumn("_slice", F.pmod(F.hash(key), F.lit(n_slices))), "_slice", n_rows=n_rows)


def summed_by(rows: DataFrame, group: str, key: str, n_rows: int, **sums: Column) -> DataFrame:
    """One row per ``group`` with the given counts and sums, in as many tasks as the rows need.

    ``key`` is a column that tells rows apart; it spreads a large group over tasks.
    """
    parts = (dealt_in_slices(rows, key, n_rows).groupBy("_slice", group)
             .agg(*[total.alias(name) for name, total in sums.items()]))
    return (dealt_by(parts, group, n_rows=n_rows).groupBy(group)
            .agg(*[F.sum(name).cast(parts.schema[name].dataType).alias(name) for name in sums]))
