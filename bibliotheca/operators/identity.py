"""Identity columns, defaults and phone backfill for new batches.

Dense consecutive ids are assigned without a single-partition window: rows
are range-partitioned on the order key, each range is numbered locally, and
each range's offset is the running total of the row counts of the ranges
before it (one row per range, so that step is tiny). The result depends only
on the order key, never on how the batch was split into tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from bibliotheca.session import stored


def assign_identity(batch: DataFrame, order_by: str, start_after: Column | int,
                    id_col: str = "id", ranges: int | None = None) -> DataFrame:
    """Number the rows of ``batch`` ``start_after + 1, start_after + 2, ...`` in ``order_by`` order.

    ``order_by`` must hold distinct, non-NULL values. The sorted ranges are
    stored with each row's place, so that no later step sees other ranges or
    has to sort again.
    """
    n = ranges or int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the number of the range, and in the last 33 bits the place in it
    place = F.monotonically_increasing_id()
    ranged = stored(batch.repartitionByRange(n, F.col(order_by)).sortWithinPartitions(order_by).withColumn("_place", place), "numbered")
    local = ranged.withColumn("_range", F.shiftright("_place", 33))
    sizes = local.groupBy("_range").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    # ``offsets`` holds one row per range (at most ``n`` rows): a bounded broadcast.
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (start + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_place").bitwiseAND((1 << 33) - 1) + 1).cast("bigint"))
            .drop("_range", "_place", "_before"))


def max_id(table: DataFrame, id_col: str = "id") -> Column:
    """The largest id of a table (0 when empty) as a scalar column, evaluated as a subquery."""
    return F.coalesce(table.select(F.max(id_col)).scalar(), F.lit(0)).cast("bigint")


def apply_defaults(batch: DataFrame, columns: list[tuple[str, str]], defaults: dict[str, object],
                   as_of: dt.date | str) -> DataFrame:
    """Add the columns a batch omits, filled with their defaults, in table order.

    ``columns`` is the table's ``(name, type)`` list and ``defaults`` maps a
    column to a constant or the string ``"as_of"``. A column present in the
    batch is never touched, so an explicit NULL stays NULL. A column with
    neither a value nor a default is added as NULL.
    """
    present = set(batch.columns)
    out = []
    for name, typ in columns:
        if name in present:
            out.append(F.col(name).cast(typ).alias(name))
            continue
        d = defaults.get(name)
        if d == "as_of":
            value = F.lit(str(as_of)).cast("date")
        elif d is None:
            value = F.lit(None)
        else:
            value = F.lit(d)
        out.append(value.cast(typ).alias(name))
    return batch.select(*out)


#: Colombian mobile prefixes used for made-up phone numbers.
PHONE_PREFIXES = ("300", "310", "315", "321")


def made_up_phone(key: Column, seed: int) -> Column:
    """A repeatable made-up mobile number for ``key``: '+57 ' + prefix + 7 digits.

    The digits come from an MD5 of (seed, key), so the value depends only on
    the key and the seed, never on partitioning or row order.
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    prefix_ix = (F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") % len(PHONE_PREFIXES)) + 1
    digits = F.conv(F.substring(h, 9, 12), 16, 10).cast("bigint") % 10_000_000
    prefixes = F.array(*[F.lit(p) for p in PHONE_PREFIXES])
    return F.concat(F.lit("+57 "), F.element_at(prefixes, prefix_ix.cast("int")),
                    F.lpad(digits.cast("string"), 7, "0"))


def backfill_phones(users: DataFrame, seed: int) -> DataFrame:
    """Fill only NULL phones with made-up numbers; existing phones are kept exactly."""
    return users.withColumn("phone", F.coalesce(F.col("phone"), made_up_phone(F.col("id"), seed)))
