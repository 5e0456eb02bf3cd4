"""What changed between two versions of a table, so that consumers needn't read it whole again."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def change_feed(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Rows that were inserted, updated or deleted, one per ``key``.

    Returns the key, ``change``, ``changed_columns`` (names in order, empty
    unless updated) and the other columns as they are after the change, or as
    they were before a deletion. NULL equals NULL. Rows with the same key in
    one version are copies and count once; rows without key are left out.

    Both versions go through one aggregation, which drops repeats before the
    shuffle, instead of a join.
    """
    others = [c for c in before.columns if c != key]
    side = lambda df, new: df.where(F.col(key).isNotNull()).select(key, F.lit(new).alias("new"), F.struct(*others).alias("row"))
    kept = lambda new: F.any_value(F.when(F.col("new") == new, F.col("row")), True)
    both = (side(before, False).unionByName(side(after, True)).groupBy(key)
            .agg(kept(False).alias("old"), kept(True).alias("now")))
    differing = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("now")[c]), F.lit(c)) for c in sorted(others)]))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("now").isNull(), "deleted")
              .when(F.size(differing) > 0, "updated"))
    return (both.select(key, change.alias("change"), F.when(change == "updated", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                        F.coalesce("now", "old").alias("row"))
            .where("change is not null").select(key, "change", "changed_columns", "row.*"))
