"""Remove passages that documents repeat, by overlapping windows of three lines.

Every run of three lines that are not blank is hashed; so are one line and two
lines in a row that have ``LONG_LINE`` words or more, which say as much as three
short ones. A window seen before, in an earlier document or earlier in the same
one, is removed; windows overlap, so a passage goes as a whole. Each removed
line stands at an earlier place too, so the first occurrence of every line stays
somewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WINDOW = 3
LONG_LINE = 50


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the text by its lines that repeat no earlier window.

    Keeps all rows and columns and adds ``n_lines`` and ``n_removed``. Documents
    go by id, NULL first, then by a hash of the text; rows with the same id and
    text are one document and stay alike. NULL and empty texts stay as they
    are. Lines compare without white space at their ends.
    """
    # 128 bits tell apart as many windows as a table can hold
    order = F.struct(F.col("_id"), F.col("_text"), F.col("_window.start").alias("start"))
    names = docs.drop("n_lines", "n_removed").columns
    keyed = docs.select(F.struct(*names).alias("_row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("_id"),
                        F.xxhash64(text_col).alias("_text"))
    text = F.col("_row")[text_col]
    windows = (keyed.select("_id", "_text", F.explode(_windows(F.split(text, "\n"))).alias("_window"))
               .select("_id", "_text", "_window.*", order.alias("_place")))
    first = (windows.groupBy("a", "b").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last"))
             .where("_first < _last").select("a", "b", "_first"))
    covered = (windows.join(first, ["a", "b"]).where("_place > _first")
               .groupBy("_id", "_text").agg(F.flatten(F.collect_set(F.sequence("start", "end"))).alias("_covered")))
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
    changed = F.col("_covered").isNotNull()
    left = F.when(changed, F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")).otherwise(text)
    return keyed.join(covered, ["_id", "_text"], "left").select(
        *[(left if c == text_col else F.col("_row")[c]).alias(c) for c in names],
        F.when(F.length(text) > 0, F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).cast("long").alias("n_removed"))


def _windows(lines: Column) -> Column:
    """The hashed windows of a text: ``start`` and ``end`` line, and 128 bits of hash."""
    trimmed = F.transform(lines, lambda line, i: F.struct(i.alias("i"), F.btrim(line, F.lit(" \t\r\f")).alias("line")))
    full = F.transform(F.filter(trimmed, lambda line: line["line"] != ""), lambda line: F.struct(
        line["i"].alias("i"), line["line"].alias("line"), F.size(F.split(line["line"], r"\s+")).alias("words")))

    def window(first: Column, last: Column, *texts: Column) -> Column:
        return F.struct(first["i"].alias("start"), last["i"].alias("end"), F.xxhash64(*texts).alias("a"),
                        F.xxhash64(F.lit(1), *texts).alias("b"))

    def runs(full: Column) -> Column:
        def of(length: int, at: Column) -> Column:
            return F.transform(at, lambda i: window(F.get(full, i), F.get(full, i + length - 1),
                                                    *[F.get(full, i + k)["line"] for k in range(length)]))

        def places(length: int) -> Column:
            last = F.size(full) - length
            return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

        def long(length: int) -> Column:
            return F.filter(places(length), lambda i: sum(F.get(full, i + k)["words"] for k in range(length)) >= LONG_LINE)

        return F.concat(of(WINDOW, places(WINDOW)), *[of(length, long(length)) for length in range(1, WINDOW)])

    # the one-element array keeps the split lines from being computed anew at each use
    return F.flatten(F.transform(F.array(full), runs))
