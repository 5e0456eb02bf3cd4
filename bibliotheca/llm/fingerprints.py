"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraphs.

A text is a set of digests of its paragraphs, long ones cut every
``PIECE_WORDS`` words. Each digest is added to one cell in each of three parts
of a small table; a cell holds how many digests it has, and the exclusive or
of the digests and of their checks. Subtracting two tables cancels what the
texts share. A cell left with one digest gives it away; taking it out of its
other cells frees more, until the whole difference is known. A difference too
large for the table is read from a larger one, made of several small tables
that share the digests out by a hash; those that still fail are split further.
All of this happens within the row of a pair of texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from bibliotheca.operators.identity import assign_identity
from bibliotheca.session import work_dir

PIECE_WORDS = 30
#: Cells in each of the three parts of a table.
CELLS = 8
#: Times that all cells of a table are looked through for single digests.
_PASSES = 4
#: Times that tables that fail are split. Each time, two digests fall into the same cells by a chance below 1 in 1,000.
_SPLITS = 24
_DIGESTS = "array<struct<side: int, digest: bigint>>"


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs. NULL and blank texts have none."""
    pieces = F.regexp_extract_all(text, F.lit(rf"(?:[^\s]++[^\S\n]*+){{1,{PIECE_WORDS}}}+"), F.lit(0))
    return F.array_distinct(F.transform(F.coalesce(pieces, F.array().cast("array<string>")), lambda p: F.xxhash64(F.btrim(p, F.lit(" \t\r\f\v")))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _of_side(digests: Column, side: int) -> Column:
    return F.transform(digests, lambda d: F.struct(F.lit(side).alias("side"), d.alias("digest")))


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.alias("n"), digest.alias("digest"), check.alias("check"))


def _belongs(digest: Column, cell: Column, seed: Column) -> Column:
    """Whether a digest goes into a cell: each part of the table has one place for it."""
    return F.pmod(F.xxhash64(digest, cell - cell % CELLS, seed), F.lit(CELLS)) == cell % CELLS


def _table(digests: Column, seed: Column) -> Column:
    """The cells of digests with their sides; a digest on both sides cancels."""
    return F.transform(F.sequence(F.lit(0), F.lit(3 * CELLS - 1)), lambda i: F.aggregate(
        F.filter(digests, lambda d: _belongs(d["digest"], i, seed)), _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0)),
        lambda c, d: _cell(c["n"] + d["side"], c["digest"].bitwiseXOR(d["digest"]), c["check"].bitwiseXOR(F.hash(d["digest"])))))


def fingerprint(digests: Column) -> Column:
    """The table of a set of digests, as an array of cells."""
    return _table(_of_side(digests, 1), F.lit(0))


def fingerprint_text(cells: Column) -> Column:
    """A fingerprint as text: count, digest and check of each cell in hexadecimal."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", *[F.hex(c[k]) for k in ("n", "digest", "check")])), "-")


def _peeled(cells: Column, seed: Column) -> Column:
    """Take single digests out of a subtracted table: those ``found``, and the ``cells`` that are left."""
    def look(state: Column, step: Column) -> Column:
        cell = F.get(state["cells"], step % (3 * CELLS))
        without = F.transform(state["cells"], lambda c, i: F.when(_belongs(cell["digest"], i, seed), _cell(
            c["n"] - cell["n"], c["digest"].bitwiseXOR(cell["digest"]), c["check"].bitwiseXOR(cell["check"]))).otherwise(c))
        found = F.concat(state["found"], F.array(F.struct(cell["n"].alias("side"), cell["digest"].alias("digest"))))
        return F.when((F.abs(cell["n"]) == 1) & (cell["check"] == F.hash(cell["digest"])),
                      F.struct(without.alias("cells"), found.alias("found"))).otherwise(state)
    return F.aggregate(F.sequence(F.lit(0), F.lit(_PASSES * 3 * CELLS - 1)),
                       F.struct(cells.alias("cells"), F.array().cast(_DIGESTS).alias("found")), look)


def _read(table: Column, digests: Column, seed: Column) -> Column:
    """What a table gives away: all ``found`` digests, or none and the ``failed`` ones to share out anew."""
    none = F.array().cast(_DIGESTS)
    return _with(_peeled(table, seed), lambda p: F.when(
        F.exists(p["cells"], lambda c: (c["n"] != 0) | (c["digest"] != 0)), F.struct(digests.alias("failed"), none.alias("found")))
        .otherwise(F.struct(none.alias("failed"), p["found"].alias("found"))))


def differing_digests(a: str, b: str) -> Column:
    """The paragraphs that only one of two texts has, read from their fingerprints.

    For each text the row has ``<name>_digests`` and its fingerprint
    ``<name>_cells``. ``side`` is 1 for digests of the first text and -1 for
    those of the second.
    """
    subtracted = F.zip_with(f"{a}_cells", f"{b}_cells", lambda x, y: _cell(
        x["n"] - y["n"], x["digest"].bitwiseXOR(y["digest"]), x["check"].bitwiseXOR(y["check"])))
    both = F.concat(_of_side(F.col(f"{a}_digests"), 1), _of_side(F.col(f"{b}_digests"), -1))

    def shares(digests: Column, seed: Column) -> Column:
        n = F.least(F.lit(64), F.shiftright(F.size(digests), 2) + 2)
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.filter(digests, lambda d: F.pmod(F.xxhash64(seed, d["digest"]), n) == i))

    def larger(state: Column, seed: Column) -> Column:
        split = F.flatten(F.transform(state["failed"], lambda digests: shares(digests, seed)))
        return F.when(F.size(state["failed"]) == 0, state).otherwise(_with(
            F.transform(split, lambda digests: _read(_table(digests, seed), digests, seed)),
            lambda tables: F.struct(F.filter(tables["failed"], lambda f: F.size(f) > 0).alias("failed"),
                                    F.concat(state["found"], F.flatten(tables["found"])).alias("found"))))

    first = _with(_read(subtracted, both, F.lit(0)), lambda r: F.struct(
        F.filter(F.array(r["failed"]), lambda f: F.size(f) > 0).alias("failed"), r["found"].alias("found")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_SPLITS)), first, larger, lambda state: state["found"])


def likeness(a: str, b: str) -> Column:
    """The share of paragraphs that two texts have in common, as ``differing_digests`` finds them. Two texts without any are alike."""
    total = F.size(f"{a}_digests") + F.size(f"{b}_digests")
    return F.when(total == 0, 1.0).otherwise(_with(F.size(differing_digests(a, b)), lambda n: (total - n) / (total + n)))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bits: int = 8) -> DataFrame:
    """Add ``next_text``: the text of the row that follows by id, the first row's after the last.

    Rows with the same id go by a hash of the text; a NULL id comes first and a
    NULL text counts as empty. Ids are cut into blocks; the first row of each
    block also stands at the end of the block before.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("_id"), F.col(text_col).alias("_text"),
                       F.struct(*others).alias("_row"))
    block = F.shiftright("_id", block_bits)
    heads = rows.groupBy(block.alias("_block")).agg(F.min("_id").alias("_id"))
    numbered = assign_identity(heads, "_block", -1, "_number")
    after = numbered.select(F.pmod(F.col("_number") + 1, F.lit(max(1, numbered.count()))).alias("_number"), F.col("_block").alias("_end_of"))
    folder = work_dir(docs.sparkSession, "block-heads")
    numbered.join(after, "_number").select("_id", "_end_of").write.parquet(folder)  # a table whose size the planner knows
    ends = rows.join(docs.sparkSession.read.schema("_id long, _end_of long").parquet(folder), "_id")
    both = (rows.select(block.alias("_block"), F.lit(False).alias("_end"), "_id", "_text", "_row")
            .union(ends.select("_end_of", F.lit(True), "_id", "_text", F.lit(None))))
    text = F.coalesce("_text", F.lit(""))
    order = Window.partitionBy("_block").orderBy("_end", "_id", F.xxhash64(text))
    return (both.withColumn("_next", F.lead(text).over(order)).where("not _end")
            .select(*[F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns], F.col("_next").alias("next_text")))
