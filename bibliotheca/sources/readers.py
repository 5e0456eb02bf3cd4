"""Reading the operational tables range by range, from wherever they are.

A *reader* is a function ``(table, columns, bounds)`` that returns the chosen
columns of a table (all for None) in the rows whose key lies between two
bounds, both included (all rows for None). ``bounds`` is ``(key, low, high)``.
Jobs take the reader as an argument, so they run alike over a database and
over files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.sources.extract import read_table

Bounds = tuple[str, int, int]
Reader = Callable[[str, Sequence[str] | None, Bounds | None], DataFrame]

#: A crowded interval is cut into two to the power of this many.
_BITS = 10


def extract_reader(spark: SparkSession, extract_dir: str) -> Reader:
    """Read the tables of an extract folder; bounds reach the Parquet scan."""
    def read(table: str, columns: Sequence[str] | None = None, bounds: Bounds | None = None) -> DataFrame:
        rows = read_table(spark, extract_dir, table)
        if bounds:
            rows = rows.where(F.col(bounds[0]).between(*bounds[1:]))
        return rows.select(*columns) if columns else rows
    return read


def jdbc_reader(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> Reader:
    """Read the tables of a database, each range through a query of its own."""
    def read(table: str, columns: Sequence[str] | None = None, bounds: Bounds | None = None) -> DataFrame:
        query = f"SELECT {', '.join(columns) if columns else '*'} FROM {table}"
        if bounds:
            query += f" WHERE {bounds[0]} BETWEEN {int(bounds[1])} AND {int(bounds[2])}"
        return spark.read.jdbc(url, f"({query}) AS chosen", properties=properties or {})
    return read


class KeyRange(NamedTuple):
    first: int
    last: int
    rows: int


def key_ranges(keys: DataFrame, range_rows: int) -> list[KeyRange]:
    """Cut a whole-number key column into ranges of similar size, however unevenly the keys are spread.

    No range holds more than 1.5 times ``range_rows`` rows unless they share
    one key, and two neighbours hold more than that together. Rows are counted
    by intervals of the key; only those that are too full are cut finer and
    counted again, so each pass aggregates on the map side and the list that
    comes back is in proportion to the ranges. NULL keys are an error.
    """
    key = F.col(keys.columns[0]).cast("long")
    rows, known = keys.agg(F.count("*"), F.count(key)).first()
    if known < rows:
        raise ValueError(f"{rows - known} row(s) without {keys.columns[0]} can't be read by range")
    cells, among, bits = [], keys, 64
    while bits:  # an interval holds the keys that are equal but for their last bits
        bits = max(0, bits - _BITS)
        found = [KeyRange(*r) for r in among.groupBy(F.shiftright(key, bits))
                 .agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("rows")).select("first", "last", "rows").collect()]
        crowded = [c for c in found if 2 * c.rows > range_rows and c.first < c.last]
        cells += [c for c in found if 2 * c.rows <= range_rows or c.first == c.last]
        if not crowded:
            break
        wanted = keys.sparkSession.createDataFrame([(c.first >> bits,) for c in crowded], "interval long")
        among = keys.join(wanted, F.shiftright(key, bits) == F.col("interval"), "left_semi")
    ranges: list[KeyRange] = []
    for cell in sorted(cells):
        if ranges and 2 * (ranges[-1].rows + cell.rows) <= 3 * range_rows:
            ranges[-1] = KeyRange(ranges[-1].first, cell.last, ranges[-1].rows + cell.rows)
        else:
            ranges.append(cell)
    return ranges
