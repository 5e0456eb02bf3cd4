"""Reading the operational extract.

An extract folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Every reader here is lazy: column pruning and filters
reach the Parquet scan because nothing is materialised before the caller's
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The library's operational tables in load order (parents before children).
LIBRARY_TABLES = ("authors", "books", "book_authors", "editions", "copies",
                  "users", "librarians", "loans", "penalties")


def table_path(extract_dir: str, name: str) -> str:
    return f"{extract_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read one extract table as it is: every row, value and type."""
    return spark.read.parquet(table_path(extract_dir, name))


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its upper-case form, keeping order, values and types."""
    return df.toDF(*[c.upper() for c in df.columns])


def table_extract(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Extract one source table whole with upper-cased column names.

    Nothing is filtered, trimmed, cast or de-duplicated.
    """
    return upper_case_columns(read_table(spark, extract_dir, name))
