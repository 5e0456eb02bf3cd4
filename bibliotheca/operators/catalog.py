"""Catalog reports: authors, books, editions and copies.

Counts are pre-aggregated bottom-up (copies per edition, then per book) and
only then joined upward, so no join ever multiplies a popular author's rows by
every copy of every edition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bibliotheca.functions.text import strip_ws
from bibliotheca.operators.components import connected_components


def _links(book_authors: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct (book, author) pairs whose book exists."""
    known = books.select(F.col("id").alias("book_id"))
    return book_authors.select("book_id", "author_id").distinct().join(known, "book_id", "left_semi")


def _per_book(editions: DataFrame, copies: DataFrame) -> DataFrame:
    per_edition = copies.groupBy("edition_id").agg(
        F.count("*").alias("copies"),
        F.count_if(F.col("status").eqNullSafe("available")).alias("available"))
    return (editions.select(F.col("id").alias("edition_id"), "book_id", "language")
            .join(per_edition, "edition_id", "left")
            .groupBy("book_id")
            .agg(F.count("*").alias("editions"),
                 F.coalesce(F.sum("copies"), F.lit(0)).alias("copies"),
                 F.coalesce(F.sum("available"), F.lit(0)).alias("available_copies"),
                 F.array_sort(F.collect_set("language")).alias("languages")))


def author_bibliography(authors: DataFrame, book_authors: DataFrame, books: DataFrame,
                        editions: DataFrame, copies: DataFrame) -> DataFrame:
    per_author = (_links(book_authors, books)
                  .join(_per_book(editions, copies), "book_id", "left")
                  .groupBy("author_id")
                  .agg(F.count("*").alias("books"),
                       F.coalesce(F.sum("editions"), F.lit(0)).alias("editions"),
                       F.coalesce(F.sum("copies"), F.lit(0)).alias("copies")))
    return (authors.select(F.col("id").alias("author_id"), strip_ws("name").alias("name"))
            .join(per_author, "author_id", "left")
            .select("author_id", "name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("books", "editions", "copies")]))


def catalog_book_details(books: DataFrame, book_authors: DataFrame, authors: DataFrame,
                         editions: DataFrame, copies: DataFrame) -> DataFrame:
    """One denormalised row per book for catalog search.

    The collected arrays are bounded by a book's authors and by its edition
    languages, never by the size of the tables.
    """
    names = (book_authors.select("book_id", "author_id").distinct()
             .join(authors.select(F.col("id").alias("author_id"), strip_ws("name").alias("name")), "author_id")
             .groupBy("book_id").agg(F.array_sort(F.collect_set("name")).alias("authors")))
    empty_str = F.array().cast("array<string>")
    return (books.select(F.col("id").alias("book_id"), "title", "isbn")
            .join(names, "book_id", "left")
            .join(_per_book(editions, copies), "book_id", "left")
            .select("book_id", "title", "isbn",
                    F.coalesce("authors", empty_str).alias("authors"),
                    F.coalesce("editions", F.lit(0)).cast("bigint").alias("editions"),
                    F.coalesce("languages", empty_str).alias("languages"),
                    F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
                    F.coalesce("available_copies", F.lit(0)).cast("bigint").alias("available_copies")))


def coauthor_components(book_authors: DataFrame) -> DataFrame:
    """Clusters of authors connected through shared books.

    Each book links its authors to the book's smallest author id (a star,
    never all pairs of co-authors), which connects exactly the authors that
    share books. A component's label is its smallest author id; an author
    without co-authors is a component of one.
    """
    pairs = book_authors.select("book_id", "author_id").distinct()
    hubs = pairs.groupBy("book_id").agg(F.min("author_id").alias("hub"))
    labels = connected_components(pairs.join(hubs, "book_id"), "author_id", "hub")
    own = F.coalesce("component", "author_id").alias("component_id")
    members = (pairs.select("author_id").distinct()
               .join(labels.withColumnRenamed("node", "author_id"), "author_id", "left").select("author_id", own))
    sizes = members.groupBy("component_id").agg(F.count("*").alias("component_size"))
    return members.join(sizes, "component_id").select("author_id", "component_id", "component_size")
