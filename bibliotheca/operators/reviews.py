"""Projecting and flattening review documents, and the review reports.

Documents are semi-structured (``VARIANT``): fields may be missing, extra,
JSON null or of a surprising type. Paths are case-sensitive, a missing key or
JSON null reads as NULL and unknown keys are ignored. Numbers are cast through
``DECIMAL(38,0)`` so that 3.5 becomes 4 (half away from zero) and the text
``"4"`` becomes 4; a value that cannot be cast fails the job instead of being
hidden.

Flattening is two ``explode`` generators in one stage: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from bibliotheca.sources.stage import documents_of, parse_bodies


def _whole_number(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "decimal(38,0)").cast("bigint")


def _nested(v: Column, path: str) -> Column:
    """A nested value left as VARIANT; a missing key or JSON null gives NULL."""
    x = F.variant_get(v, path, "variant")
    return F.when(~F.is_variant_null(x), x)


def _document_fields(raw: Column) -> list[Column]:
    return [
        _whole_number(raw, "$.book_id").alias("book_id"),
        F.variant_get(raw, "$.isbn", "string").alias("isbn"),
        F.variant_get(raw, "$.title", "string").alias("title"),
        F.variant_get(raw, "$.export_batch_id", "string").alias("export_batch_id"),
        F.variant_get(raw, "$.generated_at", "timestamp_ntz").alias("generated_at"),
    ]


def variant_project(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed top-level fields of each document, with ``reviews`` left nested."""
    doc = F.col("raw_data")
    return raw.select(*keep, *_document_fields(doc), _nested(doc, "$.reviews").alias("reviews_array"))


def _reviews(raw: DataFrame, keep: tuple[str, ...], with_document: bool) -> DataFrame:
    """One row per element of each document's ``reviews`` array (inner)."""
    doc = F.col("raw_data")
    cols = _document_fields(doc) if with_document else [_whole_number(doc, "$.book_id").alias("book_id")]
    return raw.select(*keep, *cols,
                      F.explode(F.try_variant_get(doc, "$.reviews", "array<variant>")).alias("_review"))


def flatten_reviews(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per review; a document without a reviews array gives no row."""
    r = F.col("_review")
    return (_reviews(raw, keep, with_document=False)
            .select(*keep, "book_id",
                    F.variant_get(r, "$.review_id", "string").alias("review_id"),
                    F.variant_get(r, "$.reviewer_name", "string").alias("reviewer_name"),
                    _whole_number(r, "$.rating").alias("rating"),
                    _nested(r, "$.tags").alias("tags_array")))


STAGING_COLUMNS = ("book_id", "isbn", "title", "export_batch_id", "generated_at", "review_id",
                   "reviewer_name", "rating", "comment", "submitted_at", "verified_loan", "tag")


def flatten_review_tags(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (document, review, tag), keeping untagged reviews.

    Reviews are exploded inner and tags outer, so a review yields
    ``max(1, number of tags)`` rows and a missing, null, empty or non-array
    ``tags`` gives one row with ``tag`` NULL.
    """
    r = F.col("_review")
    return (_reviews(raw, keep, with_document=True)
            .select(*keep, "book_id", "isbn", "title", "export_batch_id", "generated_at",
                    F.variant_get(r, "$.review_id", "string").alias("review_id"),
                    F.variant_get(r, "$.reviewer_name", "string").alias("reviewer_name"),
                    _whole_number(r, "$.rating").alias("rating"),
                    F.variant_get(r, "$.comment", "string").alias("comment"),
                    F.variant_get(r, "$.submitted_at", "date").alias("submitted_at"),
                    F.variant_get(r, "$.verified_loan", "boolean").alias("verified_loan"),
                    F.explode_outer(F.try_variant_get(r, "$.tags", "array<variant>")).alias("_tag"))
            .select(*keep, *STAGING_COLUMNS[:-1], F.variant_get("_tag", "$", "string").alias("tag")))


def staging_rows(raw: DataFrame, flattened_at: str | Column) -> DataFrame:
    """The staging table: flattened rows stamped with the refresh time."""
    ts = F.lit(flattened_at).cast("timestamp_ntz") if isinstance(flattened_at, str) else flattened_at
    return flatten_review_tags(raw).withColumn("_flattened_at", ts)


# ---------------------------------------------------------------- reports

def latest_review_occurrences(raw_with_lineage: DataFrame) -> DataFrame:
    """Each review_id once: the occurrence from the latest landing, then the greatest file name.

    ``raw_with_lineage`` holds ``raw_data``, ``file_name`` and ``landed_at``.
    A ``max_by`` aggregate is combined map-side, so a review delivered many
    times is reduced before the shuffle.
    """
    reviews = flatten_reviews(raw_with_lineage, keep=("file_name", "landed_at"))
    return (reviews.where(F.col("review_id").isNotNull())
            .groupBy("review_id")
            .agg(F.max_by(F.struct("book_id", "rating"), F.struct("landed_at", "file_name")).alias("r"))
            .select("review_id", "r.book_id", "r.rating"))


def book_rating_summary(raw_with_lineage: DataFrame) -> DataFrame:
    """Per book: distinct reviews and their ratings, not weighted by tag count."""
    rv = latest_review_occurrences(raw_with_lineage)
    return (rv.groupBy("book_id")
            .agg(F.count("*").alias("reviews"),
                 F.count("rating").alias("rated"),
                 F.avg(F.col("rating").cast("double")).alias("avg_rating"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def top_rated_books(summary: DataFrame, books: DataFrame, min_reviews: int = 5, k: int = 20) -> DataFrame:
    """Books with at least ``min_reviews`` rated reviews, best average first.

    The sort with a limit runs as a per-partition top-k followed by a merge of
    k rows per partition, so only ``k`` rows per task ever move.
    """
    top = (summary.where(F.col("rated") >= min_reviews)
           .orderBy(F.desc("avg_rating"), F.desc("rated"), F.asc("book_id"))
           .limit(k))
    titled = top.join(books.select(F.col("id").alias("book_id"), "title"), "book_id", "left")
    w = F.row_number().over(Window.orderBy(F.desc("avg_rating"), F.desc("rated"), F.asc("book_id")))
    return titled.select(w.alias("rank"), "book_id", "title", "rated", "avg_rating")


def tag_frequency(flat: DataFrame) -> DataFrame:
    """Distinct reviews and books carrying each tag (tags compare exactly)."""
    return (flat.where(F.col("tag").isNotNull())
            .groupBy("tag")
            .agg(F.countDistinct("review_id").alias("reviews"),
                 F.countDistinct("book_id").alias("books")))


def repeated_review_deliveries(deliveries: DataFrame) -> DataFrame:
    """Reviews that arrived in more than one delivery, and whether their content changed.

    Content is compared through a SHA-256 of the review's canonical JSON
    (a VARIANT object stores its keys sorted, so key order does not matter).
    """
    docs = documents_of(parse_bodies(deliveries))
    r = F.col("_review")
    reviews = (docs.select("file_name", "landed_at",
                           F.explode(F.try_variant_get("raw_data", "$.reviews", "array<variant>")).alias("_review"))
               .select("file_name", "landed_at",
                       F.variant_get(r, "$.review_id", "string").alias("review_id"),
                       F.sha2(F.to_json(r), 256).alias("content")))
    return (reviews.where(F.col("review_id").isNotNull())
            .groupBy("review_id")
            .agg(F.countDistinct("file_name", "landed_at").alias("deliveries"),
                 F.countDistinct("file_name").alias("files"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"),
                 (F.countDistinct("content") > 1).alias("changed"))
            .where(F.col("deliveries") > 1))


def _normal_isbn(c: Column) -> Column:
    return F.regexp_replace(c, "[- ]", "")


def review_isbn_mismatch(raw: DataFrame, books: DataFrame) -> DataFrame:
    """Documents whose ISBN disagrees with the catalog's, or whose book is unknown."""
    docs = variant_project(raw).select("book_id", "isbn")
    cat = books.select(F.col("id").alias("book_id"), F.col("isbn").alias("catalog_isbn"),
                       F.lit(True).alias("_known"))
    j = docs.join(cat, "book_id", "left")
    bad = (F.col("_known").isNull()
           | (F.col("catalog_isbn").isNotNull()
              & ~_normal_isbn(F.col("isbn")).eqNullSafe(_normal_isbn(F.col("catalog_isbn")))))
    return (j.where(bad)
            .groupBy("book_id", "isbn")
            .agg(F.first("catalog_isbn").alias("catalog_isbn"), F.count("*").alias("documents")))


def batch_arrival_lateness(deliveries: DataFrame) -> DataFrame:
    """Per export batch: deliveries, documents, landing span and worst lag in days.

    Lag is measured per (delivery, batch) from the earliest ``generated_at``
    of that delivery's documents of the batch to the landing time.
    """
    docs = documents_of(parse_bodies(deliveries))
    proj = variant_project(docs, keep=("file_name", "landed_at")).select(
        "file_name", "landed_at", "export_batch_id", "generated_at")
    per_delivery = (proj.groupBy("file_name", "landed_at", "export_batch_id")
                    .agg(F.count("*").alias("documents"), F.min("generated_at").alias("first_generated")))
    lag = F.expr("timestampdiff(MICROSECOND, first_generated, landed_at)")
    return (per_delivery.groupBy("export_batch_id")
            .agg(F.count("*").alias("deliveries"),
                 F.sum("documents").alias("documents"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"),
                 F.max(lag).alias("_max_lag"))
            .select("export_batch_id", "deliveries", "documents", "first_landed_at", "last_landed_at",
                    F.floor(F.col("_max_lag") / F.lit(86_400_000_000)).cast("int").alias("max_lag_days")))


def approx_distinct_reviewers(raw: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewer names per book.

    Sketches are merged map-side, so a book with millions of reviews costs one
    fixed-size sketch per task in the shuffle. A relative error of 0.02 keeps
    4,096 registers per book (0.01 would keep 16,384, four times the memory
    per book in every task) and still puts about 95% of estimates within 4%
    of the exact count; small counts are corrected by linear counting.
    """
    return (flatten_reviews(raw).where(F.col("reviewer_name").isNotNull())
            .groupBy("book_id")
            .agg(F.approx_count_distinct("reviewer_name", relative_error).alias("reviewers_estimate")))


def load_reconciliation_counts(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """One row: raw documents, distinct reviews in staging, staging rows."""
    docs = raw.agg(F.count("*").alias("raw_documents")).withColumn("_one", F.lit(1))
    flat = (staging.agg(F.countDistinct("review_id").alias("distinct_reviews"),
                        F.count("*").alias("flattened_rows"))
            .withColumn("_one", F.lit(1)))
    return docs.join(flat, "_one").drop("_one")


def untagged_sample(staging: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` staging rows without a tag, by review_id (byte order)."""
    return (staging.where(F.col("tag").isNull())
            .orderBy(F.asc_nulls_last("review_id"))
            .limit(n)
            .select("review_id", "tag"))
