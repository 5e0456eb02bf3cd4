"""The review stage: file deliveries, their listing and parsing.

A *delivery* is one landing of a file in the stage: ``file_name``,
``landed_at``, ``size_bytes`` and the whole ``body``. Deliveries come either
from a delivery log table (one row per landing) or from a folder of JSON files
read whole (:func:`read_stage_folder`). A name can land several times; the
stage itself keeps only the latest landing of each name.

A body is well formed when it is one or more JSON values separated by white
space. An array root contributes each element as a document, any other root
contributes itself, and ``[]`` contributes none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.functions.json_values import split_documents_udf

#: A document that is well formed and at least this long, but that Spark can't parse, is too large for a Variant.
LARGE_DOCUMENT = 1 << 24

DELIVERY_COLUMNS = ("file_name", "landed_at", "size_bytes", "body")


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Name, landing time and path of every file under a stage folder; no file is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select(F.col("_metadata.file_path").alias("file_name"), "path",
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at")))


def read_stage_folder(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every file under a stage folder, or those listed, as one delivery per file.

    ``wholetext`` keeps a pretty-printed file in one row; the file's name and
    modification time come from the scan's hidden ``_metadata`` column.
    """
    df = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
          .text(path)
          .select(F.col("_metadata.file_path").alias("file_name"),
                  F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
                  F.col("_metadata.file_size").alias("size_bytes"),
                  F.col("value").alias("body")))
    return df


def stage_listing(deliveries: DataFrame) -> DataFrame:
    """One row per distinct file name: its latest landing time and that landing's size.

    Only the narrow columns are read; the bodies never leave the scan.
    """
    return (deliveries
            .groupBy("file_name")
            .agg(F.max_by("size_bytes", "landed_at").alias("size"),
                 F.max("landed_at").alias("last_modified"))
            .select(F.col("file_name").alias("name"), "size", "last_modified"))


def staged_files(deliveries: DataFrame) -> DataFrame:
    """Keep only the latest delivery of each file name (earlier ones were overwritten).

    The latest landing time per name is found on the narrow columns, then the
    deliveries are semi-joined on (name, time). The narrow side holds one row
    per file name, so adaptive execution broadcasts it when it is small enough
    and shuffles both sides otherwise; bodies are never grouped.
    """
    latest = deliveries.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return deliveries.join(latest, ["file_name", "landed_at"], "left_semi")


def parse_bodies(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's body into its documents.

    Adds ``documents`` (``array<variant>``, NULL when malformed) and
    ``parse_error`` (NULL when well formed). A body holding exactly one JSON
    value is parsed once, in the JVM; only bodies that fail that test go
    through :func:`split_documents_udf` and are parsed document by document,
    so a file may be larger than a Variant can be. One document that is too
    large for a Variant fails the job, naming the file.
    """
    # The parser ignores what follows a complete value. The key after the body
    # is only read if the body closes no bracket but its own; no body can hold it.
    end = f"end_{uuid.uuid4().hex}"
    wrapped = F.try_parse_json(F.concat(F.lit('{"values":['), "body", F.lit(f'],"{end}":1}}')))
    # The parse runs inside a one-row generator: later filters on the parse
    # result cannot be pushed below a Generate, so the optimizer never copies
    # the parse into several predicates and each body is parsed exactly once.
    parsed = deliveries.select("*", F.inline(F.array(F.struct(wrapped.alias("_wrapped")))))
    arr = F.try_variant_get("_wrapped", "$.values", "array<variant>")
    whole = F.try_variant_get("_wrapped", f"$.{end}", "int").isNotNull()
    parsed = parsed.withColumn("_single", F.coalesce(whole & (F.size(arr) == 1), F.lit(False)))
    parsed = parsed.withColumn(
        "_split", split_documents_udf(F.when(~F.col("_single"), F.col("body"))))
    root = F.expr("try_variant_get(_wrapped, '$.values[0]', 'variant')")
    single_docs = F.coalesce(F.try_variant_get(root, "$", "array<variant>"), F.array(root))
    # Rare path: each document found by the splitter, parsed once.
    parsed = parsed.withColumn("_documents", F.expr("transform(_split.documents, x -> try_parse_json(x))"))
    refused = F.exists("_documents", lambda d: d.isNull())
    refused_text = F.filter("_split.documents", lambda text, i: F.get("_documents", i).isNull())
    shortest = F.array_min(F.transform(refused_text, F.octet_length))
    too_large = F.raise_error(F.concat(F.lit("a document is too large to load: "), "file_name"))
    error = (F.when(F.col("_single"), F.lit(None).cast("string"))
             .when(F.col("_split.error").isNotNull(), F.col("_split.error"))
             .when(refused & (shortest >= LARGE_DOCUMENT), too_large.cast("string"))
             .when(refused, F.lit("malformed JSON: a value that is not JSON")))
    documents = F.when(F.col("_single"), single_docs).when(~refused, F.col("_documents"))
    # A second one-row generator keeps filters on the outcome above the Python
    # step, so the splitter runs once per body rather than once per predicate.
    outcome = F.inline(F.array(F.struct(error.alias("parse_error"), documents.alias("documents"))))
    return parsed.select(*deliveries.columns, outcome)


def documents_of(parsed: DataFrame) -> DataFrame:
    """One row per document of each well-formed delivery, with its lineage."""
    return (parsed.where(F.col("parse_error").isNull())
            .select("file_name", "landed_at", F.explode("documents").alias("raw_data")))
