"""Reports of the corpus operators over an extract folder, each a function of (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from bibliotheca.llm.byte_pairs import encoded, read_vocabulary, token_texts
from bibliotheca.llm.conversation_trie import conversation_keys, conversation_trie, node_of
from bibliotheca.llm.decontamination import contamination
from bibliotheca.llm.fingerprints import fingerprint, fingerprint_text, likeness, paragraph_digests, with_next_text
from bibliotheca.llm.language import fit_languages, identify_language
from bibliotheca.llm.mixing import mixed
from bibliotheca.llm.near_duplicates import near_duplicate_classes
from bibliotheca.llm.ngram_model import fit_bigrams, score_texts
from bibliotheca.llm.page_text import extract_main_text, fit_classifier
from bibliotheca.llm.personal_data import KINDS, personal_data
from bibliotheca.llm.repeated_lines import without_repeated_lines
from bibliotheca.llm.sharding import shuffled_shards
from bibliotheca.llm.spelling_variants import spelling_variants, vocabulary
from bibliotheca.session import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id as text leaves ``fold``. Never for a NULL id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents").select("doc_id", "text"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    out = held_out("doc_id", 3, 1)
    model = fit_languages(docs.where(~out))
    return (identify_language(docs.select("doc_id", out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is part of benchmark items, and which."""
    found = contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                          _table(spark, folder, "benchmark")).select("doc_id", "contamination.*")
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), is_contaminated("n_hit", "n_words").alias("contaminated"))


def is_contaminated(n_hit: str, n_words: str) -> Column:
    """Whether a twentieth of the words or more are part of benchmark items."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def shard_report(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle, with equal counts."""
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shuffled_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources to their target weights takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken", "first_shard")


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents or lines hold already."""
    return (without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_removed", "text"))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    out = held_out("doc_id", 7, 2)
    model = fit_bigrams(docs.where(~out))
    return (score_texts(docs.select("doc_id", out.alias("held_out"), "text"), model)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "base_score", "score", "perplexity"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the places of it and of words that reveal it."""
    found = personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"] < 4)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{KINDS[i]}") for i in range(4)],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    return (extract_main_text(pages.select("page_id", "url", "html"), fit_classifier(pages))
            .select("page_id", "url", "text", "n_chars"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited one, with their likeness and that to the next document.

    The edit replaces the last quarter of the text by the start of the next document.
    """
    text, cut = F.coalesce("text", F.lit("")), F.floor(F.char_length(F.coalesce("text", F.lit(""))) / 4).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.char_length(text) - cut), F.substring("next_text", F.lit(1), cut))
    versions = {"own": text, "edited": edited, "next": F.col("next_text")}
    rows = (with_next_text(_table(spark, folder, "documents").select("doc_id", "text"))
            .select("doc_id", F.char_length(text).cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
                    *[paragraph_digests(t).alias(f"{v}_digests") for v, t in versions.items()])
            .select("*", *[fingerprint(F.col(f"{v}_digests")).alias(f"{v}_cells") for v in versions]))
    return rows.select("doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("own_cells")).alias("fingerprint"),
                       fingerprint_text(F.col("edited_cells")).alias("edited_fingerprint"),
                       likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))


def token_report(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Token ids of every document in a byte-level vocabulary, and the text they decode to, as digests.

    The folder with the rank file is ``TOKENIZER_DIR`` unless given.
    """
    vocabulary = read_vocabulary(spark, f"{vocabulary_folder or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    tokens = encoded(_table(spark, folder, "documents"), vocabulary)
    return tokens.mapInArrow(lambda batches: _token_digests(batches, vocabulary.tokens),
                             "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _token_digests(batches: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each row's ids, four bytes each with the lowest first, and of the text they decode to."""
    table, digest = pa.array(tokens, pa.binary()), lambda x: hashlib.sha256(x).hexdigest()
    for whole in batches:
        for batch in (whole.slice(at, 1000) for at in range(0, len(whole), 1000)):
            ids = batch.column("ids")
            texts = [digest(t.as_buffer()) for t in token_texts(ids, table)]
            packed = [digest(x.values.to_numpy().astype("<i4").tobytes()) for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.list_value_length(ids).cast("int64"), pa.array(packed), pa.array(texts)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def shared_beginnings_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations: who shares it, what follows, and a digest of those that end there."""
    keys = stored(conversation_keys(turns, conversations), "conversation-keys")
    ends = (keys.select(node_of(F.col("key")).alias("node"), F.col("conv_id").cast("string").alias("id"), "conv_id")
            .repartition("node").sortWithinPartitions("node", "conv_id").select("node", "id")
            .mapInArrow(_joined_digests, "node string, ends_sha256 string"))
    return (conversation_trie(keys).join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids joined by commas, from sorted rows, holding one batch at a time."""
    open_node, digest = None, hashlib.sha256()
    row = lambda node: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for node, id_ in zip(batch.column("node").to_pylist(), batch.column("id").to_pylist()):
            if node != open_node:
                if open_node is not None:
                    yield row(open_node)
                open_node, digest = node, hashlib.sha256(id_.encode())
            else:
                digest.update(f",{id_}".encode())
    if open_node is not None:
        yield row(open_node)


def spelling_report(words: DataFrame) -> DataFrame:
    """Every frequent word of a column ``word`` with the more frequent word that it is a variant of."""
    return spelling_variants(vocabulary(words)).select("word", "form", "root", "n", "n_near", "form_n")
