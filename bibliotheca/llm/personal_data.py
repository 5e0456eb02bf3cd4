"""Find personal data and the words that give it away, and sanitise both.

Patterns find e-mail addresses, IP addresses, card and phone numbers: the
protected entities. A word can reveal one too, such as the name that always
stands beside an address. How strongly is measured over the whole corpus: the
pointwise mutual information of word and entity, as a share of the entity's
own information. The fewer documents a word stands in, the more it reveals, so
a rare name beside an address that occurs once counts too. Further apart, word
and entity must meet in different surroundings. At ``GENERALISE`` a word beside the entity is replaced by
what sort of word it is, at ``REMOVE`` it is cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from bibliotheca.llm.words import ALPHANUMERIC, pieces, word_hashes
from bibliotheca.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "term", "telling_term")
GENERALISE, REMOVE = 0.7, 0.9
#: Documents without the entity that every word is taken to stand in besides those seen, as few documents prove little.
UNSEEN = 1
#: Words on either side of an entity, and the characters they are looked for in.
NEAR_WORDS, NEAR_CHARS = 8, 160

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found by their @ so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all personal data, in order; kinds are places in ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 14 <= len(m[0]) <= 37 and 14 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def _beside(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The nearest whole words on either side of an entity."""
    low = max(0, start - NEAR_CHARS)
    before = [m.span() for m in _WORD.finditer(text, low, start) if m.start() > low or low == 0]
    high = min(len(text), end + NEAR_CHARS)
    after = [m.span() for m in _WORD.finditer(text, end, high) if m.end() < high or high == len(text)]
    return before[-NEAR_WORDS:] + after[:NEAR_WORDS]


_SPANS = "array<struct<start: long, kind: int, end: long>>"
_SURVEY = ("row_key long, entities array<struct<entity: long, context: long>>, "
           "near array<struct<entity: long, term: long>>, terms array<long>")


def _hash_words(words: list[str]) -> np.ndarray:
    return word_hashes(pa.array([w.encode() for w in words], pa.binary()), ALPHANUMERIC)[0].view(np.int64)


def _hash_texts(texts: list[str]) -> list[int]:
    return pd.util.hash_array(np.array(texts, object), categorize=False).view(np.int64).tolist() if texts else []


def _covered(text: str, found: list[tuple[int, int, int]]) -> np.ndarray:
    covered = np.zeros(len(text) + 1, bool)
    for a, _, b in found:
        covered[a:b] = True
    return covered


def _survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each text with entities: these with their surroundings, the words beside them, and all its words."""
    for batch in batches:
        rows = []
        for key, text in zip(batch["row_key"], batch["text"]):
            if not (found := find_entities(text)):
                continue
            entities = _hash_texts([f"{k}" + text[a:b].lower() if k < 2 else f"{k}" + re.sub("[^0-9]", "", text[a:b]) for a, k, b in found])
            covered, contexts, near = _covered(text, found), {}, set()
            for entity, (a, _, b) in zip(entities, found):
                terms = _hash_words([text[s:e] for s, e in _beside(text, a, b) if not covered[s:e].any()])
                context = int(np.bitwise_xor.reduce(terms * np.arange(3, 2 * len(terms) + 3, 2)))
                contexts[entity] = min(context, contexts.get(entity, context))
                near.update((entity, t) for t in terms.tolist())
            ends = np.maximum.accumulate([0, *(b for _, _, b in found)]).tolist()
            others = " ".join(text[a:b] for a, b in zip(ends, [*(a for a, _, _ in found), len(text)]))
            rows.append((key, [{"entity": e, "context": c} for e, c in contexts.items()],
                         [{"entity": e, "term": t} for e, t in near], np.unique(_hash_words([others]))))
        yield pd.DataFrame(rows, columns=["row_key", "entities", "near", "terms"])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word stands."""
    for batch in pieces(batches, "text", 32 << 20):
        hashes, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
        each = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        words, n = np.unique(np.concatenate(each), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["term", "n"])


def _telling_terms(texts: DataFrame) -> DataFrame:
    """Words that reveal an entity, and how strongly: ``term`` and ``kind``, a place in ``KINDS``."""
    found = texts.mapInPandas(_survey, _SURVEY).checkpoint()
    held = (found.select("row_key", F.inline("entities")).groupBy("row_key", "entity")
            .agg(F.count("*").alias("copies"), F.min("context").alias("context")))
    all_texts = F.lit(float(texts.count() + UNSEEN))
    # a word in more texts than ``most`` can't reveal the entity
    entities = (held.groupBy("entity").agg(F.sum("copies").alias("places"), (F.min("context") < F.max("context")).alias("varied"))
                .withColumn("most", F.col("places") * F.pow(all_texts / F.col("places"), F.lit(1 - GENERALISE)) * 1.001).checkpoint())
    words = (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count_documents, "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") <= (entities.agg(F.max("most")).first()[0] or 0.0)).checkpoint())
    beside = found.select(F.inline("near")).groupBy("entity", "term").agg(F.count("*").alias("together")).join(words, "term")
    # words met once at a distance are as many as the text has, and say nothing about each other
    varied = held.join(entities.where("varied").select("entity", "most"), "entity")
    apart = (found.join(varied.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
             .select("row_key", F.explode("terms").alias("term")).join(words.where("n > 1"), "term")
             .join(varied, "row_key").where("n <= most").groupBy("entity", "term")
             .agg(F.sum("copies").alias("together"), F.first("n").alias("n"), F.min("context").alias("_a"), F.max("context").alias("_b"))
             .where("_a < _b").drop("_a", "_b"))
    own = -F.log(F.col("places") / all_texts)
    share = 1 + F.log(F.col("together") / (F.col("n") + UNSEEN)) / own
    return (beside.unionByName(apart).join(entities, "entity").groupBy("term").agg(F.max(share).alias("share"))
            .where(F.col("share") >= GENERALISE)
            .select("term", F.when(F.col("share") >= REMOVE, 5).otherwise(4).alias("kind")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data and revealing words: ``id_col``, ``row_key`` and ``spans``, one row per input row.

    ``spans`` are ``(start, kind, end)`` in code points, by start and then
    kind, a place in ``KINDS``. ``row_key`` hashes id and text, to join the
    documents by. A NULL text is an empty one. Repeated rows have the same
    spans. A revealing word is marked wherever it stands, also in documents
    without the entity; all workers hold the list of these words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias(id_col), F.xxhash64(id_col, text_col).alias("row_key"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    telling = _telling_terms(texts.select("row_key", "text")).toArrow().sort_by("term")
    sent = docs.sparkSession.sparkContext.broadcast([telling[c].to_numpy() for c in ("term", "kind")])

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, kinds = sent.value
        for batch in batches:
            spans = []
            for text in batch["text"]:
                found = find_entities(text)
                words = _hash_words([text]) if len(terms) else terms
                at = np.searchsorted(terms, words)
                hits = np.flatnonzero(terms.take(at, mode="clip") == words) if len(terms) else at
                if len(hits):
                    covered, places = _covered(text, found), [m.span() for m in _WORD.finditer(text)]
                    found = sorted(found + [(places[i][0], int(kinds[at[i]]), places[i][1]) for i in hits
                                            if not covered[slice(*places[i])].any()])
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
            yield batch[[id_col, "row_key"]].assign(spans=spans)

    return texts.mapInPandas(mark, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, row_key long, spans {_SPANS}")


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data by its kind, and generalise or remove revealing words. Rows and columns stay."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if text is None else _clean(text, found) for text, found in zip(texts, spans)], dtype=object)

    spans = personal_data(docs, id_col, text_col).where(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    row = F.struct(*docs.columns).alias("row")
    cleaned = (docs.select(row, F.col(text_col).alias("clean"), F.xxhash64(id_col, text_col).alias("row_key")).join(spans, "row_key", "left")
               .withColumn("clean", F.when(F.col("spans").isNull(), F.col("clean")).otherwise(clean("clean", "spans"))))
    return cleaned.select(*[F.col("clean").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def _clean(text: str, spans: list[dict] | None) -> str:
    out, at = [], 0
    for span in spans if spans is not None else ():
        start, end = max(span["start"], at), span["end"]
        if end <= at:
            continue
        out.append(text[at:start])
        word = text[start:end]
        if span["kind"] < 4:
            out.append(f"<{KINDS[span['kind']]}>")
        elif span["kind"] == 4:
            out.append("<number>" if word.isdigit() else "<name>" if word[:1].isupper() else "<word>")
        at = end
    return "".join([*out, text[at:]])
