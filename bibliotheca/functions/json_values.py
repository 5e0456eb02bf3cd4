"""Splitting a file body into its JSON documents.

Spark parses most bodies whole, in the JVM. Bodies it can't read that way come
here: several JSON values one after the other, files too large for one Variant,
objects that repeat a key, and malformed text. This helper walks the text with
Python's JSON decoder and returns each document's text, or the reason the body
is malformed. It receives NULL for every body the JVM already parsed, so only
those rare bodies cross into Python.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F, types as T

_WS = " \t\n\r"

SPLIT_SCHEMA = T.StructType([
    T.StructField("documents", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def split_documents(text: str) -> tuple[list[str] | None, str | None]:
    """Return the texts of the documents in ``text``: its JSON values, arrays taken apart.

    Of a key that an object repeats, the last value stays.
    """
    repeats: list[bool] = []

    def last_of_each_key(pairs: list[tuple]) -> dict:
        kept = dict(pairs)
        if len(kept) < len(pairs):
            repeats.append(True)
        return kept

    def refused(constant: str) -> None:
        raise json.JSONDecodeError(f"{constant} is not a JSON value", text, begun[-1])

    decoder = json.JSONDecoder(object_pairs_hook=last_of_each_key, parse_constant=refused)
    begun: list[int] = []

    def skip(pos: int) -> int:
        while text[pos:pos + 1] and text[pos] in _WS:
            pos += 1
        return pos

    def document(pos: int) -> int:
        repeats.clear()
        begun.append(pos)
        value, end = decoder.raw_decode(text, pos)
        documents.append(json.dumps(value, ensure_ascii=False) if repeats else text[pos:end])
        return skip(end)

    documents: list[str] = []
    pos = skip(0)
    if pos == len(text):
        return None, "malformed JSON: no value in file"
    try:
        while pos < len(text):
            if text[pos] != "[":
                pos = document(pos)
                continue
            pos = skip(pos + 1)
            if text[pos:pos + 1] != "]":
                pos = document(pos)
                while text[pos:pos + 1] == ",":
                    pos = document(skip(pos + 1))
                if text[pos:pos + 1] != "]":
                    raise json.JSONDecodeError("Expecting ',' delimiter", text, pos)
            pos = skip(pos + 1)
    except json.JSONDecodeError as exc:
        return None, f"malformed JSON: {exc.msg} at line {exc.lineno} column {exc.colno}"
    return documents, None


@F.pandas_udf(SPLIT_SCHEMA)
def split_documents_udf(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(None, None) if body is None else split_documents(body) for body in bodies],
                        columns=["documents", "error"])
