"""Likeness read from fingerprints against plain set differences, on the corpus and on odd rows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from bibliotheca.llm import jobs
from bibliotheca.llm.fingerprints import differing_digests, fingerprint
from tests.helpers import data_dir


def pieces(text):
    return {p.strip(" \t\r\f\v") for p in re.findall(r"(?:[^\s]+[^\S\n]*){1,30}", text, re.A)}


def expected(rows):
    rows = sorted((i if i is not None else -2**63, t or "") for i, t in rows)
    out = {}
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        near = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
        out[i] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), near(pieces(text), pieces(edited)), near(pieces(text), pieces(after)))
    return out


@pytest.mark.parametrize("source", ["corpus", "odd"])
def test_matches_set_differences(spark, make_docs, tmp_path, source):
    if source == "corpus":
        folder = data_dir("sf0.01")
    else:
        folder = str(tmp_path)
        make_docs([(7, None), (2**40, "a\nb\nc"), (-5, ""), (None, "one\n\none\ntwo"), (3000, "é" * 9), (3001, "x\ny\n" * 500)]
                  ).write.parquet(f"{folder}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want, by_text, texts = expected(rows), {}, dict(rows)
    got = jobs.fingerprint_report(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        n, digest, edited, after = want[-2**63 if r.doc_id is None else r.doc_id]
        assert (r.n_chars, r.edited_sha256) == (n, digest)
        assert (r.near_edited, r.near_next) == (pytest.approx(edited), pytest.approx(after))
        assert by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint


def test_no_rows(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.fingerprint_report(spark, str(tmp_path)).count() == 0


def test_differing_digests_are_recovered_whatever_their_number(spark):
    rows = [([], []), ([1, 2, 3], [3, 2, 1]), ([5], []), (list(range(40)), list(range(20, 90))), (list(range(20000)), list(range(7, 20003))),
            (list(range(3000)), list(range(10000, 12000)))]
    pairs = spark.createDataFrame(rows, "a_digests array<long>, b_digests array<long>").select(
        "*", fingerprint(F.col("a_digests")).alias("a_cells"), fingerprint(F.col("b_digests")).alias("b_cells"))
    for r in pairs.select("a_digests", "b_digests", differing_digests("a", "b").alias("found")).collect():
        a, b = set(r.a_digests), set(r.b_digests)
        assert sorted((d.side, d.digest) for d in r.found) == sorted([(1, d) for d in a - b] + [(-1, d) for d in b - a])
