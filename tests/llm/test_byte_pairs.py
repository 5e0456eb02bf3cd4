"""Token ids against the tiktoken library, text by text, and the way back."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from bibliotheca.llm import jobs
from bibliotheca.llm.byte_pairs import decoded, encoded, read_vocabulary, word_starts
from tests.helpers import data_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def test_words_are_cut_as_the_pattern_says(vocabulary):
    draw, signs = random.Random(5), list("abst'rvelmd   \n\t 12é½中.,!՘　\x1c\U0001f600")
    texts = ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(20_000)]
    data = [t.encode() for t in texts]
    bounds = np.cumsum([0, *map(len, data)])
    kinds = np.frombuffer(zlib.decompress(vocabulary.kinds), np.uint8)
    starts = word_starts(np.frombuffer(b"".join(data), np.uint8), bounds, kinds).tolist()
    whole, one_word = vocabulary.encoding(PATTERN), vocabulary.encoding(r"[\s\S]+")
    all_text, ends = b"".join(data), [*starts[1:], bounds[-1]]
    assert set(bounds[:-1][np.diff(bounds) > 0]) <= set(starts)
    got = [i for lo, hi in zip(starts, ends) for i in one_word.encode_ordinary(all_text[lo:hi].decode())]
    assert got == [i for t in texts for i in whole.encode_ordinary(t)]


def test_odd_texts_and_repeated_rows(spark, make_docs, vocabulary):
    texts = [None, "", " ", "\n", "it's we'll 's 'sx ''s", "<|endoftext|>", "a" * 50_000, " \n\n x", "1 2½", "word " * 9]
    docs = make_docs([(i, t) for i, t in enumerate(texts)] + [(None, "none"), (3, "\n"), (3, "other")]).withColumnRenamed("lang", "ids")
    rows = decoded(encoded(docs, vocabulary), vocabulary).collect()
    whole = vocabulary.encoding(PATTERN)
    want = [(i, whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)]
    want += [(None, whole.encode_ordinary("none"), b"none"), (3, whole.encode_ordinary("\n"), b"\n"), (3, whole.encode_ordinary("other"), b"other")]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.ids, bytes(r.bytes))) for r in rows)


def test_no_rows(make_docs, vocabulary):
    assert encoded(make_docs([]), vocabulary).collect() == []


def test_report_over_the_corpus(spark, vocabulary):
    folder, whole = data_dir("sf0.01"), vocabulary.encoding(PATTERN)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    got = jobs.token_report(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = whole.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
