"""Near words and their forms against every pair compared, on words made up for the test."""

import random

import numpy as np
import pytest

from bibliotheca.llm.spelling_variants import spelling_variants, vocabulary
from bibliotheca.llm.suffix_ranks import SuffixRanks


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, times=5):
    rows = {}
    for w, n in counts.items():
        others = [(-m, v) for v, m in counts.items() if near(w, v)]
        form = min(others, default=None)
        form = form if form and -form[0] >= times * n else None
        rows[w] = (w, n, len(others), form and form[1], form and -form[0])
    for w in rows:
        root = w
        while rows[root][3]:
            root = rows[root][3]
        yield (*rows[w], root)


def letters(words):
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64), np.array([len(w) for w in words])


@pytest.mark.parametrize("signs, longest, n", [("ab", 8, 120), ("abcé", 6, 300), ("a", 9, 9)])
def test_each_pair_with_an_error_behind_the_exact_part_once(signs, longest, n):
    draw = random.Random(n)
    word = lambda of: "".join(draw.choices(of, k=draw.randint(1, longest)))
    held = sorted({word(signs) for _ in range(n)})
    asked = sorted({word(signs + "z") for _ in range(n)} | set(held[::2]))
    codes, lengths = letters(asked)
    a, b = SuffixRanks(*letters(held)).one_error(codes, lengths, lengths // 2)
    want = [(i, j) for i, x in enumerate(asked) for j, y in enumerate(held) if near(x, y) and y[:len(x) // 2] == x[:len(x) // 2]]
    assert sorted(zip(a.tolist(), b.tolist())) == want


@pytest.mark.parametrize("block", [7, 100_000])
def test_all_pairs_agree(spark, block):
    draw = random.Random(11)
    counts = {"".join(draw.choices("abcÀ", k=draw.choice([6, 6, 7, 8]))): draw.choice([5, 5, 6, 30, 200, 1500]) for _ in range(500)}
    counts |= {"x" * 3000: 5, "x" * 2999: 25, "x" * 3001: 625}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = spelling_variants(words, block=block).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, got)) == sorted(expected(counts))


def test_vocabulary_and_empty_tables(spark):
    words = spark.createDataFrame([("colour",)] * 5 + [("colr",)] * 9 + [("colors",)] * 4 + [(None,)] * 9, "word string")
    assert [tuple(r) for r in vocabulary(words).collect()] == [("colour", 5)]
    assert spelling_variants(vocabulary(words.limit(0))).collect() == []
