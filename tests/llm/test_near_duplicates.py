"""The Jaccard join against every pair of small invented texts."""

import random

import numpy as np
import pytest

from bibliotheca.llm import near_duplicates
from bibliotheca.llm.near_duplicates import near_duplicate_classes


def shingles(text):
    words = [w.lower() for w in (text or "").split()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    changed = True
    linked = [(i, j) for i, a in sets for j, b in sets
              if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b)]
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return {i: (len(s), label[i]) for i, s in sets}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return words


def corpus(seed, groups, copies):
    draw = random.Random(seed)
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", " \n ", "one", "One", "one two", "a b c d e", "A b C d e", "a b c d e f"]
    for g in range(groups):
        base = [f"g{g}x{draw.randrange(80)}" for _ in range(draw.choice([6, 30, 90, 300]))]
        if g % 3 == 0:
            base = passage + base[:draw.choice([5, 9, 12, 60])]
        texts += [" ".join(edited(draw, base, draw.choice([0, 0, 1, 2, 4]))) for _ in range(copies)]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(make_docs, seed):
    rows = corpus(seed, 30, 8)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(make_docs(rows)).collect()}
    assert got == brute_force(rows)


def test_lists_longer_than_a_block(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rows = corpus(5, 8, 30)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(make_docs(rows)).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_null_ids_and_no_rows(make_docs):
    text = "alpha beta gamma delta epsilon zeta"
    rows = [(3, text), (3, text), (None, text), (9, text), (None, "alone"), (4, None)]
    got = sorted(map(tuple, near_duplicate_classes(make_docs(rows)).collect()), key=str)
    assert got == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (9, 2, 3), (None, 1, None), (4, 0, 4)], key=str)
    assert near_duplicate_classes(make_docs([])).collect() == []


def test_a_large_group_needs_few_candidate_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    draw = random.Random(3)
    base = [f"b{i}" for i in range(150)]
    rows = [(i, " ".join(edited(draw, base, 1))) for i in range(200)]
    asked = []
    exact = near_duplicates._exact
    monkeypatch.setattr(near_duplicates, "_exact", lambda pairs, *rest: asked.append(pairs.count()) or exact(pairs, *rest))
    got = {r.component_id for r in near_duplicate_classes(make_docs(rows)).collect()}
    assert got == {0} and sum(asked) < 2 * len(rows)
