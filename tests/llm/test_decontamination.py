"""Contaminated words and items against a search for every window, on small invented texts."""

import random
import re

import pytest

from bibliotheca.llm.decontamination import contamination


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window=13):
    own = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def corpus(seed):
    draw = random.Random(seed)
    word = lambda: draw.choice(["a", "b", "the", "Of", "é", "x1"])
    run = lambda n: draw.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, run(draw.choice([1, 4, 12, 13, 14, 30]) if i > 2 else 20)) for i in range(12)]
    items = [(i, t) for i, t in items if len(words(t)) > 3] + [(98, ""), (99, items[0][1]), (99, items[0][1])]
    docs = [None, "", "!?"]
    for _ in range(60):
        text = [run(draw.randrange(40))]
        for _ in range(draw.randrange(3)):
            part = draw.choice(items)[1].split(" ")
            lo = draw.randrange(max(1, len(part)))
            text += [" ".join(part[lo:]).upper(), draw.choice(["zz", ""]), run(draw.randrange(9))]
        docs.append(" ".join(text))
    return list(enumerate(docs)), items


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_matches_search_for_every_window(spark, make_docs, part_bytes):
    rows, items = corpus(part_bytes)
    table = spark.createDataFrame(items + [(None, "nobody"), (5000, None)], "item_id long, text string")
    out = contamination(make_docs(rows), table, part_bytes=part_bytes).collect()
    got = {r.doc_id: (r.contamination.n_words, r.contamination.n_hit, r.contamination["items"]) for r in out}
    assert got == {i: expected(t, items) for i, t in rows}
    for r in out:  # the ranges hold exactly the hit words
        assert sum(len(words(r.text[s.start:s.end])) for s in r.contamination.spans) == r.contamination.n_hit


def test_no_items_and_clashing_column(spark, make_docs):
    docs = make_docs([(1, "a b c"), (1, "a b c")]).selectExpr("*", "1 as contamination")
    out = contamination(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert [r.contamination.n_hit for r in out] == [0, 0]
    assert contamination(docs.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
