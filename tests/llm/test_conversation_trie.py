"""The prefix tree of conversations against one built from plain dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from bibliotheca.llm import jobs
from bibliotheca.llm.conversation_trie import conversation_keys, conversation_trie
from bibliotheca.llm.radix_tree import Direct, Indexed, RadixTree, Sorted
from tests.helpers import data_dir

TURN = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """``conversations``: id to a tuple of (role, text) turns."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])

    def below(node):
        leaves, saved = 0 if children[node] else 1, (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    for node in list(members):
        ends = ",".join(str(c) for c in sorted(members[node]) if conversations[c] == node)
        yield (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
               *below(node), hashlib.sha256(ends.encode()).hexdigest())


def in_order(rows):
    return sorted(tuple(map(str, r)) for r in rows)


def test_random_conversations_in_small_blocks(spark):
    draw = random.Random(3)
    conversations = {}
    for c in range(600):
        turns = [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "é½", "long text"])) for _ in range(draw.choice([0, 1, 2, 3, 8]))]
        conversations[c * 3] = (("user", "hello"),) * draw.choice([0, 1, 1, 4]) + tuple(turns)
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    keys = conversation_keys(spark.createDataFrame(rows, TURN), ids).repartition(5)
    want = [r[:-1] for r in expected(conversations)]
    for block in (64, 2000, 1 << 20):
        got = conversation_trie(keys, block).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved").collect()
        assert in_order(got) == in_order(want)


def test_report_over_the_corpus(spark):
    turns = spark.read.parquet(f"{data_dir('sf0.01')}/conversations.parquet")
    conversations = defaultdict(list)
    for r in turns.collect():
        conversations[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    want = expected({c: tuple(t[1:] for t in sorted(rows)) for c, rows in conversations.items()})
    assert in_order(jobs.shared_beginnings_report(turns, turns.select("conv_id")).collect()) == in_order(want)


def test_odd_rows(spark):
    rows = [(1, None, "user", "x"), (1, 5, None, None), (1, 7, "user", "x"), (2, None, "user", "x"), (2, 0, "", ""), (None, 1, "user", "lost"), (3, 1, "use", "rx")]
    got = jobs.shared_beginnings_report(spark.createDataFrame(rows, TURN).selectExpr("*", "1 as key", "2 as node"),
                                        spark.createDataFrame([(9,), (None,)], "conv_id long")).collect()
    turns = {1: (("user", "x"), ("", ""), ("user", "x")), 2: (("user", "x"), ("", "")), 3: (("use", "rx"),), 9: ()}
    assert in_order(got) == in_order(expected(turns))
    none = spark.createDataFrame([], TURN)
    assert jobs.shared_beginnings_report(none, none.select("conv_id")).collect() == []


@pytest.mark.parametrize("branches, layout", [(3, Sorted), (16, Sorted), (17, Indexed), (48, Indexed), (49, Direct), (256, Direct)])
def test_layouts_grow_and_keep_their_order(branches, layout):
    tree, order = RadixTree(), list(range(branches))
    random.Random(branches).shuffle(order)
    for b in order:
        tree.add(b"same" + bytes([b]) + b"end", b)
    inner = tree.root.branches.get(ord("s"))
    assert type(inner.branches) is layout
    assert [(b, n.value) for b, n in inner.branches] == [(b, b) for b in range(branches)]
