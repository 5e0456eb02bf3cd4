"""Connected components on the shapes that make label passing slow or wrong."""

import random

from bibliotheca.operators.components import connected_components


def test_long_chain_in_the_worst_order(spark):
    order = [1, *range(300, 1, -1)]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(n, 1) for n in range(2, 301)}


def test_random_links_match_union_find(spark):
    draw = random.Random(3)
    links = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(200)]
    parent = list(range(401))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    odd = [(None, 3), (5, None), (7, 7), links[0], links[0][::-1]]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links + odd, "a long, b long")).collect()))
    assert got == {n: root(n) for pair in links for n in pair if root(n) != n}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
