"""Connected components of a graph given as a table of links.

Alternates two star contractions: every node hands its larger neighbours to
its smallest one, then every node hands its smaller neighbours (and itself) to
the smallest. The links shrink to one star per component in a number of rounds
that grows with the logarithm of the longest chain. Minimums combine before
the shuffle and every join carries one row per link, so adaptive execution can
split a node that holds most of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from bibliotheca.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label linked nodes with the smallest node of their component.

    Returns ``(node, component)``, one row per node that links connect to a
    smaller one; the smallest node of a component has no row of its own. Links
    may repeat, come in either direction or join a node to itself; links with a
    NULL end are ignored.
    """
    stars = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .distinct(), "components")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = stored(_hand_down(_hand_up(stars)), "components")
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")),
                           F.bit_xor(F.xxhash64("component", "node"))).first())


def _hand_up(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    both = stars.select(F.inline(F.array(
        F.struct(F.col("node").alias("u"), F.col("component").alias("v")),
        F.struct(F.col("component").alias("u"), F.col("node").alias("v")))))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return (stars.select(F.col("component").alias("u"), "node").join(least, "u")
            .select("node", F.col("least").alias("component")).distinct())


def _hand_down(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = (stars.join(least, "node").where(F.col("component") != F.col("least"))
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.union(least.select("node", F.col("least").alias("component"))).distinct()
