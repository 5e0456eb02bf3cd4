"""An adaptive radix tree: byte strings by common prefixes, with nodes as large as their branches need.

A node holds the bytes that all strings below it share (path compression) and
branches by the next one. Branches are kept in one of four layouts, each
replaced by the next larger when full: up to 4 or 16 as a sorted list, up to 48
behind an index of all byte values, or one place for each of the 256.
"""

from __future__ import annotations

from collections.abc import Iterator


class Sorted:
    """Up to 4 or 16 branches, in the order of their bytes."""

    def __init__(self, room: int = 4) -> None:
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Branches:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            larger = Sorted(16) if self.room == 4 else Indexed()
            for b, n in self:
                larger.put(b, n)
            return larger.put(byte, node)
        at = sum(b < byte for b in self.bytes)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 branches, found through an index of all byte values."""

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node: Node) -> Branches:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            larger = Direct()
            for b, n in self:
                larger.put(b, n)
            return larger.put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((b, self.nodes[at - 1]) for b, at in enumerate(self.places) if at)


class Direct:
    """A place for every byte value."""

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> Branches:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[tuple[int, Node]]:
        return ((b, n) for b, n in enumerate(self.nodes) if n)


Branches = Sorted | Indexed | Direct


class Node:
    """``end`` is the depth in bytes at which the node branches; ``value`` belongs to the string that ends there, if any.

    ``some`` is any string of the subtree: its bytes up to ``end`` are the node's path.
    """

    __slots__ = ("end", "some", "value", "branches")

    def __init__(self, end: int, some: bytes, value: int | None = None) -> None:
        self.end, self.some, self.value, self.branches = end, some, value, Sorted()


def _shared(a: bytes, b: bytes, lo: int, hi: int) -> int:
    """How far two strings agree, between ``lo``, up to which they do, and ``hi``."""
    while lo < hi:
        middle = (lo + hi + 1) // 2
        if a[lo:middle] == b[lo:middle]:
            lo = middle
        else:
            hi = middle - 1
    return lo


class RadixTree:
    """Distinct byte strings, each with a value."""

    def __init__(self) -> None:
        self.root = Node(0, b"")

    def add(self, key: bytes, value: int) -> None:
        node, above, known = self.root, None, 0
        while True:
            agreed = _shared(key, node.some, known, min(node.end, len(key)))
            if agreed < node.end:  # leaves the path within the node, which splits there
                upper = Node(agreed, node.some)
                upper.branches.put(node.some[agreed], node)
                above.branches = above.branches.put(node.some[above.end], upper)
                node = upper
            if agreed == len(key):
                node.value = value
                return
            below = node.branches.get(key[agreed])
            if below is None:
                node.branches = node.branches.put(key[agreed], Node(len(key), key, value))
                return
            node, above, known = below, node, agreed

    def bottom_up(self) -> Iterator[tuple[Node, int]]:
        """Every node after all below it, with the depth at which the one above branches (-1 for the root)."""
        waiting = [(self.root, -1, False)]
        while waiting:
            node, above, ready = waiting.pop()
            if ready:
                yield node, above
            else:
                waiting.append((node, above, True))
                waiting += [(below, node.end, False) for _, below in node.branches]
