"""The prefix tree of conversations: which begin with the same turns, and how much text that saves.

A turn's id is a digest of its role and text, 16 bytes wide, and a
conversation's key the ids of its turns one after another. Equal conversations
are one key with a count. Keys are sorted into ranges, and tasks read a range
in blocks of bounded size. Each block becomes an adaptive radix tree, which
branches at any byte; only depths where a turn ends are nodes of the result.

What a block holds whole is final at once. Only the paths of its first and
last key can go on in the blocks beside it. Their nodes are added up across
blocks, so no subtree is ever gathered in one place, not even below a first
turn that a third of all conversations share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from bibliotheca.llm.radix_tree import RadixTree
from bibliotheca.llm.words import pieces
from bibliotheca.session import stored

#: Bytes of a turn's id.
WIDTH = 16


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``key`` (the ids of its turns) and ``chars`` (code points of each).

    ``turns`` has ``conv_id, turn, role, text``. Turns go by number, NULL
    first, and those with the same number by their ids. NULL roles and texts
    count as empty; rows without ``conv_id`` belong to no conversation.
    ``conversations`` may name more ``conv_id`` that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * WIDTH)
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(
        F.col("turn"), turn_id.alias("id"), F.char_length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.chars").alias("chars"))


def node_of(key: Column) -> Column:
    """The name of the node at which a conversation with this key ends."""
    return F.sha2(key, 256)


_NUMBERS = ("depth", "conv_id", "parent_conv_id", "n_convs", "chars", "n_children", "n_leaves", "saved")
_NODE = pa.schema([("node", pa.string()), ("parent", pa.string()), *[(c, pa.int64()) for c in _NUMBERS], ("paths", pa.list_(pa.int64()))])


def conversation_trie(keys: DataFrame, block_bytes: int = 1 << 20) -> DataFrame:
    """Every distinct beginning of the conversations of :func:`conversation_keys`, as one node.

    Returns ``node`` and ``parent`` (names; the root has no parent), ``depth``
    in turns, ``conv_id`` and ``parent_conv_id`` (the smallest conversation
    that begins so), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved``:
    the code points that storing each shared turn once saves in the subtree.
    Without conversations there are no nodes. A tree in memory holds about
    ``block_bytes`` of keys.
    """
    distinct = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("chars").alias("chars"))
    ranges = distinct.repartitionByRange("key").sortWithinPartitions("key")
    schema = f"node string, parent string, {', '.join(f'{c} long' for c in _NUMBERS)}, paths array<long>"
    nodes = stored(ranges.mapInArrow(lambda batches: _blocks(batches, block_bytes), schema), "trie")
    whole, edges = nodes.where("paths is null"), nodes.where("paths is not null")
    merged = edges.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "chars")], F.min("conv_id").alias("conv_id"), F.min(F.get("paths", F.lit(0))).alias("owner"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    below = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    n_children = F.col("n_children") + F.coalesce("more", F.lit(0))
    merged = stored(merged.join(below, "node", "left").withColumns({
        "n_children": n_children, "n_leaves": F.col("n_leaves") + (n_children == 0).cast("long"),
        "saved": F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")}).drop("more", "chars"), "edges")
    # each node counts on one of the paths through it, and a path passes on what lies deeper to all nodes above
    deeper = Window.partitionBy("path").orderBy(F.desc("depth"))
    on_path = (edges.select("node", F.explode("paths").alias("path")).join(merged.select("node", "depth", "owner", "n_leaves", "saved"), "node")
               .select("node", *[F.sum(F.when(F.col("path") == F.col("owner"), F.col(c)).otherwise(0)).over(deeper).alias(c) for c in ("n_leaves", "saved")]))
    sums = on_path.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    of_parent = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv"))
    apart = merged.drop("n_leaves", "saved").join(sums, "node").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return (whole.select(*columns, "parent_conv_id").unionByName(apart.select(*columns, "parent_conv_id"))
            .join(of_parent, "parent", "left")
            .select(*columns, F.coalesce("parent_conv_id", "parent_conv").alias("parent_conv_id")))


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """The nodes of each block of sorted keys. Nodes that may go on in other blocks name the paths they lie on."""
    first = TaskContext.get().partitionId() << 32
    for block, batch in enumerate(pieces(batches, "key", block_bytes), first):
        yield pa.RecordBatch.from_pylist(_nodes(2 * block, **{c: batch.column(c).to_pylist() for c in ("key", "n", "conv_id", "chars")}), _NODE)


def _path(key: bytes) -> list[str]:
    """The names of all nodes from the root to a key."""
    digest = hashlib.sha256()
    names = [digest.hexdigest()]
    for at in range(0, len(key), WIDTH):
        digest.update(key[at:at + WIDTH])
        names.append(digest.hexdigest())
    return names


def _nodes(path: int, key: list[bytes], n: list[int], conv_id: list[int], chars: list[list[int]]) -> list[dict]:
    tree, place = RadixTree(), {k: i for i, k in enumerate(key)}
    for k, i in place.items():
        tree.add(k, i)
    edges: dict[str, list[int]] = {}
    for side, k in enumerate((key[0], key[-1])):
        for name in _path(k):
            edges.setdefault(name, []).append(path + side)
    nodes: dict[str, dict] = {}
    done: dict[int, list] = {}  # by radix node: count, smallest conversation, and children, leaves and savings not in a node yet
    names: tuple[bytes, list[str]] = (b"", _path(b""))
    for node, above in tree.bottom_up():
        parts = [done.pop(id(below)) for _, below in node.branches]
        if node.value is not None:
            parts.append([n[node.value], conv_id[node.value], 0, 0, 0])
        count, smallest = sum(p[0] for p in parts), min(p[1] for p in parts)
        children, leaves, saved = (sum(p[i] for p in parts) for i in (2, 3, 4))
        if node.end // WIDTH > above // WIDTH and names[0] != node.some:
            names = node.some, _path(node.some)
        lengths = chars[place[node.some]] if node.end else []
        for depth in range(node.end // WIDTH, above // WIDTH, -1):
            name, own = names[1][depth], lengths[depth - 1] if depth else 0
            row = {"node": name, "parent": names[1][depth - 1] if depth else None, "depth": depth, "conv_id": smallest,
                   "n_convs": count, "chars": own, "paths": edges.get(name)}
            if name in edges:  # what hangs below in this block alone
                row |= {"n_children": children, "n_leaves": leaves, "saved": saved}
                children = leaves = saved = 0
            else:
                leaves, saved = leaves if children else 1, saved + (count - 1) * own
                row |= {"n_children": children, "n_leaves": leaves, "saved": saved}
                children = 1
            nodes[name] = row
        done[id(node)] = [count, smallest, children, leaves, saved]
    for row in nodes.values():
        if row["parent"] and row["parent"] not in edges:
            row["parent_conv_id"] = nodes[row["parent"]]["conv_id"]
    return list(nodes.values())
