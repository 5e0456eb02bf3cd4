"""N-gram Jaccard join: find every pair of documents that share enough shingles.

A grouped prefix join in four steps, each exact:

1. *Who can match at all.* In any fixed order, two sets similar enough share
   more than ``excess`` of their first ``prefix`` shingles. Tasks send those
   shingles, packed and with repeats inside a task sent once, to the task that
   owns their hash range; documents with too few shared ones drop out. The
   rest do the same once more with all their shingles. That leaves documents
   which share nearly all they have, and only they are looked at closely.
2. *Groups.* The rest order their shingles rarest first. Documents with the
   same prefix and size form one group, which is indexed once.
3. *Lists.* Groups that share a prefix shingle form a list. Lists of the same
   groups are kept once, since near copies share hundreds of shingles.
4. *Members.* Lists expand to their documents, cut into blocks of bounded
   size, and each pair of blocks is verified exactly as one matrix product.
   At first every document goes to its longest list alone and meets its block.
   Then only lists whose documents aren't all connected are left. Documents go
   on meeting one block a turn, in lists drawn anew, as long as that connects
   many: a group of thousands of near copies becomes one component without a
   pass over all of its pairs. At last all documents outside a list's largest
   component meet the others. From the second turn on they meet as bitmaps,
   which can only understate how much two sets differ; the few pairs these
   leave are compared exactly.

Documents with equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType

from bibliotheca.llm.shingles import WORDS, set_digest, shingle_sets
from bibliotheca.llm.words import pieces
from bibliotheca.operators.components import connected_components
from bibliotheca.session import stored, work_dir

BLOCK = 256
#: Bytes of text that are hashed at a time.
_PIECE = 4 << 20
_BITS = 2048


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words: int = WORDS, percent: int = 80) -> DataFrame:
    """Label every document with its class of near duplicates.

    Two documents link when ``100 * shared >= percent * union`` of their sets
    of distinct shingles of ``words`` words. Returns one row per input row:
    ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Documents without words link with nothing and keep their own id;
    NULL ids take part but never name a class unless it has no other id.
    Repeated rows stay repeated.
    """
    named = _classes(docs, id_col, text_col, words, percent)
    # stored, so that the join shuffles it anew and can split a class of very many documents
    least = stored(named.where("class is not null").groupBy("class").agg(F.min("id").alias("least")), "least-ids")
    return named.join(least, "class", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("least", "id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            words: int = WORDS, percent: int = 80) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest id.

    Documents without words all stay. Rows that repeat id and text stay once.
    """
    named = _classes(docs, id_col, text_col, words, percent).select("class", F.struct("id", "text_hash").alias("row"))
    kept = (named.where("class is not null").groupBy("class").agg(F.min("row").alias("row")).select("row")
            .union(named.where("class is null").select("row"))
            .select(F.coalesce("row.id", F.lit(-2**63)).alias("_id"), F.col("row.text_hash").alias("_text")))
    return (docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("_id"), F.xxhash64(text_col).alias("_text"))
            .join(kept, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select("row.*"))


def _classes(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``(id, text_hash, n, class)`` of every row; documents without words have no class."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).cast("binary").alias("text"),
                        F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("row_key"))
    members, chosen = _may_match(texts, words, percent)
    _, chosen = _may_match(texts, words, percent, _bitmap(chosen))
    sets = _full_sets(texts, words, _bitmap(chosen))
    links = _links(sets, percent)
    classes = (sets.select("set_key", "set_id")
               .join(connected_components(links).withColumnRenamed("node", "set_key"), "set_key", "left")
               .select("set_id", F.coalesce("component", "set_key").alias("component")))
    linked = F.col("component").cast("string")
    return members.join(classes, "set_id", "left").select(
        "id", "text_hash", "n", F.when(F.col("n") > 0, F.coalesce(linked, F.hex("set_id"))).alias("class"))


def _may_match(texts: DataFrame, words: int, percent: int, among: Bitmap | None = None) -> tuple[DataFrame, DataFrame]:
    """All documents, and the row keys of those that share enough shingles with others to match any.

    Looks at the leading shingles of every document, or at all shingles of the
    documents marked in ``among``.
    """
    spark = texts.sparkSession
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_dir(spark, "near-duplicates")
    texts.mapInArrow(lambda batches: _packed(batches, words, percent, shards, among), _PACKED_ROWS).write.parquet(folder)
    rows = spark.read.parquet(folder)
    members = rows.where("shard is null").select("id", "text_hash", "row_key", "set_id", "n", "piece", "place", "known")
    shared = (rows.where("shard is not null").select("shard", "piece", "shingles", "places").groupBy("shard")
              .applyInPandas(_shared, "piece long, places binary, shared binary")
              .groupBy("piece").applyInPandas(_added_up, "piece long, place int, shared int"))
    # prefixes have a tenth more than must hold one shared shingle, so they share a tenth of the smaller set more
    needed = _least_shared(percent) if among else 1 + F.floor(_least_shared(percent) / 10)
    chosen = stored(members.where("n > 0").join(shared, ["piece", "place"], "left")
                    .where(F.col("known") + F.coalesce("shared", F.lit(0)) >= needed)
                    .groupBy("set_id").agg(F.min("row_key").alias("row_key")).select("row_key"), "may-match")
    return members, chosen


_PACKED_ROWS = ("id long, text_hash long, row_key long, set_id binary, n long, piece long, place int, known int,"
                " shard int, shingles binary, places binary")
#: Stands for the place of a shingle that several documents of a piece hold.
_MANY = 65535


def _least_shared(percent: int) -> Column:
    """How many shingles of a set of ``n`` a similar set shares at least."""
    return F.ceil(F.col("n") * percent / 100)


def _packed(batches: Iterator[pa.RecordBatch], words: int, percent: int, shards: int,
            among: Bitmap | None) -> Iterator[pa.RecordBatch]:
    """A row for each document, and for each piece of the input and shard a row of packed shingles."""
    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("row_key", pa.int64()), ("set_id", pa.binary()), ("n", pa.int64()),
                        ("piece", pa.int64()), ("place", pa.int32()), ("known", pa.int32()),
                        ("shard", pa.int32()), ("shingles", pa.binary()), ("places", pa.binary())])
    for batch in pieces(_marked(batches, among), "text", _PIECE):
        sets = shingle_sets(batch.column("text"), words)
        digests = [set_digest(s) for s in sets]
        first = {d: i for i, d in reversed(list(enumerate(digests)))}
        # names the piece by what is in it: a task that runs again gives the same rows
        piece = int.from_bytes(set_digest(np.frombuffer(b"".join(digests) + batch.column("row_key").to_numpy()
                                                        .tobytes(), np.uint8))[:8], "big", signed=True)
        length = lambda n: n if among else n * (100 - percent) // 100 + 1 + n // 10
        heads = [s[:length(len(s))] if first[d] == i else s[:0]
                 for i, (s, d) in enumerate(zip(sets, digests))]
        shingles = np.concatenate(heads)
        owner = np.repeat(np.arange(len(heads), dtype=np.int32), [len(h) for h in heads])
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        new = np.append(shingles[1:] != shingles[:-1], True) if len(shingles) else np.empty(0, bool)
        alone = new & np.append(True, new[:-1])[:len(new)]
        known = np.bincount(owner[~alone], minlength=len(sets)).astype(np.int32)
        owner = np.where(alone, owner, _MANY)[new].astype(np.uint16)
        shingles = shingles[new]
        yield pa.RecordBatch.from_arrays([
            *[batch.column(c) for c in ("id", "text_hash", "row_key")], pa.array(digests, pa.binary()),
            pa.array([len(s) for s in sets], pa.int64()), pa.array(np.full(len(sets), piece)),
            pa.array(np.arange(len(sets), dtype=np.int32)), pa.array(known),
            pa.nulls(len(sets), pa.int32()), *[pa.nulls(len(sets), pa.binary())] * 2], schema=schema)
        # shingles are sorted, so a shard is a run of them; 32 bits tell them apart within it
        edges = np.searchsorted(shingles, np.array([(i << 64) // shards for i in range(1, shards)], np.uint64))
        low = (shingles * np.uint64(shards) >> np.uint64(32)).astype(np.uint32)
        parts = [(k, a.tobytes(), b.tobytes()) for k, (a, b) in
                 enumerate(zip(np.split(low, edges), np.split(owner, edges))) if len(a)]
        if parts:
            empty = [pa.nulls(len(parts), f.type) for f in schema]
            yield pa.RecordBatch.from_arrays(
                [*empty[:5], pa.array(np.full(len(parts), piece)), *empty[6:8],
                 pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary()),
                 pa.array([p[2] for p in parts], pa.binary())], schema=schema)


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """Count, for each document, the shingles of one shard that other rows hold too: one packed row for each piece."""
    shingles = [np.frombuffer(x, np.uint32) for x in group["shingles"]]
    piece = np.repeat(group["piece"].to_numpy(), [len(x) for x in shingles])
    place = np.concatenate([np.frombuffer(x, np.uint16) for x in group["places"]]).astype(np.int32)
    shingles = np.concatenate(shingles)
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    same = ordered[1:] == ordered[:-1]
    found = order[np.append(same, False) | np.append(False, same)]
    found = found[place[found] != _MANY]
    names, of = np.unique(piece[found], return_inverse=True)
    documents, shared = np.unique(of * np.int64(_MANY + 1) + place[found], return_counts=True)
    edges = np.searchsorted(documents, np.arange(len(names) + 1) * (_MANY + 1))
    packed = lambda values, kind: [values[lo:hi].astype(kind).tobytes() for lo, hi in zip(edges, edges[1:])]
    return pd.DataFrame({"piece": names, "places": packed(documents % (_MANY + 1), np.uint16), "shared": packed(shared, np.int32)})


def _added_up(group: pd.DataFrame) -> pd.DataFrame:
    """Add the counts of all shards for each document of one piece."""
    places = np.frombuffer(b"".join(group["places"]), np.uint16)
    total = np.bincount(places, np.frombuffer(b"".join(group["shared"]), np.int32))
    place = np.flatnonzero(total)
    return pd.DataFrame({"piece": group["piece"].iloc[0], "place": place.astype(np.int32), "shared": total[place].astype(np.int32)})


class Bitmap(NamedTuple):
    """Marked row keys. Keys that share a mark by chance are looked at in vain, so its size bears on speed alone."""

    bits: int
    words: np.ndarray


def _bitmap(rows: DataFrame) -> Bitmap:
    """Mark the row keys in a bitmap of 32 MB at most."""
    bits = 1 << min(28, max(16, (8 * rows.count()).bit_length()))
    place = F.col("row_key").bitwiseAND(bits - 1)
    marks = rows.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))).alias("mark")).toPandas()
    words = np.zeros(bits // 64, np.int64)
    words[marks["word"]] = marks["mark"]
    return Bitmap(bits, words.view(np.uint64))


def _marked(batches: Iterator[pa.RecordBatch], among: Bitmap | None) -> Iterator[pa.RecordBatch]:
    """The marked rows of each batch, or all."""
    for batch in batches:
        if among:
            place = batch.column("row_key").to_numpy().view(np.uint64) & np.uint64(among.bits - 1)
            mark = among.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)
            batch = batch.filter(pa.array(mark == 1))
        if len(batch):
            yield batch


def _full_sets(texts: DataFrame, words: int, among: Bitmap) -> DataFrame:
    """The full sets of the marked documents, one row per set."""

    def full(batches):
        for batch in pieces(_marked(batches, among), "text", _PIECE):
            sets = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_digest(s) for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["set_id", "n", "shingles"])

    return stored(texts.select("text", "row_key").mapInArrow(full, "set_id binary, n long, shingles array<long>").where("n > 0")
                  .select(F.xxhash64("set_id").alias("set_key"), "set_id", "n", "shingles").dropDuplicates(["set_key"]), "sets")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the sets connected by similar pairs."""
    rows = sets.select("set_key", "n", F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("held_by")).where("held_by > 1")
    # shingles that nobody else holds come first in the order and fill the prefix without matching anything
    prefix = F.slice(F.array_sort("common"), F.lit(1),
                     (F.size("common") + 1 - _least_shared(percent)).cast("int"))
    indexed = stored(rows.join(counts, "shingle").groupBy("set_key", "n")
                     .agg(F.collect_list(F.struct("held_by", "shingle")).alias("common"))
                     .where(F.size("common") >= _least_shared(percent))
                     .select("set_key", "n", prefix.getField("shingle").alias("prefix"))
                     .withColumn("group", F.xxhash64("n", "prefix")), "prefixes")
    groups = indexed.groupBy("group").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    postings = groups.select("group", "members", F.explode("prefix").alias("list"))
    lists = (postings.groupBy("list").agg(
        F.sum("members").alias("size"), F.bit_xor(F.xxhash64("group")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "group")).alias("y"))
        .where("size > 1").groupBy("size", "x", "y").agg(F.min("list").alias("list")).select("list", "size"))
    listed = stored(postings.join(lists, "list").join(indexed.select("group", "set_key"), "group")
                    .select("list", "size", "set_key"), "lists")
    longest = listed.groupBy("set_key").agg(F.max(F.struct("size", "list")).alias("longest")).select("set_key", "longest.*")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("set_key", "list"), blocks).cast("int").alias("block")
    near = _verified(longest.select("list", block, F.lit(0).alias("other"), F.lit(True).alias("asks"),
                                    F.lit(0).cast("long").alias("component"), "set_key"), sets, percent)
    sketches = stored(sets.select("set_key", "n", _bits("shingles").alias("bits")), "sketches")
    stars = connected_components(near)
    labelled, turn, many = _labelled(listed, stars), 0, True
    while many:
        turn += 1
        meetings = stored(_meetings(labelled, turn), "meetings")
        found = stored(_exact(_candidates(meetings, sketches, percent, fewest=True), sets, percent), "links")
        n_found = found.count()
        many = 50 * n_found > meetings.count()
        if n_found:
            stars = connected_components(_as_links(stars).union(found))
            labelled = _labelled(listed, stars)
    return _as_links(stars).union(_exact(_candidates(_across(labelled), sketches, percent, fewest=False).distinct(), sets, percent))


def _as_links(stars: DataFrame) -> DataFrame:
    return stars.select(F.col("component").alias("a"), F.col("node").alias("b"))


def _exact(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The similar ones of some pairs."""
    one, two = (sets.select(F.col("set_key").alias(c), F.col("shingles").alias(f"{c}_shingles")) for c in "ab")
    shared, both = F.size(F.array_intersect("a_shingles", "b_shingles")), F.size("a_shingles") + F.size("b_shingles")
    return pairs.join(one, "a").join(two, "b").where(100 * shared >= percent * (both - shared)).select("a", "b")


def _labelled(listed: DataFrame, stars: DataFrame) -> DataFrame:
    """The lists whose members aren't all connected yet, with the component of each member."""
    labelled = (listed.join(stars.withColumnRenamed("node", "set_key"), "set_key", "left")
                .withColumn("component", F.coalesce("component", "set_key")))
    still_open = (labelled.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high").select("list"))
    return stored(labelled.join(still_open, "list", "left_semi"), "open-lists")


def _meetings(labelled: DataFrame, turn: int) -> DataFrame:
    """Send every document to one block of one of its lists.

    All documents prefer lists in the same order, drawn anew each turn, so near
    copies mostly choose the same one although each lacks some lists.
    """
    chosen = (labelled.groupBy("set_key", "component")
              .agg(F.min(F.struct(F.xxhash64(F.lit(turn), "list").alias("draw"), "list", "size")).alias("chosen")))
    block = F.pmod(F.xxhash64(F.lit(turn), "set_key"), F.ceil(F.col("chosen.size") / BLOCK)).cast("int")
    return chosen.select("chosen.list", block.alias("block"), F.lit(0).alias("other"), F.lit(True).alias("asks"),
                         "component", "set_key")


def _across(labelled: DataFrame) -> DataFrame:
    """Pair the blocks of each list's odd members with the blocks of all its members.

    Odd members are those outside the list's largest component; every pair
    of members that aren't connected yet holds at least one of them.
    """
    sizes = labelled.groupBy("list", "component").agg(F.count("*").alias("held"))
    largest = sizes.groupBy("list").agg(F.max(F.struct("held", "component")).alias("largest"),
                                        F.sum("held").alias("all"))
    odd = F.col("component") != F.col("largest.component")
    n_all = F.ceil(F.col("all") / BLOCK).cast("int")
    n_odd = F.ceil((F.col("all") - F.col("largest.held")) / BLOCK).cast("int")
    place = F.xxhash64("set_key", "list")
    span = lambda n: F.sequence(F.lit(0), n - 1)
    asked = F.transform(span(n_odd), lambda i: F.struct(i.alias("block"), F.pmod(place, n_all).cast("int").alias("other"),
                                                        F.lit(False).alias("asks")))
    asking = F.transform(span(n_all), lambda i: F.struct(F.pmod(place, n_odd).cast("int").alias("block"), i.alias("other"),
                                                         F.lit(True).alias("asks")))
    return (labelled.join(largest, "list").where("all > largest.held")
            .select("list", "component", "set_key",
                    F.explode(F.when(odd, F.concat(asked, asking)).otherwise(asked)).alias("role"))
            .select("list", "role.*", "component", "set_key"))


@F.pandas_udf(BinaryType())
def _bits(shingles: pd.Series) -> pd.Series:
    """A bitmap in which each shingle flips one bit."""
    return pd.Series([np.packbits(np.bincount(s & (_BITS - 1), minlength=_BITS) & 1).tobytes() for s in shingles])


def _candidates(rows: DataFrame, sketches: DataFrame, percent: int, fewest: bool) -> DataFrame:
    """Pairs of unconnected members of two blocks that their bitmaps don't rule out.

    Two sets differ in at least as many shingles as their bitmaps do in bits.
    With ``fewest``, only the closest pairs that would connect the components
    the block's pairs connect, so at most one per member.
    """

    def pairs(group: pd.DataFrame) -> pd.DataFrame:
        flipped = 1 - 2 * np.unpackbits(np.frombuffer(b"".join(group["bits"]), np.uint8)).reshape(-1, _BITS).astype(np.float32)
        keys, size, component = (group[c].to_numpy() for c in ("set_key", "n", "component"))
        ask = np.flatnonzero(group["asks"])
        differing = (_BITS - flipped[ask] @ flipped.T) / 2
        i, j = np.nonzero(((100 + percent) * differing <= (100 - percent) * (size[ask][:, None] + size[None, :]))
                          & (component[ask][:, None] != component[None, :]))
        if fewest:
            nearest = np.argsort(differing[i, j], kind="stable")
            i, j = i[nearest], j[nearest]
            kept = _spanning(component[ask[i]], component[j])
            i, j = i[kept], j[kept]
        a, b = keys[ask[i]], keys[j]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    return rows.join(sketches, "set_key").groupBy("list", "block", "other").applyInPandas(pairs, "a long, b long")


def _spanning(a: np.ndarray, b: np.ndarray) -> list[int]:
    """The places of the links that connect something the earlier ones don't."""
    forest, kept = Forest(), []
    for place, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        if forest.join(x, y):
            kept.append(place)
    return kept


class Forest:
    """Sets of connected nodes."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def top(self, node: int) -> int:
        parent = self.parent
        while (up := parent.get(node, node)) != node:
            parent[node] = parent.get(up, up)
            node = up
        return node

    def join(self, a: int, b: int) -> bool:
        """Connect two nodes; False if they were connected."""
        a, b = self.top(a), self.top(b)
        self.parent[a] = b
        return a != b


def _verified(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the asking members of each pair of blocks with all others in it."""

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["asks", "n", "set_key"], kind="stable", ignore_index=True)
        return pd.DataFrame(similar_links(group["set_key"].to_numpy(), list(group["shingles"]),
                                          group["asks"].to_numpy(bool), group["component"].to_numpy(), percent),
                            columns=["a", "b"])

    return (rows.join(sets.drop("set_id"), "set_key").groupBy("list", "block", "other")
            .applyInPandas(links, "a long, b long"))


def similar_links(keys: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, component: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs of a block connect, at most one per member.

    Shared shingles of all pairs are one product of 0/1 matrices, summed over
    slices of the shingles so that memory stays bounded for long texts.
    """
    size = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    ask = np.flatnonzero(asks)
    shared = np.zeros((len(ask), len(sets)), np.float32)
    for lo in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [lo, lo + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[a:b], column[a:b] - lo] = 1
        shared += held[ask] @ held.T
    union = size[ask][:, None] + size[None, :] - shared
    close = (100 * shared.astype(np.float64) >= percent * union.astype(np.float64))
    i, j = np.nonzero(close)
    a, b = keys[ask[i]], keys[j]
    kept = _spanning(a, b)
    return list(zip(a[kept].tolist(), b[kept].tolist()))
