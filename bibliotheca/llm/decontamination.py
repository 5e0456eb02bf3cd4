"""Find benchmark items inside documents with a generalised suffix automaton.

The automaton holds every run of words of every item, so one walk over a
document's words tells at each word how long a run ending there is also part
of an item. Runs of ``window`` words or more are contamination; an item with
fewer words counts when it occurs as a whole.

The automaton is built from the items alone. It is sent to the tasks only in
parts of bounded size; a benchmark of several parts takes one pass for each.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from bibliotheca.llm.words import ALPHANUMERIC, pieces, word_hashes
from bibliotheca.session import work_dir

WINDOW = 13
#: Bytes of item text in one automaton (about 300 bytes of memory for each).
PART_BYTES = 1 << 20
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items each window belongs to."""

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW):
        self.window = window
        hashes, bounds = word_hashes(pa.array([text for _, text in items], pa.binary()), ALPHANUMERIC)
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        sequences = [words[lo:hi].tolist() for lo, hi in zip(bounds, bounds[1:])]
        self.shortest = min((min(len(s), window) for s in sequences if s), default=window)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.items: dict[int, set[int]] = defaultdict(set)
        self.whole: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for (item, _), sequence in zip(items, sequences):
            state = 0
            for word in sequence:
                state = self.next[state][word]
                above = state
                while self.length[above] >= window and item not in self.items[above]:
                    self.items[above].add(item)
                    above = self.link[above]
            if 0 < len(sequence) < window:
                self.whole[self._holding(state, len(sequence))].append((len(sequence), item))

    def _new(self, length: int, steps: dict[int, int], link: int) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of ``parent``'s longest run plus ``word``, cut off from longer runs if need be."""
        child = self.next[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._new(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _holding(self, state: int, length: int) -> int:
        """The state on the way up from ``state`` whose runs include the one of ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurring window, and the items such windows belong to."""
        hit, found = np.zeros(len(hashes), bool), set()
        if not len(self.vocabulary) or len(hashes) < self.shortest:
            return hit, found
        word = np.searchsorted(self.vocabulary, hashes)
        word[word == len(self.vocabulary)] = 0
        known = np.flatnonzero(np.diff(self.vocabulary[word] == hashes, prepend=False, append=False))
        for lo, hi in known.reshape(-1, 2):  # no run goes on over a word that no item has
            if hi - lo >= self.shortest:
                self._walk(word[lo:hi].tolist(), int(lo), hit, found)
        return hit, found

    def _walk(self, words: list[int], offset: int, hit: np.ndarray, found: set[int]) -> None:
        state = length = 0
        for end, word in enumerate(words, offset + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= self.window:
                hit[end - self.window:end] = True
                found |= self.items[self._holding(state, self.window)]
            if self.whole:
                above = state
                while above:
                    for size, item in self.whole.get(above, ()):
                        if size <= length:
                            hit[end - size:end] = True
                            found.add(item)
                    above = self.link[above]


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Code-point ranges of the runs of hit words."""
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).reshape(-1, 2)
    at = [m.span() for m in _WORD.finditer(text)]
    place = lambda n: len(text[:n].decode("utf-8", "replace"))
    return [{"start": place(at[lo][0]), "end": place(at[hi - 1][1])} for lo, hi in edges]


def contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, part_bytes: int = PART_BYTES) -> DataFrame:
    """Add what each document shares with the benchmark items.

    Keeps every row and column of ``docs`` and adds a struct ``contamination``:
    ``n_words``, ``n_hit`` (words inside an occurring window), ``items`` (ids of
    the items these windows belong to, ascending) and ``spans`` (code-point
    ranges of the runs of hit words). A NULL or empty text has no words; items
    without words or without an id match nothing. Repeated items count once.
    """
    items = (items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("binary").alias("text"))
             .dropna().distinct())
    parts = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // part_bytes))
    out = docs.drop("contamination", _HIT)
    for part in range(parts):
        if part:
            folder = work_dir(docs.sparkSession, "contamination")
            out.write.parquet(folder)
            out = docs.sparkSession.read.parquet(folder)
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        out = _matched(out, ItemAutomaton(sorted(map(tuple, chosen.collect())), window), text_col)
    return out.drop(_HIT)


def _matched(docs: DataFrame, automaton: ItemAutomaton, text_col: str) -> DataFrame:
    """Walk over every text, adding to what other parts of the items have found."""
    sent = docs.sparkSession.sparkContext.broadcast(automaton)
    earlier = _HIT in docs.columns

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col):
            texts = batch.column(text_col).cast(pa.binary())
            hashes, bounds = word_hashes(texts, ALPHANUMERIC)
            found, hits = [], []
            for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
                hit, items = sent.value.hits(hashes[lo:hi])
                if earlier:
                    hit |= np.unpackbits(np.frombuffer(batch.column(_HIT)[i].as_py(), np.uint8), count=hi - lo).astype(bool)
                    items |= set(batch.column("contamination")[i].as_py()["items"])
                found.append({"n_words": int(hi - lo), "n_hit": int(hit.sum()), "items": sorted(items),
                              "spans": _spans(texts[i].as_py(), hit) if hit.any() else []})
                hits.append(np.packbits(hit).tobytes())
            columns = [batch.column(c) for c in names] + [pa.array(found, _ARROW_FOUND), pa.array(hits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "contamination", _HIT])

    kept = docs.drop("contamination", _HIT)
    names = kept.columns
    schema = StructType([*kept.schema.fields, *_FOUND.fields])
    return docs.mapInArrow(walk, schema)


_HIT = "_hit_words"
_SPAN = StructType().add("start", LongType()).add("end", LongType())
_FOUND = (StructType()
          .add("contamination", StructType().add("n_words", LongType()).add("n_hit", LongType())
               .add("items", ArrayType(LongType())).add("spans", ArrayType(_SPAN)))
          .add(_HIT, BinaryType()))
_ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
