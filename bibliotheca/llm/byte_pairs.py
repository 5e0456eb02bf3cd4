"""Byte-level BPE: texts to token ids and back, with every distinct word encoded once.

Texts are cut into words (with their leading space), as the pattern of
``tiktoken`` rank files asks:

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?other signs|white space

Encoding goes word by word, so a word always gives the same ids. Tasks cut a
few megabytes of text at a time into a *piece*: the distinct words in it, and
for each position the number of its word. A piece's words are packed by shard
and shuffled, so that a word of all pieces meets in one task and is encoded
once; packed ids are joined back to the pieces. There the positions put the
documents together again. A word that half of all texts hold counts once a
piece, whatever its share.

Decoding joins ids with the table of tokens, which the vocabulary bounds.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from bibliotheca.llm.words import pieces, word_hashes

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_PIECE = 4 << 20
_ZSTD = pa.Codec("zstd", 3)


class Vocabulary(NamedTuple):
    """Tokens in the order of their ids, and the kind (letter, digit, white space or other) of every code point."""

    tokens: list[bytes]
    kinds: bytes

    def encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {token: i for i, token in enumerate(self.tokens)}
        return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a rank file: one token a line, in base 64, and its id. Ids run from 0 without gaps."""
    rows = [r.value.split() for r in spark.read.text(path).collect() if r.value.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in rows}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ids in {path} have gaps")
    found = Vocabulary([ranks[i] for i in range(len(ranks))], b"")
    return found._replace(kinds=zlib.compress(_kinds(found).tobytes()))


def _kinds(vocabulary: Vocabulary) -> np.ndarray:
    """Ask the library which characters it takes for letters, digits and white space, since Unicode grows."""
    points = np.array([*range(0xD800), *range(0xE000, 0x110000)], np.uint32)
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        encoding = vocabulary.encoding(pattern)
        found = encoding.decode_bytes(encoding.encode_ordinary(text)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return kinds


def word_starts(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The byte at which each word begins, in UTF-8 texts that lie one after another between ``bounds``."""
    first_bytes = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    n = len(points)
    kind = kinds[points]
    begins = np.zeros(n + 3, bool)  # of a text; so does what lies behind the last one
    begins[np.searchsorted(first_bytes, bounds)] = True
    begins[n:] = True
    starts = begins[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # the last of several white space characters is apart, and a plain space belongs to the word behind it
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~begins[1:n])
    starts[last] = True
    starts[last[points[last] == ord(" ")] + 1] = False
    # an apostrophe that begins a word takes a short ending with it
    quote = np.flatnonzero((points == ord("'")) & starts)
    quote = quote[~begins[quote + 1]]
    after = np.append(points, [0, 0])
    second = np.where(begins[quote + 2], 0, after[quote + 2])
    pair = lambda a, b: (after[quote + 1] == ord(a)) & (second == ord(b))
    length = np.where(np.isin(after[quote + 1], [ord(c) for c in "stmd"]), 1,
                      np.where(pair("r", "e") | pair("v", "e") | pair("l", "l"), 2, 0))
    quote, length = quote[length > 0], length[length > 0]
    starts[quote + 1] = False
    behind = quote + 1 + length
    starts[behind[behind < n]] = True
    return first_bytes[starts]


def _cut(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a binary column as a dictionary array, and the bounds of each row in it."""
    texts = texts.fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    starts = np.append(word_starts(data, bounds, kinds), len(data)).astype(np.int32) if len(data) else np.zeros(1, np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))])
    return words.dictionary_encode(), np.searchsorted(starts, bounds)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 with equal bytes of all side by side, compressed."""
    return _ZSTD.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(_ZSTD.decompress(packed, 4 * n, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def encoded(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
            ids_col: str = "ids") -> DataFrame:
    """Encode every text: one row per input row, with ``id_col`` and the token ids in ``ids_col``.

    NULL and empty texts have no ids. Special tokens are plain text here.
    Rows with the same id stay apart; other columns are left out. ``docs`` is
    read twice and has to give its rows in the same order, as files do; the
    job fails if it doesn't.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    # more machines come with more partitions; each works on its share of the words
    shards, kinds = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), vocabulary.kinds
    ids = (texts.mapInArrow(lambda batches: _words(batches, kinds, shards), "piece long, sum long, shard int, n int, lengths binary, letters binary")
           .repartition("shard")
           .mapInArrow(lambda batches: _encoded_words(batches, vocabulary), "piece long, sum long, shard int, n int, lengths binary, n_ids int, ids binary")
           .groupBy("piece", "sum").agg(F.array_sort(F.collect_list(F.struct("shard", "n", "lengths", "n_ids", "ids"))).alias("shards")))
    return (texts.mapInArrow(lambda batches: _places(batches, kinds, shards), f"piece long, sum long, id array<{id_type}>, n_words array<int>, places binary")
            .join(ids, ["piece", "sum"], "left")
            .mapInArrow(lambda batches: _together(batches, id_col, ids_col), f"`{id_col}` {id_type}, `{ids_col}` array<int>"))


class _Piece(NamedTuple):
    """Some rows, the distinct words of their texts in the order of their shards, and the numbers of the words at all places."""

    names: list[int]
    ids: pa.Array
    words: pa.Array
    shard: np.ndarray
    n_words: np.ndarray
    places: np.ndarray


def _pieces(batches: Iterator[pa.RecordBatch], kinds: bytes, shards: int) -> Iterator[_Piece]:
    table, first = np.frombuffer(zlib.decompress(kinds), np.uint8), TaskContext.get().partitionId() << 32
    for piece, batch in enumerate(pieces(batches, "text", _PIECE), first):
        found, bounds = _cut(batch.column("text"), table)
        hashes, _ = word_hashes(found.dictionary, np.ones(256, bool))
        places = found.indices.to_numpy(zero_copy_only=False)
        contents = hashlib.blake2b(hashes.tobytes() + places.tobytes() + bounds.tobytes(), digest_size=8).digest()
        shard = (hashes % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order), dtype=np.uint32)
        yield _Piece([piece, int.from_bytes(contents, "big", signed=True)], batch.column("id"), found.dictionary.take(pa.array(order)), shard[order],
                     np.diff(bounds), number[places])


def _words(batches: Iterator[pa.RecordBatch], kinds: bytes, shards: int) -> Iterator[pa.RecordBatch]:
    """For each piece and shard, a row with its distinct words."""
    for piece in _pieces(batches, kinds, shards):
        held, begin = np.unique(piece.shard, return_index=True)
        runs = [piece.words.slice(lo, hi - lo) for lo, hi in zip(begin, [*begin[1:], len(piece.shard)])]
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(np.full(len(held), x)) for x in piece.names], pa.array(held), pa.array([len(r) for r in runs], pa.int32()),
             pa.array([_packed(pc.binary_length(r).to_numpy()) for r in runs], pa.binary()),
             pa.array([_ZSTD.compress(b"".join(r.to_pylist()), asbytes=True) for r in runs], pa.binary())],
            ["piece", "sum", "shard", "n", "lengths", "letters"])


def _places(batches: Iterator[pa.RecordBatch], kinds: bytes, shards: int) -> Iterator[pa.RecordBatch]:
    """For each piece, a row with its ids and the numbers of the words of all texts."""
    one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
    for piece in _pieces(batches, kinds, shards):
        yield pa.RecordBatch.from_arrays([*[pa.array([x]) for x in piece.names], one(piece.ids), one(pa.array(piece.n_words, pa.int32())),
                                          pa.array([_packed(piece.places)], pa.binary())], ["piece", "sum", "id", "n_words", "places"])


def _encoded_words(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """The ids of each row's words. A word comes to one task alone, which keeps the ids of those it has seen."""
    encoding = vocabulary.encoding(r"[\s\S]+")  # a word is never cut again
    seen: dict[bytes, bytes] = {}
    for batch in batches:
        out = []
        for row in batch.select(["n", "lengths", "letters"]).to_pylist():
            ends = np.cumsum(_unpacked(row["lengths"], row["n"]), dtype=np.int64).tolist()
            letters = _ZSTD.decompress(row["letters"], ends[-1], asbytes=True)
            ids = []
            for lo, hi in zip([0, *ends], ends):
                if (word := letters[lo:hi]) not in seen:
                    seen[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4").tobytes()
                ids.append(seen[word])
            flat = np.frombuffer(b"".join(ids), "<u4")
            out.append((_packed(np.array([len(x) // 4 for x in ids])), len(flat), _packed(flat)))
        lengths, n_ids, ids = zip(*out)
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("piece", "sum", "shard", "n")], pa.array(lengths, pa.binary()),
                                          pa.array(n_ids, pa.int32()), pa.array(ids, pa.binary())], ["piece", "sum", "shard", "n", "lengths", "n_ids", "ids"])


def _together(batches: Iterator[pa.RecordBatch], id_col: str, ids_col: str) -> Iterator[pa.RecordBatch]:
    """Put the ids of each piece's words at the places of the words."""
    for batch in batches:
        for row in range(len(batch)):
            n_words = batch.column("n_words")[row].values.to_numpy()
            shards = batch.column("shards")[row].as_py() or []
            if n_words.any() and not shards:
                raise ValueError("the texts came in another order when read again; write them to a table first")
            lengths = np.concatenate([np.empty(0, np.int64), *[_unpacked(s["lengths"], s["n"]) for s in shards]])
            ids = np.concatenate([np.empty(0, np.uint32), *[_unpacked(s["ids"], s["n_ids"]) for s in shards]])
            of_word = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids.view(np.int32)))
            places = _unpacked(batch.column("places")[row].as_py(), int(n_words.sum()))
            ends = np.append(0, np.cumsum(lengths[places]))[np.append(0, np.cumsum(n_words))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[row].values, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), of_word.take(pa.array(places)).flatten())],
                [id_col, ids_col])


def token_texts(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for, from the tokens in the order of their ids. NULL lists give none."""
    flat = tokens.take(ids.flatten())
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
    at = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at[ends]), flat.buffers()[2] or pa.py_buffer(b"")])


def decoded(tokens: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """Join every row's ids with the tokens: adds ``bytes_col``, the UTF-8 bytes of the text. NULL ids give no bytes."""
    table, names = vocabulary.tokens, [c for c in tokens.columns if c != bytes_col]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_id = pa.array(table, pa.binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], token_texts(batch.column(ids_col), of_id)], [*names, bytes_col])

    schema = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in names)
    return tokens.select(*names).mapInArrow(joined, f"{schema}, `{bytes_col}` binary")
