"""Word hashing over whole Arrow batches, without a Python object per word.

A word's 64-bit hash depends only on its bytes with A-Z lower-cased. Hashes of
different words collide with a chance of about ``n * n / 2**65`` for ``n``
distinct words, which is what the operators built on them rely on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STEP = 1 << 17
BASE = 0x9E3779B97F4A7C15


def _byte_class(separators: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _byte_class(" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _byte_class("".join(
    chr(c) for c in range(128) if not (chr(c).isascii() and chr(c).isalnum())))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: int) -> np.ndarray:
    out = np.full(STEP, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)[_LOWER]
_POWER, _INVERSE = _powers(BASE), _powers(pow(BASE, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a binary UTF-8 column.

    Returns the hashes of all rows one after another, and the bounds of each
    row in them (one more than rows). NULL rows have no words. Memory beyond
    the result is a fixed window, however long a text is.
    """
    if texts.null_count:
        texts = texts.fill_null(b"")
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    hashes, starts, open_length = [], [], 0
    for lo in range(bounds[0], bounds[-1], STEP):
        part = data[lo:min(lo + STEP, bounds[-1])]
        inside = word_bytes[_LOWER[part]]
        cut = np.zeros(len(part) + 1, bool)
        cut[bounds[np.searchsorted(bounds, lo):np.searchsorted(bounds, lo + len(part), "right")] - lo] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | cut[1:-1]
        last[:-1] &= ~inside[1:] | cut[1:-1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * _POWER[:len(part)], out=total[1:])
        found = (total[end] - total[begin]) * _INVERSE[begin]
        joined = open_length and len(begin) and begin[0] == 0 and not cut[0]
        length = int(end[-1] - begin[-1]) if len(begin) else 0
        if joined:  # the window's first word goes on from the window before
            hashes[-1][-1] = (int(hashes[-1][-1]) + int(found[0]) * pow(BASE, open_length, 2**64)) % 2**64
            length += open_length * (len(begin) == 1)
            found, begin = found[1:], begin[1:]
        open_length = length if len(end) and end[-1] == len(part) else 0
        if len(found):
            hashes.append(found)
            starts.append(begin + lo)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), bounds)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive words (none if there are fewer)."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    h = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        h = h * np.uint64(BASE) + words[i:len(words) - n + 1 + i]
    return mix(h)


def pieces(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``size`` bytes (1 to 50,000 rows)."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths + size // 50_000 + 1, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(lengths)]
        for lo, hi in zip(edges, edges[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)
