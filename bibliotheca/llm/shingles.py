"""Documents as sets of hashed word shingles."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from bibliotheca.llm.words import sequence_hashes, word_hashes

WORDS = 5


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each row's runs of ``words`` words.

    A text with fewer words is one shingle as a whole; one without words, or a
    NULL one, has none.
    """
    hashes, bounds = word_hashes(texts)
    runs = sequence_hashes(hashes, words)
    sets = []
    for lo, hi in zip(bounds, bounds[1:]):
        if hi - lo >= words:
            sets.append(np.unique(runs[lo:hi - words + 1]))
        else:
            sets.append(sequence_hashes(hashes[lo:hi], hi - lo) if hi > lo else runs[:0])
    return sets


def set_digest(shingles: np.ndarray) -> bytes:
    """A 16-byte digest that only equal sets share."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
