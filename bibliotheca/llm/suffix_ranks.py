"""A full-text index of words (FM-index) that finds those one letter away from many others at once.

The text is every word backwards, each behind a delimiter of its own, so that
taking one more letter of a word from the left narrows an interval of suffix
ranks. For the other direction, index the words turned around.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes of a text begin, in their order, by doubling the length that is compared."""
    _, rank = np.unique(text, return_inverse=True)
    n, width = len(text), 1
    while True:
        behind = np.zeros(n, np.int64)
        behind[:-width] = rank[width:] + 1
        key = rank * np.int64(n + 1) + behind
        order = np.argsort(key, kind="stable")
        new = np.append(True, key[order[1:]] != key[order[:-1]])
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        width *= 2
        if new.all() or width >= n:
            return order


class SuffixRanks:
    """The index of distinct words, given as code points one after another and the length of each."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray) -> None:
        self.words = len(lengths)
        ends = np.cumsum(lengths + 1)
        text = np.zeros(int(ends[-1]), np.int64)
        inside = np.ones(len(text), bool)
        inside[ends - 1] = False
        word = np.repeat(np.arange(self.words), lengths)
        first = np.cumsum(lengths) - lengths
        text[inside] = letters[first[word] + lengths[word] - 1 - (np.arange(len(letters)) - first[word])]
        # letters come after all delimiters, and each delimiter after those of earlier words
        self.symbols, found = np.unique(text[inside], return_inverse=True)
        ranked = np.empty(len(text), np.int64)
        ranked[ends - 1] = np.arange(self.words)
        ranked[inside] = self.words + found
        order = suffix_order(ranked)
        symbol = np.zeros(len(text), np.int64)
        symbol[inside] = found + 1
        self.before = symbol[order - 1]  # what stands before each suffix, 0 for a delimiter
        self.n = len(text) + 1
        by_symbol = np.argsort(self.before, kind="stable")
        self.places = self.before[by_symbol] * self.n + by_symbol
        complete = by_symbol[:self.words]  # suffixes that are whole words
        self.complete, self.word = complete, np.searchsorted(ends - 1, order[complete], "left")

    def coded(self, letters: np.ndarray) -> np.ndarray:
        """Letters as symbols of this index; -1 for those it doesn't hold."""
        at = np.minimum(np.searchsorted(self.symbols, letters), len(self.symbols) - 1)
        return np.where(self.symbols[at] == letters, at + 1, -1)

    def narrowed(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter. They are empty (low = high) where no word goes on so."""
        found = symbol > 0
        base = np.where(found, symbol, 0) * self.n
        low = np.searchsorted(self.places, base + low)
        return low, np.where(found, np.searchsorted(self.places, base + high), low)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that goes on from each interval: ``(interval, symbol)``.

        Equal intervals are looked at once, and different ones of the same
        depth don't overlap, so this takes one step per indexed word at most.
        """
        lows, first, same = np.unique(low, return_index=True, return_inverse=True)
        width = high[first] - lows
        of = np.repeat(np.arange(len(lows)), width)
        rows = np.arange(len(of)) - np.repeat(np.cumsum(width) - width, width) + lows[of]
        pairs = np.unique(of * self.n + self.before[rows])
        pairs = pairs[pairs % self.n > 0]
        begin = np.searchsorted(pairs, np.arange(len(lows) + 1) * self.n)
        count = np.diff(begin)[same]
        interval = np.repeat(np.arange(len(low)), count)
        at = np.arange(len(interval)) - np.repeat(np.cumsum(count) - count, count) + begin[same][interval]
        return interval, pairs[at] % self.n

    def one_error(self, letters: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(asked word, indexed word)`` that differ by one inserted, deleted or replaced letter.

        The first ``exact`` letters of each asked word match as they are; the
        error lies behind them. Every pair comes once.
        """
        code, first = np.append(self.coded(letters), -1), np.cumsum(lengths) - lengths
        ask = np.flatnonzero(lengths >= exact)
        low, high = np.zeros(len(ask), np.int64), np.full(len(ask), self.words)
        none = np.empty(0, np.int64)
        wrong = (none, none, none, none)  # asked word, its next letter, interval
        pairs = [(none, none)]
        depth = 0
        while len(ask) or len(wrong[0]):
            free = np.flatnonzero(depth >= exact[ask])
            a, lo, hi = ask[free], low[free], high[free]
            inside = depth < lengths[a]
            here = np.where(inside, code[np.minimum(first[a] + depth, len(letters))], -2)
            interval, symbol = self.branches(lo, hi)
            other = np.flatnonzero(symbol != here[interval])
            interval = interval[other]
            below = self.narrowed(lo[interval], hi[interval], symbol[other])
            replaced = inside[interval]
            # in a run of equal letters, any one that is left out gives the same word
            left_out = np.flatnonzero(inside & ((depth == exact[a]) | (here != code[first[a] + depth - 1]) | (here == -1)))
            new = [(a[interval], np.full(len(interval), depth), *below),
                   (a[interval][replaced], np.full(int(replaced.sum()), depth + 1), below[0][replaced], below[1][replaced]),
                   (a[left_out], np.full(len(left_out), depth + 1), lo[left_out], hi[left_out])]
            wrong = tuple(np.concatenate(x) for x in zip(wrong, *new))
            done = wrong[1] == lengths[wrong[0]]
            pairs.append(self._complete(*(x[done] for x in wrong)))
            word, at, lo, hi = (x[~done] for x in wrong)
            lo, hi = self.narrowed(lo, hi, code[first[word] + at])
            alive = lo < hi
            wrong = word[alive], at[alive] + 1, lo[alive], hi[alive]
            going = depth < lengths[ask]
            ask, low, high = ask[going], low[going], high[going]
            low, high = self.narrowed(low, high, code[first[ask] + depth])
            alive = low < high
            ask, low, high, depth = ask[alive], low[alive], high[alive], depth + 1
        return tuple(np.concatenate(x) for x in zip(*pairs))

    def _complete(self, ask: np.ndarray, _: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word that ends in each interval, if one does."""
        at = np.minimum(np.searchsorted(self.complete, low), self.words - 1)
        found = (self.complete[at] >= low) & (self.complete[at] < high)
        return ask[found], self.word[at[found]]
