"""A compressed full-text index over word sequences, searched for many passages at once.

The index is the last column of the sorted suffixes, stored in a wavelet tree: one bit
vector per binary digit of a word's number.  Backward search extends a match by one word
to the left with two rank queries per digit.  All passages advance together, so each step
is a few numpy operations.
"""

from __future__ import annotations

import numpy as np

#: No word; ends every passage and never matches.
END = 0
#: Where no document has a window.
NO_OWNER = np.iinfo(np.int64).max


class BitVector:
    """Packed bits with a running count per 64 of them."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words)[:-1], out=self.before[1:])
        self.ones = int(bits.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` bits are set."""
        block, inside = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[block] & ((np.uint64(1) << inside) - np.uint64(1))
        return self.before[block] + np.bitwise_count(below)


class WaveletTree:
    """Counts of a symbol before a position; each level sorts the symbols by one digit."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for digit in reversed(range(max(1, int(largest).bit_length()))):
            bits = (symbols >> digit & 1).astype(bool)
            self.levels.append((digit, BitVector(bits), len(symbols) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` leads on the last level; differences count ``symbol``."""
        for digit, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where(symbol >> digit & 1, zeros + ones, at - ones)
        return at


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of ``keys``, and equal ranks for equal keys."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.concatenate([[0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])
    return ranks


class PassageIndex:
    """Passages that can be searched for windows of ``window`` words.

    ``words`` holds the passages, each followed by END, and ``owners`` the document of each
    position.  Suffixes are sorted by more words than a window has, which is all that a
    search for windows needs.
    """

    def __init__(self, words: np.ndarray, owners: np.ndarray, window: int):
        self.window = window
        self.vocabulary, symbols = np.unique(words, return_inverse=True)
        ranks, length, shorter = symbols.astype(np.int64), 1, None
        while length < window:
            shorter = ranks
            ranks = _ranks(self._pairs(ranks, length))
            length *= 2
        order = np.argsort(ranks)
        self.tree = WaveletTree(symbols[order - 1], len(self.vocabulary) - 1)
        # A symbol's block among the sorted suffixes, and where its counts start in the tree.
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        every = np.arange(len(self.vocabulary))
        self.base = self.tree.place(every, np.zeros(len(every), np.int64))
        # Suffixes that share one word less than a window has, and those that share a window.
        self.low, self.high = self._groups(self._pairs(shorter, window - 1 - length // 2)[order])
        starts = np.unique(self._groups(self._pairs(shorter, window - length // 2)[order])[0])
        self.earliest = np.full(len(order), NO_OWNER)
        self.earliest[starts] = np.minimum.reduceat(owners[order], starts)

    @staticmethod
    def _pairs(ranks: np.ndarray, apart: int) -> np.ndarray:
        """One number for the ranks at each position and ``apart`` words after it."""
        later = np.zeros_like(ranks)
        later[: len(ranks) - apart] = ranks[apart:]
        return ranks * (int(ranks.max()) + 1) + later

    @staticmethod
    def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each sorted suffix, where the suffixes with the same key begin and end."""
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        return starts[group], np.append(starts[1:], len(keys))[group]

    def earliest_owners(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each position of some passages, the smallest owner of the window that starts there.

        ``ends`` are the positions of the END behind each passage in ``words``.  Where no whole
        window matches, the result is NO_OWNER.  A passage is read from its end.  Its longest
        match so far is extended to the left; it loses its last word once it is as long as a
        window, or where the longer match does not exist.
        """
        symbols = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = (self.vocabulary[symbols] == words) & (words != END)
        found = np.full(len(words), NO_OWNER)
        starts, at = np.append(0, ends[:-1] + 1), ends - 1
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.earliest))
        matched = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(at >= starts)
        while len(active):
            full = active[matched[active] == self.window]
            low[full], high[full] = self.low[low[full]], self.high[low[full]]
            matched[full] -= 1
            own = at[active]
            symbol = symbols[own]
            block = self.first[symbol] - self.base[symbol]
            low[active] = block + self.tree.place(symbol, low[active])
            high[active] = block + self.tree.place(symbol, high[active])
            longer = known[own] & (low[active] < high[active])
            matched[active] += 1
            lost = active[~longer]
            # Search again from one word before the end of the match that could not be extended.
            at[lost] += np.maximum(matched[lost] - 2, -1)
            low[lost], high[lost], matched[lost] = 0, len(self.earliest), 0
            active = active[longer]
            full = active[matched[active] == self.window]
            found[at[full]] = self.earliest[low[full]]
            at[active] -= 1
            active = np.flatnonzero(at >= starts)
        return found
