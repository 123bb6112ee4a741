"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is hashed as a polynomial of random byte values with wrapping 64-bit
arithmetic.  Running sums over a whole buffer give the hashes of all its words
together, so the cost does not depend on the number of texts or words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

#: Bytes that are hashed at a time; bounds the memory for texts of any length.
SEGMENT = 1 << 20
SHINGLE_WORDS = 5

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(SEGMENT + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_PLACES = np.random.default_rng(21).integers(1, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segment_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words in at most SEGMENT bytes; words end at ``breaks`` too."""
    in_word = ~_SPACES[data]
    starts, ends = in_word.copy(), in_word.copy()
    starts[1:] &= ~in_word[:-1]
    ends[:-1] &= ~in_word[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    starts[breaks] = in_word[breaks]
    ends[breaks - 1] = in_word[breaks - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.cumsum(_BYTE_VALUES[data] * _POWERS[: len(data)], dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    return (sums[last] - before) * _INVERSES[first], first


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, cut into segments between words."""
    hashes, at = [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_SPACES[data[at:end]])
            if len(spaces):
                end = at + int(spaces[-1]) + 1
            else:  # one word fills the segment
                while end < len(data) and not _SPACES[data[end]]:
                    end += 1
                digest = hashlib.blake2b(data[at:end].tobytes().lower(), digest_size=8).digest()
                hashes.append(np.frombuffer(digest, np.uint64))
                at = end
                continue
        hashes.append(_segment_words(data[at:end], np.empty(0, np.int64))[0])
        at = end
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


def _word_groups(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of consecutive texts, and the number of words in each of these texts."""
    text, last = 0, len(offsets) - 1
    while text < last:
        start = offsets[text]
        end = max(text + 1, int(np.searchsorted(offsets, start + SEGMENT, "right")) - 1)
        part = data[start : offsets[end]]
        if len(part) > SEGMENT:
            words = _long_text_words(part)
            yield words, np.array([len(words)])
        else:
            breaks = offsets[text : end + 1] - start
            words, first = _segment_words(part, breaks) if len(part) else (np.empty(0, np.uint64),) * 2
            yield words, np.diff(np.searchsorted(first, breaks))
        text = end


def shingle_groups(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of consecutive texts, and the number of shingles of each text.

    Words are lower-cased in A-Z.  A text of fewer than five words has one shingle, all
    its words; a text without words has none.  Repeated shingles are repeated here.
    """
    for words, counts in _word_groups(data, offsets):
        ends = np.cumsum(counts)
        starts = ends - counts
        if len(words) >= SHINGLE_WORDS:
            size = len(words) - SHINGLE_WORDS + 1
            windows = sum(words[i : i + size] * _PLACES[i] for i in range(SHINGLE_WORDS))
        else:
            windows = np.empty(0, np.uint64)
        full = np.maximum(counts - SHINGLE_WORDS + 1, 0)
        short = (counts > 0) & (full == 0)
        sizes = full + short
        out = np.empty(int(sizes.sum()), np.uint64)
        at = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(counts)), full)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
        out[at[owner] + inside] = windows[starts[owner] + inside]
        for i in np.flatnonzero(short):
            own = words[starts[i] : ends[i]]
            out[at[i]] = (own * _PLACES[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        yield mixed(out), sizes


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for shingles, sizes in shingle_groups(data, offsets):
        at = np.cumsum(sizes)
        for end, size in zip(at.tolist(), sizes.tolist()):
            yield np.unique(shingles[end - size : end])
