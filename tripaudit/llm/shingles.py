"""Sets of word shingles as sorted 64-bit hashes, and their one-permutation signatures."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes that separate words; words are everything between them.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Text is hashed in stretches of about so many bytes, which bounds the working memory.
STRETCH = 1 << 20

BINS, BANDS = 256, 32
_STEP = 0x9E3779B97F4A7C15  # odd, 2**64 over the golden ratio
_ODD = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit words over all bits."""
    for shift, odd in ((30, _ODD[0]), (27, _ODD[1])):
        x = (x ^ (x >> np.uint64(shift))) * odd
    return x ^ (x >> np.uint64(31))


def _numbers(n: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random 64-bit words, the same on every worker."""
    return _mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed)) * np.uint64(_STEP))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random word for each byte, zero for white space; and which bytes are word bytes."""
    values, word = _numbers(256, 1), np.ones(256, bool)
    word[list(WHITE_SPACE)] = False
    values[~word] = 0
    return values, word


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x5851F42D4C957F2D, np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z counting as a-z."""
    data = text.encode("utf-8", "replace").lower()
    values, word = _tables()
    out, at = [], 0
    while at < len(data):
        end = at + STRETCH
        if end < len(data):  # up to the next white space
            end = min((i for c in WHITE_SPACE if (i := data.find(c, end)) >= 0), default=len(data))
        part = np.frombuffer(data[at:end], np.uint8)
        at = end
        inside = word[part]
        edge = np.diff(inside, prepend=False, append=False)
        bounds = np.flatnonzero(edge)
        starts, sizes = bounds[::2], bounds[1::2] - bounds[::2]
        if len(starts):
            # Each byte is weighted by its place in its own word; white space weighs nothing.
            first = starts[0]
            place = np.arange(first, len(part)) - np.repeat(
                starts, np.diff(starts, append=len(part)))
            powers = _powers(1 << int(place.max() + 1).bit_length())
            weighted = values[part[first:]] * powers[place]
            out.append(_mix(np.add.reduceat(weighted, starts - first) + sizes.astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        total = _mix(total + words[i:i + n] + np.uint64(i + 1))
    return np.unique(total)


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For each bin, a random order of all bins, as ranks."""
    return _numbers(BINS * BINS, 7).reshape(BINS, BINS)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the ``BANDS`` buckets of a non-empty shingle set.

    One permutation: the hash's top byte is its bin and the least hash of each
    bin its value. An empty bin borrows from the bin that comes first in its
    own random order among those that are filled, so sets of any size keep the
    property that two values agree as often as the sets overlap.
    """
    width = np.uint64(2 ** 64 // BINS)
    edges = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) * width)
    filled = np.diff(edges, append=len(shingles)) > 0
    values = shingles[np.minimum(edges, len(shingles) - 1)]
    if not filled.all():
        full = np.flatnonzero(filled)
        values[~filled] = values[full[_lenders()[~filled][:, full].argmin(1)]]
    rows = _mix(values + _numbers(BINS, 3)).reshape(BANDS, -1)
    return _mix(rows.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
