"""64-bit hashes of words and of runs of words, computed on whole arrays of bytes."""

from __future__ import annotations

import re

import numpy as np

#: Bytes hashed at a time; longer texts are cut at white space.
BLOCK = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


_lower = np.arange(256)
_lower[ord("A"):ord("Z") + 1] += 32
_BYTE = mix(_lower.astype(np.uint64) + np.uint64(1 << 32))
_POSITION = _weights(256)


def _hash_block(block: np.ndarray) -> np.ndarray:
    letters = np.flatnonzero(~_IS_SPACE[block])
    if not len(letters):
        return np.empty(0, np.uint64)
    starts = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    longest = int(lengths.max())
    weights = _POSITION if longest <= len(_POSITION) else _weights(longest)
    sums = np.add.reduceat(_BYTE[block[letters]] * weights[place], starts)
    return mix(sums + lengths.astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text, A-Z read as a-z; words end at ASCII white space."""
    parts, start = [], 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text):
            cut = _SPACE.search(text, end)
            end = cut.start() if cut else len(text)
        parts.append(_hash_block(np.frombuffer(text, np.uint8, min(end, len(text)) - start, start)))
        start = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words in order; a shorter text is one run."""
    if not len(words):
        return words
    width = min(size, len(words))
    weights = _weights(size)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += words[i:len(words) - width + 1 + i] * weights[i]
    return mix(total)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, ascending by hash."""
    return np.unique(runs(word_hashes(text), size))
