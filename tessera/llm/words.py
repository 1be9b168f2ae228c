"""Texts of Arrow columns cut into words on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, about; a longer text is handled alone.
SLICE = 4 << 20


def _bytes_of(*parts: range | tuple) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for part in parts:
        chosen[list(part)] = True
    return chosen


#: Bytes of words between ASCII white space.
BETWEEN_SPACES = ~_bytes_of((0x20,), range(0x09, 0x0E))
#: ASCII letters and digits, and every byte of characters outside ASCII.
LETTERS_AND_DIGITS = _bytes_of(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last one ends."""
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    length = int(bounds[-1] - bounds[0])
    block = np.frombuffer(data, np.uint8, length, int(bounds[0])) if length else np.empty(0, np.uint8)
    return block, bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts take about ``most`` bytes together."""
    bounds = _text_bytes(batch[column])[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, letters: np.ndarray, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order, and the number of the first word of each text and of the end.

    A word is a maximal stretch of bytes chosen by ``letters``; ``lower`` reads
    A-Z as a-z.  Null and empty texts have no words.
    """
    block, bounds = _text_bytes(texts)
    inside = letters[block]
    cut = np.ones(len(block) + 1, bool)  # no word goes on from the byte before
    cut[1:-1] = ~inside[:-1]
    cut[bounds] = True
    starts = np.flatnonzero(inside & cut[:-1])
    cut[:-1] |= ~inside
    ends = np.flatnonzero(inside & cut[1:]) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    kept = block[inside]
    if lower:
        kept = _LOWER[kept]
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept))
    return np.searchsorted(starts, bounds), words
