"""Vectorised 64-bit hashes of words, word runs and byte strings.

Arrow hands a batch of texts over as one UTF-8 buffer. These helpers find the
words of all texts in that buffer at once with NumPy, so a batch costs a few
array passes instead of a Python loop over its words. Equal words always get
equal hashes; different ones collide with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of the hash base, kept between batches."""
    global _POWERS
    if len(_POWERS) < count:
        grown = np.full(max(count, 1 << 16), _BASE)
        grown[0] = 1
        _POWERS = np.multiply.accumulate(grown)
    return _POWERS[:count]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its ``len + 1`` offsets; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one long text."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in reading order, and each text's range as ``len + 1`` offsets.

    A word is a longest run of bytes outside ``separators``; A-Z count as a-z.
    """
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    begins = word[1:] & ~word[:-1]
    ends = word[:-1] & ~word[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    joined = cuts[word[cuts] & word[cuts + 1]]  # one text ends and the next begins inside a run
    begins[joined] = True
    ends[joined] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # Weights count down, so that a word's sum needs only a multiplication to be placed alike.
    scale = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * scale[:len(data)], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * scale[len(data) - starts]
    # All words now carry the factor base**len(data); take it out to compare batches.
    hashes *= np.uint64(pow(int(_BASE), -len(data), 1 << 64))
    return mix(hashes), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words, from each possible first word."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * _BASE + words[i:i + count]
    return mix(total)
