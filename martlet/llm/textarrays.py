"""Whole Arrow text columns as byte arrays: words, their hashes and shingles, without a Python object per word.

The functions run inside Spark tasks. They work on slices of a batch of a few
megabytes, so that memory stays small however large the batch is; one text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one slice of a batch holds, unless a single text is longer.
SLICE_BYTES = 4 << 20
#: Bytes that are hashed at once.
HASH_BLOCK = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte, and the same with A-Z read as a-z.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_BYTE_VALUES = BYTE_VALUES[_LOWER]

#: The bytes 9 to 13 and 32 separate words.
SPACE = np.zeros(256, bool)
SPACE[9:14] = SPACE[32] = True

#: Letters are a-z and all bytes of other scripts; everything else becomes a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)

_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of an odd base modulo 2**64, and of its inverse."""
    if len(_tables.get("power", ())) <= n:
        size = max(n + 1, HASH_BLOCK + 4096)
        for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["power"], _tables["inverse"]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts take ``limit`` bytes at most, or a single row."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry at the end). A null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As text_bytes, with Latin letters in lower case and a space for every ASCII character that is no letter."""
    data, offsets = text_bytes(texts)
    data = _LETTERS[data]
    data[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 0x20
    return data, offsets


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of true values that do not cross the border of a text."""
    n = len(inside)
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    firsts, lasts = offsets[:-1], offsets[1:] - 1
    before[firsts[firsts < n]] = False
    after[lasts[lasts >= 0]] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each pair; equal in every process."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASH_BLOCK, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        power, inverse = _powers(high - low)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * inverse[a]
        at = to
    return mix(out)


def words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (runs of bytes other than white space) of all texts in a row, and where each text's words begin (one more entry at the end). lower: read A-Z as a-z."""
    data, offsets = text_bytes(texts)
    starts, ends = runs(~SPACE[data], offsets)
    return hash_runs(data, starts, ends, LOWER_BYTE_VALUES if lower else BYTE_VALUES), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of ``width`` words, and where each text's begin. A text with fewer words has its whole sequence as the only one, one without words has none. They come sorted within a text."""
    counts = np.diff(bounds)
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(hashes) - width + 1)
    values = np.zeros(n, np.uint64)
    for i in range(width):
        values = values * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    values = values[text_of_word[:n] == text_of_word[width - 1 :]] if n else values
    sizes = np.where(counts < width, counts > 0, counts - width + 1)
    at = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(at[-1], np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    full = np.ones(len(out), bool)
    full[at[short]] = False
    out[full] = values
    for t in short.tolist():
        value = int(counts[t])
        for h in hashes[bounds[t] : bounds[t + 1]].tolist():
            value = (value * 0xA0761D6478BD642F + h) & _MASK
        out[at[t]] = value
    out = mix(out)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[at[:-1][sizes > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[at]
