"""Benchmark items inside training documents, with some words changed.

Long items are searched for in parts of about PART_WORDS words: if no more than a
fifth of an item's words changed, the same holds for one of its parts at least.
Every stretch of a document that is as long as a part is a window. Near the end of
a document, windows may run past it by as many words as a part may lose. A window with
too few pairs or triples of words that occur in a part of its length is passed
over; no match is lost by it, as an edit costs a part two pairs and three triples
at most.
The others go through random walks that repeat some words: two texts at a small
edit distance then agree at most positions of their walks. Words sampled from
these positions are the keys under which windows meet items. An alignment of
each such pair gives the exact edit distance in words, which decides.

Words are runs of letters without case, so punctuation and layout don't count.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.selection import restricted
from martlet.llm.textarrays import hash_runs, letters, mix, runs, slices, text_bytes

#: Items searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Walks of two texts drift apart with every word that is inserted or removed, so parts are kept short.
PART_WORDS = 20
#: Independent walks, samples from each, and positions in a sample. With a fifth of the words changed, a window still meets its part in some sample with a probability over 0.99.
WALKS, SAMPLES, POSITIONS = 4, 10, 3
_RUN_BITS = 20
#: Bytes of text searched at once. The windows of a byte take dozens of bytes.
SLICE = 2 << 20


@dataclass
class ItemIndex:
    """Items of one pass: their ids and words, their parts (item, first word), the keys of the parts' samples by length, and which runs of words occur in parts of some length."""

    tolerance: float
    ids: list[int] = field(default_factory=list)
    words: list[np.ndarray] = field(default_factory=list)
    parts: list[tuple[int, int]] = field(default_factory=list)
    keys: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    runs: dict[int, np.ndarray] = field(default_factory=lambda: {n: np.zeros(1 << _RUN_BITS, np.uint64) for n in (2, 3)})

    def edits(self, length: int) -> int:
        return int(self.tolerance * length)


def _runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """A table entry for each ``n`` words in a row."""
    size = max(0, len(hashes) - n + 1)
    value = np.zeros(size, np.uint64)
    for i in range(n):
        value = value * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
    return (mix(value) >> np.uint64(64 - _RUN_BITS)).astype(np.int64)


def _length_bit(length: int) -> np.uint64:
    return np.uint64(1) << np.uint64(length % 64)


def sample_keys(windows: np.ndarray) -> np.ndarray:
    """WALKS * SAMPLES keys for each row of word hashes.

    A walk reads a word at each step and moves on or stays, as a random
    function of the step and the word says. Past the end it reads 0.
    """
    n, length = windows.shape
    padded = np.concatenate([windows, np.zeros((n, 1), np.uint64)], 1)
    rows, steps = np.arange(n), 2 * length
    rng = np.random.default_rng(length)
    keys = np.empty((n, WALKS * SAMPLES), np.uint64)
    for walk in range(WALKS):
        at, read = np.zeros(n, np.int64), np.empty((steps, n), np.uint64)
        coins = rng.integers(1, 1 << 63, steps, dtype=np.uint64)
        for step in range(steps):
            read[step] = padded[rows, at]
            at = np.minimum(at + (mix(read[step] ^ coins[step]) & np.uint64(1)).astype(np.int64), length)
        for sample in range(SAMPLES):
            key = np.full(n, walk * SAMPLES + sample + 1, np.uint64)
            # The first half of a walk rarely lies past the end of the text.
            for position in rng.integers(0, steps - length // 4, POSITIONS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + read[position])
            keys[:, walk * SAMPLES + sample] = key
    return keys


def _text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = letters(texts)
    starts, ends = runs(data != 32, offsets)
    return hash_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def index_items(ids: list[int], texts: list[str | None], tolerance: float) -> ItemIndex:
    """The index of one pass. Items without words are left out; of items with the same words, all are found."""
    index = ItemIndex(tolerance)
    hashes, _, _, bounds = _text_words(pa.array(texts, pa.string()))
    by_length = defaultdict(list)
    for i, a, b in zip(ids, bounds[:-1].tolist(), bounds[1:].tolist()):
        if b == a:
            continue
        n = max(1, (b - a + PART_WORDS // 2) // PART_WORDS)
        cuts = [a + (b - a) * k // n for k in range(n + 1)]
        for low, high in zip(cuts, cuts[1:]):
            by_length[high - low].append((len(index.parts), hashes[low:high]))
            index.parts.append((len(index.ids), low - a))
        index.ids.append(i)
        index.words.append(hashes[a:b])
    for length, own in by_length.items():
        numbers, words = zip(*own)
        for n, known in index.runs.items():
            for part in words:
                known[_runs_of(part, n)] |= _length_bit(length)
        keys = sample_keys(np.stack(words)).ravel()
        order = np.argsort(keys, kind="stable")
        index.keys[length] = keys[order], np.repeat(numbers, WALKS * SAMPLES)[order]
    return index


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``text``, and where that begins and ends."""
    n = len(text)
    place = np.arange(n + 1)
    # Cost and start travel together; of equal costs, the latest start wins.
    scale = n + 1
    row = scale - 1 - place
    for i, word in enumerate(item):
        diagonal = row[:-1] + np.where(text == word, 0, scale)
        now = np.concatenate([[(i + 1) * scale + scale - 1], np.minimum(diagonal, row[1:] + scale)])
        row = np.minimum.accumulate(now - place * scale) + place * scale
    end = int(np.argmin(row))
    return int(row[end]) // scale, scale - 1 - int(row[end]) % scale, end


def find_in_texts(texts: pa.Array, index: ItemIndex) -> list[tuple[int, int, int, int, int]]:
    """Matches (row, item, first byte, end byte, edits) in whole texts. Of matches of an item that overlap, the best one counts."""
    hashes, starts, ends, bounds = _text_words(texts)
    if not len(hashes):
        return []
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(bounds))
    bits = {n: table[_runs_of(hashes, n)] for n, table in index.runs.items()}
    summed = lambda values: np.concatenate([[0], np.cumsum(values != 0, dtype=np.int32)])
    known = {n: summed(b) for n, b in bits.items()}
    found: dict[tuple[int, int], list[int]] = defaultdict(list)
    for length, (keys, parts) in index.keys.items():
        n = max(0, len(hashes) - length + 1)
        at = np.arange(n)
        # These run past the end of their text, by no more words than an item may lose. The walk reads 0 there.
        late = (bounds[1:, None] - np.arange(length - index.edits(length), length)).ravel()
        stops = np.repeat(bounds[1:], index.edits(length))
        inside_text = late >= np.repeat(bounds[:-1], index.edits(length))
        late, stops = late[inside_text], stops[inside_text]
        for size in (3, 2):
            inside = length - size + 1  # so many runs of this size lie in a window
            needed = inside - size * index.edits(length)
            if needed > 0:
                at = np.flatnonzero(known[size][inside:][:n] - known[size][:n] >= needed)
                # Removed words cost an item no more runs than other edits, so the same number must lie before the end.
                whole = stops - late >= size
                late, stops = late[whole], stops[whole]
                enough = known[size][stops - size + 1] - known[size][late] >= needed
                late, stops = late[enough], stops[enough]
                if len(at) or len(late):
                    own = summed(bits[size] & _length_bit(length))
                    at = at[own[at + inside] - own[at] >= needed]
                    enough = own[stops - size + 1] - own[late] >= needed
                    late, stops = late[enough], stops[enough]
                break
        at = at[text_of_word[at] == text_of_word[at + length - 1]]
        at, stops = np.concatenate([at, late]), np.concatenate([at + length, stops])
        for some, stop in zip(np.array_split(at, len(at) // 20_000 + 1), np.array_split(stops, len(at) // 20_000 + 1)):
            word = some[:, None] + np.arange(length)
            own = sample_keys(np.where(word < stop[:, None], hashes[np.minimum(word, len(hashes) - 1)], np.uint64(0)))
            first, last = np.searchsorted(keys, own.ravel(), "left"), np.searchsorted(keys, own.ravel(), "right")
            hit = np.flatnonzero(last > first)
            count = (last - first)[hit]
            part = parts[np.repeat(first[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            window = np.repeat(some[hit // own.shape[1]], count)
            for w, p in np.unique(np.stack([window, part], 1), axis=0).tolist():
                i, offset = index.parts[p]
                found[int(text_of_word[w]), i].append(w - offset)  # where the item would begin
    out = []
    for (row, i), windows in sorted(found.items()):
        length, most = len(index.words[i]), index.edits(len(index.words[i]))
        windows = np.unique(windows)
        cuts = np.flatnonzero(np.diff(windows) > most) + 1
        places = []
        for near in np.split(windows, cuts):
            low, high = max(int(bounds[row]), int(near[0]) - most), min(int(bounds[row + 1]), int(near[-1]) + length + most)
            if high > low:
                edits, first, last = align(index.words[i], hashes[low:high])
                if edits <= most and last > first:
                    places.append((edits, low + first, low + last))
        taken: list[tuple[int, int]] = []
        for edits, first, last in sorted(places):
            at = bisect(taken, (first, last))
            if (at == 0 or taken[at - 1][1] <= first) and (at == len(taken) or taken[at][0] >= last):
                taken.insert(at, (first, last))
                out.append((row, i, int(starts[first]), int(ends[last - 1]), edits))
    return out


def matches(docs: DataFrame, items: DataFrame, tolerance: float = 0.2, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each place where an item occurs in a document: ``doc_id, item_id, start, end, edits``.

    At most ``tolerance`` of an item's words may be inserted, removed or
    replaced. Start and end count characters. Null and empty texts match
    nothing, and so do rows of ``items`` without words. Items are searched for
    in passes of about ITEMS_PER_PASS, so that the index fits a task.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).where("item_id is not null and text is not null")
    schema = "doc_id long, item_id long, start long, end long, edits long"
    names = ["doc_id", "item_id", "start", "end", "edits"]
    passes = -(-items.count() // ITEMS_PER_PASS)
    results = spark.createDataFrame([], schema)
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).orderBy("item_id", "text").toArrow()
        broadcast = spark.sparkContext.broadcast(index_items(own.column("item_id").to_pylist(), own.column("text").to_pylist(), tolerance))

        def search(batches: Iterator[pa.RecordBatch], broadcast=broadcast) -> Iterator[pa.RecordBatch]:
            index = broadcast.value
            for batch in batches:
                for part in slices(batch, "text", SLICE):
                    found = find_in_texts(part.column("text"), index)
                    if found:
                        ids = part.column("doc_id").to_pylist()
                        data, offsets = text_bytes(part.column("text"))
                        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                        rows = [(ids[r], index.ids[i], int(chars[a] - chars[offsets[r]]), int(chars[b] - chars[offsets[r]]), edits) for r, i, a, b, edits in found]
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        results = results.unionByName(rows.mapInArrow(search, schema))
    return results


def without_benchmark(docs: DataFrame, items: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """The rows of ``docs``, in full, in which no item occurs. Rows that share an id go together; those without one stay."""
    return restricted(docs, matches(docs, items, tolerance).select("doc_id"), "left_anti")
