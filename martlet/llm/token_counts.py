"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of a few hundred characters, always between a visible
character and a space, where no token can reach across. The token counts of the
leaves are summed in a segment tree. After an edit only the leaves that it
touches are encoded again, with a neighbour where the edit reaches a border,
and the sums above them are updated. The tree then fits the edited text, so
further edits cost no more than the first.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.bpe import encoder

LEAF_CHARS = 512
_CUT = re.compile(r"\S(?= )")
EDITS = "array<struct<start:long,end:long,text:string>>"
TREE = "struct<starts:array<int>,sums:array<int>>"
TREE_ARROW = pa.struct([("starts", pa.list_(pa.int32())), ("sums", pa.list_(pa.int32()))])


def leaf_starts(text: str, size: int = LEAF_CHARS) -> list[int]:
    """Where each leaf begins. A text without a place to cut is a single leaf."""
    starts = [0]
    while cut := _CUT.search(text, starts[-1] + size):
        starts.append(cut.end())
    return starts


def build(counts: list[int]) -> list[int]:
    """Segment tree of ``counts``: node i sums 2i and 2i + 1, node 1 is the total, and the leaves fill the end."""
    size = 1 << max(0, len(counts) - 1).bit_length()
    sums = [0] * size + counts + [0] * (size - len(counts))
    for i in range(size - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


def update(sums: list[int], leaf: int, count: int) -> None:
    """Set the count of one leaf and the sums above it."""
    at = len(sums) // 2 + leaf
    change = count - sums[at]
    while change and at:
        sums[at] += change
        at //= 2


def edited_regions(starts: list[int], edits: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, list[tuple[int, int, str]]]]:
    """First and last leaf to encode again, with the edits in them. Edits (start, end, new text) are sorted and do not overlap."""
    region: tuple[int, int, list] | None = None
    for start, end, text in edits:
        first = max(0, bisect_right(starts, start) - 1)
        while first > 0 and starts[first] >= start:  # earlier edits may have emptied the leaf before
            first -= 1
        last = max(0, bisect_right(starts, end) - 1)
        if region and first <= region[1]:
            region = region[0], max(region[1], last), [*region[2], (start, end, text)]
        else:
            if region:
                yield region
            region = first, last, [(start, end, text)]
    if region:
        yield region


def recount(text: str, starts: list[int], sums: list[int], edits: list[tuple[int, int, str]], count, size: int = LEAF_CHARS) -> tuple[str, int]:
    """The text after ``edits``, and how many characters were encoded. ``starts`` and ``sums`` are brought up to date.

    Leaves that an edit empties stay in the tree and count 0. Where it adds more
    text than the leaves it touches should hold, the tree gets new leaves.
    """
    old = sums[len(sums) // 2 :][: len(starts)]
    pieces, moved, counts, encoded, shift, done = [], [], [], 0, 0, 0
    for first, last, own in edited_regions(starts, edits):
        begin, stop = starts[first], starts[last + 1] if last + 1 < len(starts) else len(text)
        parts, at = [], begin
        for start, end, new in own:
            parts += text[at:start], new
            at = end
        changed = "".join([*parts, text[at:stop]])
        pieces += text[starts[done] if done < len(starts) else len(text) : begin], changed
        leaves = leaf_starts(changed, size)
        emptied = max(0, last + 1 - first - len(leaves))
        moved += [s + shift for s in starts[done:first]] + [begin + shift + s for s in leaves] + [begin + shift + len(changed)] * emptied
        counts += old[done:first] + [count(changed[a:b]) for a, b in zip(leaves, [*leaves[1:], len(changed)])] + [0] * emptied
        encoded, shift, done = encoded + len(changed), shift + len(changed) - (stop - begin), last + 1
    if done < len(starts):
        pieces.append(text[starts[done] :])
    moved, counts = moved + [s + shift for s in starts[done:]], counts + old[done:]
    if len(moved) > len(starts):
        sums[:] = build(counts)
    else:
        for leaf, (before, after) in enumerate(zip(old, counts)):
            if before != after:
                update(sums, leaf, after)
    starts[:] = moved
    return "".join(pieces), encoded


def count_tokens(docs: DataFrame, keep: list[str | Column], text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns and ``tree``, the segment tree of its whole text. A null text has 0 tokens."""
    rows = docs.select(*keep, F.col(text).alias("_text_"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("tree", T._parse_datatype_string(TREE))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            trees = []
            for value in batch.column("_text_"):
                whole = value.as_py() or ""
                starts = leaf_starts(whole)
                trees.append({"starts": starts, "sums": build([len(encode(whole[a:b])) for a, b in zip(starts, [*starts[1:], len(whole)])])})
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(trees, TREE_ARROW)], names=[f.name for f in schema.fields])

    return rows.mapInArrow(apply, schema)


def apply_edits(
    docs: DataFrame, keep: list[str | Column], text: str = "text", tree: str = "tree", edits: str = "edits", tokenizer_dir: str | None = None, go_on: bool = False
) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, ``n_tokens`` before and ``n_tokens_edited`` after its ``edits``, and ``n_chars_encoded`` for that.

    ``edits`` holds start, end and new text, in characters of the text that the
    tree was built from, in any order but without overlaps. Null edits are none.
    With ``go_on``, ``text`` and ``tree`` follow as they are after the edits,
    ready for the next ones; a null text without edits stays null. Repeated rows
    are treated alike.
    """
    sent = F.col(text) if go_on else F.when(F.size(edits) > 0, F.col(text))
    rows = docs.select(*keep, sent.alias("_text_"), F.col(tree).alias("_tree_"), F.array_sort(F.col(edits).cast(EDITS)).alias("_edits_"))
    state = [T.StructField("text", T.StringType()), T.StructField("tree", T._parse_datatype_string(TREE))] if go_on else []
    schema = T.StructType([*rows.schema.fields[:-3], *[T.StructField(n, T.LongType()) for n in ("n_tokens", "n_tokens_edited", "n_chars_encoded")], *state])
    kinds = [pa.int64()] * 3 + ([pa.string(), TREE_ARROW] if go_on else [])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir)

        def edited(whole, own, changes) -> tuple:
            before, changes = own["sums"][1].as_py(), changes.as_py()
            if not changes:
                return (before, before, 0, whole.as_py(), own.as_py()) if go_on else (before, before, 0)
            starts, sums = own["starts"].as_py(), own["sums"].as_py()
            after, encoded = recount(whole.as_py() or "", starts, sums, [(e["start"], e["end"], e["text"]) for e in changes], lambda t: len(encode(t)))
            return (before, sums[1], encoded, after, {"starts": starts, "sums": sums})[: len(kinds)]

        for batch in batches:
            found = [edited(*row) for row in zip(*(batch.column(c) for c in ("_text_", "_tree_", "_edits_")))]
            columns = zip(*found) if found else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *(pa.array(x, k) for x, k in zip(columns, kinds))], names=[f.name for f in schema.fields])

    return rows.mapInArrow(apply, schema)
