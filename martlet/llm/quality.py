"""Quality rules whose thresholds follow the corpus.

Each text is measured once. Mergeable KLL sketches of every measure are built
per language and source; sketches of small groups are merged with those of
their language, or of all rows, so that every group has a threshold from enough
texts. A text is kept if none of its measures lies far outside the usual range
of its group. How wide this range is depends on the middle half of the texts only,
and never on a group alone, so that a group with much junk doesn't excuse it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.textarrays import SPACE, slices, text_bytes
from martlet.sources.store import checkpointed

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measure, the least distance from the median that counts as far out, and the sides on which a text may lie out.
MEASURES = {
    "symbol_share": (0.05, "high"),
    "repeat_share": (0.35, "high"),
    "dup_lines_per_ten_words": (0.3, "high"),
    "word_length": (2.0, "both"),
}


def repeated_words(words: list[bytes], width: int = REPEAT_WIDTH) -> int:
    """How many words lie in runs of ``width`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    found = Counter(windows)
    if len(found) == len(windows):
        return 0
    again = np.array([found[w] > 1 for w in windows])
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The ``keep`` columns and the COUNTS of every whole text, as longs. A null text has none of anything."""
    rows = docs.select(*keep, F.col(text).alias("_text_"))
    schema = T.StructType([*rows.schema.fields[:-1], *[T.StructField(c, T.LongType()) for c in COUNTS]])
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    counted = ~SPACE
    counted[128:192] = False  # bytes that continue a character

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text_"):
                data, offsets = text_bytes(part.column("_text_"))
                chars, symbols = (np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) for kind in (counted, symbol))
                whole, n_words, n_lines, n_repeats = data.tobytes(), [], [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = whole[a:b]
                    words = own.split()
                    n_words.append(len(words))
                    n_lines.append(repeated_lines(own))
                    n_repeats.append(repeated_words(words))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *[pa.array(x, pa.int64()) for x in (n_words, chars, symbols, n_lines, n_repeats)]], names=[f.name for f in schema.fields])

    return rows.mapInArrow(count, schema)


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_lines_per_ten_words": F.col("n_dup_lines") * 10 / words,
        "word_length": F.col("word_chars") / words,
    }


def thresholds(measured: DataFrame, groups: tuple[str, str] = ("lang", "source"), least_rows: int = 200, spread: float = 7.6) -> DataFrame:
    """The range in which a text of each group may lie: for each measure ``<name>_low`` and ``<name>_high``.

    A measure may lie ``spread`` times as far from the median as the quartile on
    that side does (7.6 times is about 5 standard deviations of a normal
    distribution), and at least the distance that MEASURES states. Of the
    quartiles of the group, of its first column's value and of all texts, the one
    closest to its median counts. A group of fewer than ``least_rows`` texts takes the merged sketch of its
    first column's value, and that of all texts if this is too small as well.
    """
    outer, inner = groups
    sketches = measured.groupBy(outer, inner).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(c.cast("double")).alias(m) for m, c in _shares().items()])
    sketches = checkpointed(sketches)
    merge = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_outer = sketches.groupBy(outer).agg(*merge)
    everything = sketches.agg(*merge)
    pack = lambda df, name: df.select(*[c for c in df.columns if c not in ("n", *MEASURES)], F.struct("n", *MEASURES).alias(name))
    own, middle, top = pack(sketches, "own"), pack(by_outer.withColumnRenamed(outer, "_outer_"), "middle"), pack(everything, "top")
    joined = own.join(middle, F.col(outer).eqNullSafe(F.col("_outer_"))).join(F.broadcast(top))
    chosen = joined.select(outer, inner, "middle", "top", F.when(F.col("own.n") >= least_rows, F.col("own")).when(F.col("middle.n") >= least_rows, F.col("middle")).otherwise(F.col("top")).alias("s"))
    limits = []
    for name, (least, sides) in MEASURES.items():
        at = lambda sketch, q, name=name: F.kll_sketch_get_quantile_double(F.col(f"{sketch}.{name}"), F.lit(q))
        reach = lambda q: F.greatest(spread * F.least(*[F.when(F.col(f"{x}.n") >= enough, F.abs(at(x, q) - at(x, 0.5))) for x, enough in (("s", 0), ("middle", least_rows), ("top", 0))]), F.lit(least))
        limits.append((at("s", 0.5) - reach(0.25) if sides == "both" else F.lit(float("-inf"))).alias(f"{name}_low"))
        limits.append((at("s", 0.5) + reach(0.75)).alias(f"{name}_high"))
    return chosen.select(outer, inner, *limits)


def judge(measured: DataFrame, failed: Column, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``measured`` with ``base_failed`` (the given fixed rule) and ``kept``: neither failed nor far outside its group's range.

    Null languages and sources form groups of their own.
    """
    outer, inner = groups
    limits = thresholds(measured.where(~failed), groups).withColumnsRenamed({outer: "_outer_", inner: "_inner_"})
    usual = reduce(lambda a, b: a & b, [c.between(F.col(f"{m}_low"), F.col(f"{m}_high")) for m, c in _shares().items()])
    joined = measured.join(limits, F.col(outer).eqNullSafe(F.col("_outer_")) & F.col(inner).eqNullSafe(F.col("_inner_")), "left")
    return joined.select(measured["*"], failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"))
