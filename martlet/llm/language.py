"""Language identification of mixed-language text.

Every word gets a score for each language from counts of its letter trigrams.
The script of a word narrows its candidate languages. A Viterbi search over the
scores of a text, with a penalty for each switch, labels spans; the language
with most letters in its spans is that of the text. Whether a text is in a known
language at all is told by how likely its trigrams are in the languages of its
spans, compared with labelled texts.

The counts are those of all labelled texts; every text is labelled whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.textarrays import letters, runs, slices, text_bytes

UNDETERMINED = "und"

#: First code point of each range of letters, and its script.
SCRIPT_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

TABLE_BITS = 17
#: Bytes of text labelled at once.
SLICE = 1 << 20
#: Words whose letters are scored at once. The scores of a letter take dozens of bytes.
WORDS_AT_ONCE = 1 << 14
#: More than the scores of any text add up to; keeps the running sums of neighbouring texts apart.
_APART = 1e8


@dataclass(frozen=True)
class LanguageModel:
    """By trigram and language: scores, and how much likelier than the least that a text in the language needs. The languages that use a script."""

    languages: tuple[str, ...]
    scores: np.ndarray
    familiar: np.ndarray
    allowed: np.ndarray
    switch_penalty: float = 12.0


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in lower case with spaces between words, offsets of the texts, and the trigram around each byte."""
    data, offsets = letters(texts)
    n = len(data)
    left, right = np.full(n, 32, np.uint32), np.full(n, 32, np.uint32)
    left[1:], right[:-1] = data[:-1], data[1:]
    firsts, lasts = offsets[:-1], offsets[1:] - 1
    left[firsts[firsts < n]] = 32
    right[lasts[lasts >= 0]] = 32
    trigram = (left << 16 | data.astype(np.uint32) << 8 | right) * np.uint32(0x9E3779B1) >> np.uint32(32 - TABLE_BITS)
    return data, offsets, trigram


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of the first letter of each word."""
    byte = [data[np.minimum(starts + i, len(data) - 1)].astype(np.int64) for i in range(3)]
    point = np.where(byte[0] < 0x80, byte[0], np.where(byte[0] < 0xE0, (byte[0] & 31) << 6 | byte[1] & 63, np.where(byte[0] < 0xF0, (byte[0] & 15) << 12 | (byte[1] & 63) << 6 | byte[2] & 63, 0x20000)))
    return np.where(point < 0x20000, _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, point, "right") - 1], SCRIPTS.index("han"))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn from all rows of ``labelled`` that have a text and a language; None if there are none."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                data, offsets, trigram = _letters(part.column("text"))
                starts, _ = runs(data != 32, offsets)
                script, first = _scripts(data, starts) if len(starts) else starts, np.searchsorted(starts, offsets)
                names = part.column("lang").to_pylist()
                for name in sorted(set(names)):
                    own = np.array([x == name for x in names])
                    letter = np.repeat(own, np.diff(offsets)) & (data != 32)
                    trigrams[name] = trigrams.get(name, 0) + np.bincount(trigram[letter], minlength=1 << TABLE_BITS)
                    scripts[name] = scripts.get(name, 0) + np.bincount(script[np.repeat(own, np.diff(first))], minlength=len(SCRIPTS))
        for name, counts in trigrams.items():
            both = np.concatenate([counts, scripts[name]])
            at = np.flatnonzero(both)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "feature": at, "n": both[at]})

    counts = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    if not counts["lang"]:
        return None
    languages = sorted(set(counts["lang"]))
    table = np.zeros((len(languages), (1 << TABLE_BITS) + len(SCRIPTS)))
    table[[languages.index(x) for x in counts["lang"]], counts["feature"]] = counts["n"]
    trigrams, scripts = table[:, : 1 << TABLE_BITS], table[:, 1 << TABLE_BITS :]
    chance = (trigrams + 0.1) / (trigrams + 0.1).sum(1, keepdims=True)
    score = np.log(chance / chance.mean(0)).T.clip(-6, 6)
    score[trigrams.sum(0) == 0] = 0
    # The bound lies half way from the mean of the labelled texts to a text of trigrams that none of them has.
    likely = np.log(chance)
    usual = (likely * trigrams).sum(1) / np.maximum(1, trigrams.sum(1))
    familiar = (likely - (usual + likely.min(1))[:, None] / 2).T
    allowed = scripts.T >= np.maximum(1, 0.01 * scripts.sum(1))
    allowed[~allowed.any(1)] = True
    return LanguageModel(tuple(languages), np.ascontiguousarray(score, np.float32), np.ascontiguousarray(familiar, np.float32), allowed)


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, where a change of label within a text costs ``penalty``.

    scores: by word and label. bounds: where the words of each text begin, and the end.
    A text in which no run of words gains a penalty's worth over its best single
    label keeps that label throughout, which is what the search would find. The
    others are searched together, word by word.
    """
    counts = np.diff(bounds)
    totals = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, 0, np.float64)])
    best = np.argmax(totals[bounds[1:]] - totals[bounds[:-1]], 1)
    labels = np.repeat(best, counts)
    if not len(labels) or scores.shape[1] == 1:
        return labels
    words = np.arange(len(labels))
    others = scores.astype(np.float64)
    others[words, labels] = -np.inf
    gain = others.max(1) - scores[words, labels]
    steps = gain.copy()
    firsts = bounds[:-1][counts > 0]
    steps[firsts] -= _APART
    after = np.cumsum(steps)
    run = after - np.minimum.accumulate(after - gain)  # the most that a run of words ending here gains
    open_texts = np.flatnonzero(counts)[np.maximum.reduceat(run, firsts) > penalty]
    order = open_texts[np.argsort(-counts[open_texts], kind="stable")]
    if not len(order):
        return labels
    lengths, first = counts[order], bounds[:-1][order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than t words
    back = np.zeros(scores.shape, np.uint8)
    value = scores[first].astype(np.float64)
    lanes = np.arange(scores.shape[1])
    for t in range(1, lengths[0]):
        k = active[t]
        now = value[:k]
        top = now.argmax(1)
        moved = now[np.arange(k), top][:, None] - penalty
        back[first[:k] + t] = np.where(now >= moved, lanes, top[:, None])
        value[:k] = np.maximum(now, moved) + scores[first[:k] + t]
    label = value.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        k = active[t]
        labels[first[:k] + t] = label[:k]
        if t:
            label[:k] = back[first[:k] + t, label[:k]]
    return labels


def label_batch(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, list[list[dict]], np.ndarray]:
    """Language, score, spans (start and end in code points, language) and whether the languages of its spans explain it, for each text."""
    data, offsets, trigram = _letters(texts)
    starts, ends = runs(data != 32, offsets)
    bounds = np.searchsorted(starts, offsets)
    n, width = len(texts), len(model.languages)
    if not len(starts):
        return [UNDETERMINED] * n, np.zeros(n), [[] for _ in range(n)], np.zeros(n, bool)
    blocks = [slice(a, a + WORDS_AT_ONCE) for a in range(0, len(starts), WORDS_AT_ONCE)]
    scores = np.empty((len(starts), width), np.float32)
    for block in blocks:
        first, end = starts[block][0], ends[block][-1]
        per_letter = model.scores[trigram[first:end]]
        per_letter[data[first:end] == 32] = 0
        scores[block] = np.add.reduceat(per_letter, starts[block] - first)
    scores[~model.allowed[_scripts(data, starts)]] = -30
    labels = viterbi(scores, bounds, model.switch_penalty)
    amount = np.zeros((n, width))
    owner = np.repeat(np.arange(n), np.diff(bounds))
    np.add.at(amount, (owner, labels), ends - starts)
    explained = np.zeros(n)
    for block in blocks:
        first, end, sizes = starts[block][0], ends[block][-1], (ends - starts)[block]
        own = trigram[first:end][data[first:end] != 32]
        explained += np.bincount(np.repeat(owner[block], sizes), model.familiar[own, np.repeat(labels[block], sizes)], n)
    fits = explained >= 0
    best = amount.argmax(1)
    evidence = np.zeros((n, width))
    np.add.at(evidence, owner, scores * (labels == best[owner])[:, None])
    certain = 1 / np.exp(np.clip(evidence - evidence[np.arange(n), best][:, None], -50, 50)).sum(1)
    total = amount.sum(1)
    share = np.where(total > 0, amount[np.arange(n), best] / np.maximum(total, 1), 0)
    ascii_letters = np.concatenate([[0], np.cumsum((data > 32) & (data < 128))])[offsets]
    languages, values = [model.languages[i] for i in best], share * certain
    for i in np.flatnonzero(np.diff(ascii_letters) == 0).tolist():
        if not any(c.isalpha() for c in texts[i].as_py() or ""):
            languages[i], values[i] = UNDETERMINED, 0.0
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    last = np.append(begins[1:], len(labels)) - 1
    points = np.concatenate([[0], np.cumsum((text_bytes(texts)[0] & 0xC0) != 0x80)])
    span_text = owner[begins]
    base = points[offsets[span_text]]
    spans: list[list[dict]] = [[] for _ in range(n)]
    for t, a, b, lab in zip(span_text.tolist(), (points[starts[begins]] - base).tolist(), (points[ends[last]] - base).tolist(), labels[begins].tolist()):
        if languages[t] != UNDETERMINED:
            spans[t].append({"start": a, "end": b, "lang": model.languages[lab]})
    return languages, values, spans, fits


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str | Column], text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, then ``lang_pred``, ``score`` (0 to 1) and ``spans``.

    The score compares the known languages with each other, so a text in another
    one has the closest of them.

    A text that is null, empty or without any letter is "und" with score 0 and
    no spans, and so is every text when there is no model. Repeated rows get
    equal results. Columns of ``docs`` that are not kept are never read.
    """
    rows = docs.select(*keep, F.col(text).alias("_text_"))
    kept = [f for f in rows.schema.fields if f.name != "_text_"]
    schema = T.StructType([*kept, *T._parse_datatype_string("lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>").fields])
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        for batch in batches:
            for part in slices(batch, "_text_", SLICE):
                n = part.num_rows
                found = label_batch(part.column("_text_"), known) if known else ([UNDETERMINED] * n, np.zeros(n), [[]] * n)
                spans = pa.array(found[2], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found[0], pa.string()), pa.array(found[1], pa.float64()), spans], names=[f.name for f in schema.fields])

    return rows.mapInArrow(label, schema)


def known_language(model: LanguageModel | None, least_score: float, docs: DataFrame, text: str = "text") -> Column:
    """Whether a text is in a language of the model: not "und", explained by it, and with a score of ``least_score`` or more.

    Only the text goes to Python; the other columns of a row stay where they are.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.record_batch([texts], ["text"]), "text", SLICE):
            languages, scores, _, fits = label_batch(part.column("text"), broadcast.value)
            out.append(fits & (scores >= least_score) & np.array([x != UNDETERMINED for x in languages]))
        return pa.array(np.concatenate(out) if out else [], pa.bool_())

    return F.arrow_udf(known, "boolean")(F.col(text)) if model else F.lit(False)


def with_language(docs: DataFrame, model: LanguageModel | None, least_score: float = 0.0, text: str = "text") -> DataFrame:
    """The rows of ``docs``, in full, in a language of the model: those that are not "und", fit it and reach ``least_score``."""
    return docs.where(known_language(model, least_score, docs, text))
