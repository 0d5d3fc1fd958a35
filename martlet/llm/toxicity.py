"""A convolutional text classifier for toxic documents, trained in numpy.

A text becomes a sequence of hashed words. Each has a short embedding; filters
over one, two and three words run over the whole text, the highest answer of
each filter is kept, and a logistic layer turns these maxima into a score.

All labelled texts take part in the fit. Three quarters of them train the
classifier, in packs of bounded size: each task improves the common weights on
its packs, and after every round the weights are averaged over all texts. The
last quarter calibrates the scores, so that ``OPERATING_POINT`` is the best
common threshold, and a threshold for each language.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.llm.textarrays import hash_runs, letters, runs, slices
from martlet.sources.store import checkpointed

OPERATING_POINT = 0.3
WORD_BITS = 16
WIDTHS = (1, 2, 3)
DIMENSIONS, FILTERS = 8, 8
#: The embedding of what follows the last word of a text.
PAD = 1 << WORD_BITS
#: Bytes of text whose words make a pack, about.
PACK_BYTES = 32 << 20
#: How often the weights are averaged, and how often each text is used in between.
ROUNDS, EPOCHS = 2, 3
#: Changes of weights are added up as multiples of 1 / WHOLE.
WHOLE = 1 << 24


@dataclass
class ToxicityModel:
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    weights: np.ndarray
    intercept: np.ndarray
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts in a row, and how many each text has."""
    data, offsets = letters(texts)
    starts, ends = runs(data != 32, offsets)
    hashes = hash_runs(data, starts, ends) >> np.uint64(64 - WORD_BITS)
    return hashes.astype(np.uint16), np.diff(np.searchsorted(starts, offsets))


def padded(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with padding after each text, and where each text begins (one more entry at the end)."""
    sizes = counts + max(WIDTHS)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    ids = np.full(bounds[-1], PAD, np.int32)
    ids[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)) * max(WIDTHS), counts)] = hashes
    return ids, bounds


def _answers(model: ToxicityModel, vectors: np.ndarray, width: int) -> np.ndarray:
    """What the filters of one width say at each word that has ``width`` - 1 more behind it."""
    n = len(vectors) - width + 1
    taps = model.filters[width]
    out = vectors[:n] @ taps[0]
    for k in range(1, width):
        out += vectors[k : k + n] @ taps[k]
    return out


def _last_position(bounds: np.ndarray, n: int, width: int) -> np.ndarray:
    """Positions at which a filter would reach into the next text."""
    return (bounds[1:, None] - 1 - np.arange(width - 1)).ravel()


def _pooled(model: ToxicityModel, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    vectors = model.embedding[ids]
    tops, raw = [], []
    for width in WIDTHS:
        out = _answers(model, vectors, width)
        beyond = _last_position(bounds, len(ids), width)
        out[beyond[beyond < len(out)]] = -np.inf
        top = np.maximum.reduceat(out, bounds[:-1])
        raw.append(out)
        tops.append(top + model.biases[width])
    return np.concatenate(tops, 1), raw


def logits(model: ToxicityModel, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each text; higher is likelier toxic."""
    pooled, _ = _pooled(model, ids, bounds)
    return np.maximum(pooled, 0) @ model.weights + model.intercept + model.shift


def _start(with_word: np.ndarray, toxic: np.ndarray, share: float, rng: np.random.Generator) -> ToxicityModel:
    """Random weights, but for the first dimension: how much more often than by chance a word's texts are toxic.

    with_word, toxic: texts and toxic texts that have each word. share: of toxic texts in all.
    """
    expected = with_word * share
    surprise = (toxic - expected - 1) / np.sqrt(expected + 1)
    embedding = rng.normal(0, 0.05, (PAD + 1, DIMENSIONS)).astype(np.float32)
    embedding[:PAD, 0] = np.clip(surprise, 0, 6) / 3
    embedding[PAD] = 0
    filters = {w: rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for taps in filters.values():
        taps[:, 0] = np.abs(taps[:, 0]) + 0.5
    intercept = np.array([np.log((share + 1e-3) / (1 - share + 1e-3))], np.float32)
    return ToxicityModel(embedding, filters, {w: np.zeros(FILTERS, np.float32) for w in WIDTHS}, np.full(FILTERS * len(WIDTHS), 0.1, np.float32), intercept)


def train(model: ToxicityModel, ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.01, seed: int = 1) -> None:
    """Improve ``model`` by Adam on the cross-entropy. Only the words that gave a filter's highest answer get a gradient."""
    rng = np.random.default_rng(seed)
    params = {"embedding": model.embedding, "weights": model.weights, "intercept": model.intercept} | {("filter", w): model.filters[w] for w in WIDTHS} | {("bias", w): model.biases[w] for w in WIDTHS}
    first = {k: np.zeros_like(v) for k, v in params.items()}
    second = {k: np.zeros_like(v) for k, v in params.items()}
    step = 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            step += 1
            sizes = (bounds[1:] - bounds[:-1])[chosen]
            own = np.concatenate([[0], np.cumsum(sizes)])
            words = ids[np.arange(own[-1]) + np.repeat(bounds[:-1][chosen] - own[:-1], sizes)]
            pooled, raw = _pooled(model, words, own)
            active = np.maximum(pooled, 0)
            chance = 1 / (1 + np.exp(-(active @ model.weights + model.intercept)))
            error = ((chance - labels[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * model.weights * (pooled > 0)
            grads = {"weights": active.T @ error + 1e-4 * model.weights, "intercept": error.sum(keepdims=True)}
            touched, moves = [], []
            for i, width in enumerate(WIDTHS):
                out, grad = raw[i], back[:, i * FILTERS : (i + 1) * FILTERS]
                top = pooled[:, i * FILTERS : (i + 1) * FILTERS] - model.biases[width]
                at = np.empty(top.shape, np.int64)
                for f in range(FILTERS):
                    hits = np.flatnonzero(out[:, f] >= np.repeat(top[:, f], sizes)[: len(out)] - 1e-6)
                    at[:, f] = np.minimum(hits[np.minimum(np.searchsorted(hits, own[:-1]), len(hits) - 1)], own[1:] - width)
                grads["bias", width] = grad.sum(0)
                taps = np.empty_like(model.filters[width])
                for k in range(width):
                    word = words[at + k]
                    taps[k] = np.einsum("nfd,nf->df", model.embedding[word], grad)
                    touched.append(word.ravel())
                    moves.append((grad[:, :, None] * model.filters[width][k].T).reshape(-1, DIMENSIONS))
                grads["filter", width] = taps
            for name, grad in grads.items():
                _adam(params[name], first[name], second[name], grad, step, rate)
            rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            summed = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(summed, inverse, np.concatenate(moves))
            summed[rows == PAD] = 0
            a, b, c = params["embedding"][rows], first["embedding"][rows], second["embedding"][rows]
            _adam(a, b, c, summed, step, rate)
            params["embedding"][rows], first["embedding"][rows], second["embedding"][rows] = a, b, c
            model.embedding[PAD] = 0


def _adam(value: np.ndarray, first: np.ndarray, second: np.ndarray, grad: np.ndarray, step: int, rate: float) -> None:
    first *= 0.9
    first += 0.1 * grad
    second *= 0.99
    second += 0.01 * grad * grad
    value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)


def best_threshold(values: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float | None:
    """The middle of the gap between values that gives the highest F1; None if one class is missing.

    toxic, texts: how many toxic texts and texts there are of each value.
    """
    if not 0 < toxic.sum() < texts.sum():
        return None
    values, at = np.unique(-values, return_inverse=True)
    hits, taken = np.cumsum(np.bincount(at, toxic)), np.cumsum(np.bincount(at, texts))
    best = int((2 * hits / (taken + hits[-1])).argmax())
    return float(-(values[best] + values[min(best + 1, len(values) - 1)]) / 2)


_PACKS = "apart boolean, texts long, toxic long, words binary, counts binary, labels binary, langs array<string>"
_PACK_SCHEMA = pa.schema([("apart", pa.bool_()), ("texts", pa.int64()), ("toxic", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("labels", pa.binary()), ("langs", pa.list_(pa.string()))])


def _pack(texts: pa.Table) -> pa.Table:
    """Encoded texts as one row for those that train and one for those that calibrate, in an order that does not change from run to run."""
    rows = []
    texts = texts.sort_by([("words", "ascending"), ("label", "ascending")])
    for apart in (False, True):
        own = texts.filter(pc.equal(texts["apart"], apart))
        if own.num_rows:
            words, labels = own["words"].to_pylist(), own["label"].to_numpy().astype(np.float32)
            counts = np.array([len(w) // 2 for w in words], np.int64)
            rows.append({"apart": apart, "texts": len(words), "toxic": int(labels.sum()), "words": b"".join(words), "counts": counts.tobytes(), "labels": labels.tobytes(), "langs": own["lang"].to_pylist()})
    return pa.Table.from_pylist(rows, _PACK_SCHEMA)


def _sum_over(packs: DataFrame, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``part`` makes of the words, word counts and labels of each pack."""

    def summed(rows: Iterable[Row]) -> Iterator[np.ndarray]:
        total = None
        for row in rows:
            own = part(np.frombuffer(row.words, np.uint16), np.frombuffer(row.counts, np.int64), np.frombuffer(row.labels, np.float32))
            total = own if total is None else total + own
        if total is not None:
            yield total

    return packs.rdd.mapPartitions(summed).treeReduce(lambda a, b: a + b, depth=3)


def _word_counts(words: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Texts and toxic texts that have each word."""
    out = np.zeros((2, PAD))
    for own, label in zip(np.split(words, np.cumsum(counts)[:-1]), labels):
        own = np.unique(own)
        out[0, own] += 1
        out[1, own] += label
    return out


def _parameters(model: ToxicityModel) -> list[np.ndarray]:
    return [model.embedding, *model.filters.values(), *model.biases.values(), model.weights, model.intercept]


def _train_together(packs: DataFrame, model: ToxicityModel, texts: int) -> None:
    """Improve ``model`` on all packs: each starts from the common weights, which then become the mean over all texts."""
    for number in range(ROUNDS):
        common = packs.sparkSession.sparkContext.broadcast(model)

        def improved(words: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
            own = copy.deepcopy(common.value)
            train(own, *padded(words, counts), labels, seed=number)
            change = np.concatenate([(x - y).ravel() for x, y in zip(_parameters(own), _parameters(common.value))])
            # Whole numbers add up to the same in any order, and the many weights that stay as they are take no space in a shuffle.
            return np.rint(change.astype(np.float64) * (len(labels) / texts) * WHOLE).astype(np.int32)

        change, at = _sum_over(packs, improved) / WHOLE, 0
        for values in _parameters(model):
            values += change[at : at + values.size].reshape(values.shape).astype(np.float32)
            at += values.size


def fit(docs: DataFrame, text: str = "text", label: str = "toxic", lang: str | None = None, key: str | None = None, labels: DataFrame | None = None) -> ToxicityModel | None:
    """Learn from all rows of ``docs`` that have a label (0 or 1); None if either label is missing.

    A quarter of them calibrates the thresholds. lang: the column that names the
    language a threshold is for; it never enters a score. key: a column that
    tells rows apart and deals them out. Without it copies of one text stay
    together, which makes for uneven tasks where there are very many.
    labels: a table with ``key`` and ``label``, if ``docs`` has no labels itself.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0

    def drawn(value: Column) -> tuple[Column, Column]:
        draw = F.xxhash64(value.cast("string"))
        return F.pmod(draw, F.lit(1 + size // PACK_BYTES)).alias("pack"), (F.pmod(F.shiftright(draw, 20), F.lit(4)) == 3).alias("apart")

    own = F.col(key).cast("string").alias("key") if labels is not None else F.col(label).cast("int").alias("label")
    rows = docs if labels is not None else docs.where(F.col(label).isNotNull())
    rows = rows.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string") if lang else F.lit(""), F.lit("")).alias("lang"), *drawn(F.col(key) if key else F.coalesce(text, F.lit(""))), own)
    schema = T.StructType([T.StructField("words", T.BinaryType()), *rows.schema.fields[1:]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, counts = hashed_words(part.column("text"))
                words = pa.array([w.tobytes() for w in np.split(hashes, np.cumsum(counts)[:-1])], pa.binary())
                yield pa.RecordBatch.from_arrays([words, *part.columns[1:]], names=schema.names)

    encoded = rows.mapInArrow(encode, schema).groupBy("pack")
    if labels is None:
        packs = encoded.applyInArrow(_pack, _PACKS)
    else:
        # Labels meet the texts where the packs are made, so that the words of a text move only once.
        known = labels.where(F.col(label).isNotNull()).select(F.col(key).cast("string").alias("key"), F.col(label).cast("int").alias("label"), drawn(F.col(key))[0])
        packs = encoded.cogroup(known.groupBy("pack")).applyInArrow(lambda left, right: _pack(left.join(right.select(["key", "label"]), "key", join_type="inner")), _PACKS)
    packs = checkpointed(packs)
    sizes = {r.apart: (r.texts, r.toxic) for r in packs.groupBy("apart").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).collect()}
    texts, toxic = (sum(x) for x in zip((0, 0), *sizes.values()))
    if not 0 < toxic < texts:
        return None
    training = held = packs
    if len(sizes) == 2 and 0 < sizes[False][1] < sizes[False][0]:
        training, held = packs.where("not apart"), packs.where("apart")
        texts, toxic = sizes[False]
    model = _start(*_sum_over(training, _word_counts), toxic / texts, np.random.default_rng(1))
    _train_together(training, model, texts)

    trained = packs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in (row for batch in batches for row in batch.to_pylist()):
            words, counts = np.frombuffer(pack["words"], np.uint16), np.frombuffer(pack["counts"], np.int64)
            ends = np.concatenate([[0], np.cumsum(counts)])
            values = [logits(trained.value, *padded(words[ends[i[0]] : ends[i[-1] + 1]], counts[i])) for i in np.array_split(np.arange(len(counts)), min(len(counts), 1 + len(words) // 100_000))]
            labels = np.frombuffer(pack["labels"], np.float32).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).astype(np.float64).round(2)), pa.array(labels), pa.array(pack["langs"], pa.string())], names=["value", "label", "lang"])

    # Values are told apart to a hundredth, so that their number stays bounded however many texts there are.
    rated = held.select("words", "counts", "labels", "langs").mapInArrow(rate, "value double, label int, lang string")
    found = rated.groupBy("value", "lang").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).toPandas()
    middle = best_threshold(*(found[c].to_numpy() for c in ("value", "toxic", "texts")))
    if middle is not None:
        model.shift = float(np.log(OPERATING_POINT / (1 - OPERATING_POINT)) - middle)
    for name, group in found.groupby("lang"):
        own_middle = best_threshold(*(group[c].to_numpy() for c in ("value", "toxic", "texts")))
        if own_middle is not None and group["toxic"].sum() >= 10:
            model.thresholds[name] = float(1 / (1 + np.exp(-own_middle - model.shift)))
    return model


def score(docs: DataFrame, model: ToxicityModel | None, keep: list[str | Column], text: str = "text", lang: str | None = None) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns, then ``score`` (0 to 1) and ``toxic``.

    ``toxic`` holds if the score reaches the threshold of the row's language, or
    OPERATING_POINT where there is none. A null text is scored as an empty one.
    Without a model every score is 0.
    """
    rows = docs.select(*keep, (F.col(lang) if lang else F.lit(None)).cast("string").alias("_lang_"), F.col(text).alias("_text_"))
    schema = T.StructType([*rows.schema.fields[:-2], T.StructField("score", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = broadcast.value
        for batch in batches:
            for part in slices(batch, "_text_"):
                scores = 1 / (1 + np.exp(-logits(known, *padded(*hashed_words(part.column("_text_")))).astype(np.float64))) if known else np.zeros(part.num_rows)
                least = np.array([known.thresholds.get(x, OPERATING_POINT) if known else 1 for x in part.column("_lang_").to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(scores), pa.array(scores >= least)], names=[f.name for f in schema.fields])

    return rows.mapInArrow(apply, schema)
