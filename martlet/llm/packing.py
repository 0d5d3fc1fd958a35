"""Packing of token sequences with lexically related neighbours.

Documents are encoded once and dealt to shards of bounded size by what they are
about (``martlet.llm.topics``), so that related ones mostly share a shard however
many there are; some that lie near a border are parted. Each shard has a BM25 inverted index of its documents, whose term
weights come from the document frequencies of the whole corpus. A document opens a window; the
unused neighbours that the index returns for it fill the rest. The one that
reaches the end of the window is cut there and opens the next, so that only
the last window of a shard has room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm import topics
from martlet.llm.bpe import encoder_with_special
from martlet.sources.store import checkpointed

VOCABULARY = 1 << 16
#: The id behind every document.
END = 0
SHARD_TOKENS = 4_000_000
#: Documents for each shard, about, that are read to learn where one shard ends and the next begins.
SAMPLED_PER_SHARD = 50
#: Of a seed document, so many terms with the highest weights are looked up.
QUERY_TERMS = 12
NEIGHBOURS = 24
K1, B = 1.2, 0.75


def encoded(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``n`` (tokens with the closing END) and ``ids``, which are compressed 16-bit integers. A null text is an empty one."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder_with_special(tokenizer_dir)
        for batch in batches:
            sizes, ids = [], []
            for value in batch.column("text"):
                own = np.array([*ids_of(value.as_py() or ""), END], np.uint16)
                sizes.append(len(own))
                ids.append(pa.compress(own.tobytes(), "zstd", asbytes=True))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())], schema=kind)

    return rows.mapInArrow(encode, "doc_id long, n long, ids binary")


def _unpack(ids: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(ids.as_buffer(), 2 * n, "zstd"), np.uint16)


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many rows of ``tokens`` each id occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            for ids, n in zip(batch.column("ids"), batch.column("n").to_pylist()):
                seen[np.unique(_unpack(ids, n))] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"id": at, "rows": seen[at]})

    found = tokens.mapInArrow(count, "id long, rows long").groupBy("id").agg(F.sum("rows").alias("rows")).toArrow()
    out = np.zeros(VOCABULARY, np.int64)
    out[found.column("id").to_numpy()] = found.column("rows").to_numpy()
    return out


def _dealt(tokens: DataFrame, rarity: np.ndarray, total: int, rows: int) -> DataFrame:
    """``tokens`` with ``shard``: related documents have the same one, and each has about SHARD_TOKENS tokens."""
    if total <= SHARD_TOKENS:
        return tokens.withColumn("shard", F.lit(0).cast("long"))
    spark = tokens.sparkSession
    directions = spark.sparkContext.broadcast(topics.directions(rarity))
    salt = F.xxhash64("doc_id", F.crc32("ids"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = topics.places([_unpack(x, n) for x, n in zip(batch.column("ids"), batch.column("n").to_pylist())], directions.value)
            yield pa.RecordBatch.from_arrays([batch.column("n"), pa.array([x.tobytes() for x in places], pa.binary())], names=["n", "place"])

    share = min(1.0, SAMPLED_PER_SHARD * total / SHARD_TOKENS / rows)
    chosen = tokens.where(F.pmod(F.xxhash64(salt, F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))
    sample = chosen.mapInArrow(place, "n long, place binary").orderBy("place", "n").toArrow()
    sizes = sample.column("n").to_numpy()
    points = np.frombuffer(b"".join(sample.column("place").to_pylist()), np.float32).reshape(len(sizes), -1)
    tree = spark.sparkContext.broadcast(topics.split(points, sizes, total / SHARD_TOKENS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = topics.places([_unpack(x, n) for x, n in zip(batch.column("ids"), batch.column("n").to_pylist())], directions.value)
            shard = tree.value.shards(places, batch.column("salt").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shard, pa.int64())], names=["doc_id", "n", "ids", "shard"])

    return tokens.withColumn("salt", salt).mapInArrow(deal, "doc_id long, n long, ids binary, shard long")


class Index:
    """BM25 over the documents of one shard. It returns the best unused neighbours of one of them."""

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray):
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs))
        sizes = np.array([len(t) for t in terms])
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        term, doc = np.concatenate(terms), np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        count, length = np.concatenate(counts).astype(np.float32), np.array([len(d) for d in docs], np.float32)
        weight = (rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / length.mean())[doc])).astype(np.float32)
        self.terms, self.weights = term, weight
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(VOCABULARY + 1))
        self.used = np.zeros(len(docs), bool)

    def neighbours(self, seed: int) -> list[int]:
        own = slice(self.bounds[seed], self.bounds[seed + 1])
        terms, weights = self.terms[own], self.weights[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weights, QUERY_TERMS)[:QUERY_TERMS]]
        lists = [slice(self.first[t], self.first[t + 1]) for t in terms.tolist()]
        docs = np.concatenate([self.doc[x] for x in lists])
        scores = np.bincount(docs, np.concatenate([self.weight[x] for x in lists]), len(self.used))
        scores[self.used] = 0
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))].tolist()


def fill(lengths: list[int], index: Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of every document once."""
    sequence = offset = 0
    queue: list[int] = []
    unused = iter(range(len(lengths)))
    while True:
        doc = next((d for d in iter(lambda: queue.pop(0) if queue else None, None) if not index.used[d]), None)
        if doc is None:
            doc = next((d for d in unused if not index.used[d]), None)
            if doc is None:
                return
            index.used[doc] = True
            queue = index.neighbours(doc)
        index.used[doc] = True
        start = 0
        while start < lengths[doc]:
            length = min(lengths[doc] - start, window - offset)
            yield doc, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset = sequence + 1, 0
                if start < lengths[doc]:
                    queue = []  # this document opens the next window
        if offset and not queue:
            queue = index.neighbours(doc)


def pack(docs: DataFrame, window: int = 1024, key: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and ``ids``, 32-bit little-endian integers.

    Every token lies in exactly one piece, and the pieces of a sequence follow
    each other from offset 0. Rows with the same key are packed one by one. An
    empty or null text is a single END.
    """
    tokens = checkpointed(encoded(docs, key, text, tokenizer_dir))
    total = tokens.agg(F.sum("n").alias("n"), F.count("*").alias("rows")).first()
    found = document_frequencies(tokens)
    rarity = np.log(1 + (total["rows"] - found + 0.5) / (found + 0.5)).astype(np.float32)
    broadcast = docs.sparkSession.sparkContext.broadcast(rarity)
    kind = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")], ("ids", pa.binary())])

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("n", "ascending"), ("ids", "ascending")])
        keys, lengths = shard.column("doc_id").to_pylist(), shard.column("n").to_pylist()
        ids = [_unpack(x, n) for x, n in zip(shard.column("ids"), lengths)]
        base = shard.column("shard")[0].as_py() << 40
        rows = [(keys[d], start, length, lengths[d], base + sequence, offset, ids[d][start : start + length].astype("<u4").tobytes()) for d, start, length, sequence, offset in fill(lengths, Index(ids, broadcast.value), window)]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

    return _dealt(tokens, rarity, total["n"] or 0, total["rows"]).groupBy("shard").applyInArrow(pack_shard, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
