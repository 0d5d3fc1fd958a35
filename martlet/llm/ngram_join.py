"""Exact Jaccard join of documents on word shingles, by parity sketches.

The hash of each shingle of a document is XORed into one part of its sketch. Two
sketches then differ in at most as many parts as the shingle sets have elements
that are not common. Sizes fall into bands; for each band the threshold bounds
that number by some d, and the sketch has more than d parts, so that two linked
documents agree in some. A document that agrees with others in fewer parts than
a link needs has none. Documents that agree in a part are compared by the bits
of a finer sketch, in which each shingle toggles one bit, and pairs that may be
linked by their shingles.

Documents with equal sets are one node from the start. Among the documents that
agree in a part, those that links already join need no more comparisons, so a
large group of near copies costs no more than its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.selection import restricted, small_side
from martlet.llm.textarrays import mix, shingles, slices, words
from martlet.operators.components import components
from martlet.sources.store import checkpointed

#: Sketches compared in one task at once; larger groups are dealt over tasks in blocks.
BLOCK = 4096
#: So many members of a larger group are in each of its blocks.
HUBS = 4
#: Rows of groups with the same leader that one task gets, give or take the size of a group.
TASK_ROWS = 1 << 16
#: The top bits of a key that the filter of repeated keys looks at. The filter takes 32 MB.
FILTER_BITS = 28


@dataclass(frozen=True)
class Similarity:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of percent / 100 or more."""

    percent: int = 80
    width: int = 5

    @property
    def ratio(self) -> float:
        """Sizes of a band differ by less than this factor. Linked documents are in the same band or in neighbouring ones."""
        return max(1.2, 100 / self.percent)

    def most_apart(self, sizes: np.ndarray) -> np.ndarray:
        """Most elements that two linked sets with so many elements in sum can fail to share."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def linked(self, common: int, a: int, b: int) -> bool:
        return 100 * common >= self.percent * (a + b - common)

    def band(self, n: int) -> int:
        return math.floor(math.log(n) / math.log(self.ratio) + 1e-9)

    def bands(self, n: int) -> list[int]:
        """The band of a set, and the next one if that can hold a set linked with it."""
        own = self.band(n)
        return [own, own + 1] if self.band(100 * n // self.percent) > own else [own]

    def parts(self, band: int) -> tuple[int, int]:
        """Parts of a sketch, and how many of them at least two linked sets have in common."""
        most = int(self.most_apart(np.array(2 * math.ceil(self.ratio ** (band + 1)))))
        return most + most // 4 + 1, most // 4 + 1


def sketch(hashes: np.ndarray, parts: int, single_bits: bool = False) -> np.ndarray:
    """``parts`` words of 64 bits: each of the sorted hashes toggles half of the bits of one word, or a single bit."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    out = np.zeros(parts, np.uint64)
    out[part[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)) if single_bits else mix(hashes), first)
    return out


def shingle_sets(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Per row: ``doc_id``, the size of its set and two hashes that name the set."""
    kind = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_shingles", "first", "second")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, bounds = shingles(*words(part.column("text")), rule.width)
                sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]).astype(np.uint64) for x in (hashes, mix(hashes))]
                first, second = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(first), pa.array(second)], schema=kind)

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, n_shingles long, first long, second long")


def part_keys(hashes: np.ndarray, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """A key for each part of the sketches of a set, and how many keys of its band the set shares with any set linked in that band.

    The last six bits of a key are its band. Parts without a shingle get no key
    if linked sets must agree in others too.
    """
    keys, least = [], []
    for band in rule.bands(len(hashes)):
        parts, common = rule.parts(band)
        values = sketch(hashes, parts)
        index = np.flatnonzero(values)
        needed = common - (parts - len(index))
        if needed < 1:
            index, needed = np.arange(parts), 1
        place = mix(index.astype(np.uint64) + np.uint64(1 + (band << 32)))
        keys.append(mix(values[index] ^ place) & ~np.uint64(63) | np.uint64(band))
        least.append(np.full(len(index), needed, np.int32))
    return np.concatenate(keys), np.concatenate(least)


def _slices_with_keys(batches: Iterator[pa.RecordBatch], rule: Similarity) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, the ids of their documents and the numbers of keys that links need, for some texts at a time."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = shingles(*words(part.column("text")), rule.width)
            ids = part.column("doc_id").to_numpy()
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                keys, least = zip(*(part_keys(hashes[bounds[i] : bounds[i + 1]], rule) for i in full.tolist()))
                yield np.concatenate(keys), np.repeat(ids[full], [len(k) for k in keys]), np.concatenate(least)


def repeated_keys(docs: DataFrame, rule: Similarity) -> np.ndarray:
    """A filter that every key found twice or more passes, and few others: one bit for each value of a key's first FILTER_BITS bits.

    Tasks send four bytes a key, and a key that is frequent in some texts only
    twice. With so many keys that most bits are set, the filter spares less but
    loses nothing.
    """
    bits = min(16, max(10, math.ceil(math.log2(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))))
    size = 1 << (FILTER_BITS - bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, _ in _slices_with_keys(batches, rule):
            keys = np.sort(keys >> np.uint64(32 - bits))
            third = np.zeros(len(keys), bool)
            third[2:] = keys[2:] == keys[:-2]
            keys = keys[~third]
            share = (keys >> np.uint64(32)).astype(np.int32)
            first = np.flatnonzero(np.diff(share, prepend=-1))
            ends = [*first[1:].tolist(), len(keys)]
            low = keys.astype(np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(share[first]), pa.array([low[a:b].tobytes() for a, b in zip(first.tolist(), ends)], pa.binary())], names=["share", "keys"])

    def mark(share: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(share.column("keys").to_pylist()), np.uint32))
        found = np.zeros(size, bool)
        found[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(32 - FILTER_BITS + bits)] = True
        return pa.table({"share": share.column("share").slice(0, 1), "bits": pa.array([np.packbits(found).tobytes()], pa.binary())})

    sent = docs.select("doc_id", "text").mapInArrow(cut, "share int, keys binary")
    out = np.zeros((1 << bits, size // 8), np.uint8)
    for row in sent.groupBy("share").applyInArrow(mark, "share int, bits binary").toArrow().to_pylist():
        out[row["share"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _shared_keys(docs: DataFrame, rule: Similarity) -> DataFrame:
    """``key, doc_id, least`` of each part of each document whose key the filter lets pass."""
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_keys(docs, rule))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, least in _slices_with_keys(batches, rule):
            at = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            passed = np.flatnonzero(repeated.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1)
            yield pa.RecordBatch.from_arrays([pa.array(keys[passed].view(np.int64)), pa.array(ids[passed], pa.int64()), pa.array(least[passed])], names=["key", "doc_id", "least"])

    return docs.select("doc_id", "text").mapInArrow(cut, "key long, doc_id long, least int")


def _groups(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Documents that agree in a part, one row each: ``key`` names the group, ``members`` is its size. Equal groups of several parts come once.

    ``leader`` is the smallest id in any group of any of its documents, so that
    groups with common documents mostly have the same one. Groups are counted
    and joined, never gathered, as one part may be common to a third of all
    documents.
    """
    passed = checkpointed(_shared_keys(docs, rule))
    repeated = passed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    agreed = passed.join(repeated.select("key"), "key").withColumn("agreed", F.expr("count(*) over (partition by doc_id, key & 63)"))
    shared = checkpointed(agreed.where("agreed >= least").select("key", "doc_id"))
    whole = shared.groupBy("key").agg(F.count("*").alias("members"), *[F.expr(f"sum(xxhash64(doc_id, {i}) >> 20)").alias(f"name{i}") for i in (1, 2)], F.min("doc_id").alias("leader"))
    single = whole.groupBy("members", "name1", "name2", F.expr("key & 63")).agg(F.min("key").alias("key"), F.min("leader").alias("leader")).where("members > 1")
    groups = shared.join(single.select("key", "members", "leader"), "key")
    nearest = checkpointed(groups.withColumn("leader", F.expr("min(leader) over (partition by doc_id)")))
    return nearest.drop("leader").join(nearest.groupBy("key").agg(F.min("leader").alias("leader")), "key")


class Linker:
    """Finds the links among some documents group by group, and remembers what they join."""

    def __init__(self, ids: list[int], texts: pa.Array, rule: Similarity):
        self.rule, self.ids = rule, ids
        self.rows: dict[int, list[int]] = {}
        for i, d in enumerate(ids):
            self.rows.setdefault(d, []).append(i)
        values, bounds = shingles(*words(texts), rule.width)
        self.sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        self.sizes = np.diff(bounds)
        self.joined = np.arange(len(ids))
        self.members = {i: [i] for i in range(len(ids))}
        self.apart: set[tuple[int, int]] = set()
        self.links: list[tuple[int, int]] = []
        self.sketches: dict[tuple[int, int], np.ndarray] = {}

    def _sketch(self, i: int, band: int) -> np.ndarray:
        if (i, band) not in self.sketches:
            self.sketches[i, band] = sketch(self.sets[i], self.rule.parts(band)[0], single_bits=True)
        return self.sketches[i, band]

    def _linked(self, a: int, b: int) -> bool:
        pair = min(a, b), max(a, b)
        if pair in self.apart:
            return False
        common = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
        if not self.rule.linked(common, len(self.sets[a]), len(self.sets[b])):
            self.apart.add(pair)
            return False
        self.links.append((self.ids[pair[0]], self.ids[pair[1]]))
        self._join(a, b)
        return True

    def _join(self, a: int, b: int) -> None:
        if self.joined[a] != self.joined[b]:
            old, new = sorted((self.joined[a], self.joined[b]), key=lambda x: len(self.members[x]))
            self.joined[self.members[old]] = new
            self.members[new] += self.members.pop(old)

    def know(self, documents: list[int], components: list[int]) -> None:
        """Take documents of the same component as joined."""
        first: dict[int, int] = {}
        for document, component in dict(zip(documents, components)).items():
            for i in self.rows[document]:
                self._join(first.setdefault(component, i), i)

    def search(self, documents: list[int], band: int) -> None:
        """Join all documents of a group that links join. Each is compared with those that are not joined to it yet."""
        own = np.array([i for d in dict.fromkeys(documents) for i in self.rows[d]])
        if (self.joined[own] == self.joined[own[0]]).all():
            return
        values = np.stack([self._sketch(i, band) for i in own.tolist()])
        for at, doc in enumerate(own.tolist()):
            rest = at + 1 + np.flatnonzero(self.joined[own[at + 1 :]] != self.joined[doc])
            if not len(rest):
                continue
            apart = np.bitwise_count(values[rest] ^ values[at]).sum(1, dtype=np.int64)
            near = rest[apart <= self.rule.most_apart(self.sizes[own[rest]] + self.sizes[doc])]
            for other in own[near].tolist():
                if self.joined[other] != self.joined[doc]:
                    self._linked(doc, other)


def _links(groups: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """Links ``a, b`` that join all documents of each group that any links join.

    Groups over BLOCK are searched block by block, with a few members of the
    group in every block. As near copies are near these too, that joins most of
    a family across all blocks. What is not joined to the largest part of its
    group by then meets the whole group in a second search, so that no link is
    missed.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = groups.withColumn("blocks", blocks).withColumn("low", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn("high", F.col("low"))
    columns = ["key", "leader", "low", "high", "doc_id"]
    large = dealt.where("blocks > 1")
    hubs = F.array_distinct(F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(HUBS)]))
    shared = large.groupBy("key", "leader", "blocks").agg(hubs.alias("hubs"))
    if shared.isEmpty():
        return _search(dealt.select(*columns, F.lit(None).cast("long").alias("component")), docs, rule)
    everywhere = shared.withColumn("low", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("high", F.col("low"))
    rows = dealt.select(*columns).unionByName(everywhere.withColumn("doc_id", F.explode("hubs")).select(*columns))
    found = checkpointed(_search(rows.withColumn("component", F.lit(None).cast("long")), docs, rule))
    return found.unionByName(_search(_left_over(large, found), docs, rule))


def _left_over(large: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of blocks in which the members that ``found`` does not join to the largest part of their group meet all others."""
    joined = components(found).withColumnRenamed("node", "doc_id")
    large = checkpointed(large.join(joined, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    parts = large.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
    rows = large.drop("high").join(main.where("others > 0"), "key").withColumn("other_blocks", F.ceil(F.col("others") / BLOCK).cast("int"))
    met = F.transform(F.sequence(F.lit(0), F.col("other_blocks") - 1), lambda other: F.struct(other.alias("low"), F.col("low").alias("high")))
    own = F.pmod(F.xxhash64("doc_id"), "other_blocks").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: F.struct(own.alias("low"), block.alias("high")))
    pairs = F.when(F.col("component") == F.col("main"), met).otherwise(F.array_union(met, meets))
    return rows.select("key", "leader", "doc_id", "component", F.explode(pairs).alias("pair")).select("key", "leader", "pair.low", "pair.high", "doc_id", "component")


def _search(rows: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """Links ``a, b`` that join all documents with the same ``key``, ``low`` and ``high`` that any links join; those with the same ``component`` are joined already.

    Groups with the same leader share a task, as they share most documents, or
    several tasks if they have more than TASK_ROWS rows.
    """
    led = rows.groupBy("leader").agg(F.ceil(F.count("*") / TASK_ROWS).alias("shares"))
    n_tasks = max(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // TASK_ROWS)
    share = F.pmod(F.xxhash64("key"), "shares")
    task = F.pmod(F.xxhash64("leader", share, "low", "high"), F.lit(n_tasks))
    rows = rows.join(small_side(led), "leader").withColumn("task", task).select("task", "key", "low", "high", "doc_id", "component")
    wanted = small_side(rows.select(F.col("task").alias("text_task"), "doc_id").distinct())
    needed = docs.join(wanted, "doc_id").select("text_task", "doc_id", "text")

    def search(groups: pa.Table, texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("doc_id")
        linker = Linker(texts.column("doc_id").to_pylist(), texts.column("text").combine_chunks(), rule)
        names = ["key", "low", "high"]
        groups = groups.sort_by([(c, "ascending") for c in [*names, "doc_id"]])
        known = groups.filter(pc.is_valid(groups.column("component")))
        linker.know(known.column("doc_id").to_pylist(), known.column("component").to_pylist())
        keys, ids = np.stack([groups.column(c).to_numpy() for c in names]), groups.column("doc_id").to_pylist()
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                linker.search(ids[a:b], int(keys[0, a]) & 63)
        a, b = zip(*linker.links) if linker.links else ([], [])
        return pa.Table.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return rows.groupBy("task").cogroup(needed.groupBy("text_task")).applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row, where the last is the smallest id that links lead to.

    Ids name documents: of rows that repeat an id, those with other texts may
    miss links.
    A text without words has an empty set and no links; a row without an id
    gets the component of its equals that have one, else null.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    sets = checkpointed(shingle_sets(docs, rule))
    same = ["n_shingles", "first", "second"]
    classes = checkpointed(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")))
    copies = sets.join(classes, same).where("doc_id != node").select("doc_id")
    groups = checkpointed(_groups(restricted(docs.where("doc_id is not null"), copies, "left_anti"), rule))
    found = components(_links(groups, docs, rule))
    placed = sets.select("doc_id", *same).join(classes, same, "left").join(found, "node", "left")
    return placed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "node")).alias("component_id"))


def one_of_each(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """The rows of ``docs``, in full, less the near duplicates: of each component the document with its smallest id stays.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    gone = near_duplicates(docs, rule).where("doc_id != component_id").select("doc_id")
    return restricted(docs, gone, "left_anti")
