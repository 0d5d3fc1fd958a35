"""A Merkle manifest of a table: one root for all of it, and for each row a witness that leads there.

The rows of a group are the leaves of a tree in which three nodes in a row have
one parent (fewer at the end); the groups' roots are the leaves of the last
tree. Leaves are appended one after the other. Each keeps the siblings it has
met on its way up so far, and gets more whenever the run of nodes above it is
complete, so no tree is walked twice.

A group of any size is cut into aligned blocks, each a whole subtree, which
tasks append to on their own. The roots of the blocks are then appended in the
same way, and what they meet extends the witnesses of their leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.selection import small_side
from martlet.sources.store import checkpointed

RUN = 3
BLOCK_LEVELS = 7
#: Leaves in a block.
BLOCK = RUN**BLOCK_LEVELS
#: Rows with a witness (about a kilobyte each) that may be broadcast.
BROADCAST_WITNESSES = 50_000

_WITNESS = "array<struct<before:binary,after:binary>>"


def leaf(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: of each value its length in bytes and its text, so that no two rows are written alike. A null is "-"."""

    def written(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[written(v) for v in values]).cast("binary"), 256)


class Tree:
    """A tree that grows at its right end, with the witness of each leaf."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[bytes, bytes]]] = []
        #: By level: the nodes of the run that is still open, each with its first leaf.
        self.open: list[list[tuple[str, int]]] = []

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, len(self.witnesses) - 1)

    def _add(self, level: int, node: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, first))
        if len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Give the leaves under each node of the open run its siblings, and append the parent one level up."""
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            siblings = bytes.fromhex("".join(nodes[:i])), bytes.fromhex("".join(nodes[i + 1 :]))
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._add(level + 1, hashlib.sha256("".join(nodes).encode()).hexdigest(), run[0][1])

    def close(self, levels: int | None = None) -> str:
        """The root, after completing the runs that are open: up to ``levels``, or until one node is left."""
        level = 0
        while level < levels if levels is not None else sum(map(len, self.open)) > 1:
            if level < len(self.open) and self.open[level]:
                self._complete(level)
            level += 1
        return next(run[0][0] for run in self.open if run)


def _with_witnesses(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``witness`` and ``root``. They have ``tree``, ``at`` (0, 1, ...), ``size`` of the tree, ``node`` and others."""
    names = nodes.columns
    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema}
    schema = ", ".join(f"`{c}` {t}" for c, t in (kinds | {"witness": _WITNESS, "root": "string"}).items())

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("at").select(names)
        tree = Tree()
        for node in block.column("node").to_pylist():
            tree.append(node)
        root = tree.close(BLOCK_LEVELS if block.column("size")[0].as_py() > BLOCK else None)
        steps = [step for witness in tree.witnesses for step in witness]
        sides = [pa.array([step[i] for step in steps], pa.binary()) for i in (0, 1)]
        ends = [0]
        for witness in tree.witnesses:
            ends.append(ends[-1] + len(witness))
        witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))
        return block.append_column("witness", witnesses).append_column("root", pa.array([root] * len(block), pa.string()))

    found = checkpointed(nodes.groupBy("tree", F.floor(F.col("at") / BLOCK)).applyInArrow(build, schema))
    if (found.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return found
    roots = found.where(F.col("at") % BLOCK == 0)
    above = _with_witnesses(roots.select("tree", F.expr(f"at div {BLOCK}").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("root").alias("node")))
    above = above.select("tree", F.col("at").alias("_block_"), F.col("witness").alias("_more_"), F.col("root").alias("_root_"))
    joined = found.drop("root").withColumn("_block_", F.expr(f"at div {BLOCK}")).join(small_side(above, BROADCAST_WITNESSES), ["tree", "_block_"])
    return joined.select(*names, F.concat("witness", "_more_").alias("witness"), F.col("_root_").alias("root"))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` and its ``size``. No tree is ever sorted by a single task."""
    keys = [F.col("tree"), *[F.col(c).asc_nulls_first() for c in order]]
    placed = checkpointed(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id_", F.monotonically_increasing_id()))
    part = F.shiftright("_id_", 33).alias("_part_")
    parts = placed.groupBy("tree", part).agg(F.min("_id_").alias("_first_"), F.count("*").alias("_n_"))
    shift = F.expr("sum(_n_) over (partition by tree order by _part_) - _n_ - _first_").alias("_shift_")
    parts = parts.select("tree", "_part_", shift, F.expr("sum(_n_) over (partition by tree)").alias("size"))
    joined = placed.withColumn("_part_", part).join(small_side(parts), ["tree", "_part_"])
    return joined.select(*rows.columns, (F.col("_id_") + F.col("_shift_")).alias("at"), "size")


def folded(node: Column, witness: Column) -> Column:
    """The root that ``witness`` leads to from ``node``."""
    return F.aggregate(witness, node, lambda below, step: F.sha2(F.concat(_hex(step["before"]), below, _hex(step["after"])).cast("binary"), 256))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def witness_digest(witness: Column) -> Column:
    """Digest of all siblings of a witness, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(witness, lambda step: F.concat(_hex(step["before"]), _hex(step["after"])))).cast("binary"), 256)


def manifest(docs: DataFrame, columns: Sequence[str], group: str = "source", key: str = "doc_id", keep: Sequence[Column] = ()) -> DataFrame:
    """One row per row of ``docs``: ``key``, the ``keep`` columns, ``leaf``, ``subroot`` of its group, ``root`` and ``witness``.

    columns: what the leaf is a digest of. Leaves follow each other by ``key``,
    nulls first and repeated keys by their digest; so do groups, by the bytes
    of their name, null first. Rows that repeat another in full are leaves of
    their own. An empty table has no root and gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    rows = checkpointed(docs.select(name, F.col(key).alias("_key_"), leaf(columns).alias("node"), *[c.alias(f"_keep_{i}") for i, c in enumerate(keep)]))
    leaves = _with_witnesses(_numbered(rows, ["_key_", "node"]))
    groups = leaves.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node"))
    top = _with_witnesses(_numbered(groups, ["group"]))
    top = top.select(F.col("group").alias("tree"), F.col("witness").alias("_more_"), F.col("root").alias("_root_"))
    names = [docs.select(c).columns[0] for c in keep]
    return leaves.join(small_side(top, BROADCAST_WITNESSES), "tree").select(
        F.col("_key_").alias(key), *[F.col(f"_keep_{i}").alias(c) for i, c in enumerate(names)], F.col("node").alias("leaf"),
        F.col("root").alias("subroot"), F.col("_root_").alias("root"), F.concat("witness", "_more_").alias("witness"),
    )
