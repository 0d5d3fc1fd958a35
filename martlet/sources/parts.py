"""Stored tables in parts, each of which can be replaced without touching the others.

A part is a folder of Parquet files. What a commit writes goes to a new folder;
then one file is added to the table's manifest, which names the new folders of
the parts concerned. The latest entry of each part counts. A job that stops
before that file is there leaves the table as it was, and nothing is ever
deleted. There is a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.store import checkpointed, try_read

_MANIFEST = "version long, mark string, part string, path string"
_PART = "_part_"


class PartedTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")

    def _manifest(self) -> DataFrame:
        found = try_read(self.spark, f"{self.location}/_manifest", self.spark.createDataFrame([], _MANIFEST).schema)
        return self.spark.createDataFrame([], _MANIFEST) if found is None else found

    def latest(self) -> tuple[int, str] | None:
        """Version and mark of the last commit, if any."""
        row = self._manifest().orderBy(F.desc("version")).first()
        return None if row is None else (row["version"], row["mark"])

    def marks(self) -> list[str]:
        """The marks of all commits, in their order."""
        return [r["mark"] for r in self._manifest().select("version", "mark").distinct().orderBy("version").collect()]

    def parts(self, version: int | None = None) -> dict[str, str]:
        """The folder of each part that has rows, now or after an earlier ``version``."""
        rows = self._manifest() if version is None else self._manifest().where(F.col("version") <= version)
        newest = rows.where("part is not null").groupBy("part").agg(F.max_by("path", "version").alias("path"))
        return {r["part"]: r["path"] for r in newest.collect() if r["path"]}

    def replaced(self) -> list[str]:
        """Folders that were part of the table once and no longer are."""
        current = set(self.parts().values())
        return sorted(r["path"] for r in self._manifest().where("path is not null").select("path").distinct().collect() if r["path"] not in current)

    def read(self, schema, only: Iterable[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows of all parts, or ``only`` of some; no other folder is opened."""
        paths = self.parts(version)
        chosen = sorted(paths.values()) if only is None else [paths[p] for p in only if p in paths]
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, part: Column) -> dict[str, str]:
        """``rows`` in new folders by ``part`` (text without special characters), which no reader sees before a commit."""
        folder = f"{self.location}/{uuid.uuid4().hex}"
        rows.withColumn(_PART, part).write.partitionBy(_PART).parquet(folder)
        written = self.spark.read.schema(f"{_PART} string").parquet(folder).distinct().collect()
        return {r[0]: f"{folder}/{_PART}={r[0]}" for r in written}

    def commit(self, changes: Sequence[tuple[str, dict[str, str | None]]]) -> None:
        """Record one version for each (mark, folders by part), all at once. A part without a folder is empty from then on."""
        first = (self.latest() or (0, ""))[0] + 1
        rows = [(first + i, mark, part, path) for i, (mark, parts) in enumerate(changes) for part, path in (parts or {None: None}).items()]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.location}/_manifest")


def merge_latest(table: PartedTable, rows: DataFrame, key: Sequence[str], order: str, mark: str = "") -> None:
    """Merge ``rows`` into a table kept in buckets of its ``key``: per key the row with the latest ``order`` stays.

    Only the buckets that ``rows`` fall in are read and written again. Their
    number is that of the session's shuffle partitions when the table is made.
    """
    parts = table.parts()
    n = int(next(iter(parts)).split("-")[1]) if parts else int(table.spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.concat_ws("-", F.pmod(F.xxhash64(*key), F.lit(n)), F.lit(n))
    both, tasks = rows, n
    if parts:
        rows = checkpointed(rows)
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        both, tasks = table.read(rows.schema, touched).unionByName(rows), min(n, len(touched) or 1)
    others = [c for c in rows.columns if c not in key]
    # Dealt by bucket, so that the grouping needs no other shuffle and each bucket is written by one task, in the order of the grouping.
    kept = both.withColumn(_PART, bucket).repartition(tasks, _PART).groupBy(_PART, *key).agg(F.max_by(F.struct(*others), order).alias("_row_"))
    written = table.write(kept.select(_PART, *key, "_row_.*").select(*rows.columns, _PART), F.col(_PART))
    table.commit([(mark, written)])
