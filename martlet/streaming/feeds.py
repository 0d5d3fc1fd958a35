"""Structured Streaming versions of the ledger and sales feeds.

Fact tables arrive as files; each stream reads them with the declared schema,
keeps its progress and state in a checkpoint folder, and writes through a
sink that is exactly-once across restarts (the file sink's commit log, or
``foreachBatch`` writes keyed by batch id into a versioned table).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.keys import row_hash
from martlet.plans import marts
from martlet.plans.builds import latest_per_key
from martlet.plans.channels import CHANNELS, RETURNS_FIELDS, RETURNS_TABLE, SALES_FIELDS, SALES_TABLE
from martlet.sources.parts import PartedTable
from martlet.sources.schemas import LOADED_AT, declared_schema
from martlet.sources.store import VersionedTable
from martlet.sources.tables import read_source, table_path


def file_pattern(path: str) -> str:
    """A glob naming exactly ``path``: file stream sources take directories or patterns, not single files."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


class StreamSources:
    """Fact tables as file streams under ``base``; dimensions as static tables."""

    FACTS = ("store_sales", "catalog_sales", "web_sales", "store_returns", "catalog_returns", "web_returns",
             "inventory")

    def __init__(self, spark: SparkSession, base: str, max_files_per_trigger: int | None = None):
        self.spark, self.base, self.max_files = spark, base, max_files_per_trigger

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self.FACTS:
            return read_source(self.spark, self.base, table)
        reader = self.spark.readStream.schema(declared_schema(table, with_loaded_at=True))
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(file_pattern(table_path(self.base, table)))


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ledger(spark: SparkSession, base: str, sink: str, checkpoint: str) -> DataFrame:
    """Append enriched ledger rows (uncapped warehouse rules) as fact files arrive.

    Facts are stream-static left-joined to the current customers, stores and
    calendar. Rows are appended once and never updated; the file sink's
    commit log plus the checkpoint make a restart resume without loss or
    duplicates.
    """
    ledger = marts.transactions(StreamSources(spark, base), capped=False)
    query = (
        ledger.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(ledger.schema).parquet(sink)


# --- groups that later rows can change ------------------------------------------------

def keep_groups(groups: DataFrame, key: Sequence[str], location: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation to the end of its input and return the latest row of each group.

    Each micro-batch adds the groups that it changed as a part of its own and
    rewrites nothing. A batch that is repeated after a restart is recognised by its number.
    """
    table = PartedTable(groups.sparkSession, location)

    def commit(batch: DataFrame, batch_id: int) -> None:
        head = table.latest()
        if head is None or int(head[1]) < batch_id:
            numbered = batch.withColumn("_batch_", F.lit(batch_id).cast("long"))
            table.commit([(str(batch_id), table.write(numbered, F.lit(str(batch_id))))])

    query = (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    schema = T.StructType([*groups.schema, T.StructField("_batch_", T.LongType())])
    return latest_per_key(table.read(schema), key, "_batch_").drop("_batch_")


def stream_sales_dedupe(spark: SparkSession, base: str, location: str, checkpoint: str) -> DataFrame:
    """Store sales with repeated deliveries dropped: one row per (item, ticket), the one loaded first.

    The earliest row of each line is kept in the checkpointed state, so the order in
    which files arrive does not matter, however late a delivery comes.
    """
    stream = StreamSources(spark, base)["store_sales"]
    key = ("ss_item_sk", "ss_ticket_number")
    others = [c for c in stream.columns if c not in key]
    first = stream.groupBy(*key).agg(F.min_by(F.struct(*others), "loaded_at").alias("first")).select(*key, "first.*")
    return keep_groups(first.select(*stream.columns), key, location, checkpoint)


def _refund_events(streams: StreamSources) -> DataFrame:
    """Sold and returned quantities of all channels; of a return also what tells it from other returns of its line."""
    parts = []
    for channel in CHANNELS:
        sold, returned = SALES_FIELDS[channel], RETURNS_FIELDS[channel]
        parts.append(streams[SALES_TABLE[channel]].select(
            F.lit(channel).alias("channel"), F.col(sold["item_sk"]).alias("item_sk"), F.col(sold["number"]).alias("number"),
            F.lit(True).alias("is_sale"), F.col(sold["quantity"]).alias("quantity"), F.lit(None).cast("struct<a:long,b:long>").alias("row"),
        ))
        returns = streams[RETURNS_TABLE[channel]]
        parts.append(returns.select(
            F.lit(channel), F.col(returned["item_sk"]), F.col(returned["number"]), F.lit(False), F.col(returned["return_quantity"]),
            row_hash([c for c in returns.columns if c != LOADED_AT]),
        ))
    return reduce(DataFrame.unionAll, parts)


def stream_refund_control(spark: SparkSession, base: str, location: str, checkpoint: str) -> DataFrame:
    """Every returned line with what was sold and returned of it: ``covered``, ``exceeds``, ``unknown`` quantity or ``no_sale``.

    Sales and returns may arrive in any order and at any time; each updates its
    line. Rows seen before are dropped by the state of the stream, so repeated deliveries count once.
    """
    events = _refund_events(StreamSources(spark, base)).dropDuplicates()
    key = ("channel", "item_sk", "number")
    lines = events.groupBy(*key).agg(
        F.max(F.when(F.col("is_sale"), F.col("quantity"))).alias("sold_quantity"),
        F.coalesce(F.sum(F.when(~F.col("is_sale"), F.col("quantity"))), F.lit(0)).alias("returned_quantity"),
        F.max("is_sale").alias("is_sold"), F.min("is_sale").alias("only_sold"),
    ).where("not only_sold")
    status = (
        F.when(~F.col("is_sold"), "no_sale").when(F.col("sold_quantity").isNull(), "unknown")
        .when(F.col("returned_quantity") > F.col("sold_quantity"), "exceeds").otherwise("covered")
    )
    return keep_groups(lines.select(*key, "sold_quantity", "returned_quantity", status.alias("status")), key, location, checkpoint)


# --- running per-day channel totals ---------------------------------------------------

def stream_daily_channel_totals(spark: SparkSession, base: str, table_location: str, checkpoint: str) -> DataFrame:
    """Per sold date and channel: lines, quantity and revenue, kept current as sales files arrive.

    Late rows update their day. The aggregation state is bounded by calendar
    days times channels and lives in the checkpoint; each micro-batch's full
    result is committed as a new version of the totals table.
    """
    streams = StreamSources(spark, base)
    dates = read_source(spark, base, "date_dim").select(F.col("d_date_sk").alias("__sk"), F.col("d_date").alias("sold_date"))
    parts = None
    for channel, table in SALES_TABLE.items():
        f = SALES_FIELDS[channel]
        part = streams[table].select(
            F.lit(channel).alias("channel"), F.col(f["sold_date_sk"]).alias("sold_date_sk"),
            F.col(f["quantity"]).alias("quantity"), F.col(f["ext_sales_price"]).alias("ext_sales_price"),
        )
        parts = part if parts is None else parts.unionAll(part)
    dated = parts.join(F.broadcast(dates), F.col("sold_date_sk") == F.col("__sk"), "inner")
    totals = dated.groupBy("sold_date", "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("ext_sales_price").alias("sales_amount"),
    )
    table = VersionedTable(spark, table_location)

    def commit(batch: DataFrame, batch_id: int) -> None:
        head = table.latest()
        if head is not None and int(head[2]) >= batch_id:
            return  # this batch was committed before a restart
        table.commit(batch, mark=str(batch_id))

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], totals.schema)
    return out.select("sold_date", "channel", "lines", "quantity", "sales_amount")
