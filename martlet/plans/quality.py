"""Data-quality checks: key tests, freshness, orphans, conformance, quarantine, repeats.

Every check returns a DataFrame of findings; none collects rows to the
driver. Key tests over several relations are stacked into one relation first,
so all of them cost a single aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.keys import instant, row_hash
from martlet.sources.schemas import LOADED_AT, declared_schema
from martlet.sources.tables import Sources

# --- key tests -----------------------------------------------------------------

KeyedRelation = tuple[str, str, DataFrame]  # (model name, key column, relation)


def _stacked_keys(relations: Sequence[KeyedRelation]) -> DataFrame:
    parts = [
        df.select(F.lit(model).alias("model"), F.lit(key).alias("key_column"), F.col(key).cast("string").alias("value"))
        for model, key, df in relations
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def _value_counts(relations: Sequence[KeyedRelation]) -> DataFrame:
    return _stacked_keys(relations).groupBy("model", "key_column", "value").agg(F.count(F.lit(1)).alias("n"))


def unique_failures(relations: Sequence[KeyedRelation]) -> DataFrame:
    """Repeated non-null key values: (model, unique_field, n_records)."""
    counts = _value_counts(relations)
    return counts.where(F.col("value").isNotNull() & (F.col("n") > 1)).select(
        "model", F.col("value").alias("unique_field"), F.col("n").alias("n_records")
    )


def not_null_failures(relations: Sequence[KeyedRelation]) -> DataFrame:
    """Relations with null keys: (model, key_column, null_rows)."""
    stacked = _stacked_keys(relations).where(F.col("value").isNull())
    return stacked.groupBy("model", "key_column").agg(F.count(F.lit(1)).alias("null_rows"))


def key_audit_of(relations: Sequence[KeyedRelation]) -> DataFrame:
    """Two rows per relation (unique, not_null): failures and pass or fail, empty relations included."""
    spark = relations[0][2].sparkSession
    counts = _value_counts(relations)
    per_relation = counts.groupBy("model", "key_column").agg(
        F.count(F.when(F.col("value").isNotNull() & (F.col("n") > 1), 1)).alias("unique_failures"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
    )
    names = spark.createDataFrame([(m, k) for m, k, _ in relations], "model string, key_column string")
    full = names.join(per_relation, ["model", "key_column"], "left")
    tests = full.select(
        "model",
        "key_column",
        F.explode(
            F.array(
                F.struct(F.lit("unique").alias("test"), F.coalesce("unique_failures", F.lit(0)).cast("long").alias("failures")),
                F.struct(F.lit("not_null").alias("test"), F.coalesce("null_rows", F.lit(0)).cast("long").alias("failures")),
            )
        ).alias("t"),
    )
    return tests.select(
        "model", "key_column", "t.test", "t.failures",
        F.when(F.col("t.failures") == 0, "pass").otherwise("fail").alias("status"),
    )


# --- freshness -----------------------------------------------------------------

WARN_AFTER = dt.timedelta(days=15)
ERROR_AFTER = dt.timedelta(days=60)


def source_freshness(
    tables: Sequence[tuple[str, DataFrame]],
    as_of: dt.datetime,
    warn_after: dt.timedelta = WARN_AFTER,
    error_after: dt.timedelta = ERROR_AFTER,
    loaded_at: str = LOADED_AT,
) -> DataFrame:
    """Age of the newest row per table against ``as_of``: pass, warn or error.

    Age at most ``warn_after`` passes, at most ``error_after`` warns, more (or
    an empty table) is an error. Compared in microseconds, so exactly 15 days
    passes and one second more warns.
    """
    spark = tables[0][1].sparkSession
    stacked = None
    for name, df in tables:
        part = df.select(F.lit(name).alias("source"), F.col(loaded_at).alias("loaded_at"))
        stacked = part if stacked is None else stacked.unionAll(part)
    newest = stacked.groupBy("source").agg(F.max("loaded_at").alias("max_loaded_at"))
    names = spark.createDataFrame([(n,) for n, _ in tables], "source string")
    at = instant(as_of)
    age_us = F.unix_micros(at) - F.unix_micros(F.col("max_loaded_at"))
    warn_us = int(warn_after.total_seconds() * 1_000_000)
    error_us = int(error_after.total_seconds() * 1_000_000)
    return names.join(newest, "source", "left").select(
        "source",
        "max_loaded_at",
        F.floor(age_us / F.lit(1_000_000)).cast("long").alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age_us <= warn_us, "pass")
        .when(age_us <= error_us, "warn")
        .otherwise("error")
        .alias("status"),
    )


# --- orphan foreign keys ---------------------------------------------------------

def orphan_keys(
    facts: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]],
    dimensions: dict[str, DataFrame],
) -> DataFrame:
    """Per checked fact column: rows whose non-null key is absent from its dimension.

    ``facts`` lists (table name, relation, [(column, dimension name)]);
    ``dimensions`` maps a dimension name to a one-column relation of its keys.
    Each fact table is scanned once; keys are reduced to distinct values per
    column before they meet the dimension keys.
    """
    stacked = None
    for table, df, checks in facts:
        pairs = F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.lit(dim).alias("dim"), F.col(c).cast("long").alias("key"))
                for c, dim in checks
            ])
        ).alias("p")
        part = df.select(F.lit(table).alias("table_name"), pairs).select("table_name", "p.*")
        stacked = part if stacked is None else stacked.unionAll(part)
    per_key = stacked.groupBy("table_name", "column_name", "dim", "key").agg(F.count(F.lit(1)).alias("rows"))
    dim_keys = None
    for name, keys in dimensions.items():
        part = keys.select(F.lit(name).alias("dim"), F.col(keys.columns[0]).cast("long").alias("key")).distinct()
        dim_keys = part if dim_keys is None else dim_keys.unionAll(part)
    known = dim_keys.withColumn("known", F.lit(True))
    flagged = per_key.join(known, ["dim", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    found = flagged.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_rows"),
    )
    checked = known.sparkSession.createDataFrame([(t, c) for t, _, checks in facts for c, _ in checks], "table_name string, column_name string")
    return checked.join(found, ["table_name", "column_name"], "left").fillna(0)


# --- schema conformance -----------------------------------------------------------

CONFORMANCE_SCHEMA = "table_name string, column_name string, expected_type string, found_type string, status string"


def conformance_rows(found: Sequence[tuple[str, T.StructType]]) -> list[tuple]:
    """Each column of the found and the declared schemas with its types and status (names exact).

    Status is 'ok', 'missing' (declared, not found), 'extra' (found, not
    declared) or 'type_mismatch'.
    """
    rows = []
    for table, schema in found:
        declared = {f.name: f.dataType.simpleString() for f in declared_schema(table).fields}
        have = {f.name: f.dataType.simpleString() for f in schema.fields}
        for name, expected in declared.items():
            got = have.get(name)
            status = "missing" if got is None else ("ok" if got == expected else "type_mismatch")
            rows.append((table, name, expected, got, status))
        for name, got in have.items():
            if name not in declared:
                rows.append((table, name, None, got, "extra"))
    return rows


def schema_conformance(spark: SparkSession, found: Sequence[tuple[str, T.StructType]]) -> DataFrame:
    """``conformance_rows`` as a relation. This reads only schemas, never rows."""
    return spark.createDataFrame(conformance_rows(found), CONFORMANCE_SCHEMA)


class ConformanceError(ValueError):
    """A raw table lacks a declared column or delivers it with another type."""


def require_conformance(found: Sequence[tuple[str, T.StructType]]) -> None:
    """Stop, naming every declared column that is missing or has another type."""
    bad = [f"{table}.{column} ({status})" for table, column, _, _, status in conformance_rows(found)
           if status in ("missing", "type_mismatch")]
    if bad:
        raise ConformanceError(f"{len(bad)} source columns do not conform: {', '.join(bad)}")


def checked_sources(spark: SparkSession, base: str, tables: Sequence[str]) -> Sources:
    """The raw tables under ``base``, for a build that reads ``tables``: stops before anything is built if one lacks a column.

    Without this a missing column would read as nulls.
    """
    src = Sources(spark, base)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        require_conformance(list(zip(tables, pool.map(lambda t: src.raw(t).schema, tables))))
    return src


# --- store sales quarantine ---------------------------------------------------------

QUARANTINE_RULES = ("unknown_date", "bad_quantity", "missing_amount")


def quarantine_reason(known_date: Column) -> Column:
    """The first rule a raw store-sales line breaks, or null when it breaks none."""
    return (
        F.when(F.col("ss_sold_date_sk").isNull() | ~known_date, "unknown_date")
        .when(F.col("ss_quantity").isNull() | (F.col("ss_quantity") < 1), "bad_quantity")
        .when(F.col("ss_sales_price").isNull() | F.col("ss_ext_sales_price").isNull(), "missing_amount")
    )


def label_store_sales(store_sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Raw store sales plus ``reason`` (null for clean rows); one row per input row."""
    known = date_dim.select(F.col("d_date_sk").alias("__known_sk")).distinct().withColumn("__known", F.lit(True))
    joined = store_sales.join(known, store_sales["ss_sold_date_sk"] == known["__known_sk"], "left")
    return joined.select(*store_sales.columns, quarantine_reason(F.col("__known").isNotNull()).alias("reason"))


# --- repeated deliveries --------------------------------------------------------------

def delivery_repeats(table: str, df: DataFrame, natural_key: Sequence[str], loaded_at: str = LOADED_AT) -> DataFrame:
    """One row: total rows, distinct rows, keys on several rows, keys at several load times.

    Rows are told apart by a hash, so that only keys and hashes are shuffled.
    """
    exact = df.groupBy(*natural_key, loaded_at, row_hash(df.columns).alias("row")).agg(F.count(F.lit(1)).alias("n"))
    per_key = exact.groupBy(*natural_key).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("d"),
        F.countDistinct(loaded_at).alias("loads"),
    )
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("loads") > 1, 1)).alias("redelivered_keys"),
    )


# --- versioned item dimension ---------------------------------------------------------

def item_version_overlaps(item: DataFrame) -> DataFrame:
    """Pairs of versions of one product whose validity periods share a day.

    Periods run from start to end inclusive; a null end is open-ended. The
    pair join is keyed on the business id, and the item dimension has a fixed
    size that does not grow with the facts.
    """
    v = item.select(
        F.col("i_item_id").alias("item_id"), F.col("i_item_sk").alias("sk"),
        F.col("i_rec_start_date").alias("start"), F.col("i_rec_end_date").alias("end"),
    )
    a, b = v.alias("a"), v.alias("b")
    far = F.lit(dt.date(9999, 12, 31))
    overlap = (
        (F.col("a.item_id") == F.col("b.item_id"))
        & (F.col("a.sk") < F.col("b.sk"))
        & (F.col("a.start") <= F.coalesce(F.col("b.end"), far))
        & (F.col("b.start") <= F.coalesce(F.col("a.end"), far))
    )
    return a.join(b, overlap, "inner").select(
        F.col("a.item_id").alias("item_id"),
        F.col("a.sk").alias("item_sk_a"),
        F.col("b.sk").alias("item_sk_b"),
        F.when(F.col("a.end").isNull() & F.col("b.end").isNull(), "two_open").otherwise("overlap").alias("problem"),
    )


# --- late arrivals -----------------------------------------------------------------------

LATE_AFTER_DAYS = 7


def late_arrivals(stacked: DataFrame, date_dim: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows, late rows and the largest lag per table and business month.

    ``stacked`` holds (table_name, date_sk, loaded_at). A row is late when it
    was loaded at least ``late_after_days`` after its business day began
    (00:00 UTC); rows with a null or unknown business date are left out.
    """
    dates = F.broadcast(date_dim.select(F.col("d_date_sk").alias("__sk"), F.col("d_date").alias("business_date")))
    dated = stacked.join(dates, stacked["date_sk"] == dates["__sk"], "inner")
    start = F.to_timestamp(F.col("business_date"))
    lag_us = F.unix_micros(F.col("loaded_at")) - F.unix_micros(start)
    day_us = 86_400 * 1_000_000
    return dated.groupBy("table_name", F.trunc("business_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag_us >= F.lit(late_after_days * day_us), 1)).alias("late_rows"),
        F.max(F.floor(lag_us / F.lit(day_us))).cast("int").alias("max_lag_days"),
    )
