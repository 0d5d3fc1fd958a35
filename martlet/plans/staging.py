"""Staging: raw source tables to short-named, keyed, tagged relations.

Each fact table is optionally capped, given a hashed line key and a channel
tag, and renamed; each dimension is renamed only. The specs below record, per
table, the source prefix, renames that differ from plain prefix stripping, the
key and its parts, the channel tag and the row cap the warehouse build uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.keys import surrogate_key
from martlet.operators.cap import cap_rows
from martlet.operators.rename import renamed
from martlet.sources.schemas import LOADED_AT, declared_columns


@dataclass(frozen=True)
class StageSpec:
    table: str
    prefix: str | None
    overrides: dict[str, str] = field(default_factory=dict)
    key: str | None = None
    key_parts: tuple[str, ...] = ()
    tag: str | None = None
    cap: int | None = None


# Staging rules per source table: prefix, special renames, hashed key, channel tag, row cap.
STAGE_SPECS: dict[str, StageSpec] = {
    "store_sales": StageSpec(
        "store_sales", "ss_", key="sale_id", key_parts=("ss_item_sk", "ss_ticket_number"),
        tag="store_sale", cap=10_000,
    ),
    "catalog_sales": StageSpec(
        "catalog_sales", "cs_", key="sale_id", key_parts=("cs_item_sk", "cs_order_number"),
        tag="catalog_sale", cap=10_000,
    ),
    "web_sales": StageSpec(
        "web_sales", "ws_", key="sale_id", key_parts=("ws_item_sk", "ws_order_number"),
        tag="web_sale", cap=100_000,
    ),
    "store_returns": StageSpec(
        "store_returns", "sr_", {"sr_returned_date_sk": "return_date_sk"},
        key="return_id", key_parts=("sr_item_sk", "sr_ticket_number"), tag="store_return", cap=1_000,
    ),
    "catalog_returns": StageSpec(
        "catalog_returns", "cr_",
        {"cr_returned_date_sk": "return_date_sk", "cr_returned_time_sk": "return_time_sk"},
        key="return_id", key_parts=("cr_item_sk", "cr_order_number"), tag="catalog_return", cap=1_000,
    ),
    "web_returns": StageSpec(
        "web_returns", "wr_",
        {"wr_returned_date_sk": "return_date_sk", "wr_returned_time_sk": "return_time_sk"},
        key="return_id", key_parts=("wr_item_sk", "wr_order_number"), tag="web_return", cap=1_000,
    ),
    "inventory": StageSpec(
        "inventory", "inv_", key="inventory_sk",
        key_parts=("inv_date_sk", "inv_item_sk", "inv_warehouse_sk"), cap=100_000,
    ),
    "date_dim": StageSpec("date_dim", "d_"),
    "item": StageSpec("item", "i_"),
    "promotion": StageSpec("promotion", "p_", {"p_promo_sk": "promotion_sk", "p_promo_id": "promotion_id"}),
    "warehouse": StageSpec("warehouse", "w_"),
    "catalog_page": StageSpec("catalog_page", "cp_"),
    "web_page": StageSpec("web_page", "wp_"),
    "web_site": StageSpec("web_site", None),
}

FACT_TABLES = ("store_sales", "catalog_sales", "web_sales", "store_returns", "catalog_returns", "web_returns")
DIMENSION_TABLES = ("date_dim", "item", "promotion", "warehouse", "catalog_page", "web_page", "web_site")


def stage(
    df: DataFrame, table: str, capped: bool = True, corrected: bool = False, keep_loaded_at: bool = False
) -> DataFrame:
    """Stage raw ``df`` of source ``table``.

    Output columns: the hashed key, the channel tag (facts), then every
    declared column in source order under its short name; ``loaded_at`` is
    left out unless ``keep_loaded_at`` (then it comes last). ``capped=False`` keeps every row. ``corrected=True`` hashes the
    channel tag ahead of the item and number, so a sale, its return and the
    other channels never share an id.
    """
    spec = STAGE_SPECS[table]
    present = set(df.columns)
    source_cols = [c for c in declared_columns(table) if c in present]
    head, head_names = [], []
    if spec.key:
        parts = list(spec.key_parts)
        if corrected and spec.tag:
            parts = [F.lit(spec.tag)] + parts
        head.append(surrogate_key(*parts))
        head_names.append(spec.key)
    if spec.tag:
        head.append(F.lit(spec.tag))
        head_names.append("transaction_type")
    old, new = renamed(source_cols, spec.prefix, spec.overrides, drop=[LOADED_AT])
    tail = [LOADED_AT] if keep_loaded_at and LOADED_AT in present else []
    raw = cap_rows(df, spec.cap) if capped else df
    # Columns are passed by name and renamed in one step, so building the plan
    # costs a couple of calls into the JVM instead of one per column.
    return raw.select(*head, *old, *tail).toDF(*head_names, *new, *tail)
