"""Stacking relations whose columns differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def union_relations(
    relations: Sequence[tuple[str, DataFrame]],
    source_column: str | None = "source_relation",
) -> DataFrame:
    """Stack named relations by column name into the superset of their columns.

    Columns are ordered by first appearance across the inputs; a column an
    input lacks is a typed null on its rows. Duplicates are kept (this is
    ``UNION ALL``). When ``source_column`` is set it comes first and holds the
    input's name. Two inputs that give one column different types are
    rejected, naming the column, rather than coerced.
    """
    if not relations:
        raise ValueError("union_relations needs at least one relation")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    origin: dict[str, str] = {}
    schemas = [df.schema for _, df in relations]
    for (name, df), schema in zip(relations, schemas):
        for field in schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
                origin[field.name] = name
            elif isinstance(types[field.name], T.NullType):
                types[field.name] = field.dataType
            elif not isinstance(field.dataType, T.NullType) and field.dataType != types[field.name]:
                raise TypeError(
                    f"column {field.name!r} is {types[field.name].simpleString()} in {origin[field.name]!r}"
                    f" but {field.dataType.simpleString()} in {name!r}"
                )
    parts = []
    for (name, df), schema in zip(relations, schemas):
        present = {f.name: f.dataType for f in schema.fields}
        exprs = []
        if source_column is not None:
            exprs.append(f"{_quote_text(name)} AS `{source_column}`")
        for c in order:
            t = types[c].simpleString()
            if present.get(c) == types[c]:
                exprs.append(f"`{c}`")
            elif c in present:
                exprs.append(f"CAST(`{c}` AS {t}) AS `{c}`")
            else:
                exprs.append(f"CAST(NULL AS {t}) AS `{c}`")
        # One expression list per input: the plan is built in a single call.
        parts.append(df.selectExpr(*exprs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
