"""Renaming source columns to their short staged names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def short_name(column: str, prefix: str | None, overrides: Mapping[str, str] | None = None) -> str:
    """The staged name of ``column``: an override, else the name without ``prefix``."""
    if overrides and column in overrides:
        return overrides[column]
    if prefix and column.startswith(prefix):
        return column[len(prefix):]
    return column


def renamed(
    columns: Iterable[str],
    prefix: str | None,
    overrides: Mapping[str, str] | None = None,
    drop: Iterable[str] = (),
) -> tuple[list[str], list[str]]:
    """(source names, staged names) of ``columns`` in order, leaving out ``drop``."""
    dropped = set(drop)
    kept = [c for c in columns if c not in dropped]
    return kept, [short_name(c, prefix, overrides) for c in kept]
