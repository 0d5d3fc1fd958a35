"""Column functions for keys and signed amounts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null part of a hashed key, as the common warehouse
# surrogate-key convention writes it, so keys agree with ones built there.
NULL_PART_MARKER = "_dbt_utils_surrogate_key_null_"

# Separator between the parts of a hashed key.
KEY_SEPARATOR = "-"

# Text form of timestamps inside hashed keys.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_part(c: str | Column) -> Column:
    """One key part as text, with the null marker in place of a null."""
    return F.coalesce(as_column(c).cast("string"), F.lit(NULL_PART_MARKER))


def surrogate_key(*cols: str | Column) -> Column:
    """MD5 (lower-case hex) of the parts as text joined by ``-``.

    A null part is replaced by a fixed marker, so ``(1, null)`` and
    ``(null, 1)`` hash differently. Integers and decimals print as plain digits
    when cast; format timestamps with :func:`timestamp_text` before passing them.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[key_part(c) for c in cols]))


def timestamp_text(c: str | Column, fmt: str = KEY_TIMESTAMP_FORMAT) -> Column:
    """A timestamp as text in the session time zone (keep the session zone at UTC)."""
    return F.date_format(as_column(c), fmt)


def signed_amount(sale: str | Column, refund: str | Column) -> Column:
    """The sale amount, else the refund negated; keeps the decimal type of the inputs."""
    return F.coalesce(as_column(sale), -as_column(refund))


def instant(at: dt.datetime) -> Column:
    """``at`` as a timestamp. Without a zone it is read as UTC, wherever the driver runs."""
    return F.lit(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def row_hash(columns: Sequence[str]) -> Column:
    """128 bits that tell rows apart by ``columns``; nulls are equal to each other and to nothing else."""
    parts = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit("second"), *reversed(parts)).alias("b"))


def micros(at: dt.datetime) -> int:
    """``at`` in microseconds since 1970, as ``unix_micros`` has it. Without a zone it is read as UTC."""
    zoned = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return (zoned - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def from_micros(value: int) -> dt.datetime:
    """The time in UTC, without a zone, that is ``value`` microseconds after the start of 1970."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=value)
