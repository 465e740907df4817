"""Rows under a number of their own, for operators that take tables of any columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martline.session import staged


def packed_rows(df: DataFrame, purpose: str, **more: Column) -> DataFrame:
    """(row, doc): each row whole under ``doc`` and its number, stored so that both stay the same.

    Packed, the table's columns cannot clash with those an operator adds; ``more`` adds
    columns that are computed from the table.
    """
    return staged(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
                            *[c.alias(name) for name, c in more.items()]), purpose)


def unpacked(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of the packed table again. ``changed`` replaces columns or adds them at the end."""
    return packed.select(*[(changed[c] if c in changed else F.col("doc").getField(c)).alias(c) for c in columns],
                         *[c.alias(name) for name, c in changed.items() if name not in columns])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
