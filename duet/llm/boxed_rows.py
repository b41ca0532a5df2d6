"""Rows of a caller's table beside columns of our own, whatever the caller's columns are called."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"


def boxed(df: DataFrame, beside: Mapping[str, Column]) -> DataFrame:
    """Each row of ``df`` as one struct column ``row``, with the new columns ``beside`` it."""
    return df.select(F.struct(*[F.col(f"`{name}`") for name in df.columns]).alias(ROW), *(column.alias(name) for name, column in beside.items()))


def unboxed(df: DataFrame, columns: Sequence[str], added: Mapping[str, Column] | None = None) -> DataFrame:
    """The boxed ``columns`` again; an ``added`` one takes the place of one of its name (compared without case) or comes last."""
    added = dict(added or {})
    by_name = {name.lower(): name for name in added}
    kept = [added.pop(by_name[name.lower()]).alias(name) if by_name.get(name.lower()) in added else F.col(f"{ROW}.`{name}`").alias(name) for name in columns]
    return df.select(*kept, *(column.alias(name) for name, column in added.items()))
