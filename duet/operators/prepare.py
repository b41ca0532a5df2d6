"""Column preparation for exports whose layout varies: pick, alias, filter and type columns.

Column presence is decided when the plan is built, from ``df.columns``; the
row work is plain projections and filters that Catalyst pushes to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import NUMBER_PATTERN


def select_available(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The requested columns that exist, in request order."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def conform_columns(df: DataFrame, aliases: Mapping[str, str] | None = None,
                    required: Sequence[str] = (), dtype: str = "double") -> DataFrame:
    """Copy columns under new names (``{new: old}``) and add each absent required column as all-null."""
    out = df
    for new, old in (aliases or {}).items():
        out = out.withColumn(new, F.col(old) if old in df.columns else F.lit(None).cast(dtype))
    for c in required:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(dtype))
    return out


def in_cohort(conditions: Mapping[str, object]) -> Column:
    """True where every named column equals its value; a null satisfies no condition."""
    met: Column = F.lit(True)
    for name, value in conditions.items():
        met = met & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return met


def cast_strict(df: DataFrame, types: Mapping[str, str], among: Column | None = None) -> DataFrame:
    """Cast columns to integer (cutting decimals off) or double, whether they hold numbers or text.

    A value that is no number fails the query with the column's name, as does a
    null in an integer column.  Rows outside ``among``, if given, are not checked
    and get nulls.
    """
    out, held = {}, dict(df.dtypes)
    counts = F.lit(True) if among is None else among
    for name, kind in types.items():
        value = F.when(counts, F.col(name))
        number = value
        if held[name] == "string":
            text = F.trim(value)
            # Decimals hold ids of any length exactly; exponents and fractions are allowed.
            number = F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double" if kind in ("double", "float") else "decimal(38,8)")
            number = F.when(value.isNotNull() & number.isNull(), F.raise_error(F.lit(f"no number in column {name}"))).otherwise(number)
        if kind in ("int", "integer", "bigint", "long"):
            number = F.when(counts & value.isNull(), F.raise_error(F.lit(f"null in integer column {name}"))).otherwise(number)
        out[name] = number.cast(kind)
    return df.withColumns(out)


def resolve_label(df: DataFrame, candidates: Sequence[str] = ("dec", "match"), default: int = 0,
                  name: str = "dec") -> DataFrame:
    """The label column is the first candidate *column that exists*, else the constant ``default``.

    This is a choice of column, not a per-row coalesce: a null in the chosen
    column stays null.
    """
    for c in candidates:
        if c in df.columns:
            return df.withColumn(name, F.col(c))
    return df.withColumn(name, F.lit(default))
