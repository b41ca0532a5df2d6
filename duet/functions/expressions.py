"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as missing in exported sheets, compared after trimming.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# A decimal number with optional sign, fraction and exponent (no hex, no suffixes).
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_mean(cols: Iterable[str | Column]) -> Column:
    """Mean across columns of one row, skipping nulls; null when all are null or none are given."""
    cols = [col_of(c) for c in cols]
    if not cols:
        return F.lit(None).cast("double")
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, present.cast("double"))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; null stays null (unlike ``greatest(least(...))``)."""
    c = col_of(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def reverse_scale(c: str | Column, pivot: float = 8) -> Column:
    """Reverse a coded frequency scale, e.g. ``8 - go_out`` turns 1 = most often into 7."""
    return F.lit(pivot) - col_of(c)


def scoped_id(scope: str | Column, ident: str | Column) -> Column:
    """Node id unique across events: ``<wave>_<id>`` in decimal; null if either part is null."""
    return F.concat(col_of(scope).cast("string"), F.lit("_"), col_of(ident).cast("string"))


def pair_key(scope: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Text key of an unordered pair within an event, e.g. ``77_(12, 40)``."""
    return F.concat(col_of(scope).cast("string"), F.lit("_("), col_of(lo).cast("string"),
                    F.lit(", "), col_of(hi).cast("string"), F.lit(")"))


def mutual_match(dec: str | Column = "dec", dec_o: str | Column = "dec_o") -> Column:
    """1 when both sides said yes, else 0; a missing decision is not a yes."""
    return F.when((col_of(dec) == 1) & (col_of(dec_o) == 1), F.lit(1)).otherwise(F.lit(0))


def first_non_null(c: str | Column, order: str | Column) -> Column:
    """Aggregate: the value of ``c`` on the row with the smallest ``order`` among rows where it is set."""
    c = col_of(c)
    return F.min_by(c, F.when(c.isNotNull(), col_of(order)))


def coerce_numeric(c: str | Column, to: str = "double") -> Column:
    """Parse text as a number; spaces around it are ignored, anything else unparseable is null.

    Null tokens and strings such as ``1d`` or ``NaN`` (which a plain cast would
    accept) become null, and integral targets refuse fractional text.
    """
    text = F.trim(col_of(c).cast("string"))
    number = F.when(text.rlike(NUMBER_PATTERN), text)
    if to in ("double", "float"):
        return number.try_cast(to)
    return F.when(number.rlike(r"^[+-]?[0-9]+$"), number).try_cast(to)


def null_tokens(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null for text that is one of the missing-value tokens itself, else the text unchanged, outer spaces included."""
    c = col_of(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def decode_labels(c: str | Column, mapping: Mapping[int, str], default: Column | None = None) -> Column:
    """Map a code to its label; codes without a label take ``default`` (null when not given)."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    label = F.try_element_at(lookup, col_of(c))
    return label if default is None else F.coalesce(label, default)


def uniform(seed: int, stream: str, *keys: str | Column) -> Column:
    """Repeatable uniform draw on [0, 1) from a hash of the keys, the seed and a stream name.

    Draws for different keys, or different streams of the same key, behave as
    independent; the same input always gives the same draw.
    """
    h = F.xxhash64(F.lit(seed), F.lit(stream), *[col_of(k) for k in keys])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
