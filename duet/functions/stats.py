"""Column statistics used to fill, standardise and scale columns.

Each call computes its statistics as one aggregate over the whole input (one
job, partial aggregation in every task, a single result row) and applies them
as constants.  Callers that chain several rounds of statistics checkpoint the
(entity-level) input first, so each round scans a materialised table instead
of recomputing the lineage.  No window without
a partition key is used, so no step funnels the rows through one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import clip


def stats_row(df: DataFrame, **aggs: Column) -> tuple[dict, dict[str, Column]]:
    """Evaluate aggregates over ``df`` in one job: their values, and the same as typed literal columns.

    The result is a single row, so only that row reaches the driver; later
    expressions use the values as constants, which keeps plans small however
    many rounds of statistics are chained.
    """
    stats = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    types = {f.name: f.dataType for f in stats.schema.fields}
    row = stats.first().asDict()
    return row, {name: F.lit(row[name]).cast(types[name]) for name in aggs}


def scalars(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    """Aggregates over ``df`` as typed literal columns (see :func:`stats_row`)."""
    return stats_row(df, **aggs)[1]


def fill_median(df: DataFrame, cols: Iterable[str], approx: bool = False,
                accuracy: int = 10000) -> DataFrame:
    """Fill nulls with the column median; an all-null column stays null.

    The exact median (mean of the two middle values for an even count) keeps a
    count per distinct value, which is small for rating scales; ``approx``
    switches to a quantile sketch whose rank error is at most ``1/accuracy`` of
    the count and whose result is always an observed value.
    """
    cols = list(cols)
    if not cols:
        return df
    agg = (lambda c: F.percentile_approx(c, 0.5, accuracy)) if approx else F.median
    med = scalars(df, **{c: agg(F.col(c)) for c in cols})
    return df.withColumns({c: F.coalesce(F.col(c), med[c].cast("double")) for c in cols})


def _z(c: str, st: dict[str, Column]) -> Column:
    n, mean, sd, lo, hi = (st[f"{c}__{k}"] for k in ("n", "mean", "sd", "min", "max"))
    return (F.when(n == 0, F.lit(0.0))
            .when(n == 1, F.lit(None).cast("double"))
            .when(lo == hi, F.lit(0.0))
            .otherwise(F.try_divide(F.col(c) - mean, sd)))


def _z_stats(df: DataFrame, cols: list[str]) -> dict[str, Column]:
    aggs = {}
    for c in cols:
        aggs.update({f"{c}__n": F.count(c), f"{c}__mean": F.avg(c), f"{c}__sd": F.stddev_samp(c),
                     f"{c}__min": F.min(c), f"{c}__max": F.max(c)})
    return scalars(df, **aggs)


def zscore(df: DataFrame, cols: Iterable[str], suffix: str = "") -> DataFrame:
    """Standardise with the sample standard deviation.

    A column with no values, or one value repeated more than once, gives 0 on
    every row; a column with a single value gives null.  Constancy is tested as
    ``min = max`` so that rounding noise in the deviation cannot defeat it.
    """
    cols = list(cols)
    st = _z_stats(df, cols)
    return df.withColumns({c + suffix: _z(c, st) for c in cols})


def zscore_clip(df: DataFrame, cols: Iterable[str], lo: float = -3.0, hi: float = 3.0,
                suffix: str = "") -> DataFrame:
    """Z-score, then clamp to ``[lo, hi]``; null stays null."""
    cols = list(cols)
    st = _z_stats(df, cols)
    return df.withColumns({c + suffix: F.when(F.col(c).isNotNull(), clip(_z(c, st), lo, hi)) for c in cols})


def minmax_scale(df: DataFrame, cols: Iterable[str], on_constant: float | None = 0.0,
                 suffix: str = "") -> DataFrame:
    """``(x - min) / (max - min)``; a constant column gives ``on_constant``; null stays null."""
    cols = list(cols)
    st = scalars(df, **{f"{c}__{k}": f(c) for c in cols for k, f in (("min", F.min), ("max", F.max))})
    const = F.lit(on_constant).cast("double")
    out = {}
    for c in cols:
        lo, hi = st[f"{c}__min"], st[f"{c}__max"]
        x = F.col(c)
        out[c + suffix] = F.when(x.isNull(), F.lit(None).cast("double")).when(
            hi == lo, const).otherwise((x - lo) / (hi - lo))
    return df.withColumns(out)


def log_minmax_scale(df: DataFrame, cols: Iterable[str], top: float = 30.0,
                     suffix: str = "") -> DataFrame:
    """Log-compress then rescale to ``[0, top]``.

    With ``v = ln(x - min + 2)`` the column minimum maps to ``ln 2`` and the
    maximum to ``ln(max - min + 2)``, so one min/max aggregate is enough:
    ``top * (v - ln 2) / (ln(max - min + 2) - ln 2)``; a constant column gives ``top / 2``.
    """
    cols = list(cols)
    st = scalars(df, **{f"{c}__{k}": f(c) for c in cols for k, f in (("min", F.min), ("max", F.max))})
    ln2 = math.log(2.0)
    out = {}
    for c in cols:
        lo, hi = st[f"{c}__min"], st[f"{c}__max"]
        v = F.log(F.col(c) - lo + 2.0) - F.lit(ln2)
        span = F.log(hi - lo + 2.0) - F.lit(ln2)
        out[c + suffix] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            hi == lo, F.lit(top / 2.0)).otherwise(F.lit(top) * v / span)
    return df.withColumns(out)
