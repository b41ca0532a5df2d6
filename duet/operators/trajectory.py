"""Trajectories: log-scaled attraction, intelligence and fun scores at three stages per card."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import uniform
from duet.functions.stats import stats_row
from duet.session import materialize

# The three columns of each stage: preference weights, perceived weights, self-ratings.
TRAJECTORY_STAGES = (("attr1_1", "intel1_1", "fun1_1"),
                     ("attr2_1", "intel2_1", "fun2_1"),
                     ("attr3_1", "intel3_1", "fun3_1"))
# Stage-3 columns used when no card has the self-ratings: the ratings after the date.
FALLBACK_STAGE3 = ("attr", "intel", "fun")


def _complete(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def trajectory_scores(cards: DataFrame, stages: Sequence[Sequence[str]] = TRAJECTORY_STAGES,
                      fallback: Sequence[str] = FALLBACK_STAGE3, label: str = "dec",
                      top: float = 30.0) -> DataFrame:
    """Stage averages on a 0-30 log scale for cards with all nine stage columns.

    Only when no card is complete does stage 3 switch to ``fallback``.  One
    aggregate over the cards counts the complete cards of both layouts and
    takes every column's min and max among them, so the choice and the
    scaling cost a single pass over a checkpointed projection of the needed
    columns; each column is then log-scaled separately over the kept cards
    and the three of each stage averaged.
    """
    layouts = [[list(s) for s in stages], [list(s) for s in stages[:-1]] + [list(fallback)]]
    needed = list(dict.fromkeys(c for layout in layouts for s in layout for c in s))
    cards = materialize(cards.select("card_id", label, *needed).where(
        _complete(layouts[0][0] + layouts[0][1])))
    aggs = {}
    for n, layout in enumerate(layouts):
        cols = [c for s in layout for c in s]
        ok = _complete(cols)
        aggs[f"n{n}"] = F.count_if(ok)
        for c in cols:
            aggs[f"lo{n}_{c}"] = F.min(F.when(ok, F.col(c)))
            aggs[f"hi{n}_{c}"] = F.max(F.when(ok, F.col(c)))
    values, stats = stats_row(cards, **aggs)
    chosen = 0 if values["n0"] > 0 else 1
    layout = layouts[chosen]
    cols = [c for s in layout for c in s]
    kept = cards.where(_complete(cols))
    ln2 = math.log(2.0)
    scaled = {}
    for c in cols:
        lo, hi = stats[f"lo{chosen}_{c}"], stats[f"hi{chosen}_{c}"]
        v = F.log(F.col(c) - lo + 2.0) - F.lit(ln2)
        span = F.log(hi - lo + 2.0) - F.lit(ln2)
        scaled[c] = F.when(hi == lo, F.lit(top / 2.0)).otherwise(F.lit(top) * v / span)
    avgs = [(sum((scaled[c] for c in s), F.lit(0.0)) / float(len(s))).alias(f"stage{i + 1}_avg")
            for i, s in enumerate(layout)]
    return kept.select("card_id", F.col(label).alias("dec"), *avgs)


def sample_exact(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same rows for the same input and seed.

    Rows are ranked by a keyed hash and the first ``n`` kept, planned as a
    distributed top-n: each task forwards at most ``n`` rows.
    """
    return df.orderBy(uniform(seed, "sample", key), F.col(key)).limit(n)


def trajectory_points(sampled: DataFrame, n_stages: int = 3) -> DataFrame:
    """Sampled cards with a yes/no decision, as one point per stage."""
    parts = ", ".join(f"{i}, stage{i}_avg" for i in range(1, n_stages + 1))
    return (sampled.where(F.col("dec").isin(0, 1))
            .selectExpr("card_id", "dec", f"stack({n_stages}, {parts}) AS (stage, score)")
            .withColumn("stage", F.col("stage").cast("int")))


def trajectory_sample(scores: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` scored cards as stage points."""
    return trajectory_points(sample_exact(scores, n, seed, "card_id"))


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(name, min, max, mean)`` for each column, from one aggregate."""
    wide = df.agg(*[f(c).alias(f"{k}_{c}") for c in cols for k, f in (("min", F.min), ("max", F.max),
                                                                         ("mean", F.avg))])
    parts = ", ".join(f"'{c}', min_{c}, max_{c}, mean_{c}" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {parts}) AS (name, min, max, mean)")


def trajectory_column_summary(scores: DataFrame) -> DataFrame:
    """Range and mean of each stage average."""
    return column_summary(scores, ["stage1_avg", "stage2_avg", "stage3_avg"])
