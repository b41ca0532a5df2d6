"""Ternary composition of pre-attraction, interaction quality and decision per card.

Each card becomes three weights ``a + b + c = 1`` and a point in an
equilateral triangle, with an interaction-effect score measuring how unequal
the three parts are.  The only statistics are the min and max of two columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import clip, row_mean
from duet.functions.stats import minmax_scale
from duet.schemas import RATINGS
from duet.session import materialize

# Height of the unit equilateral triangle.
TRIANGLE_HEIGHT = math.sqrt(3.0) / 2.0


def barycentric(u: Column, v: Column, w: Column, shrink: float = 0.8, floor: float = 0.1):
    """Map each part to ``shrink * x + floor`` and divide by their sum: weights ``(a, b, c)``."""
    pu, pv, pw = (x * F.lit(shrink) + F.lit(floor) for x in (u, v, w))
    total = pu + pv + pw
    return F.try_divide(pu, total), F.try_divide(pv, total), F.try_divide(pw, total)


def ternary_xy(b: Column, c: Column):
    """Cartesian point of weights with ``a`` at (0, 0), ``b`` at (1, 0) and ``c`` at the apex, clipped inside."""
    return clip(b + c / 2.0, 0.0, 1.0), clip(c * TRIANGLE_HEIGHT, 0.0, TRIANGLE_HEIGHT)


def interaction_effect(a: Column, b: Column, c: Column, max_variance: float = 0.25) -> Column:
    """Population variance of the three weights over ``max_variance``, capped at 1; null stays null."""
    mean = (a + b + c) / 3.0
    var = ((a - mean) ** 2 + (b - mean) ** 2 + (c - mean) ** 2) / 3.0
    e = var / F.lit(max_variance)
    return F.when(e > 1.0, F.lit(1.0)).otherwise(e)


def triangle_points(cards: DataFrame, pre: str = "attr1_1", ratings=RATINGS, decision: str = "dec") -> DataFrame:
    """Triangle point per card with complete pre-attraction, interaction score and decision.

    The interaction score is the mean of the available ratings.  Incomplete
    cards are dropped *before* the two scores are min-max scaled over the kept
    cards (a constant score scales to null).  The decision enters unscaled.
    The four kept columns are checkpointed once, so the range statistics and
    the points read them instead of curating the cards twice.
    """
    base = cards.select("card_id", F.col(pre).cast("double").alias("pre_attraction"),
                        row_mean(ratings).alias("interaction_score"), F.col(decision).alias("decision"))
    kept = materialize(base.dropna(subset=["pre_attraction", "interaction_score", "decision"]))
    scaled = minmax_scale(kept, ["pre_attraction", "interaction_score"], on_constant=None, suffix="__n")
    scaled = scaled.withColumnsRenamed({"pre_attraction__n": "pre_norm", "interaction_score__n": "int_norm"})
    a, b, c = barycentric(F.col("pre_norm"), F.col("int_norm"), F.col("decision").cast("double"))
    with_w = scaled.select("*", a.alias("a"), b.alias("b"), c.alias("c"))
    x, y = ternary_xy(F.col("b"), F.col("c"))
    return with_w.select("card_id", "pre_attraction", "interaction_score", "decision", "pre_norm", "int_norm",
                         "a", "b", "c", x.alias("x"), y.alias("y"),
                         interaction_effect(F.col("a"), F.col("b"), F.col("c")).alias("interaction_effect"))


def triangle_summary(points: DataFrame) -> DataFrame:
    """One row: count, mean scores and decision, mean effect among yes and among no decisions."""
    return points.agg(
        F.count(F.lit(1)).alias("n"), F.avg("pre_attraction").alias("mean_pre_attraction"),
        F.avg("interaction_score").alias("mean_interaction_score"), F.avg("decision").alias("mean_decision"),
        F.avg(F.when(F.col("decision") == 1, F.col("interaction_effect"))).alias("effect_yes"),
        F.avg(F.when(F.col("decision") == 0, F.col("interaction_effect"))).alias("effect_no"))


def triangle_labels(points: DataFrame) -> DataFrame:
    """Marker size and hover text of each triangle point with a yes or no decision.

    Size is ``20 * effect + 8``, null without an effect, which the text gives as
    ``nan``.  Scores have one decimal and the effect three; exact ties of the
    stored value go to the even digit, as ``format_number`` with a pattern does.
    """
    def num(c, places):
        return F.expr(f"format_number(`{c}`, '0.{'0' * places}')")

    text = F.concat_ws("<br>", F.concat(F.lit("Pre-attraction: "), num("pre_attraction", 1)),
                       F.concat(F.lit("Interaction: "), num("interaction_score", 1)),
                       F.when(F.col("decision") == 1, "Decision: Yes").otherwise("Decision: No"),
                       F.concat(F.lit("Effect: "), F.coalesce(num("interaction_effect", 3), F.lit("nan"))))
    return points.where(F.col("decision").isin(0, 1)).select(
        "card_id", (F.lit(20.0) * F.col("interaction_effect") + F.lit(8.0)).alias("size"), text.alias("text"))
