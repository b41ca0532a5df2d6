"""Reciprocal pairs ("dyads"): people who each rated the other, compared side by side.

A pair qualifies when cards exist in both directions.  Instead of searching
the reverse card row by row, every card is keyed by its unordered pair
``(least, greatest)`` and one aggregate per pair finds both directions, the
first card and each side's first scores: a single shuffle on the pair key,
with small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.ranking import top_k, with_position
from duet.operators.stages import ALL_STAGES, BASES, STAGES, score_name


def _keyed(scores: DataFrame) -> DataFrame:
    return (scores.where(F.col("pid").isNotNull())
            .withColumn("_lo", F.least("iid", "pid")).withColumn("_hi", F.greatest("iid", "pid")))


def _pair_aggs(order: str) -> list[Column]:
    return [
        F.max(F.col("iid") == F.col("_lo")).alias("_has_lo"),
        F.max(F.col("iid") == F.col("_hi")).alias("_has_hi"),
        F.min(order).alias("first_row"),
        F.min_by("iid", order).alias("a"),
        F.min_by("pid", order).alias("b"),
    ]


def reciprocal_pairs(scores: DataFrame, order: str = "card_id") -> DataFrame:
    """Unordered pairs with a card in each direction, once each, oriented as first seen.

    ``first_row`` is the smallest ``order`` among the pair's cards and
    ``(a, b)`` its rater and partner.  A self-loop qualifies by its own card;
    repeated cards in one direction add nothing.
    """
    pairs = _keyed(scores).groupBy("_lo", "_hi").agg(*_pair_aggs(order))
    return pairs.where(F.col("_has_lo") & F.col("_has_hi")).select("a", "b", "first_row")


def score_columns(bases: Sequence[str] = BASES) -> list[str]:
    return [score_name(b, s) for b in bases for s in STAGES]


def dyad_rows(scores: DataFrame, order: str = "card_id", bases: Sequence[str] = BASES) -> DataFrame:
    """Each reciprocal pair with both sides' stage scores (``_a`` and ``_b`` columns).

    Each side is the *whole* first card of its direction: its null scores stay
    null even if a later card in that direction has values.
    """
    cols = score_columns(bases)
    card = F.struct(*cols)
    keyed = _keyed(scores)
    pairs = keyed.groupBy("_lo", "_hi").agg(
        *_pair_aggs(order),
        F.min_by(card, F.when(F.col("iid") == F.col("_lo"), F.col(order))).alias("_from_lo"),
        F.min_by(card, F.when(F.col("iid") == F.col("_hi"), F.col(order))).alias("_from_hi"))
    pairs = pairs.where(F.col("_has_lo") & F.col("_has_hi"))
    a_is_lo = F.col("a") == F.col("_lo")
    side_a = F.when(a_is_lo, F.col("_from_lo")).otherwise(F.col("_from_hi"))
    side_b = F.when(a_is_lo, F.col("_from_hi")).otherwise(F.col("_from_lo"))
    return pairs.select("a", "b", "first_row",
                        *[side_a[c].alias(f"{c}_a") for c in cols],
                        *[side_b[c].alias(f"{c}_b") for c in cols])


def dyad_scores(rows: DataFrame, bases: Sequence[str] = BASES, stages: Sequence[str] = ALL_STAGES,
                delta_base: str = "attr") -> DataFrame:
    """Completeness of both sides' stage data and the gap between their Final scores.

    Completeness counts non-null scores over ``2 x bases x stages`` cells; a
    stage that has no column (Stage3) counts as missing, so it caps the value.
    ``final_delta`` is null when either side's Final score is.
    """
    present = [F.col(f"{score_name(b, s)}_{side}").isNotNull().cast("int")
               for side in ("a", "b") for b in bases for s in stages
               if f"{score_name(b, s)}_{side}" in rows.columns]
    total = 2 * len(bases) * len(stages)
    completeness = sum(present, F.lit(0)).cast("double") / F.lit(float(total))
    delta = F.abs(F.col(f"{delta_base}_Final_a") - F.col(f"{delta_base}_Final_b"))
    return rows.select("a", "b", "first_row", completeness.alias("completeness"),
                       delta.alias("final_delta"))


def _convergent() -> list[Column]:
    return [F.col("completeness").desc(), F.col("final_delta").asc(), F.col("first_row").asc()]


def _divergent() -> list[Column]:
    return [F.col("final_delta").desc(), F.col("completeness").desc(), F.col("first_row").asc()]


RANKED = ("rank", "a", "b", "first_row", "completeness", "final_delta")


def rank_dyads(scored: DataFrame) -> DataFrame:
    """All pairs with a Final gap, ranked most complete then most agreeing first (rank 1..n)."""
    kept = scored.where(F.col("final_delta").isNotNull())
    return with_position(kept, _convergent(), name="rank", start=1).select(*RANKED)


def top_convergent(scored: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` pairs of :func:`rank_dyads`."""
    kept = scored.where(F.col("final_delta").isNotNull())
    best = top_k(kept, _convergent(), k)
    return best.select(F.col("rank").cast("bigint"), *RANKED[1:])


def top_divergent(scored: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pairs whose Final scores differ most (ties: more complete, then earlier)."""
    kept = scored.where(F.col("final_delta").isNotNull())
    best = top_k(kept, _divergent(), k)
    return best.select(F.col("rank").cast("bigint"), *RANKED[1:])


def wave_dyad_agreement(valid: DataFrame) -> DataFrame:
    """Per wave: reciprocal pairs, the share that decides alike, and the mean gap of their attraction ratings.

    Takes valid cards, so each direction of a pair has one card at most.  A
    figure is null when no pair has both values.
    """
    def side(end: str, c: str) -> Column:
        return F.max(F.when(F.col("iid") == F.col(end), F.col(c)))

    pairs = _keyed(valid).groupBy("wave", "_lo", "_hi").agg(
        side("_lo", "card_id").alias("lo_card"), side("_hi", "card_id").alias("hi_card"),
        (side("_lo", "dec") == side("_hi", "dec")).alias("agree"),
        F.abs(side("_lo", "attr") - side("_hi", "attr")).alias("gap"))
    return pairs.where(F.col("lo_card").isNotNull() & F.col("hi_card").isNotNull()).groupBy("wave").agg(
        F.count(F.lit(1)).alias("pairs"), (F.lit(100.0) * F.avg(F.col("agree").cast("int"))).alias("agree_rate"),
        F.avg("gap").alias("mean_final_gap"))
