"""What people say they look for against what drives their decisions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import first_non_null
from duet.session import materialize

WEIGHED = ("attr", "sinc", "intel", "fun", "amb", "shar")


def stated_weights(valid: DataFrame, attributes: Sequence[str] = WEIGHED) -> DataFrame:
    """Mean stated weight per gender, each person's weights scaled to 100; people lacking one, or all zero, are left out."""
    people = valid.groupBy("gender", "iid").agg(*(first_non_null(f"{a}1_1", "card_id").alias(a) for a in attributes))
    total = sum((F.col(a) for a in attributes), F.lit(0.0))
    return people.withColumn("total", total).where("total != 0").groupBy("gender").agg(
        F.count(F.lit(1)).alias("people"), *(F.avg(100 * F.col(a) / F.col("total")).alias(a) for a in attributes))


def _per_group(group: str, values: dict[int, float]) -> Column:
    """A constant per group, chosen by its value."""
    chosen = F.lit(None).cast("double")
    for key, value in values.items():
        chosen = F.when(F.col(group) == key, F.lit(float(value))).otherwise(chosen)
    return chosen


def logistic_fits(rows: DataFrame, group: str, label: str, inputs: Sequence[str], groups: Sequence[int] = (0, 1),
                  tolerance: float = 1e-10, max_rounds: int = 200) -> dict[int, tuple[int, list[float] | None]]:
    """Per group, its rows and the coefficients of ``inputs`` in a logistic regression of the 0/1 ``label``.

    Inputs are standardised within the group (mean 0, sample deviation 1); there
    is an intercept and no penalty.  Rows with a null are left out.  Coefficients
    are None if an input is constant, or if no finite, unique maximum exists: then
    some direction separates the labels, Newton steps along it never shrink, and
    the curvature there fades to nothing.

    All groups share one aggregate per Newton step; only its sums reach the
    driver.  A step that lowers the likelihood is halved.
    """
    whole = rows.where(F.col(group).isin(*groups) & F.col(label).isin(0, 1)).select(group, label, *inputs).na.drop()
    whole = materialize(whole)
    spread = {r[group]: r for r in whole.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(f"m_{c}") for c in inputs), *(F.stddev_samp(c).alias(f"s_{c}") for c in inputs)).collect()}
    result = {g: (spread[g]["n"] if g in spread else 0, None) for g in groups}
    active = {g: np.zeros(len(inputs) + 1) for g in spread if all(spread[g][f"s_{c}"] for c in inputs)}
    if not active:
        return result
    scaled = [((F.col(c) - _per_group(group, {g: spread[g][f"m_{c}"] for g in active})) / _per_group(group, {g: spread[g][f"s_{c}"] for g in active})).alias(f"x{i}")
              for i, c in enumerate(inputs, 1)]
    table = materialize(whole.where(F.col(group).isin(*active)).select(group, F.col(label).cast("double").alias("y"), F.lit(1.0).alias("x0"), *scaled))
    size = len(inputs) + 1
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    before: dict[int, tuple[float, np.ndarray]] = {}
    for _ in range(max_rounds):
        score = sum((_per_group(group, {g: b[i] for g, b in active.items()}) * F.col(f"x{i}") for i in range(size)), F.lit(0.0))
        known = table.where(F.col(group).isin(*active)).withColumn("score", score).withColumn("p", 1 / (1 + F.exp(-F.col("score"))))
        away = F.abs("score")
        sums = known.groupBy(group).agg(
            # log of 1 + exp(score), written so that large scores do not overflow
            F.sum(F.col("y") * F.col("score") - F.greatest("score", F.lit(0.0)) - F.log1p(F.exp(-away))).alias("likelihood"),
            *(F.sum((F.col("y") - F.col("p")) * F.col(f"x{i}")).alias(f"g{i}") for i in range(size)),
            *(F.sum(F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"h{i}_{j}") for i, j in upper)).collect()
        for row in sums:
            g, at = row[group], active[row[group]]
            if g in before and row.likelihood < before[g][0] - 1e-9 * abs(before[g][0]):
                active[g] = (at + before[g][1]) / 2
                continue
            curve = np.zeros((size, size))
            for i, j in upper:
                curve[i, j] = curve[j, i] = row[f"h{i}_{j}"]
            bends = np.linalg.eigvalsh(curve)
            if not bends[0] > 1e-13 * bends[-1]:
                del active[g]
                continue
            step = np.linalg.solve(curve, np.array([row[f"g{i}"] for i in range(size)]))
            if np.abs(step).max() <= tolerance * max(1.0, np.abs(at).max()):
                result[g] = (result[g][0], (at + step)[1:].tolist())
                del active[g]
                continue
            before[g], active[g] = (row.likelihood, at), at + step
        if not active:
            break
    return result


def stated_vs_revealed(valid: DataFrame, attributes: Sequence[str] = WEIGHED, genders: Sequence[int] = (0, 1)) -> DataFrame:
    """Per gender and attribute, the mean stated weight and the weight that yes decisions reveal.

    ``stated`` values of a gender sum to 100; ``revealed`` is the rating's
    coefficient in :func:`logistic_fits`.  Every gender and attribute is present.
    """
    spark = valid.sparkSession
    stated = {r.gender: r for r in stated_weights(valid, attributes).collect()}
    fits = logistic_fits(valid, "gender", "dec", attributes, genders)
    rows = []
    for g in genders:
        cards, revealed = fits[g]
        for at, a in enumerate(attributes):
            rows.append((g, a, stated[g].people if g in stated else 0, stated[g][a] if g in stated else None, cards, revealed[at] if revealed else None))
    return spark.createDataFrame(rows, "gender int, attribute string, people bigint, stated double, cards bigint, revealed double")
