"""Scores how wanted each participant is, from everybody's yes decisions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.functions.components import laid_out, stored

# Passes over the yes decisions between two corrections of the scores.
PASSES = 5


def desirability_rank(nodes: DataFrame, edges: DataFrame, follow: float = 0.85,
                      tolerance: float = 1e-5, max_rounds: int = 100) -> DataFrame:
    """Per node, its yes decisions given and received and its share of all desirability.

    A score is what a walk that follows yes decisions spends at the node: with
    probability ``follow`` it takes one of the current node's decisions, each
    equally likely, otherwise, or where there are none, it goes to any node.
    ``nodes`` has one ``uid`` per row, ``edges`` are ``(source, target)``
    between them; edges from a node to itself do not count.  Scores sum to 1.

    Up to a common factor, scores solve ``y = 1 + follow * inflow(y)``.  A round
    sends what is still missing along the edges ``PASSES`` times, and adds the
    mix of the passes that leaves least missing; the driver solves for as many
    numbers as there are passes.  The mix never does worse than plain repetition,
    so rounds always converge.  Once no node misses more than ``tolerance``, no
    score is off by more than about that share of itself; RuntimeError is raised
    if ``max_rounds`` do not suffice.
    """
    links = edges.where("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    given = links.groupBy(F.col("source").alias("uid")).agg(F.sum("n").alias("given"))
    received = links.groupBy(F.col("target").alias("uid")).agg(F.sum("n").alias("received"))
    # Nodes get numbers, which are lighter to move and compare than their names.
    people = stored(nodes.select("uid").join(given, "uid", "left").join(received, "uid", "left").na.fill(0)
                    .withColumn("node", F.monotonically_increasing_id()))
    # A link from each node to itself carries its own numbers through a pass, so that a pass is one join and one sum.
    # Links lie with their source, so that passes move numbers of nodes only.
    sources = people.select(F.col("uid").alias("source"), F.col("node").alias("from"), "given")
    targets = people.select(F.col("uid").alias("target"), F.col("node").alias("to"))
    steps = laid_out(links.join(sources, "source").join(targets, "target")
                     .select("from", "to", (F.lit(follow) * F.col("n") / F.col("given")).alias("flow"), F.lit(0.0).alias("own"))
                     .unionByName(people.select(F.col("node").alias("from"), F.col("node").alias("to"), F.lit(0.0).alias("flow"), F.lit(1.0).alias("own"))), "from")

    missing = [f"m{k}" for k in range(PASSES + 1)]
    state = people.select("node", F.lit(0.0).alias("y"), F.lit(1.0).alias("m0"))
    for _ in range(max_rounds):
        for k in range(PASSES):
            kept = ["y", *missing[:k + 1]]
            state = (steps.join(state.withColumnRenamed("node", "from").hint("shuffle_hash"), "from").groupBy(F.col("to").alias("node"))
                     .agg(*(F.sum(F.col("own") * F.col(c)).alias(c) for c in kept), F.sum(F.col("flow") * F.col(missing[k])).alias(missing[k + 1])))
        state = stored(state)
        mix = _best_mix(state, missing)
        rest = F.col("m0") - sum(F.lit(c) * (F.col(a) - F.col(b)) for c, a, b in zip(mix, missing, missing[1:]))
        sizes = state.agg(F.sum(F.abs(rest)).alias("mixed"), F.sum(F.abs(missing[-1])).alias("plain"),
                          F.max(F.abs(rest)).alias("worst"), F.max(F.abs(missing[-1])).alias("plain_worst")).first()
        worst = sizes.worst
        if sizes.mixed is not None and not sizes.mixed <= sizes.plain:
            mix, rest, worst = [1.0] * PASSES, F.col(missing[-1]), sizes.plain_worst
        state = state.select("node", (F.col("y") + sum(F.lit(c) * F.col(m) for c, m in zip(mix, missing))).alias("y"), rest.alias("m0"))
        if worst is None or worst <= tolerance:
            break
    else:
        raise RuntimeError(f"desirability still moves after {max_rounds} rounds")

    # One more plain step; nobody has less than the share that everyone gets.
    final = people.join(state, "node").select("uid", "given", "received", F.when(F.col("received") == 0, 1.0).otherwise(
        F.greatest(F.lit(1.0), F.col("y") + F.col("m0"))).alias("y"))
    total = F.lit(final.agg(F.sum("y")).first()[0]).cast("double")
    return final.select("uid", "given", "received", (F.col("y") / total).alias("score"))


def _best_mix(state: DataFrame, missing: list[str]) -> list[float]:
    """The weights of the passes that leave the smallest sum of squares missing."""
    drops = [F.col("m0"), *(F.col(a) - F.col(b) for a, b in zip(missing, missing[1:]))]
    pairs = [(i, j) for i in range(len(drops)) for j in range(i, len(drops))]
    sums = state.agg(*(F.sum(drops[i] * drops[j]) for i, j in pairs)).first()
    products = np.zeros((len(drops), len(drops)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value or 0.0
    return np.linalg.lstsq(products[1:, 1:], products[1:, 0], rcond=1e-12)[0].tolist()
