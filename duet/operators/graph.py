"""The meeting graph: nodes are wave-scoped people (``<wave>_<iid>``), edges are decisions.

Edges are DataFrames of ``(source, target)``; per-node results come from one
aggregate keyed by node.  Neighbour lists are only built where a per-node
document needs them, and their length is bounded by the node's own meetings;
counts and ego queries work from edges.  Nothing goes beyond one hop.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import first_non_null, uniform
from duet.functions.ranking import top_k, with_position
from duet.functions.stats import fill_median, minmax_scale, scalars
from duet.session import materialize

# Self-rated traits carried by a node, with the names they take in node profiles.
NODE_TRAITS = (("attr3_1", "attr"), ("sinc3_1", "sinc"), ("intel3_1", "intel"),
               ("fun3_1", "fun"), ("amb3_1", "amb"))


def yes_edges(clean: DataFrame) -> DataFrame:
    """One directed edge per encounter in which the rater said yes."""
    return clean.where(F.col("dec") == 1).select(
        "card_id", F.col("uid").alias("source"), F.col("uid_partner").alias("target"),
        F.col("gender").alias("source_gender"), "wave")


def match_edges(clean: DataFrame) -> DataFrame:
    """One directed edge per encounter with a mutual match (normally two per matched pair)."""
    return clean.where(F.col("match") == 1).select(
        "card_id", F.col("uid").alias("source"), F.col("uid_partner").alias("target"), "wave")


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each edge seen from both ends: ``(uid, other, card_id)``."""
    return (edges.select(F.col("source").alias("uid"), F.col("target").alias("other"), "card_id")
            .unionByName(edges.select(F.col("target").alias("uid"), F.col("source").alias("other"), "card_id")))


def match_neighbours(edges: DataFrame) -> DataFrame:
    """Distinct ``(uid, other)`` match neighbours with the first card joining them."""
    return _both_ways(edges).groupBy("uid", "other").agg(F.min("card_id").alias("first_card"))


def match_adjacency(edges: DataFrame) -> DataFrame:
    """Per node, the distinct nodes it matched with, ordered by first joining card then id."""
    nb = match_neighbours(edges)
    lists = nb.groupBy("uid").agg(F.sort_array(F.collect_list(F.struct("first_card", "other"))).alias("_l"))
    return lists.select("uid", F.transform("_l", lambda x: x["other"]).alias("matches"))


def _ordered_partners(cond: Column) -> Column:
    entries = F.collect_list(F.when(cond, F.struct("card_id", "uid_partner")))
    return F.transform(F.sort_array(entries), lambda x: x["uid_partner"])


def decision_adjacency(clean: DataFrame) -> DataFrame:
    """Per node, partners it said yes to and partners who said yes to it, from its own cards.

    Both lists follow card order and keep repeats; a node with none gets empty lists.
    """
    return clean.groupBy("uid").agg(
        _ordered_partners(F.col("dec") == 1).alias("said_yes"),
        _ordered_partners(F.col("dec_o") == 1).alias("received_yes"))


def node_table(clean: DataFrame, order: str = "card_id") -> DataFrame:
    """One row per node: gender, age and the five self-ratings, each its first non-null value."""
    return clean.groupBy("uid").agg(
        first_non_null("gender", order).alias("gender"),
        first_non_null("age", order).alias("age"),
        *[first_non_null(src, order).alias(dst) for src, dst in NODE_TRAITS])


def node_profiles(clean: DataFrame, approx_median: bool = False) -> DataFrame:
    """Node table with each trait median-filled and min-max scaled to [0, 1] across nodes.

    A constant trait scales to 0 and an all-null trait stays null; age is kept as is.
    """
    traits = [dst for _, dst in NODE_TRAITS]
    nodes = materialize(node_table(clean))
    filled = fill_median(nodes, traits, approx=approx_median)
    return minmax_scale(filled, traits, on_constant=0.0).select("uid", "gender", "age", *traits)


def node_ordinal(nodes: DataFrame) -> DataFrame:
    """Zero-based position of each node id in byte-wise string order, with the node count."""
    n = scalars(nodes, n=F.count(F.lit(1)))["n"]
    placed = with_position(nodes.select("uid"), [F.col("uid").asc()], name="idx")
    return placed.select("uid", "idx", n.alias("n"))


def radial_layout(ordinal: DataFrame, seed: int = 42, centre: tuple[float, float] = (400.0, 190.0),
                  inner: float = 60.0, spread: float = 120.0, jitter: float = 0.5) -> DataFrame:
    """Repeatable ring coordinates: nodes spread by position, with hashed angle and radius jitter.

    ``angle = 2 pi idx / n + U(-jitter, jitter)`` and ``radius = inner + U(0, spread)``,
    drawn from the node id and ``seed``.
    """
    u1 = uniform(seed, "angle", "uid")
    u2 = uniform(seed, "radius", "uid")
    angle = F.lit(2 * math.pi) * F.col("idx") / F.col("n") + (u1 * (2 * jitter) - jitter)
    radius = F.lit(inner) + u2 * spread
    return ordinal.select("uid", (F.lit(centre[0]) + radius * F.cos(angle)).alias("x"),
                          (F.lit(centre[1]) + radius * F.sin(angle)).alias("y"))


def node_documents(profiles: DataFrame, layout: DataFrame, matches: DataFrame,
                   decisions: DataFrame) -> DataFrame:
    """The nested record of each node: position, profile and neighbour lists.

    ``age`` is truncated toward zero (0 when unknown); ``dims`` lists the scaled
    traits with 0.5 for unknown; missing lists are empty.  All inputs are keyed
    by ``uid`` and joined on it.
    """
    empty = F.array().cast("array<string>")
    dims = F.array(*[F.coalesce(F.col(dst), F.lit(0.5)) for _, dst in NODE_TRAITS])
    joined = (profiles.join(layout, "uid", "left").join(matches, "uid", "left")
              .join(decisions, "uid", "left"))
    return joined.select(
        "uid", "x", "y", "gender", F.coalesce(F.col("age").cast("int"), F.lit(0)).alias("age"),
        dims.alias("dims"), F.coalesce("matches", empty).alias("matches"),
        F.coalesce("said_yes", empty).alias("said_yes"),
        F.coalesce("received_yes", empty).alias("received_yes"))


def node_panels(profiles: DataFrame, degrees: DataFrame) -> DataFrame:
    """Info panel of each node: title with gender and age, scaled traits in whole percent, and its counts.

    An unknown trait shows as 50 percent and an unknown age as ``N/A``.
    """
    age = F.coalesce(F.col("age").cast("int"), F.lit(0))
    title = F.concat("uid", F.lit(" ("), F.when(F.col("gender") == 1, "M").otherwise("F"), F.lit(", "),
                     F.when(age == 0, "N/A").otherwise(age.cast("string")), F.lit(")"))
    percent = [F.round(F.coalesce(F.col(dst), F.lit(0.5)) * 100).cast("int") for _, dst in NODE_TRAITS]
    return profiles.join(degrees, "uid").select("uid", title.alias("title"), F.array(*percent).alias("dims_pct"),
                                                "n_matches", "n_said_yes", "n_received_yes")


def documents_as_json(docs: DataFrame) -> DataFrame:
    """``(uid, json)`` with every field present; nulls are written as JSON null."""
    fields = ["uid", "x", "y", "gender", "age", "dims", "matches", "said_yes", "received_yes"]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return docs.select("uid", body.alias("json"))


def node_degrees(nodes: DataFrame, edges: DataFrame, clean: DataFrame) -> DataFrame:
    """Per node: distinct match partners, yes decisions given and yes decisions received."""
    n_matches = match_neighbours(edges).groupBy("uid").agg(F.count(F.lit(1)).alias("n_matches"))
    decided = clean.groupBy("uid").agg(F.count_if(F.col("dec") == 1).alias("n_said_yes"),
                                       F.count_if(F.col("dec_o") == 1).alias("n_received_yes"))
    joined = nodes.select("uid").join(n_matches, "uid", "left").join(decided, "uid", "left")
    return joined.select("uid", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("n_matches", "n_said_yes", "n_received_yes")])


# Relation kinds in priority order: a neighbour takes the first kind that applies.
EGO_KINDS = ("match", "said_yes", "received_yes")


def ego_edges(nodes: DataFrame, edges: DataFrame, clean: DataFrame,
              egos: Iterable[str] | None = None) -> DataFrame:
    """For each ego, its disjoint match, said-yes-only and received-yes-only neighbours.

    Works from edges, not neighbour lists: the three edge sets are tagged with
    their priority and one aggregate per ``(ego, other)`` keeps the strongest.
    Egos and neighbours that are not nodes are dropped.
    """
    tagged = (match_neighbours(edges).select(F.col("uid").alias("ego"), "other", F.lit(0).alias("p"))
              .unionByName(clean.where(F.col("dec") == 1).select(
                  F.col("uid").alias("ego"), F.col("uid_partner").alias("other"), F.lit(1).alias("p")))
              .unionByName(clean.where(F.col("dec_o") == 1).select(
                  F.col("uid").alias("ego"), F.col("uid_partner").alias("other"), F.lit(2).alias("p"))))
    if egos is not None:
        tagged = tagged.where(F.col("ego").isin(list(egos)))
    best = tagged.groupBy("ego", "other").agg(F.min("p").alias("p"))
    ids = nodes.select("uid")
    best = (best.join(ids.withColumnRenamed("uid", "ego"), "ego", "left_semi")
            .join(ids.withColumnRenamed("uid", "other"), "other", "left_semi"))
    kind = F.element_at(F.array(*[F.lit(k) for k in EGO_KINDS]), F.col("p") + 1)
    return best.select("ego", "other", kind.alias("kind"))


def first_nodes(nodes: DataFrame, k: int = 3) -> list[str]:
    """The first ``k`` node ids in byte order (a distributed top-k; only ``k`` ids reach the driver)."""
    return [r.uid for r in nodes.select("uid").orderBy("uid").limit(k).collect()]


def ego_relations(nodes: DataFrame, relations: DataFrame, egos: Sequence[str]) -> DataFrame:
    """Every node classified against each of a few egos: self, a neighbour kind, or unrelated.

    ``egos`` must be a short list: each node row is repeated once per ego.
    """
    egos = list(egos)
    if not egos:
        return nodes.select(F.lit(None).cast("string").alias("ego"), "uid",
                            F.lit(None).cast("string").alias("relation")).limit(0)
    per_ego = nodes.select(F.explode(F.array(*[F.lit(e) for e in egos])).alias("ego"), "uid")
    known = relations.where(F.col("ego").isin(egos)).withColumnRenamed("other", "uid")
    joined = per_ego.join(known, ["ego", "uid"], "left")
    relation = F.when(F.col("ego") == F.col("uid"), F.lit("self")).otherwise(
        F.coalesce(F.col("kind"), F.lit("unrelated")))
    return joined.select("ego", "uid", relation.alias("relation"))


def received_counts(edges: DataFrame) -> DataFrame:
    """Yes decisions received per target node."""
    return edges.groupBy(F.col("target").alias("uid")).agg(F.count(F.lit(1)).alias("received"))


def top_received_yes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes receiving the most yes decisions (ties: id in byte order), ranked 1..k."""
    best = top_k(received_counts(edges), [F.col("received").desc(), F.col("uid").asc()], k)
    return best.select("rank", "uid", "received")


def approx_top_received_yes(edges: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """Approximate heavy hitters among yes-decision targets.

    One mergeable frequent-items sketch per task, whose size depends on ``eps``
    and not on the number of nodes.  Each estimate is within ``eps`` times the
    number of edges of the exact count.
    """
    tracked = min(1_000_000, max(8192, math.ceil(4 / eps)))
    found = edges.agg(F.expr(f"approx_top_k(target, {int(k)}, {tracked})").alias("top")).select(F.inline("top"))
    return (found.select(F.col("item").alias("uid"), F.col("count").alias("received_est"))
            .orderBy(F.col("received_est").desc(), "uid").limit(k))
