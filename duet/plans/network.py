"""Network-view jobs: edges, node profiles and documents, degrees and ego queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.operators import circles, desirability, graph, pairing
from duet.plans import inputs
from duet.session import fresh_dir, materialize


def yes_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed yes-edges: who said yes to whom."""
    return graph.yes_edges(inputs.clean(spark, tables_dir))


def match_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed match edges, one per card with a recomputed mutual match."""
    return graph.match_edges(inputs.clean(spark, tables_dir))


def match_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each node, the nodes it matched with."""
    return graph.match_adjacency(graph.match_edges(inputs.clean(spark, tables_dir)))


def decision_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each node, partners it said yes to and partners who said yes to it."""
    return graph.decision_adjacency(inputs.clean(spark, tables_dir))


def node_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: gender, age and five self-rated traits, median-filled and scaled to 0-1."""
    return graph.node_profiles(inputs.clean(spark, tables_dir))


def node_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each node in byte-wise order of its id, with the node count."""
    return graph.node_ordinal(graph.node_table(inputs.clean(spark, tables_dir)))


def radial_layout(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Repeatable ring coordinates for drawing the node graph."""
    return graph.radial_layout(node_ordinal(spark, tables_dir), seed)


def _documents(clean: DataFrame, seed: int = 42) -> DataFrame:
    profiles = graph.node_profiles(clean)
    layout = graph.radial_layout(graph.node_ordinal(profiles), seed)
    return graph.node_documents(profiles, layout, graph.match_adjacency(graph.match_edges(clean)),
                                graph.decision_adjacency(clean))


def node_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full nested record of each node for the network view."""
    return _documents(inputs.clean(spark, tables_dir))


def export_node_documents(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write node documents as JSON Lines below ``output_dir``; returns ``(uid, json)`` read back."""
    out = output_dir or fresh_dir(spark, "node_documents")
    docs = graph.documents_as_json(_documents(inputs.clean(spark, tables_dir)))
    docs.select("json").write.text(f"{out}/json")
    lines = spark.read.text(f"{out}/json")
    return lines.select(F.get_json_object("value", "$.uid").alias("uid"), F.col("value").alias("json"))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node: distinct matches, yes decisions given and received."""
    clean = inputs.clean(spark, tables_dir)
    return graph.node_degrees(graph.node_table(clean), graph.match_edges(clean), clean)


def node_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, the info panel of the network view: title, trait percentages, match and yes counts."""
    clean = inputs.clean(spark, tables_dir)
    profiles = graph.node_profiles(clean)
    return graph.node_panels(profiles, graph.node_degrees(profiles, graph.match_edges(clean), clean))


def ego_edges(spark: SparkSession, tables_dir: str, egos: Iterable[str] | None = None) -> DataFrame:
    """For chosen egos (default all nodes), their match, said-yes-only and received-yes-only neighbours."""
    clean = inputs.clean(spark, tables_dir)
    return graph.ego_edges(graph.node_table(clean), graph.match_edges(clean), clean, egos)


def ego_relations(spark: SparkSession, tables_dir: str, egos: Iterable[str] | None = None) -> DataFrame:
    """Every node classified against each of a few egos (default: the first three ids)."""
    clean = inputs.clean(spark, tables_dir)
    nodes = graph.node_table(clean)
    chosen = list(egos) if egos is not None else graph.first_nodes(nodes, 3)
    relations = graph.ego_edges(nodes, graph.match_edges(clean), clean, chosen)
    return graph.ego_relations(nodes, relations, chosen)


def top_received_yes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most wanted participants: nodes receiving the most yes decisions."""
    return graph.top_received_yes(graph.yes_edges(inputs.clean(spark, tables_dir)), k)


def approx_top_received_yes(spark: SparkSession, tables_dir: str, k: int = 10,
                            eps: float = 0.001) -> DataFrame:
    """Approximate heavy hitters among received yes decisions."""
    return graph.approx_top_received_yes(graph.yes_edges(inputs.clean(spark, tables_dir)), k, eps)


def desirability_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How wanted each participant is; a yes weighs more from someone wanted who says yes rarely."""
    clean = materialize(inputs.clean(spark, tables_dir).select("card_id", "uid", "uid_partner", "gender", "wave", "dec"))
    nodes = clean.select("uid").unionByName(clean.select(F.col("uid_partner").alias("uid"))).distinct()
    return desirability.desirability_rank(nodes, graph.yes_edges(clean))


def match_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The circles of participants connected through mutual matches, and how tightly each is woven in."""
    return circles.match_circles(graph.match_edges(inputs.clean(spark, tables_dir)))


def stable_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second dates for each event: mutual matches paired so that no two people would both rather have each other."""
    return pairing.stable_pairs(pairing.possible_pairs(inputs.valid(spark, tables_dir)))
