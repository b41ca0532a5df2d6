"""Circles of people connected through mutual matches, and how tightly each is woven in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duet.functions.components import connected_components, laid_out, stored

# Rounds of core numbers between two written tables.
ROUNDS = 4


def core_numbers(links: DataFrame) -> DataFrame:
    """``(uid, links, core)`` per node of ``links``, which holds each link ``(uid, other)`` from both ends once.

    The core number is the largest ``k`` such that the node belongs to a group
    in which everyone has at least ``k`` links to the others.  Every node starts
    with its number of links; then each takes the largest ``k`` for which ``k``
    of its neighbours have ``k`` or more, until nothing changes.  Neighbours are
    counted per value first, so no task holds all neighbours of a popular node.
    A long chain of nodes with two links each needs rounds in its length.
    """
    degrees = stored(links.groupBy("uid").agg(F.count(F.lit(1)).alias("links")))
    cores = degrees.select("uid", F.col("links").alias("core"))
    falling = Window.partitionBy("uid").orderBy(F.col("core").desc()).rowsBetween(Window.unboundedPreceding, 0)
    before, total = None, cores.agg(F.sum("core")).first()[0]
    while total != before:
        for _ in range(ROUNDS):
            counted = links.join(cores.withColumnRenamed("uid", "other").hint("shuffle_hash"), "other").groupBy("uid", "core").agg(F.count(F.lit(1)).alias("n"))
            cores = (counted.withColumn("n", F.sum("n").over(falling)).groupBy("uid")
                     .agg(F.max(F.least("core", "n")).alias("core")))
        cores = stored(cores)
        before, total = total, cores.agg(F.sum("core")).first()[0]
    return degrees.join(cores, "uid")


def match_circles(edges: DataFrame) -> DataFrame:
    """Per node with a match: its number of links, its circle, the circle's size and the node's core number.

    ``edges`` are matches ``(source, target)``; repeated and opposite ones make
    one link, those from a node to itself none.  A circle is everyone who can be
    reached over links and is named after its smallest id in byte order.
    """
    pairs = stored(edges.where("source != target")
                   .select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct())
    # Links lie with their far end, whose core number each round looks up.
    links = laid_out(pairs.select(F.col("a").alias("uid"), F.col("b").alias("other"))
                     .unionByName(pairs.select(F.col("b").alias("uid"), F.col("a").alias("other"))), "other")
    circles = connected_components(pairs).select(F.col("node").alias("uid"), F.col("component").alias("circle"))
    sizes = circles.groupBy("circle").agg(F.count(F.lit(1)).alias("circle_size"))
    return (core_numbers(links).join(circles, "uid").join(sizes, "circle")
            .select("uid", "links", "circle", "circle_size", F.col("core").cast("int").alias("core")))
