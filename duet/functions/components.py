"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.session import fresh_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back.

    Later jobs scan the table instead of computing ``df`` again, also after the loss of an executor.
    """
    path = fresh_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def laid_out(df: DataFrame, key: str) -> DataFrame:
    """``df`` written once in buckets of ``key`` and read back: later joins on ``key`` leave its rows where they are.

    For a large table that meets small, changing ones round after round.  Join those with the hint ``shuffle_hash``: then
    the large table is not sorted again, and rows of one key stay together, so what they send on compresses well.
    Spark keeps buckets only for named tables, so the table has a name until it is open; its files stay in the shared folder.
    """
    spark, name = df.sparkSession, f"laid_out_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(
        name, format="parquet", path=fresh_dir(spark, "step"))
    table = spark.table(name)
    spark.sql(f"drop table {name}")
    return table


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``: the smallest node that links lead to.

    Distributed union-find by alternating stars: each node hooks its larger
    neighbours, then its smaller ones, to the smallest node it knows, until only
    stars are left.  Rounds grow with the logarithm of the longest path; each is
    written to the shared folder, and no step collects a node's neighbours.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
    before = print_of(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "u")).distinct())
        after = print_of(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("u").alias("node")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(roots.withColumn("component", F.col("node")))
