"""Suggests second dates: stable pairs among the mutual matches of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duet.functions.components import stored

# Rounds of offers between two written tables.
ROUNDS = 3


def possible_pairs(valid: DataFrame) -> DataFrame:
    """``(wave, woman, man, woman_like, man_like)`` for each woman and man who said yes to each other on their own cards."""
    yes = valid.where((F.col("dec") == 1) & F.col("pid").isNotNull())
    hers = yes.where("gender = 0").select("wave", F.col("iid").alias("woman"), F.col("pid").alias("man"), F.col("like").alias("woman_like"))
    his = yes.where("gender = 1").select("wave", F.col("pid").alias("woman"), F.col("iid").alias("man"), F.col("like").alias("man_like"))
    return hers.join(his, ["wave", "woman", "man"])


def stable_pairs(possible: DataFrame) -> DataFrame:
    """The stable pairs of each wave that give every woman the best partner she has in any stable set.

    ``possible`` has one row per possible pair.  People prefer who they like
    more (no value last; ties: the smaller id), and anyone to nobody.

    All events run at once.  In each round everyone asks the best partner left
    on their list, and strikes out all partners they like less than the best who
    asked them.  No stable set holds a pair that is struck out.  When nothing is
    left to strike, each woman's best partner left is hers.  Work is divided by
    person, so a large event is spread over all tasks.
    """
    woman, man = Window.partitionBy("wave", "woman"), Window.partitionBy("wave", "man")
    left = stored(possible
                  .withColumn("his_place", F.row_number().over(woman.orderBy(F.col("woman_like").desc_nulls_last(), "man")))
                  .withColumn("her_place", F.row_number().over(man.orderBy(F.col("man_like").desc_nulls_last(), "woman"))))
    before, now = None, left.count()
    while now != before:
        for _ in range(ROUNDS):
            asked = (left.withColumn("she_asks", F.col("his_place") == F.min("his_place").over(woman))
                     .withColumn("he_asks", F.col("her_place") == F.min("her_place").over(man))
                     .withColumn("his_offer", F.min(F.when(F.col("she_asks"), F.col("her_place"))).over(man))
                     .withColumn("her_offer", F.min(F.when(F.col("he_asks"), F.col("his_place"))).over(woman)))
            left = asked.where((F.col("her_place") <= F.coalesce("his_offer", "her_place"))
                               & (F.col("his_place") <= F.coalesce("her_offer", "his_place"))).select(left.columns)
        left = stored(left)
        before, now = now, left.count()
    best = left.withColumn("best", F.min("his_place").over(woman)).where("his_place = best")
    return best.select("wave", "woman", "man", "woman_like", "man_like")
