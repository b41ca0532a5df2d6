"""Completes scorecards: finds missing partners, and rebuilds lost cards from the partner's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.operators.curation import RATED, latest_per_key

# Answers that a card holds twice: the rater's own, and with the ending ``_o`` the partner's about the rater.
SHARED_ANSWERS = ("dec", *RATED, "met")
COMPLETED_COLUMNS = ("wave", "iid", "pid", "card_id", "rebuilt", "dec", "dec_o", *RATED, "met")


def find_partners(valid: DataFrame) -> DataFrame:
    """Valid cards with ``pid`` filled in where it is missing or names the rater; null where it stays unknown.

    The partner is whoever has a card in the same event about this rater, with
    the two numbers the other way round.  If no one has, or several people have,
    the partner stays unknown.  Only the cards in question are looked up.
    """
    open_card = F.col("pid").isNull() | (F.col("pid") == F.col("iid"))
    asked = valid.where(open_card).select("wave", F.col("iid").alias("pid"), F.col("partner").alias("id"), F.col("id").alias("partner")).distinct()
    found = (valid.where(F.col("iid") != F.col("pid")).join(asked, ["wave", "pid", "id", "partner"])
             .groupBy("wave", F.col("pid").alias("iid"), F.col("partner").alias("id"), F.col("id").alias("partner"))
             .agg(F.min("iid").alias("_least"), F.max("iid").alias("_most")))
    known = F.when(~open_card, F.col("pid")).when(F.col("_least") == F.col("_most"), F.col("_least"))
    joined = valid.join(found, ["wave", "iid", "id", "partner"], "left")
    return joined.withColumn("pid", known).select(valid.columns)


def complete_cards(cards: DataFrame) -> DataFrame:
    """One row per event, rater and partner, such that each meeting has both sides.

    ``cards`` have known partners.  Of several cards on the same meeting the
    latest counts (ties: the larger ``card_id``).  A side without a card is
    rebuilt from what the other side's latest card says about it, and carries
    that card's number.  Answers on existing cards never change.  Every card is
    offered to both sides, so one shuffle settles which of them stay.
    """
    own = cards.where(F.col("pid").isNotNull()).select(
        "wave", "iid", "pid", "card_id", "keyed_at", F.lit(False).alias("rebuilt"), "dec", "dec_o", *RATED, "met")
    mirrored = cards.where(F.col("pid").isNotNull()).select(
        "wave", F.col("pid").alias("iid"), F.col("iid").alias("pid"), "card_id", "keyed_at", F.lit(True).alias("rebuilt"),
        F.col("dec").alias("dec_o"), *(F.col(f"{a}_o").alias(a) for a in SHARED_ANSWERS))
    best = latest_per_key(own.unionByName(mirrored), ["wave", "iid", "pid"],
                          [F.col("rebuilt").asc(), F.col("keyed_at").desc(), F.col("card_id").desc()])
    return best.select(*COMPLETED_COLUMNS)
