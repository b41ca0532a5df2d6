"""How and when cards were keyed: the event record of the time, and sittings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duet.functions.expressions import mutual_match
from duet.operators.curation import latest_per_key


def cards_with_event_record(cards: DataFrame, versions: DataFrame) -> DataFrame:
    """Each card once, with the version of its wave's record that was in force when it was keyed.

    Each version holds from its ``updated_at`` until the next one, and the time
    before the first is a span without a record, so a card meets exactly one
    span.  Only the few spans are sorted; the cards of a large event stay spread.
    ``changed_later`` is true if the card's span has an end.
    """
    order = [F.col("n_signed_up").desc_nulls_last(), F.col("venue").desc_nulls_last()]
    records = latest_per_key(versions.select("wave", "updated_at", "venue", "n_signed_up"), ["wave", "updated_at"], order)
    held = records.withColumn("until", F.lead("updated_at").over(Window.partitionBy("wave").orderBy("updated_at")))
    before = records.groupBy("wave").agg(F.min("updated_at").alias("until"))
    spans = held.unionByName(before, allowMissingColumns=True).withColumnRenamed("wave", "of")
    in_force = ((F.col("of") == F.col("wave")) & (F.col("updated_at").isNull() | (F.col("updated_at") <= F.col("keyed_at")))
                & (F.col("until").isNull() | (F.col("keyed_at") < F.col("until"))))
    return cards.select("card_id", "wave", "keyed_at").dropDuplicates(["card_id"]).join(spans, in_force, "left").select(
        "card_id", "wave", "keyed_at", F.col("updated_at").alias("record_updated_at"), "venue", "n_signed_up", F.col("until").isNotNull().alias("changed_later"))


def keying_sessions(cards: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Sittings in which each wave's cards were keyed, with their wrong match flags.

    A sitting ends when no card follows for ``gap_minutes``.  Cards are first
    added up per stretch of that length, which no sitting's end can divide, so a
    wave's sorted rows grow with the time it was keyed over and not with its cards.
    """
    gap = round(gap_minutes * 60_000_000)
    if gap <= 0:
        raise ValueError("gap_minutes must be positive")
    micros = F.unix_micros("keyed_at")
    stretches = (cards.select("card_id", "wave", "keyed_at", "match", "dec", "dec_o").dropDuplicates(["card_id"])
                 .groupBy("wave", F.floor(micros / gap).alias("stretch"))
                 .agg(F.min("keyed_at").alias("started_at"), F.max("keyed_at").alias("ended_at"), F.count(F.lit(1)).alias("cards"),
                      F.count_if(~F.col("match").eqNullSafe(mutual_match())).alias("wrong_flags")))
    in_order = Window.partitionBy("wave").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = stretches.withColumn("first", F.coalesce(pause >= gap, F.lit(True)).cast("int")).withColumn("session", F.sum("first").over(in_order))
    return numbered.groupBy("wave", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("cards").alias("cards"), F.sum("wrong_flags").alias("wrong_flags")).drop("session")
