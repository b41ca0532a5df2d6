"""Person-level comparisons across surveys: follow-up contact, preference drift, self-image."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import first_non_null
from duet.schemas import SELF_TRAITS, TRAITS


def followup_contact_rates(latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Calls and dates weeks later, for matched against unmatched respondents, per wave.

    ``matched`` is 1 when the person has an encounter with a mutual match.
    """
    matched = clean.groupBy("iid").agg(F.max("match").alias("_m"))
    rows = latest.join(matched, "iid", "left").withColumn("matched", F.coalesce("_m", F.lit(0)).cast("int"))
    return rows.groupBy("wave", "matched").agg(
        F.count(F.lit(1)).alias("respondents"), F.count_if(F.col("you_call") > 0).alias("called"),
        F.count_if(F.col("date_3") == 1).alias("dated"),
        F.try_divide(F.lit(100.0) * F.count_if(F.col("date_3") == 1), F.count("date_3").cast("double"))
        .alias("date_rate"))


def _stack_attributes(wide: DataFrame, key: str, attrs: Sequence[str], fields: Sequence[str]) -> DataFrame:
    parts = ", ".join(", ".join([f"'{a}'", *[f"`{f}_{a}`" for f in fields]]) for a in attrs)
    return wide.selectExpr(key, f"stack({len(attrs)}, {parts}) AS (attribute, {', '.join(fields)})")


def preference_drift(cards: DataFrame, latest: DataFrame, attrs: Sequence[str] = TRAITS,
                     order: str = "card_id") -> DataFrame:
    """Stated preference weights at sign-up, the day after and weeks later, per person and attribute."""
    people = cards.groupBy("iid").agg(
        *[first_non_null(f"{a}1_1", order).alias(f"weight_1_{a}") for a in attrs],
        *[first_non_null(f"{a}1_2", order).alias(f"weight_2_{a}") for a in attrs])
    later = latest.select("iid", *[F.col(f"{a}1_3").alias(f"weight_3_{a}") for a in attrs])
    wide = people.join(later, "iid", "left")
    return _stack_attributes(wide, "iid", attrs, ["weight_1", "weight_2", "weight_3"])


def self_vs_received_ratings(cards: DataFrame, attrs: Sequence[str] = SELF_TRAITS,
                             order: str = "card_id") -> DataFrame:
    """Each person's self-rating against the mean rating partners gave them, per attribute.

    Two aggregates, one keyed by rater and one by rated partner, meet in a full
    outer join so everyone who rates or is rated appears.
    """
    own = cards.groupBy("iid").agg(*[first_non_null(f"{a}3_1", order).alias(f"self_rating_{a}") for a in attrs])
    got = cards.where(F.col("pid").isNotNull()).groupBy(F.col("pid").alias("iid")).agg(
        *[F.avg(a).alias(f"received_mean_{a}") for a in attrs],
        *[F.count(a).alias(f"n_ratings_{a}") for a in attrs])
    wide = own.join(got, "iid", "full_outer")
    long = _stack_attributes(wide, "iid", attrs, ["self_rating", "received_mean", "n_ratings"])
    return long.select("iid", "attribute", "self_rating", "received_mean",
                       F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                       (F.col("self_rating") - F.col("received_mean")).alias("gap"))
