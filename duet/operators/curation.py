"""Curation of raw scorecards, event records and follow-up surveys.

Raw scorecards carry re-sent copies (same ``card_id``), corrections (a later
card for the same ``wave, iid, pid``), late cards and out-of-range values.  The
operators here resolve them into *valid cards*, flag suspicious ones, and
derive the keyed encounter rows that the funnel and graph analyses use.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duet.functions.expressions import mutual_match, pair_key, scoped_id

# Ratings checked against the 0-10 sheet range, with the partner's copies.
RATED = ("attr", "sinc", "intel", "fun", "amb", "shar", "like", "prob")
RANGE_CHECKED = RATED + tuple(f"{r}_o" for r in RATED)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], lay_out: str | None = None) -> DataFrame:
    """Keep one row per key: the first in ``order`` (give it a total order).

    Planned as a partitioned ``row_number() = 1``: Spark inserts a partial
    per-key limit before the shuffle, so a key repeated many times ships at
    most one row per input task.

    ``lay_out`` names a column that the rows of a key share.  The result then
    lies in its order, a frequent value over several tasks, and can be written
    partitioned by it as it is.  Wide rows so move once, and are sorted only there.
    """
    if lay_out:
        keys = [lay_out, *(key for key in keys if key != lay_out)]
        df = df.repartitionByRange(*keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def valid_cards(cards: DataFrame, lay_out: str | None = None) -> DataFrame:
    """Resolve raw scorecards to valid cards.

    Copies of a card (equal ``card_id``) count once.  Among cards with the same
    ``wave, iid`` and a non-null ``pid``, only the latest keyed survives (ties:
    larger ``card_id``); a card without partner always survives.  One shuffle
    on the card key does both, because copies share that key.  ``lay_out`` is
    that of :func:`latest_per_key`.
    """
    solo = F.when(F.col("pid").isNull(), F.col("card_id"))
    keyed = cards.withColumn("_solo", solo)
    return latest_per_key(keyed, ["wave", "iid", "pid", "_solo"],
                          [F.col("keyed_at").desc(), F.col("card_id").desc()], lay_out).drop("_solo")


def quarantine_flag(decisions: Iterable[str] = ("dec", "dec_o", "match"),
                    ratings: Iterable[str] = RANGE_CHECKED) -> Column:
    """True when a decision is not 0/1, a rating lies outside 0-10, or the card rates its own rater.

    Nulls count as in range, so the flag itself is never null.
    """
    bad = F.lit(False)
    for d in decisions:
        bad = bad | F.coalesce(~F.col(d).isin(0, 1), F.lit(False))
    for r in ratings:
        bad = bad | F.coalesce((F.col(r) < 0) | (F.col(r) > 10), F.lit(False))
    return bad | F.coalesce(F.col("pid") == F.col("iid"), F.lit(False))


CLEAN_COLUMNS = ("card_id", "iid", "pid", "wave", "gender", "dec", "dec_o", "match", "age",
                 "attr3_1", "sinc3_1", "intel3_1", "fun3_1", "amb3_1",
                 "uid", "uid_partner", "lo", "hi", "pair_key_wave")


def clean_encounters(valid: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decision-complete encounter rows with a recomputed match and wave-scoped keys.

    Keeps valid cards whose ``dec, dec_o, iid, pid`` are all set; ``match`` is
    recomputed from the two decisions.  ``uid``/``uid_partner`` name graph
    nodes as ``<wave>_<id>``; ``lo, hi`` order the pair and ``pair_key_wave``
    names it.  ``carry`` lists extra card columns to keep (e.g. ``condtn``),
    which saves a join back to the cards.  Narrow: no shuffle.
    """
    rows = valid.where(F.col("dec").isNotNull() & F.col("dec_o").isNotNull()
                       & F.col("iid").isNotNull() & F.col("pid").isNotNull())
    out = rows.select(
        "card_id", "iid", "pid", "wave", "gender", "dec", "dec_o",
        mutual_match().alias("match"), "age", "attr3_1", "sinc3_1", "intel3_1", "fun3_1", "amb3_1",
        scoped_id("wave", "iid").alias("uid"), scoped_id("wave", "pid").alias("uid_partner"),
        F.least("iid", "pid").alias("lo"), F.greatest("iid", "pid").alias("hi"),
        *[F.col(c) for c in carry])
    return out.withColumn("pair_key_wave", pair_key("wave", "lo", "hi")).select(*CLEAN_COLUMNS, *carry)


def merge_waves(versions: DataFrame) -> DataFrame:
    """One current record per wave from versioned event records.

    The latest ``updated_at`` wins; ties go to the larger ``n_signed_up``, then
    the greater ``venue`` (nulls last), then the remaining columns, so the
    result does not depend on input order and equal rows count once.  Applying
    it to the union of the current table and new versions is the upsert.
    """
    order = [F.col("updated_at").desc(), F.col("n_signed_up").desc_nulls_last(),
             F.col("venue").desc_nulls_last(), F.col("city").desc_nulls_last(),
             F.col("event_date").desc_nulls_last(), F.col("condtn").desc_nulls_last(),
             F.col("max_dates").desc_nulls_last(), F.col("notes").desc_nulls_last()]
    return latest_per_key(versions, ["wave"], order)


def latest_followups(followups: DataFrame, lay_out: str | None = None) -> DataFrame:
    """Each participant's latest follow-up answer (latest ``submitted_at``, ties larger ``response_id``)."""
    return latest_per_key(followups, ["iid"],
                          [F.col("submitted_at").desc(), F.col("response_id").desc()], lay_out)
