"""Data-quality audits of the scorecards: shape, match flags, mirror cards, late keying."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import mutual_match

# Column groups the analyses need, by the analysis that reads them.
AUDIT_GROUPS = {
    "trajectory_stage1": ("attr1_1", "intel1_1", "fun1_1"),
    "trajectory_stage2": ("attr2_1", "intel2_1", "fun2_1"),
    "trajectory_stage3": ("attr3_1", "intel3_1", "fun3_1"),
    "triangle": ("attr1_1", "attr", "sinc", "intel", "fun", "amb", "shar", "like", "dec"),
    "funnel": ("iid", "pid", "wave", "gender", "dec", "dec_o"),
}


def table_audit(df: DataFrame, groups: Mapping[str, Sequence[str]] = AUDIT_GROUPS) -> DataFrame:
    """Per column group: expected and available columns, table shape, rows complete on the group.

    One scan computes every group's complete-row count.
    """
    aggs, rows = [F.count(F.lit(1)).alias("n_rows")], []
    for i, (name, cols) in enumerate(groups.items()):
        have = [c for c in cols if c in df.columns]
        complete = F.lit(True)
        for c in have:
            complete = complete & F.col(c).isNotNull()
        aggs.append(F.count_if(complete).alias(f"c{i}"))
        rows.append(f"'{name}', {len(cols)}, {len(have)}, c{i}")
    wide = df.agg(*aggs)
    long = wide.selectExpr("n_rows", f"stack({len(rows)}, {', '.join(rows)}) AS (group, n_expected, n_available, n_complete)")
    return long.select("group", F.col("n_expected").cast("int"), F.col("n_available").cast("int"), "n_rows",
                       F.lit(len(df.columns)).cast("int").alias("n_columns"), "n_complete")


def match_flag_audit(valid: DataFrame) -> DataFrame:
    """Cards whose stored match flag is missing or contradicts the two decisions on the card."""
    derived = mutual_match()
    return valid.where(F.col("match").isNull() | (F.col("match") != derived)).select(
        "card_id", "wave", "iid", "pid", "dec", "dec_o", F.col("match").alias("stored_match"),
        derived.alias("derived_match"))


def mirror_audit(valid: DataFrame) -> DataFrame:
    """Cards whose partner's card is missing, or whose partner-decision disagrees with it.

    The mirror of ``(wave, iid, pid)`` is the valid card ``(wave, pid, iid)``;
    one equi-join on the swapped key finds it.  A self-loop is its own mirror.
    """
    cards = valid.where(F.col("pid").isNotNull()).select("card_id", "wave", "iid", "pid", "dec_o")
    mirrors = valid.where(F.col("pid").isNotNull()).select(
        F.col("wave").alias("m_wave"), F.col("pid").alias("m_iid"), F.col("iid").alias("m_pid"),
        F.col("dec").alias("m_dec"), F.lit(True).alias("found"))
    joined = cards.join(mirrors, (cards.wave == mirrors.m_wave) & (cards.iid == mirrors.m_iid)
                        & (cards.pid == mirrors.m_pid), "left")
    status = (F.when(F.col("found").isNull(), F.lit("no_mirror"))
              .when(~F.col("dec_o").eqNullSafe(F.col("m_dec")), F.lit("decision_mismatch")))
    return joined.select("card_id", "wave", "iid", "pid", status.alias("status")).where(F.col("status").isNotNull())


MICROS_PER_DAY = 86_400_000_000


def late_scorecards(cards: DataFrame, waves_current: DataFrame, max_days: int = 14) -> DataFrame:
    """Cards keyed more than ``max_days`` whole days after 00:00 UTC of their event date.

    Re-sent copies count once; corrections are cards of their own.  Cards of
    waves without a record are left out.
    """
    distinct = cards.select("card_id", "wave", "keyed_at").dropDuplicates(["card_id"])
    dated = distinct.join(waves_current.select("wave", "event_date"), "wave")
    start = F.unix_date("event_date").cast("bigint") * F.lit(MICROS_PER_DAY)
    days = F.floor((F.unix_micros("keyed_at") - start) / F.lit(float(MICROS_PER_DAY))).cast("int")
    return dated.select("card_id", "wave", "event_date", "keyed_at", days.alias("days_late")).where(
        F.col("days_late") > max_days)
