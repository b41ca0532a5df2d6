"""Funnel jobs: headline match metrics, yes rates and decision breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duet.operators import funnel, intervals, summaries
from duet.plans import inputs
from duet.session import fresh_dir
from duet.sources.tables import read_table


def match_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many meetings took place, how many became mutual matches, and the match rate."""
    return funnel.match_kpis(inputs.clean(spark, tables_dir))


def approx_match_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate meeting and match counts from distinct-count sketches (no pair shuffle)."""
    return funnel.approx_match_kpis(inputs.clean(spark, tables_dir))


def yes_rate_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of directed meetings in which women (0) and men (1) said yes."""
    return funnel.yes_rate_by_gender(inputs.clean(spark, tables_dir))


def decision_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The man's against the woman's decision, each meeting counted once from the man's row."""
    return funnel.decision_breakdown(inputs.clean(spark, tables_dir))


def decision_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six links of the decision flow through the man's decision to the four outcomes."""
    return funnel.decision_flow(inputs.clean(spark, tables_dir))


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of yes and no decisions among valid cards."""
    return funnel.label_counts(inputs.valid(spark, tables_dir))


def wave_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event: participants, meetings, matches, rates, event date and format."""
    return funnel.wave_funnel(inputs.clean(spark, tables_dir), inputs.waves_current(spark, tables_dir))


def condition_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match and yes rate under limited versus extensive choice."""
    return funnel.condition_funnel(inputs.clean(spark, tables_dir, carry=["condtn"]))


def monthly_match_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings, matches and match rate per calendar month of the event."""
    return funnel.monthly_match_trend(inputs.clean(spark, tables_dir),
                                      inputs.waves_current(spark, tables_dir))


def field_yes_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yes and match rate of raters by coded field of study, with readable labels."""
    return funnel.field_yes_rates(inputs.clean(spark, tables_dir, carry=["field_cd"]),
                                  read_table(spark, tables_dir, "codebook"))


def match_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether limited and extensive choice events differ in match rate, with 95% intervals over events."""
    return intervals.match_rate_intervals(inputs.clean(spark, tables_dir, ["condtn"]))


def early_vs_final_funnel(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """How far each event's match figures still move after the first ``days`` days."""
    return funnel.early_vs_final_funnel(inputs.cards(spark, tables_dir), inputs.waves_current(spark, tables_dir), days)


def approx_funnel_cube(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Participants, meetings and matches for any mix of month, event format and gender.

    Writes one small mergeable summary per combination as ``summaries`` below
    ``output_dir`` and computes all rows from that table, not from the cards.
    """
    table = f"{output_dir or fresh_dir(spark, 'funnel_cube')}/summaries"
    summaries.funnel_summaries(inputs.clean(spark, tables_dir, ["condtn"]), inputs.waves_current(spark, tables_dir)).write.parquet(table)
    return summaries.funnel_cube(spark.read.parquet(table))
