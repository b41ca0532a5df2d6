"""Audit and survey jobs: table shape, flag and mirror checks, late cards, follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duet.operators import audits, keying, surveys
from duet.plans import inputs
from duet.session import fresh_dir
from duet.sources.tables import read_stored, read_table


def table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the stored scorecards and completeness of each column group."""
    return audits.table_audit(read_stored(spark, tables_dir, "scorecards"))


def match_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards whose stored match flag contradicts their two decisions."""
    return audits.match_flag_audit(inputs.valid(spark, tables_dir))


def mirror_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards whose partner's card is missing or disagrees."""
    return audits.mirror_audit(inputs.valid(spark, tables_dir))


def late_scorecards(spark: SparkSession, tables_dir: str, max_days: int = 14) -> DataFrame:
    """Scorecards keyed more than ``max_days`` days after their event.

    The current waves are written first: against a plain scan, adaptive
    execution can split the join of an event that holds a large share of the cards.
    """
    path = fresh_dir(spark, "waves_current")
    inputs.waves_current(spark, tables_dir).select("wave", "event_date").write.parquet(path)
    return audits.late_scorecards(inputs.cards(spark, tables_dir), spark.read.parquet(path), max_days)


def followup_contact_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and dates weeks later for matched against unmatched participants, per wave."""
    return surveys.followup_contact_rates(inputs.followups_latest(spark, tables_dir),
                                          inputs.clean(spark, tables_dir))


def preference_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated preference weights at sign-up, the day after and weeks later."""
    return surveys.preference_drift(inputs.valid(spark, tables_dir), inputs.followups_latest(spark, tables_dir))


def self_vs_received_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-ratings against the mean rating received from partners."""
    return surveys.self_vs_received_ratings(inputs.valid(spark, tables_dir))


def cards_with_event_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scorecard with the event record in force when it was keyed, and whether that changed later."""
    return keying.cards_with_event_record(inputs.cards(spark, tables_dir), read_table(spark, tables_dir, "waves"))


def keying_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """The sittings in which each event's cards were keyed, with their number of wrong match flags."""
    return keying.keying_sessions(inputs.cards(spark, tables_dir), gap_minutes)
