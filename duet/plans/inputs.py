"""The derived inputs most jobs start from: valid cards, clean encounters, current waves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duet.operators import curation
from duet.sources.tables import read_table


def cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scorecards")


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid cards: copies dropped, the latest correction of each card kept."""
    return curation.valid_cards(cards(spark, tables_dir))


def clean(spark: SparkSession, tables_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """Clean encounter rows of the valid cards."""
    return curation.clean_encounters(valid(spark, tables_dir), carry)


def waves_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each wave."""
    return curation.merge_waves(read_table(spark, tables_dir, "waves"))


def followups_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's latest follow-up answer."""
    return curation.latest_followups(read_table(spark, tables_dir, "followups"))
