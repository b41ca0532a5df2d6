"""Jobs on what people look for and how they rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duet.operators import effects, preferences
from duet.plans import inputs


def rating_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How generous each participant rates, and how appealing others find them, whoever they happened to meet."""
    return effects.rating_effects(inputs.valid(spark, tables_dir))


def stated_vs_revealed_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What women and men say they look for, beside the ratings that drive their yes decisions."""
    return preferences.stated_vs_revealed(inputs.valid(spark, tables_dir))
