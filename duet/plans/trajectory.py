"""Trajectory jobs: log-scaled stage averages, a repeatable sample and column ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duet.operators import funnel, trajectory
from duet.plans import inputs
from duet.session import fresh_dir


def trajectory_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card, log-scaled attraction, intelligence and fun averages at three stages (0-30)."""
    return trajectory.trajectory_scores(inputs.valid(spark, tables_dir))


def trajectory_sample(spark: SparkSession, tables_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` scored cards, three stage points each."""
    return trajectory.trajectory_sample(trajectory_scores(spark, tables_dir), n, seed)


def trajectory_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range and mean of each stage average over all scored cards."""
    return trajectory.trajectory_column_summary(trajectory_scores(spark, tables_dir))


def trajectory_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      n: int = 500, seed: int = 42) -> DataFrame:
    """The trajectory job end to end.

    Writes the scores once, then from them the sampled ``points``, the
    ``column_summary`` of all scores and the ``label_counts`` of the sampled
    cards (levels 0 and 1); returns the sampled points read back.
    """
    out = output_dir or fresh_dir(spark, "trajectory_report")
    trajectory_scores(spark, tables_dir).write.parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    sampled = trajectory.sample_exact(scores, n, seed, "card_id")
    sampled.write.parquet(f"{out}/sampled_cards")
    sampled = spark.read.parquet(f"{out}/sampled_cards")
    trajectory.trajectory_points(sampled).write.parquet(f"{out}/points")
    trajectory.trajectory_column_summary(scores).write.parquet(f"{out}/column_summary")
    funnel.label_counts(sampled, levels=(0, 1)).write.parquet(f"{out}/label_counts")
    return spark.read.parquet(f"{out}/points")
