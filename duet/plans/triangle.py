"""Triangle jobs: composition points of pre-attraction, interaction quality and decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duet.operators import funnel, ternary
from duet.plans import inputs
from duet.session import fresh_dir


def triangle_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid card placed in the triangle, with its interaction-effect score."""
    return ternary.triangle_points(inputs.valid(spark, tables_dir))


def triangle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, means and the interaction effect for yes and for no decisions."""
    return ternary.triangle_summary(triangle_points(spark, tables_dir))


def triangle_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker size and hover text of every triangle point, ready for drawing."""
    return ternary.triangle_labels(triangle_points(spark, tables_dir))


def triangle_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The triangle job end to end.

    Writes ``points``, then ``summary`` and ``label_counts`` computed from the
    written points, below ``output_dir``; returns the points read back.
    """
    out = output_dir or fresh_dir(spark, "triangle_report")
    triangle_points(spark, tables_dir).write.parquet(f"{out}/points")
    points = spark.read.parquet(f"{out}/points")
    ternary.triangle_summary(points).write.parquet(f"{out}/summary")
    funnel.label_counts(points, label="decision").write.parquet(f"{out}/label_counts")
    return points
