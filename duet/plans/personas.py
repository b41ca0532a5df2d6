"""Persona jobs: person table, axes, clusters and their uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duet.operators import personas, stages
from duet.plans import inputs
from duet.session import fresh_dir, shared_dir
from duet.sources.tables import table_path
from duet.sources.versions import current_number, files_state, publish, read_current


def _axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personas.persona_axes(personas.persona_table(inputs.valid(spark, tables_dir)))


def persona_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per participant with self-ratings and going-out habits, gaps median-filled."""
    return personas.persona_table(inputs.valid(spark, tables_dir))


def approx_persona_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persona table filled with sketch-based approximate medians, for very large inputs."""
    return personas.persona_table(inputs.valid(spark, tables_dir), approx_median=True)


def persona_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant on the extraversion and rationality axes."""
    return _axes(spark, tables_dir)


def write_persona_clusters(spark: SparkSession, valid: DataFrame, out: str) -> DataFrame:
    """Fit personas on valid cards; write ``clusters``, ``persons`` and ``centroids`` below ``out``.

    Returns the clustered persons ``(iid, cluster, name, cx, cy)`` read back.
    """
    table = personas.persona_table(valid)
    axes = personas.persona_axes(table)
    centroids = personas.fit_personas(axes)
    personas.centroid_table(spark, centroids).write.parquet(f"{out}/centroids")
    personas.persona_clusters(axes, centroids).write.parquet(f"{out}/clusters")
    clusters = spark.read.parquet(f"{out}/clusters")
    table.join(clusters.select("iid", "cluster", "name"), "iid", "left").write.parquet(f"{out}/persons")
    return clusters


def persona_clusters(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Five personas by k-means on the axes; writes the persona table with clusters and the centroids."""
    out = output_dir or fresh_dir(spark, "persona_clusters")
    return write_persona_clusters(spark, inputs.valid(spark, tables_dir), out)


Centroids = DataFrame | Sequence[tuple[int, float, float]]


def stored_fit(spark: SparkSession, tables_dir: str, axes: DataFrame) -> list[tuple[int, float, float]]:
    """Centroids of the stored scorecards' personas, fitted once for each state of their files.

    The fit is kept in the shared folder, so all persona jobs use the same clusters; new or changed files call for a new one.
    """
    folder = f"{shared_dir(spark)}/duet/persona-fits/{files_state(spark, table_path(tables_dir, 'scorecards'))}"
    stored = read_current(spark, folder, personas.centroid_table(spark, []).schema)
    if current_number(spark, folder) < 0:
        stored = publish(personas.centroid_table(spark, personas.fit_personas(axes)), folder)
    return sorted((row.cluster, row.cx, row.cy) for row in stored.collect())


def _assigned(spark: SparkSession, tables_dir: str, centroids: Centroids | None) -> DataFrame:
    """Participants labelled with the given centroids, a table or a list; by default with the stored fit."""
    axes = _axes(spark, tables_dir)
    if isinstance(centroids, DataFrame):
        centroids = [tuple(row) for row in centroids.select("cluster", "cx", "cy").distinct().collect()]
    return personas.assign_personas(axes, stored_fit(spark, tables_dir, axes) if centroids is None else centroids)


def assign_personas(spark: SparkSession, tables_dir: str, centroids: Centroids | None = None) -> DataFrame:
    """Every participant labelled with the nearest persona centroid, normally those :func:`persona_clusters` wrote."""
    return _assigned(spark, tables_dir, centroids)


def cluster_shares(spark: SparkSession, tables_dir: str, centroids: Centroids | None = None) -> DataFrame:
    """Size and share of each persona among labelled participants."""
    return personas.cluster_shares(_assigned(spark, tables_dir, centroids))


def persona_points(spark: SparkSession, tables_dir: str, centroids: Centroids | None = None) -> DataFrame:
    """Per participant, the persona scatter point with label, marker size and gender code."""
    return personas.persona_points(_assigned(spark, tables_dir, centroids), personas.persona_table(inputs.valid(spark, tables_dir)))


def persona_pair_match_rates(spark: SparkSession, tables_dir: str, centroids: Centroids | None = None) -> DataFrame:
    """Yes and match rates between persona types."""
    return personas.persona_pair_match_rates(inputs.clean(spark, tables_dir), _assigned(spark, tables_dir, centroids))


def persona_stage_means(spark: SparkSession, tables_dir: str, centroids: Centroids | None = None) -> DataFrame:
    """Stage trajectories by rater persona: number and mean of the scores given per attribute and stage."""
    return stages.stage_means_by_persona(stages.stage_scores(inputs.valid(spark, tables_dir)),
                                         _assigned(spark, tables_dir, centroids), personas.PERSONA_NAMES)


def persona_separation(spark: SparkSession, tables_dir: str, centroids: Centroids | None = None) -> DataFrame:
    """Whether the personas are distinct groups: how much closer people are to their own than to the next."""
    return personas.persona_separation(_assigned(spark, tables_dir, centroids))
