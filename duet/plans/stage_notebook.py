"""Stage notebook jobs: stage scores, their profiles, dyad rankings and gender gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.operators import dyads, stages
from duet.plans import inputs
from duet.session import fresh_dir


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.stage_scores(inputs.valid(spark, tables_dir))


def stage_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid card, each attribute's first-impression, conversation and final score."""
    return _scores(spark, tables_dir)


def missing_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing stage scores per attribute and stage, Stage3 included."""
    return stages.missing_rate_matrix(_scores(spark, tables_dir))


def stage_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall mean score of each attribute at each stage."""
    return stages.stage_means(_scores(spark, tables_dir))


def stage_means_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage trajectories of matched against unmatched meetings."""
    return stages.stage_means_by_outcome(_scores(spark, tables_dir))


def attach_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage scores with the rater's gender from a distinct person lookup."""
    valid = inputs.valid(spark, tables_dir)
    return stages.attach_gender(stages.stage_scores(valid), valid)


def stage_means_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How women (0) and men (1) rate each attribute at each stage: mean score per rater gender.

    Over stage scores with the rater's gender attached; both genders, all six
    attributes and three stages are always present (null when empty).
    """
    return stages.stage_means_by_outcome(attach_gender(spark, tables_dir), by="gender")


def group_shift_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How women's and men's stage-to-stage shifts differ, overall and by match outcome."""
    return stages.group_shift_gap(attach_gender(spark, tables_dir))


def stage_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between attributes within each stage."""
    return stages.stage_correlation(_scores(spark, tables_dir))


def wave_dyad_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event, how often the two people of a reciprocal pair decide alike, and their mean attraction gap."""
    return dyads.wave_dyad_agreement(inputs.valid(spark, tables_dir))


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of people who each have a card about the other, oriented as first seen."""
    return dyads.reciprocal_pairs(_scores(spark, tables_dir))


def dyad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' stage scores of each reciprocal pair side by side."""
    return dyads.dyad_rows(_scores(spark, tables_dir))


def dyad_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and Final attraction gap of each reciprocal pair."""
    return dyads.dyad_scores(dyad_rows(spark, tables_dir))


def rank_dyads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reciprocal pairs ranked from most complete and most agreeing downwards."""
    return dyads.rank_dyads(dyad_scores(spark, tables_dir))


def top_convergent(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most complete pairs whose Final attraction scores agree most."""
    return dyads.top_convergent(dyad_scores(spark, tables_dir), k)


def top_divergent(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` pairs whose Final attraction scores differ most."""
    return dyads.top_divergent(dyad_scores(spark, tables_dir), k)


def stage_notebook(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   k: int = 5) -> DataFrame:
    """The stage analysis end to end.

    Writes below ``output_dir``: ``stage_scores`` (one row per valid card),
    ``missing_rates``, ``dyad_scores``, ``top_convergent``, ``top_divergent``,
    ``means_by_outcome`` and ``shift_gaps``.  The valid cards and their stage
    scores are written once and every other table reads them back.  Returns
    one long table of the profiles: ``(section, cohort, attribute, stage, value)``
    for missing rates, outcome means and gender gaps.
    """
    out = output_dir or fresh_dir(spark, "stage_notebook")
    valid = inputs.valid(spark, tables_dir)
    scored = stages.stage_scores(valid)
    gendered = stages.attach_gender(scored, valid)
    gendered.write.parquet(f"{out}/stage_scores")
    base = spark.read.parquet(f"{out}/stage_scores")
    scores_only = base.drop("gender")
    missing = stages.missing_rate_matrix(scores_only)
    missing.write.parquet(f"{out}/missing_rates")
    pairs = dyads.dyad_scores(dyads.dyad_rows(scores_only))
    pairs.write.parquet(f"{out}/dyad_scores")
    pairs = spark.read.parquet(f"{out}/dyad_scores")
    dyads.top_convergent(pairs, k).write.parquet(f"{out}/top_convergent")
    dyads.top_divergent(pairs, k).write.parquet(f"{out}/top_divergent")
    means = stages.stage_means_by_outcome(scores_only)
    means.write.parquet(f"{out}/means_by_outcome")
    gaps = stages.group_shift_gap(base)
    gaps.write.parquet(f"{out}/shift_gaps")
    read = spark.read.parquet
    return (read(f"{out}/missing_rates").select(
                F.lit("missing_rate").alias("section"), F.lit(None).cast("string").alias("cohort"),
                "attribute", "stage", F.col("missing_rate").alias("value"))
            .unionByName(read(f"{out}/means_by_outcome").select(
                F.lit("mean_by_outcome").alias("section"),
                F.when(F.col("match") == 1, "match").otherwise("no_match").alias("cohort"),
                "attribute", "stage", F.col("mean").alias("value")))
            .unionByName(read(f"{out}/shift_gaps").select(
                F.lit("shift_gap").alias("section"), "cohort", "attribute",
                F.col("shift").alias("stage"), F.col("gap").alias("value"))))
