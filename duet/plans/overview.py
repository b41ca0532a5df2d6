"""The overview job: curated cards, headline metrics, decision flow, personas and node documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.operators import curation, funnel, graph
from duet.plans import inputs
from duet.plans.network import _documents
from duet.plans.personas import write_persona_clusters
from duet.schemas import schema_of
from duet.session import fresh_dir


def headline_metrics(clean: DataFrame) -> DataFrame:
    """One row: meetings, matches, match rate, yes rates by gender and the four decision cells.

    Everything comes from one pair-keyed aggregate followed by a global one, so
    the encounter rows shuffle once.
    """
    g0, g1 = F.col("gender") == 0, F.col("gender") == 1
    cells = [F.count_if(g1 & (F.col("dec") == d) & (F.col("dec_o") == o)).alias(name)
             for name, d, o in funnel.OUTCOMES]
    pairs = clean.groupBy("wave", "lo", "hi").agg(
        F.max("match").alias("m"), F.sum(F.when(g0, F.col("dec"))).alias("f_yes"),
        F.count(F.when(g0, F.col("dec"))).alias("f_n"), F.sum(F.when(g1, F.col("dec"))).alias("m_yes"),
        F.count(F.when(g1, F.col("dec"))).alias("m_n"), *cells)
    names = [n for n, _, _ in funnel.OUTCOMES]
    totals = pairs.agg(F.count(F.lit(1)).alias("interactions"), F.count_if(F.col("m") == 1).alias("matches"),
                       *[F.sum(c).alias(c) for c in ("f_yes", "f_n", "m_yes", "m_n", *names)])

    def rate(num, den):
        return F.when(F.col(den) > 0, F.lit(100.0) * F.col(num) / F.col(den)).otherwise(F.lit(0.0))

    return totals.select("interactions", "matches", rate("matches", "interactions").alias("match_rate"),
                         rate("m_yes", "m_n").alias("male_yes_rate"), rate("f_yes", "f_n").alias("female_yes_rate"),
                         *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def overview_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The overview job end to end.

    Curates the cards once into ``curated`` and builds
    everything else from that table: ``decision_flow``, ``personas``
    (persons with clusters, and centroids) and ``node_documents`` as JSON
    Lines.  Returns the headline metrics row.
    """
    out = output_dir or fresh_dir(spark, "overview_report")
    inputs.valid(spark, tables_dir).write.parquet(f"{out}/curated")
    valid = spark.read.schema(schema_of("scorecards")).parquet(f"{out}/curated")
    clean = curation.clean_encounters(valid)
    funnel.decision_flow(clean).write.parquet(f"{out}/decision_flow")
    write_persona_clusters(spark, valid, f"{out}/personas")
    graph.documents_as_json(_documents(clean)).select("json").write.text(f"{out}/node_documents")
    return headline_metrics(clean)
