"""The end-to-end reports: every table that they write, against reference SQL or the job of its own."""

from duet.operators import curation_sql, funnel_sql, quality_sql, stages_sql
from duet.plans import overview, stage_notebook, trajectory, triangle
from duet.plans.curation import curated_view
from oracle import assert_same, duck


def test_overview_tables(spark, sf0001, tmp_path):
    row = overview.overview_report(spark, sf0001, str(tmp_path))
    assert_same(row.select("interactions", "matches", "match_rate"), duck(sf0001, funnel_sql.MATCH_KPIS_SQL))
    read = spark.read.parquet
    assert_same(curated_view(read(f"{tmp_path}/curated")), duck(sf0001, curation_sql.CURATED_CARDS_SQL))
    assert_same(read(f"{tmp_path}/decision_flow"), duck(sf0001, funnel_sql.DECISION_FLOW_SQL))
    clusters = read(f"{tmp_path}/personas/clusters")
    assert clusters.columns == ["iid", "cluster", "name", "cx", "cy"]
    assert clusters.where("cluster IS NULL OR cx IS NULL").count() == 0 and clusters.select("cluster").distinct().count() == 5
    nodes = duck(sf0001, "WITH " + curation_sql.CLEAN_ENCOUNTERS_CTE + " SELECT count(DISTINCT uid) AS n FROM clean").n[0]
    assert spark.read.text(f"{tmp_path}/node_documents").count() == nodes


def test_stage_notebook_tables(spark, sf0001, tmp_path):
    profile = stage_notebook.stage_notebook(spark, sf0001, str(tmp_path))
    for table, sql in (("stage_scores", stages_sql.ATTACH_GENDER_SQL), ("missing_rates", stages_sql.MISSING_RATE_MATRIX_SQL),
                       ("dyad_scores", stages_sql.DYAD_SCORES_SQL), ("top_convergent", stages_sql.TOP_CONVERGENT_SQL),
                       ("top_divergent", stages_sql.TOP_DIVERGENT_SQL),
                       ("means_by_outcome", stages_sql.STAGE_MEANS_BY_OUTCOME_SQL),
                       ("shift_gaps", stages_sql.GROUP_SHIFT_GAP_SQL)):
        assert_same(spark.read.parquet(f"{tmp_path}/{table}"), duck(sf0001, sql))
    assert profile.where("section = 'missing_rate'").count() == spark.read.parquet(f"{tmp_path}/missing_rates").count()


def test_triangle_and_trajectory_summaries(spark, sf0001, tmp_path):
    triangle.triangle_report(spark, sf0001, f"{tmp_path}/triangle")
    assert_same(spark.read.parquet(f"{tmp_path}/triangle/summary"), duck(sf0001, quality_sql.TRIANGLE_SUMMARY_SQL))
    trajectory.trajectory_report(spark, sf0001, f"{tmp_path}/trajectory")
    summaries = [p for p in (tmp_path / "trajectory").iterdir() if "summary" in p.name]
    assert_same(spark.read.parquet(str(summaries[0])), duck(sf0001, quality_sql.TRAJECTORY_COLUMN_SUMMARY_SQL))
