"""Curation, triangle, trajectory, survey and audit results against reference SQL and laws."""

import math

import pytest
from pyspark.sql import functions as F

from duet.operators import curation_sql, keying, keying_sql, quality_sql as sql, ternary, trajectory
from duet.plans import audits, curation, inputs
from duet.plans import trajectory as traj_jobs
from duet.plans import triangle as tri_jobs
from oracle import assert_same, duck

CASES = [
    (curation.curate_scorecards, curation_sql.CURATED_CARDS_SQL),
    (curation.clean_encounters, curation_sql.CLEAN_ENCOUNTERS_SQL),
    (curation.merge_waves, curation_sql.CURRENT_WAVES_SQL),
    (curation.latest_followups, curation_sql.LATEST_FOLLOWUPS_SQL),
    (tri_jobs.triangle_points, sql.TRIANGLE_POINTS_SQL),
    (tri_jobs.triangle_summary, sql.TRIANGLE_SUMMARY_SQL),
    (tri_jobs.triangle_report, sql.TRIANGLE_POINTS_SQL),
    (traj_jobs.trajectory_scores, sql.TRAJECTORY_SCORES_SQL),
    (traj_jobs.trajectory_column_summary, sql.TRAJECTORY_COLUMN_SUMMARY_SQL),
    (audits.followup_contact_rates, sql.FOLLOWUP_CONTACT_RATES_SQL),
    (audits.preference_drift, sql.PREFERENCE_DRIFT_SQL),
    (audits.self_vs_received_ratings, sql.SELF_VS_RECEIVED_RATINGS_SQL),
    (audits.table_audit, sql.TABLE_AUDIT_SQL),
    (audits.match_flag_audit, sql.MATCH_FLAG_AUDIT_SQL),
    (audits.mirror_audit, sql.MIRROR_AUDIT_SQL),
    (audits.late_scorecards, sql.LATE_SCORECARDS_SQL),
    (audits.cards_with_event_record, keying_sql.CARDS_WITH_EVENT_RECORD_SQL),
    (audits.keying_sessions, keying_sql.KEYING_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001), duck(sf001, reference))


@pytest.mark.parametrize("job,reference", [(curation.curate_scorecards, curation_sql.CURATED_CARDS_SQL),
                                           (audits.mirror_audit, sql.MIRROR_AUDIT_SQL),
                                           (audits.late_scorecards, sql.LATE_SCORECARDS_SQL),
                                           (tri_jobs.triangle_points, sql.TRIANGLE_POINTS_SQL)])
def test_odd_tables(spark, data_dir, job, reference):
    odd = f"{data_dir}/odd"
    assert_same(job(spark, odd), duck(odd, reference))


def test_curation_is_idempotent(spark, sf0001):
    cards = inputs.cards(spark, sf0001)
    from duet.operators.curation import valid_cards
    once = valid_cards(cards)
    twice = valid_cards(valid_cards(cards.unionByName(cards)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_composition_fixtures(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0), (1.0, 0.0, 0.0), (0.5, 0.5, 1.0)], "u double, v double, w double")
    a, b, c = ternary.barycentric(F.col("u"), F.col("v"), F.col("w"))
    out = df.select(a.alias("a"), b.alias("b"), c.alias("c"))
    x, y = ternary.ternary_xy(F.col("b"), F.col("c"))
    rows = out.select("a", "b", "c", x.alias("x"), y.alias("y"),
                      ternary.interaction_effect(F.col("a"), F.col("b"), F.col("c")).alias("e")).collect()
    want = [(1 / 3, 1 / 3, 1 / 3, 0.5, 0.288675, 0.0),
            (0.818182, 0.090909, 0.090909, 0.136364, 0.078730, 0.470156),
            (0.263158, 0.263158, 0.473684, 0.5, 0.410223, 0.039397)]
    for r, w in zip(rows, want):
        assert all(math.isclose(g, e, abs_tol=1e-6) for g, e in zip(r, w))
        assert math.isclose(r.a + r.b + r.c, 1.0, abs_tol=1e-12)


def test_log_scale_fixture(spark):
    from duet.functions.stats import log_minmax_scale
    df = spark.createDataFrame([(10.0, 3.0), (20.0, 3.0), (40.0, 3.0)], "x double, k double")
    got = [(r.x, r.k) for r in log_minmax_scale(df, ["x", "k"]).orderBy("x").collect()]
    assert [round(x, 6) for x, _ in got] == [0.0, 19.387219, 30.0]
    assert {k for _, k in got} == {15.0}


def test_sample_is_exact_and_repeatable(spark, sf001):
    scores = traj_jobs.trajectory_scores(spark, sf001)
    n = scores.count()
    a = trajectory.sample_exact(scores, 500, 42, "card_id")
    b = trajectory.sample_exact(scores.repartition(5), 500, 42, "card_id")
    assert a.count() == min(500, n)
    assert sorted(r.card_id for r in a.collect()) == sorted(r.card_id for r in b.collect())
    pts = traj_jobs.trajectory_sample(spark, sf001).collect()
    assert all(0.0 <= p.score <= 30.0 for p in pts)
    assert {p.stage for p in pts} == {1, 2, 3}


def test_trajectory_report_side_outputs(spark, sf0001, tmp_path):
    out = f"{tmp_path}/traj"
    rows = traj_jobs.trajectory_report(spark, sf0001, out)
    assert rows.count() % 3 == 0
    counts = {r.label: r.n for r in spark.read.parquet(f"{out}/label_counts").collect()}
    assert set(counts) == {0, 1}


def test_trajectory_fallback_stage3(spark):
    # Made-up cards without any self-rating: stage 3 falls back to the ratings after the date.
    cols = "card_id long, dec int, attr1_1 double, intel1_1 double, fun1_1 double, attr2_1 double, " \
           "intel2_1 double, fun2_1 double, attr3_1 double, intel3_1 double, fun3_1 double, " \
           "attr double, intel double, fun double"
    rows = [(1, 1, 10.0, 10.0, 10.0, 1.0, 1.0, 1.0, None, 5.0, 5.0, 2.0, 2.0, 2.0),
            (2, 0, 40.0, 40.0, 40.0, 3.0, 3.0, 3.0, None, 6.0, 6.0, 8.0, 8.0, 8.0),
            (3, None, 20.0, 20.0, 20.0, 2.0, 2.0, 2.0, None, 7.0, 7.0, None, 1.0, 1.0)]
    got = {r.card_id: r for r in trajectory.trajectory_scores(spark.createDataFrame(rows, cols)).collect()}
    assert set(got) == {1, 2}
    assert got[1].stage3_avg == 0.0 and got[2].stage3_avg == 30.0
    assert got[1].stage1_avg == 0.0 and got[2].stage1_avg == 30.0


def test_longer_gaps_join_sessions(spark, sf0001):
    cards = inputs.cards(spark, sf0001)
    counts = []
    for gap in (1, 30, 600, 10_000_000):
        rows = keying.keying_sessions(cards, gap).collect()
        assert sum(r.cards for r in rows) == cards.select("card_id").distinct().count()
        counts.append(len(rows))
    assert counts == sorted(counts, reverse=True) and counts[-1] == cards.select("wave").distinct().count()
    with pytest.raises(ValueError):
        keying.keying_sessions(cards, 0)
