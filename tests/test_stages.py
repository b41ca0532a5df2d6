"""Stage scores, profiles and dyads against reference SQL and hand-worked cases."""

import pytest

from duet.operators import dyads, stages
from duet.operators import stages_sql as sql
from duet.plans import stage_notebook as jobs
from oracle import assert_same, duck

CASES = [
    (jobs.stage_scores, sql.STAGE_SCORES_SQL),
    (jobs.missing_rate_matrix, sql.MISSING_RATE_MATRIX_SQL),
    (jobs.stage_means, sql.STAGE_MEANS_SQL),
    (jobs.stage_means_by_outcome, sql.STAGE_MEANS_BY_OUTCOME_SQL),
    (jobs.attach_gender, sql.ATTACH_GENDER_SQL),
    (jobs.stage_means_by_gender, sql.STAGE_MEANS_BY_GENDER_SQL),
    (jobs.group_shift_gap, sql.GROUP_SHIFT_GAP_SQL),
    (jobs.stage_correlation, sql.STAGE_CORRELATION_SQL),
    (jobs.wave_dyad_agreement, sql.WAVE_DYAD_AGREEMENT_SQL),
    (jobs.reciprocal_pairs, sql.RECIPROCAL_PAIRS_SQL),
    (jobs.dyad_rows, sql.DYAD_ROWS_SQL),
    (jobs.dyad_scores, sql.DYAD_SCORES_SQL),
    (jobs.rank_dyads, sql.RANK_DYADS_SQL),
    (jobs.top_convergent, sql.TOP_CONVERGENT_SQL),
    (jobs.top_divergent, sql.TOP_DIVERGENT_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001), duck(sf001, reference), tol=1e-9)


def test_odd_tables_dyads(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_same(jobs.rank_dyads(spark, odd), duck(odd, sql.RANK_DYADS_SQL))
    assert_same(jobs.dyad_rows(spark, odd), duck(odd, sql.DYAD_ROWS_SQL))


def test_stage_naming_rule():
    groups = stages.stage_columns(["attr1_1", "attr2_1", "attr3_1", "attr1_2", "attr1_s",
                                   "attr3_2", "attr3_s", "attr_o", "attr", "ATTR1_1"], ["attr"])
    assert groups[("attr", "Stage1")] == ["attr1_1", "attr2_1", "attr3_1", "attr1_2", "attr1_s", "ATTR1_1"]
    assert groups[("attr", "Stage2")] == ["attr3_2", "attr3_s", "attr_o"]
    assert groups[("attr", "Final")] == ["attr"]


def _hand_scores(spark):
    # Four people in one wave (made up for the test); attr is the Final attraction score.
    rows = [(0, 1, 11, 1, 8.0, None), (1, 1, 12, 0, 7.0, 6.0), (2, 2, 11, 0, 3.0, None),
            (3, 2, 12, 0, None, None), (4, 11, 1, 1, 8.0, 2.0), (5, 11, 2, 0, 9.0, 3.0),
            (6, 12, 1, 0, 5.0, 10.0), (7, 12, 2, 0, 4.0, 10.0)]
    df = spark.createDataFrame(rows, "card_id long, iid long, pid long, match int, attr double, fun3_1 double")
    return stages.stage_scores(df)


def test_hand_sized_dyads(spark):
    scored = dyads.dyad_scores(dyads.dyad_rows(_hand_scores(spark)))
    got = {(r.a, r.b): (r.final_delta, round(r.completeness * 48)) for r in scored.collect()}
    assert got == {(1, 11): (0.0, 3), (1, 12): (2.0, 4), (2, 11): (6.0, 3), (2, 12): (None, 2)}
    assert [(r.a, r.b) for r in dyads.top_convergent(scored).orderBy("rank").collect()] == [
        (1, 12), (1, 11), (2, 11)]
    assert [(r.a, r.b) for r in dyads.top_divergent(scored).orderBy("rank").collect()] == [
        (2, 11), (1, 12), (1, 11)]


def test_reciprocal_edge_cases(spark):
    # A->B only; C->D twice and D->C; E->E self-loop (made up for the test).
    rows = [(0, 1, 2), (1, 3, 4), (2, 3, 4), (3, 4, 3), (4, 5, 5)]
    df = spark.createDataFrame(rows, "card_id long, iid long, pid long")
    got = sorted(tuple(r) for r in dyads.reciprocal_pairs(df).collect())
    assert got == [(3, 4, 1), (5, 5, 4)]


def test_ranks_survive_repartition(spark, sf001):
    scored = jobs.dyad_scores(spark, sf001)
    a = dyads.rank_dyads(scored).orderBy("rank").collect()
    b = dyads.rank_dyads(scored.repartition(3)).orderBy("rank").collect()
    assert a == b
    assert [r["rank"] for r in a] == list(range(1, len(a) + 1))


def test_profiles_keep_all_cells_on_empty_input(spark, sf0001):
    empty = jobs.attach_gender(spark, sf0001).limit(0)
    assert stages.group_shift_gap(empty).count() == 36
    assert stages.stage_correlation(empty.drop("gender")).count() == 45
    assert stages.stage_means_by_outcome(empty).count() == 36
    rates = {(r.attribute, r.stage): r.missing_rate for r in stages.missing_rate_matrix(empty).collect()}
    assert len(rates) == 24 and rates[("attr", "Stage3")] == 1.0 and rates[("attr", "Final")] is None
