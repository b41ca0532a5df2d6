"""Funnel metrics against reference SQL and hand-worked cases."""

import pytest
from pyspark.sql import functions as F

from duet.operators import funnel
from duet.operators import funnel_sql as sql
from duet.plans import funnel as jobs
from oracle import assert_same, duck

CASES = [
    (jobs.match_kpis, sql.MATCH_KPIS_SQL),
    (jobs.yes_rate_by_gender, sql.YES_RATE_BY_GENDER_SQL),
    (jobs.decision_breakdown, sql.DECISION_BREAKDOWN_SQL),
    (jobs.decision_flow, sql.DECISION_FLOW_SQL),
    (jobs.label_counts, sql.LABEL_COUNTS_SQL),
    (jobs.wave_funnel, sql.WAVE_FUNNEL_SQL),
    (jobs.condition_funnel, sql.CONDITION_FUNNEL_SQL),
    (jobs.monthly_match_trend, sql.MONTHLY_MATCH_TREND_SQL),
    (jobs.field_yes_rates, sql.FIELD_YES_RATES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001), duck(sf001, reference))


def test_odd_tables(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_same(jobs.match_kpis(spark, odd), duck(odd, sql.MATCH_KPIS_SQL))
    assert_same(jobs.wave_funnel(spark, odd), duck(odd, sql.WAVE_FUNNEL_SQL))


def _hand(spark):
    # One wave, four people; the last row has no partner (made up for the test).
    rows = [(0, 1, 1, 11, 0, 1, 1), (1, 1, 1, 12, 0, 1, 0), (2, 1, 2, 11, 0, 0, 1),
            (3, 1, 2, 12, 0, 0, 0), (4, 1, 11, 1, 1, 1, 1), (5, 1, 11, 2, 1, 1, 0),
            (6, 1, 12, 1, 1, 0, 1), (7, 1, 12, 2, 1, 0, 0), (8, 1, 12, None, 1, 1, 0)]
    df = spark.createDataFrame(rows, "card_id long, wave long, iid long, pid long, gender int, dec int, dec_o int")
    df = df.where(F.col("pid").isNotNull()).select(
        "*", F.least("iid", "pid").alias("lo"), F.greatest("iid", "pid").alias("hi"),
        F.when((F.col("dec") == 1) & (F.col("dec_o") == 1), 1).otherwise(0).alias("match"))
    return df


def test_hand_sized(spark):
    df = _hand(spark)
    assert funnel.match_kpis(df).collect()[0].asDict() == {
        "interactions": 4, "matches": 1, "match_rate": 25.0}
    assert {r.gender: r.yes_rate for r in funnel.yes_rate_by_gender(df).collect()} == {0: 50.0, 1: 50.0}
    assert {r.outcome: (r.pairs, r.pct) for r in funnel.decision_breakdown(df).collect()} == {
        "both_yes": (1, 25.0), "male_yes_female_no": (1, 25.0),
        "female_yes_male_no": (1, 25.0), "both_no": (1, 25.0)}
    assert sorted(r.value for r in funnel.decision_flow(df).collect()) == [1, 1, 1, 1, 2, 2]


def test_empty_input(spark):
    df = _hand(spark).limit(0)
    assert funnel.match_kpis(df).collect()[0].asDict() == {"interactions": 0, "matches": 0, "match_rate": 0.0}
    assert {r.gender: r.yes_rate for r in funnel.yes_rate_by_gender(df).collect()} == {0: 0.0, 1: 0.0}
    assert all(r.pairs == 0 and r.pct is None for r in funnel.decision_breakdown(df).collect())


def test_flow_is_conserved(spark, sf001):
    links = {(r.source, r.target): r.value for r in jobs.decision_flow(spark, sf001).collect()}
    for middle in ("Male Yes", "Male No"):
        inflow = links[("All Interactions", middle)]
        assert inflow == sum(v for (s, _), v in links.items() if s == middle)


def test_approx_kpis_close(spark, sf001):
    exact = jobs.match_kpis(spark, sf001).collect()[0]
    approx = jobs.approx_match_kpis(spark, sf001).collect()[0]
    assert abs(approx.interactions - exact.interactions) <= 0.02 * exact.interactions
    assert abs(approx.matches - exact.matches) <= 0.02 * exact.matches
