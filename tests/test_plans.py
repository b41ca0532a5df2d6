"""Plan shape: jobs stay in the JVM, avoid cartesian products, and give the same result on any partitioning."""

import pytest

from duet.operators import funnel, graph, stages
from duet.plans import audits, funnel as funnel_jobs, inputs, network, stage_notebook

JOBS = [funnel_jobs.match_kpis, funnel_jobs.wave_funnel, funnel_jobs.field_yes_rates, network.node_degrees,
        network.ego_edges, network.decision_adjacency, stage_notebook.dyad_scores, stage_notebook.group_shift_gap,
        audits.mirror_audit, audits.late_scorecards, audits.self_vs_received_ratings]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {job.__name__}"


def test_scan_is_pruned_and_filtered(spark, sf0001):
    # Filters on card values stay above the dedupe window (the latest card must be chosen first),
    # but the scan still reads only the needed columns.
    plan = _plan(funnel_jobs.decision_breakdown(spark, sf0001))
    assert "ReadSchema: struct<card_id:bigint,keyed_at:timestamp,iid:bigint,gender:int,wave:bigint," in plan
    assert "int_corr" not in plan
    # A filter on a key of the window reaches the scan.
    assert "PushedFilters: [IsNotNull(wave)]" in _plan(
        inputs.valid(spark, sf0001).where("wave IS NOT NULL").select("iid"))


def test_results_survive_repartition(spark, sf0001):
    clean = inputs.clean(spark, sf0001)
    for op in (funnel.match_kpis, funnel.decision_breakdown, lambda d: graph.match_adjacency(graph.match_edges(d))):
        a = sorted(map(str, op(clean).collect()))
        b = sorted(map(str, op(clean.repartition(5, "card_id")).collect()))
        assert a == b
    scores = stages.stage_scores(inputs.valid(spark, sf0001))
    a = stages.stage_correlation(scores).collect()
    b = stages.stage_correlation(scores.repartition(3)).collect()
    for x, y in zip(sorted(a), sorted(b)):
        assert x.n == y.n and (x.r is None) == (y.r is None)
        assert x.r is None or abs(x.r - y.r) < 1e-9


def test_late_cards_split_a_large_event(spark, sf001):
    """Without broadcasts, adaptive execution splits the join partition of an event with a tenth of all cards."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.shuffle.partitions": "64",
            # Merged into one task, the few cards of this test could not be split again.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        late = audits.late_scorecards(spark, sf001)
        late.collect()
        assert "skew=true" in late._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
