"""Meeting-graph operators against reference SQL, laws and hand-worked cases."""

import json
import math

import pytest
from pyspark.sql import functions as F

from duet.operators import graph
from duet.operators import graph_sql as sql
from duet.plans import inputs
from duet.plans import network as jobs
from oracle import assert_same, duck

CASES = [
    (jobs.yes_edges, sql.YES_EDGES_SQL),
    (jobs.match_edges, sql.MATCH_EDGES_SQL),
    (jobs.match_adjacency, sql.MATCH_ADJACENCY_SQL),
    (jobs.decision_adjacency, sql.DECISION_ADJACENCY_SQL),
    (jobs.node_panels, sql.NODE_PANELS_SQL),
    (jobs.node_profiles, sql.NODE_PROFILES_SQL),
    (jobs.node_ordinal, sql.NODE_ORDINAL_SQL),
    (jobs.node_degrees, sql.NODE_DEGREES_SQL),
    (jobs.ego_edges, sql.EGO_EDGES_SQL),
    (jobs.ego_relations, sql.EGO_RELATIONS_SQL),
    (jobs.top_received_yes, sql.TOP_RECEIVED_YES_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001), duck(sf001, reference))


def test_odd_tables(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_same(jobs.match_adjacency(spark, odd), duck(odd, sql.MATCH_ADJACENCY_SQL))
    assert_same(jobs.node_profiles(spark, odd), duck(odd, sql.NODE_PROFILES_SQL))


def test_layout_laws(spark, sf0001):
    ordinal = {r.uid: (r.idx, r.n) for r in jobs.node_ordinal(spark, sf0001).collect()}
    n = next(iter(ordinal.values()))[1]
    assert sorted(i for i, _ in ordinal.values()) == list(range(n))
    layout = jobs.radial_layout(spark, sf0001).collect()
    again = {r.uid: (r.x, r.y) for r in jobs.radial_layout(spark, sf0001).collect()}
    for r in layout:
        dx, dy = r.x - 400, r.y - 190
        assert 60 - 1e-9 <= math.hypot(dx, dy) <= 180 + 1e-9
        idx, _ = ordinal[r.uid]
        base = 2 * math.pi * idx / n
        diff = (math.atan2(dy, dx) - base + math.pi) % (2 * math.pi) - math.pi
        assert abs(diff) <= 0.5 + 1e-9
        assert again[r.uid] == (r.x, r.y)


def test_documents_round_trip(spark, sf0001):
    docs = {r.uid: r.asDict() for r in jobs.node_documents(spark, sf0001).collect()}
    exported = jobs.export_node_documents(spark, sf0001).collect()
    assert len(exported) == len(docs)
    for r in exported:
        parsed = json.loads(r.json)
        assert set(parsed) == {"uid", "x", "y", "gender", "age", "dims", "matches", "said_yes", "received_yes"}
        want = docs[r.uid]
        for key, value in parsed.items():
            if isinstance(value, float):
                assert math.isclose(value, want[key], rel_tol=1e-12)
            else:
                assert value == want[key]


def test_ego_sets_disjoint(spark, sf0001):
    rows = jobs.ego_edges(spark, sf0001).collect()
    pairs = [(r.ego, r.other) for r in rows]
    assert len(pairs) == len(set(pairs))


def test_approx_heavy_hitters(spark, sf001):
    clean = inputs.clean(spark, sf001)
    edges = graph.yes_edges(clean)
    total = edges.count()
    exact = {r.uid: r.received for r in graph.received_counts(edges).collect()}
    for eps in (0.001, 0.05):
        approx = graph.approx_top_received_yes(edges.repartition(7), 10, eps).collect()
        assert len(approx) <= 10
        for r in approx:
            assert exact[r.uid] - eps * total <= r.received_est <= exact[r.uid]
        kth = sorted(exact.values(), reverse=True)[9]
        must = {u for u, c in exact.items() if c > kth + 2 * eps * total}
        assert must <= {r.uid for r in approx}


def test_hand_sized_graph(spark):
    # One wave, four people (made up for the test).
    rows = [(0, 1, 1, 11, 0, 1, 1, None), (1, 1, 1, 12, 0, 1, 0, 6.0), (2, 1, 2, 11, 0, 0, 1, None),
            (3, 1, 2, 12, 0, 0, 0, None), (4, 1, 11, 1, 1, 1, 1, 2.0), (5, 1, 11, 2, 1, 1, 0, 3.0),
            (6, 1, 12, 1, 1, 0, 1, 10.0), (7, 1, 12, 2, 1, 0, 0, 10.0)]
    raw = spark.createDataFrame(
        rows, "card_id long, wave long, iid long, pid long, gender int, dec int, dec_o int, fun3_1 double")
    raw = raw.select("*", *[F.lit(None).cast("double").alias(c)
                            for c in ("age", "attr3_1", "sinc3_1", "intel3_1", "amb3_1")])
    from duet.operators.curation import clean_encounters
    clean = clean_encounters(raw)
    profiles = {r.uid: r.fun for r in graph.node_profiles(clean).collect()}
    assert profiles == {"1_1": 0.5, "1_2": 0.5, "1_11": 0.0, "1_12": 1.0}
    deg = {r.uid: (r.n_matches, r.n_said_yes, r.n_received_yes)
           for r in graph.node_degrees(graph.node_table(clean), graph.match_edges(clean), clean).collect()}
    assert deg["1_1"] == (1, 2, 1)
    ego = {(r.other, r.kind) for r in graph.ego_edges(graph.node_table(clean), graph.match_edges(clean),
                                                      clean, ["1_1"]).collect()}
    assert ego == {("1_11", "match"), ("1_12", "said_yes")}
    order = [r.uid for r in graph.node_ordinal(graph.node_table(clean)).orderBy("idx").collect()]
    assert order == ["1_1", "1_11", "1_12", "1_2"]
