"""Desirability, match circles, second dates and stored summaries against direct computations."""

import numpy as np
import pytest

from duet.functions.components import laid_out
from duet.operators import circles, desirability, funnel_sql, pairing
from duet.plans import funnel, inputs, network
from oracle import assert_same, duck


def walk_shares(nodes, edges):
    """Scores by solving the full system of equations."""
    at, n = {p: k for k, p in enumerate(sorted(nodes))}, len(nodes)
    flow = np.zeros((n, n))
    for a, b in edges:
        if a != b:
            flow[at[b], at[a]] += 1
    given = flow.sum(0)
    flow = np.where(given > 0, flow / np.maximum(given, 1), 1 / n)
    return dict(zip(sorted(nodes), np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def scores_agree(rows, nodes, edges):
    want = walk_shares(nodes, edges)
    assert {r.uid for r in rows} == set(want) and len(rows) == len(want)
    assert abs(sum(r.score for r in rows) - 1) < 1e-9
    lowest = min(r.score for r in rows)
    for r in rows:
        assert abs(r.score - want[r.uid]) < 1e-4 * want[r.uid]
        assert r.given == sum(a == r.uid != b for a, b in edges) and r.received == sum(b == r.uid != a for a, b in edges)
        assert r.received or r.score == lowest


@pytest.mark.parametrize("edges", [
    [(f"{k}", f"{(k + 1) % 9}") for k in range(9)] + [("0", "4"), ("9", "9")],      # a ring with a shortcut
    [(f"{k}", "hub") for k in range(12)] + [("hub", "0"), ("hub", "0"), ("3", "4")],  # a popular node, a repeated edge
    [("a", "b")],
    []], ids=["ring", "hub", "single", "none"])
def test_desirability_of_small_graphs(spark, edges):
    nodes = {p for e in edges for p in e} | {"alone"}
    rows = desirability.desirability_rank(spark.createDataFrame([(p,) for p in nodes], "uid string"),
                                          spark.createDataFrame(edges, "source string, target string")).collect()
    scores_agree(rows, nodes, edges)


def test_desirability_without_nodes(spark):
    none = spark.createDataFrame([], "uid string, source string, target string")
    assert desirability.desirability_rank(none.select("uid"), none.select("source", "target")).count() == 0


def test_desirability_of_stored_cards(spark, sf0001):
    cards = inputs.clean(spark, sf0001).select("uid", "uid_partner", "dec").collect()
    scores_agree(network.desirability_rank(spark, sf0001).collect(), {p for c in cards for p in (c.uid, c.uid_partner)},
                 [(c.uid, c.uid_partner) for c in cards if c.dec == 1])


def circles_by_hand(edges):
    """Circles by walking the links, core numbers by taking away the least linked node again and again."""
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    circle = {}
    for start in sorted(near):
        reached, open_ends = {start}, [start]
        while start not in circle and open_ends:
            new = near[open_ends.pop()] - reached
            reached |= new
            open_ends += new
        for p in reached:
            circle.setdefault(p, (start, len(reached)))
    left, core, k = {p: set(o) for p, o in near.items()}, {}, 0
    while left:
        p = min(left, key=lambda q: len(left[q]))
        k = max(k, len(left[p]))
        core[p] = k
        for q in left.pop(p):
            left[q].discard(p)
    return {(p, len(near[p]), *circle[p], core[p]) for p in near}


def test_passes_leave_links_in_place(spark, monkeypatch):
    """Every link lies with its source, as numbers, and so does each node's link to itself."""
    kept = []
    monkeypatch.setattr(desirability, "laid_out", lambda df, key: kept.append((laid_out(df, key), key)) or kept[-1][0])
    nodes, edges = "abc", [("a", "b"), ("a", "c"), ("b", "c"), ("b", "b")]
    rows = desirability.desirability_rank(spark.createDataFrame([(p,) for p in nodes], "uid string"),
                                          spark.createDataFrame(edges, "source string, target string")).collect()
    scores_agree(rows, nodes, edges)
    (steps, key), = kept
    assert key == "from" and steps.count() == 6 and {kind for _, kind in steps.dtypes} == {"bigint", "double"}


def test_rounds_leave_links_in_place(spark, monkeypatch):
    """Core numbers are looked up where the links lie."""
    keys = []
    monkeypatch.setattr(circles, "laid_out", lambda df, key: keys.append(key) or laid_out(df, key))
    rows = circles.match_circles(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "source string, target string")).collect()
    assert {tuple(r) for r in rows} == {("a", 2, "a", 4, 2), ("b", 2, "a", 4, 2), ("c", 3, "a", 4, 2), ("d", 1, "a", 4, 1)}
    assert keys == ["other"]


def test_circles_of_small_graphs(spark):
    pick = np.random.default_rng(3)
    random = [(f"r{a}", f"r{b}") for a, b in pick.integers(0, 40, (110, 2))]
    chain = [(f"c{k}", f"c{k + 1}") for k in range(21)]
    clique = [(f"q{a}", f"q{b}") for a in range(6) for b in range(6)]
    edges = random + chain + clique + [("q0", "c0"), ("self", "self"), ("x", "y"), ("y", "x")]
    got = circles.match_circles(spark.createDataFrame(edges, "source string, target string")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == circles_by_hand(edges)


def test_circles_of_stored_and_missing_cards(spark, sf001):
    edges = [(r.source, r.target) for r in network.match_edges(spark, sf001).collect()]
    assert {tuple(r) for r in network.match_circles(spark, sf001).collect()} == circles_by_hand(edges)
    assert circles.match_circles(spark.createDataFrame([("a", "a")], "source string, target string")).count() == 0


def pairs_by_offers(possible):
    """One event after the other: women ask down their lists, men keep the best who asked."""
    result = set()
    for wave in {p[0] for p in possible}:
        rows = {(w, m): (wl, ml) for v, w, m, wl, ml in possible if v == wave}
        likes = lambda value, other: (value is None, -(value or 0), other)
        lists = {w: sorted((m for x, m in rows if x == w), key=lambda m: likes(rows[w, m][0], m)) for w, _ in rows}
        held, free = {}, list(lists)
        while free:
            w = free.pop()
            if lists[w]:
                m = lists[w].pop(0)
                rival = held.get(m)
                if rival is None or likes(rows[w, m][1], w) < likes(rows[rival, m][1], rival):
                    held[m], w = w, rival
                if w is not None:
                    free.append(w)
        result |= {(wave, w, m, *rows[w, m]) for m, w in held.items()}
    return result


def test_second_dates_of_made_up_events(spark):
    pick = np.random.default_rng(8)
    likes = [None, 0.0, 3.0, 5.5, 7.0, 8.0, 9.0, 10.0]
    possible = [(wave, w, m, likes[pick.integers(8)], likes[pick.integers(8)])
                for wave in range(6) for w in range(14) for m in range(5, 20) if pick.random() < 0.2 + wave / 8]
    schema = "wave long, woman long, man long, woman_like double, man_like double"
    got = pairing.stable_pairs(spark.createDataFrame(possible, schema)).collect()
    assert {tuple(r) for r in got} == pairs_by_offers(possible) and len(got) == len(set(got))
    assert pairing.stable_pairs(spark.createDataFrame([], schema)).count() == 0


def test_second_dates_of_stored_cards(spark, sf001, data_dir):
    for tables in (sf001, f"{data_dir}/odd"):
        possible = [tuple(r) for r in pairing.possible_pairs(inputs.valid(spark, tables)).collect()]
        assert {tuple(r) for r in network.stable_pairs(spark, tables).collect()} == pairs_by_offers(possible)


def test_summaries_estimate_exact_counts(spark, sf001):
    exact = {(r.month, r.condtn, r.gender): r for r in duck(sf001, funnel_sql.FUNNEL_CUBE_SQL).itertuples()}
    rows = funnel.approx_funnel_cube(spark, sf001).collect()
    assert {(r.month, r.condtn, r.gender) for r in rows} == set(exact) and len(rows) == len(exact)
    near = [all(abs(r[c] - getattr(exact[r.month, r.condtn, r.gender], c)) <= max(1, 0.03 * r[c])
                for c in ("participants", "interactions", "matches")) for r in rows]
    assert sum(near) >= 0.95 * len(near)


def test_early_figures(spark, sf001, data_dir):
    for tables in (sf001, f"{data_dir}/odd"):
        assert_same(funnel.early_vs_final_funnel(spark, tables), duck(tables, funnel_sql.EARLY_VS_FINAL_FUNNEL_SQL))
    settled = funnel.early_vs_final_funnel(spark, sf001, days=4000)
    assert settled.where("early_matches != final_matches or early_rate != final_rate").count() == 0
