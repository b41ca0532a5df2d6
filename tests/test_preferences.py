"""Rating effects and revealed preferences against direct computations."""

import numpy as np
import pytest

from duet.functions.components import laid_out
from duet.operators import effects, preferences
from duet.plans import preferences as jobs


def laws_hold(cards, rows, tolerance=1e-7):
    """Both effects equal the shrunken means that the other side's effects leave."""
    mean = np.mean([s for _, _, s in cards])
    g, r = {x.iid: x.generosity for x in rows}, {x.iid: x.appeal for x in rows}
    for x in rows:
        mine = [s - mean - r[j] for i, j, s in cards if i == x.iid]
        about = [s - mean - g[i] for i, j, s in cards if j == x.iid]
        assert (x.given, x.received) == (len(mine), len(about))
        assert abs(x.generosity - sum(mine) / (len(mine) + 1)) < tolerance
        assert abs(x.appeal - sum(about) / (len(about) + 1)) < tolerance


def test_effects_equal_least_squares(spark):
    """Made-up cards with repeated pairs, a person nobody rates and rows that do not count."""
    pick = np.random.default_rng(1)
    cards = [(int(pick.integers(0, 12)), int(pick.integers(10, 30)), float(pick.integers(0, 21)) / 2) for _ in range(150)]
    cards = [c for c in cards if c[0] != c[1]] + [(99, 5, 9.0)]
    odd = [(1, None, 5.0), (2, 2, 5.0), (3, 20, None)]
    rows = effects.rating_effects(spark.createDataFrame(cards + odd, "iid long, pid long, attr double")).collect()
    laws_hold(cards, rows)
    people = sorted({i for i, _, _ in cards} | {j for _, j, _ in cards})
    at, n = {p: k for k, p in enumerate(people)}, len(people)
    x = np.zeros((len(cards), 2 * n))
    for k, (i, j, _) in enumerate(cards):
        x[k, at[i]] = x[k, n + at[j]] = 1
    y = np.array([s for _, _, s in cards])
    best = np.linalg.solve(x.T @ x + np.eye(2 * n), x.T @ (y - y.mean()))
    got = {r.iid: r for r in rows}
    assert np.allclose([got[p].generosity for p in people] + [got[p].appeal for p in people], best, atol=1e-7)


def test_effects_of_no_cards(spark):
    assert effects.rating_effects(spark.createDataFrame([(1, None, 5.0)], "iid long, pid long, attr double")).count() == 0


def test_rows_laid_out_stay_in_place(spark):
    """A join with changing numbers shuffles those only, and no table name is left behind."""
    large = laid_out(spark.range(500).selectExpr("id % 50 as cell", "id"), "cell")
    numbers = spark.range(500).selectExpr("id % 50 as cell", "id as step").groupBy("cell").sum("step").hint("shuffle_hash")
    joined = large.join(numbers, "cell")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.count() == 500 and not [t for t in spark.catalog.listTables() if t.name.startswith("laid_out")]


def test_people_who_met_the_same_others_share_cells(spark):
    """Made-up events of 64 raters whose ids are scattered over all events."""
    people = spark.range(640).selectExpr("id as i", "id % 10 as met")
    rows = effects.numbered(people, "i", "from").collect()
    assert sorted(r["from"] for r in rows) == list(range(640))
    assert len({(r.i % 10, r["from"] // effects.CELL) for r in rows}) == 10


def test_effects_of_stored_cards(spark, sf0001):
    from duet.plans import inputs
    cards = [tuple(r) for r in inputs.valid(spark, sf0001).where("pid is not null and attr is not null and pid != iid").select("iid", "pid", "attr").collect()]
    laws_hold(cards, jobs.rating_effects(spark, sf0001).collect())


def logistic(x, y):
    """Plain gradient steps on standardised inputs, until they settle."""
    x = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0, ddof=1)])
    b = np.zeros(x.shape[1])
    for _ in range(200_000):
        step = x.T @ (y - 1 / (1 + np.exp(-x @ b))) / len(x)
        b += step
        if np.abs(step).max() < 1e-12:
            return b[1:]
    raise AssertionError("does not settle")


def test_fits_equal_gradient_ascent(spark):
    pick = np.random.default_rng(4)
    rows, want = [], {}
    for group in (0, 1):
        x = pick.integers(0, 21, (300, 2)) / 2
        y = (pick.random(300) < 1 / (1 + np.exp(3 - 0.4 * x[:, 0] - 0.2 * group * x[:, 1]))).astype(int)
        want[group] = logistic(x, y)
        rows += [(group, int(d), *map(float, v)) for d, v in zip(y, x)]
    rows += [(0, None, 1.0, 2.0), (0, 1, None, 2.0), (2, 1, 1.0, 2.0), (0, 3, 1.0, 2.0)]
    got = preferences.logistic_fits(spark.createDataFrame(rows, "g int, y int, a double, b double"), "g", "y", ["a", "b"])
    assert {g: n for g, (n, _) in got.items()} == {0: 300, 1: 300}
    assert all(np.allclose(got[g][1], want[g], atol=1e-7) for g in want)


@pytest.mark.parametrize("rows", [
    [(0, a > 5, a, a % 3) for a in range(12)],                        # one input separates the decisions
    [(0, a > 5 or (a == 5 and b == 1), a, b) for a in range(12) for b in (0, 1, 2) for _ in "ab"] + [(0, 0, 5, 1)],  # all but those on a border
    [(0, a % 2, a, 2 * a) for a in range(12)],                        # inputs repeat each other
    [(0, a % 2, a, 7) for a in range(12)],                            # a constant input
    [(0, 1, a, a % 5) for a in range(12)],                            # only one kind of decision
    []])
def test_no_unique_maximum(spark, rows):
    table = spark.createDataFrame([(g, int(y), float(a), float(b)) for g, y, a, b in rows], "g int, y int, a double, b double")
    assert preferences.logistic_fits(table, "g", "y", ["a", "b"]) == {0: (len(rows), None), 1: (0, None)}


def test_stated_weights_sum_to_100(spark, sf001):
    rows = jobs.stated_vs_revealed_preferences(spark, sf001).collect()
    assert len(rows) == 12 and all(r.revealed is not None for r in rows)
    for gender in (0, 1):
        assert abs(sum(r.stated for r in rows if r.gender == gender) - 100) < 1e-9
