"""Persona table, axes and clustering: reference SQL where it exists, laws otherwise."""

import math

import pytest

from duet.functions import stats
from duet.functions.expressions import first_non_null
from duet.operators import personas
from duet.operators import personas_sql as sql
from duet.plans import inputs
from duet.plans import personas as jobs
from duet.plans import stage_notebook
from oracle import assert_same, duck


@pytest.mark.parametrize("job,reference", [(jobs.persona_table, sql.PERSONA_TABLE_SQL),
                                           (jobs.persona_axes, sql.PERSONA_AXES_SQL)])
def test_matches_reference_sql(spark, sf001, job, reference):
    assert_same(job(spark, sf001), duck(sf001, reference))


def test_odd_person_table(spark, data_dir):
    odd = f"{data_dir}/odd"
    assert_same(jobs.persona_table(spark, odd), duck(odd, sql.PERSONA_TABLE_SQL))


def test_zscore_rules(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, None, 5.0), (2, 2.0, 5.0, None, None), (3, 3.0, None, None, None)],
                               "id int, a double, b double, c double, d double")
    got = {r.id: (r.a, r.b, r.c, r.d) for r in stats.zscore(df, ["a", "b", "c", "d"]).collect()}
    assert got == {1: (-1.0, 0.0, 0.0, None), 2: (0.0, 0.0, 0.0, None), 3: (1.0, 0.0, 0.0, None)}
    clipped = stats.zscore_clip(spark.createDataFrame([(0.0,)] * 15 + [(1.0,)], "x double"), ["x"])
    assert sorted(r.x for r in clipped.collect()) == [-0.25] * 15 + [3.0]


def test_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (4.0,), (9.0,)], "x double")
    assert sorted(r.x for r in stats.fill_median(df, ["x"]).collect()) == [1.0, 2.0, 3.0, 4.0, 9.0]


def test_approx_medians_within_rank(spark, sf001):
    """What fills the gaps of a column lies in the middle of its known values, to one value in a thousand."""
    known = inputs.valid(spark, sf001).groupBy("iid").agg(
        *[first_non_null(column, "card_id").alias(name) for name, column in personas.PERSON_COLUMNS]).toPandas().set_index("iid").sort_index()
    filled = jobs.approx_persona_medians(spark, sf001).toPandas().set_index("iid").sort_index()
    assert list(filled.index) == list(known.index)
    for name in personas.FILLED:
        values, gaps = known[name].dropna().astype(float), known[name].isna()
        assert (filled[name][~gaps] == values).all()
        if gaps.any():
            (middle,) = set(filled[name][gaps])
            assert (values < middle).mean() <= 0.501 and (values <= middle).mean() >= 0.499, name


def test_clusters_laws(spark, sf001):
    rows = jobs.persona_clusters(spark, sf001).collect()
    axes = {r.iid: (r.extraversion, r.rationality) for r in jobs.persona_axes(spark, sf001).collect()}
    cents = {}
    members = {}
    for r in rows:
        cents[r.cluster] = (r.cx, r.cy)
        members.setdefault(r.cluster, []).append(axes[r.iid])
        assert r.name == personas.PERSONA_NAMES[r.cluster]
    assert sorted(cents) == [0, 1, 2, 3, 4]
    for c, pts in members.items():
        mx = sum(p[0] for p in pts) / len(pts)
        my = sum(p[1] for p in pts) / len(pts)
        assert math.isclose(mx, cents[c][0], abs_tol=1e-9) and math.isclose(my, cents[c][1], abs_tol=1e-9)
    for r in rows:
        x, y = axes[r.iid]
        own = (x - r.cx) ** 2 + (y - r.cy) ** 2
        assert all(own <= (x - cx) ** 2 + (y - cy) ** 2 + 1e-12 for cx, cy in cents.values())
    order = [cents[c] for c in sorted(cents)]
    assert order == sorted(order)


def test_assignment_and_shares(spark):
    axes = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0), (3, None, 1.0), (4, 0.5, 0.5)],
                                 "iid long, extraversion double, rationality double")
    cents = [(0, 0.0, 0.0), (1, 1.0, 1.0), (2, 5.0, 5.0), (3, 6.0, 6.0), (4, 7.0, 7.0)]
    got = {r.iid: (r.cluster, r.name) for r in personas.assign_personas(axes, cents).collect()}
    assert got == {1: (0, "Social Extroverts"), 2: (1, "Rational Thinkers"), 3: (None, None),
                   4: (0, "Social Extroverts")}
    shares = {r.cluster: (r.n, r.pct) for r in personas.cluster_shares(personas.assign_personas(axes, cents)).collect()}
    assert shares == {0: (2, 200 / 3), 1: (1, 100 / 3), 2: (0, 0.0), 3: (0, 0.0), 4: (0, 0.0)}
    table = spark.createDataFrame([(1, 0, 12.0), (2, 1, None), (3, 0, 5.0), (4, 1, 2.0)],
                                  "iid long, gender int, attr_self double")
    pts = {r.iid: (r.label, r.gender_label, r.size)
           for r in personas.persona_points(personas.assign_personas(axes, cents), table).collect()}
    assert pts == {1: ("Social Extroverts", "F", 10.0), 2: ("Rational Thinkers", "M", 6.0),
                   3: (None, "F", 5.0), 4: ("Social Extroverts", "M", 4.0)}


def test_centroids_settle_or_fail(spark):
    """A long row of points makes two centroids creep along for many rounds."""
    points = spark.createDataFrame([(i, float(i ** 2), 0.0) for i in range(400)], "iid long, extraversion double, rationality double").coalesce(1)
    start = [(0, 0.0, 0.0), (1, 1.0, 0.0)]
    settled = personas.settle(points, start)
    assert personas._member_means(points, settled) == settled
    with pytest.raises(RuntimeError):
        personas.settle(points, start, max_rounds=2)


def test_labels_do_not_depend_on_partitions(spark, sf0001):
    axes = jobs.persona_axes(spark, sf0001)
    one, six = (personas.fit_personas(axes.repartition(parts)) for parts in (1, 6))
    assert all(a == pytest.approx(b) for a, b in zip(one, six, strict=True))


def test_given_centroids_are_used(spark, sf0001):
    given = spark.createDataFrame([(0, -1.0, 0.0), (1, 1.0, 0.0)], "cluster int, cx double, cy double")
    rows = jobs.persona_pair_match_rates(spark, sf0001, given).collect()
    assert {r.rater_cluster for r in rows} == {0, 1}


def test_persona_stage_means_add_up(spark, sf0001):
    """Over personas, counts and weighted means give those of all cards whose rater has a persona."""
    centroids = [(0, -1.0, -1.0), (1, 1.0, 1.0), (2, -1.0, 1.0), (3, 1.0, -1.0), (4, 50.0, 50.0)]
    rows = jobs.persona_stage_means(spark, sf0001, centroids).toPandas()
    assert len(rows) == 90 and rows[rows.cluster == 4].n.sum() == 0 and rows[rows.cluster == 4]["mean"].isna().all()
    labelled = jobs.assign_personas(spark, sf0001, centroids).where("cluster IS NOT NULL").select("iid")
    scores = stage_notebook.stage_scores(spark, sf0001).join(labelled, "iid").toPandas()
    for (attribute, stage), part in rows.groupby(["attribute", "stage"]):
        given = scores[f"{attribute}_{stage}"].dropna().astype(float)
        assert part.n.sum() == len(given)
        assert (part.n * part["mean"]).sum() == pytest.approx(given.sum())


def test_fit_reads_each_place_once_in_few_tasks(spark):
    rows = [(at, float(at % 5), float(at % 3)) for at in range(300)] + [(300, None, 1.0)]
    found = personas.places(spark.createDataFrame(rows, "iid long, extraversion double, rationality double"))
    assert found.rdd.getNumPartitions() == 1
    assert sorted(map(tuple, found.collect())) == [(float(x), float(y), 20) for x in range(5) for y in range(3)]
