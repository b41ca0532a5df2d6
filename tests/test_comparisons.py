"""Comparisons of exports, cohorts, event formats and personas on small made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from duet.operators import cohorts, intervals, personas, stages


def test_means_by_label_follow_the_columns_an_export_has(spark):
    rows = [(1, 1, 4.0, 2.0, None, 6.0), (0, 1, 8.0, None, None, 1.0), (None, 0, 9.0, 9.0, 9.0, 9.0)]
    export = spark.createDataFrame(rows, "dec int, match int, attr double, attr1_1 double, ATTR3_1 double, Fun4_2 double")
    got = {(r.attribute, r.stage): tuple(r[2:]) for r in stages.stage_means_by_label(export).collect()}
    assert len(got) == 18 and got["amb", "Final"] == ([], None, None)
    assert got["attr", "Stage1"] == (["ATTR3_1", "attr1_1"], 2.0, None)
    assert got["attr", "Final"] == (["attr"], 4.0, 8.0) and got["fun", "Stage2"] == (["Fun4_2"], 6.0, 1.0)
    by_match = {(r.attribute, r.stage): tuple(r[3:]) for r in stages.stage_means_by_label(export.drop("dec")).collect()}
    assert by_match["attr", "Final"] == (6.0, 9.0)
    unlabelled = {(r.attribute, r.stage): tuple(r[3:]) for r in stages.stage_means_by_label(export.select("attr")).collect()}
    assert unlabelled["attr", "Final"] == (None, 7.0)


def text_cards(spark, rows):
    return spark.createDataFrame(rows, "iid string, pid string, wave string, gender string, dec string, dec_o string, race string, like string")


def test_cohorts_from_text(spark):
    rows = [("1.0", "2.0", "7.0", "1.0", "1.0", "0.0", "3", "5.5"), ("2.0", "1.0", "7.0", "0.0", "0.0", "1.0", "3", None),
            ("1.9", "3.0", "7.0", "1.0", "1.0", "1.0", None, "x"), ("1.0", "4.0", "7.0", "1.0", None, "1.0", "3", "9"), ("bad", None, "7.0", "1.0", "1", "1", "3", "9")]
    chosen = {**cohorts.COHORTS, "race 3": {"race": "3"}, "nobody": {"gender": 5}}
    got = {r.cohort: tuple(r[1:]) for r in cohorts.compare_cohorts(text_cards(spark, rows), chosen).collect()}
    assert got == {"men": (2, 1, 2, 100.0, 5.5), "women": (1, 1, 1, 0.0, None), "matched": (1, 1, 1, 100.0, None), "men_turned_down": (1, 1, 1, 100.0, 5.5),
                   "women_turned_down": (0, 0, 0, 0.0, None), "race 3": (2, 2, 1, 50.0, 5.5), "nobody": (0, 0, 0, 0.0, None)}


def test_cohorts_parse_text_once(spark):
    """Counting works on stored numbers; no condition parses the export's text again."""
    rows = [("1.0", "2.0", "7.0", "1.0", "1.0", "0.0", "3", "5.5")]
    plan = cohorts.compare_cohorts(text_cards(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    assert "no number in column" not in plan


@pytest.mark.parametrize("column", ["iid", "pid", "wave", "gender", "dec", "dec_o"])
def test_cohorts_refuse_what_is_no_number(spark, column):
    good = dict(iid="1", pid="2", wave="7", gender="1", dec="1", dec_o="0", race="3", like="5")
    with pytest.raises(Exception, match=f"no number in column {column}"):
        cohorts.compare_cohorts(text_cards(spark, [tuple({**good, column: "seven"}.values())]), {"all": {}}).collect()


def encounters(spark, rows):
    return spark.createDataFrame(rows, "wave long, lo long, hi long, match int, condtn int")


def test_intervals_hold_the_true_rate(spark):
    """Made-up events whose match rates vary around 30%: nearly all intervals hold that rate."""
    pick, held = random.Random(6), 0
    for _ in range(12):
        rates = [pick.uniform(0.1, 0.5) for _ in range(60)]
        rows = [(wave, 1, i, int(pick.random() < rate), 1) for wave, rate in enumerate(rates) for i in range(2, 32)]
        result = intervals.match_rate_intervals(encounters(spark, rows), draws=400).first()
        held += result.low <= 30 <= result.high
    assert held >= 10


def test_interval_rows(spark):
    rows = [(1, 1, 2, 1, 1), (1, 1, 2, 1, 1), (1, 1, 3, 0, 1), (2, 5, 6, 1, 2)]
    table = encounters(spark, rows)
    got = [tuple(r) for r in intervals.match_rate_intervals(table).collect()]
    assert got == [tuple(r) for r in intervals.match_rate_intervals(table.repartition(3)).collect()]
    assert [(r[0], r[1], r[2]) for r in got] == [("all", 2, pytest.approx(200 / 3)), ("limited", 1, 50.0), ("extensive", 1, 100.0), ("gap", 2, 50.0)]
    assert got[1][3:] == (50.0, 50.0)
    assert [r[1:] for r in map(tuple, intervals.match_rate_intervals(table.limit(0)).collect())] == [(0, None, None, None)] * 4
    only = intervals.match_rate_intervals(table.where("condtn = 1")).collect()
    assert tuple(only[3]) == ("gap", 1, None, None, None)


def test_poisson_draws(spark):
    counts = spark.range(100_000).select(intervals.poisson_of_mean_one((F.col("id") + 0.5) / 100_000).alias("k")).groupBy("k").count().collect()
    assert all(abs(r["count"] / 100_000 - math.exp(-1) / math.factorial(r.k)) < 1e-4 for r in counts)


def test_separation_equals_comparing_everyone(spark):
    pick = random.Random(9)
    people = [(pick.choice([0, 0, 1, 3]), pick.gauss(0, 1), pick.gauss(0, 1)) for _ in range(60)] + [(4, 2.0, 2.0)]
    rows = people + [(None, None, 1.0)]
    values = {c: [] for c in range(5)}
    apart = lambda a, b: (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2
    for i, p in enumerate(people):
        means = {}
        for c in {q[0] for q in people}:
            others = [apart(p, q) for j, q in enumerate(people) if q[0] == c and j != i]
            means[c] = sum(others) / len(others) if others else None
        own, following = means.pop(p[0]), min(means.values())
        values[p[0]].append(0 if own is None else (following - own) / max(own, following))
    got = personas.persona_separation(spark.createDataFrame(rows, "cluster int, extraversion double, rationality double")).collect()
    assert {r.cluster: r.n for r in got} == {c: len(v) for c, v in values.items()}
    assert all(r.separation == (pytest.approx(sum(values[r.cluster]) / r.n) if r.n else None) for r in got)
    alone = spark.createDataFrame([(0, 1.0, 1.0), (0, 1.0, 2.0)], "cluster int, extraversion double, rationality double")
    assert personas.persona_separation(alone).first().separation == 0
