"""Column preparation helpers, stage shifts and triangle labels on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from duet.operators import prepare, stages, ternary


@pytest.fixture()
def rows(spark):
    # Made-up cards with a missing decision and a missing gender.
    return spark.createDataFrame([(1, 1, 1, 2.7, "4"), (2, None, 0, None, "5"), (3, 0, None, 1.2, "x")],
                                 "card_id long, dec int, gender int, score double, text string")


def test_select_and_conform(rows):
    assert prepare.select_available(rows, ["score", "nope", "card_id"]).columns == ["score", "card_id"]
    out = prepare.conform_columns(rows, {"s": "score", "t": "absent"}, required=["extra"])
    got = out.select("s", "t", "extra").collect()
    assert [tuple(r) for r in got] == [(2.7, None, None), (None, None, None), (1.2, None, None)]


def test_cohorts_skip_nulls(rows):
    assert [r.card_id for r in rows.where(prepare.in_cohort({'dec': 1, 'gender': 1})).collect()] == [1]
    assert [r.card_id for r in rows.where(prepare.in_cohort({'gender': 0})).collect()] == [2]


def test_resolve_label_is_a_column_choice(rows):
    got = [r.dec for r in prepare.resolve_label(rows.drop("dec").withColumn("match", F.lit(1)).withColumn(
        "dec", F.lit(None).cast("int")), ["dec", "match"]).collect()]
    assert got == [None, None, None]
    assert {r.dec for r in prepare.resolve_label(rows.drop("dec"), ["dec", "other"], 0).collect()} == {0}


def test_cast_strict(rows):
    assert [r.score for r in prepare.cast_strict(rows.where("score IS NOT NULL"), {"score": "int"}).collect()] == [2, 1]
    with pytest.raises(Exception):
        prepare.cast_strict(rows, {"score": "int"}).collect()
    with pytest.raises(Exception, match="no number in column text"):
        prepare.cast_strict(rows, {"text": "int"}).collect()
    texts = rows.sparkSession.createDataFrame([("9007199254740993.9", " 1e2 "), ("-3.0", None)], "a string, b string")
    assert [tuple(r) for r in prepare.cast_strict(texts, {"a": "long", "b": "double"}).collect()] == [(9007199254740993, 100.0), (-3, None)]


def test_stage_shifts(spark):
    df = spark.createDataFrame([(1.0, 3.0, 6.0), (None, 3.0, 4.0)], "attr_Stage1 double, attr_Stage2 double, attr_Final double")
    got = [(r.attr_d12, r.attr_df2) for r in stages.stage_shifts(df, ["attr"]).collect()]
    assert got == [(2.0, 3.0), (None, 1.0)]


def test_triangle_labels(spark):
    pts = spark.createDataFrame([(1, 15.0, 6.25, 1, 0.1234), (2, 1250.0, 6.75, 0, None), (3, 1.0, 1.0, 7, 0.5)],
                                "card_id long, pre_attraction double, interaction_score double, decision int, "
                                "interaction_effect double")
    got = {r.card_id: (r.size, r.text) for r in ternary.triangle_labels(pts).collect()}
    assert got == {
        1: (pytest.approx(10.468), "Pre-attraction: 15.0<br>Interaction: 6.2<br>Decision: Yes<br>Effect: 0.123"),
        2: (None, "Pre-attraction: 1250.0<br>Interaction: 6.8<br>Decision: No<br>Effect: nan")}
