"""Completed scorecards against reference SQL, and worked cases of missing partners."""

from duet.operators import curation_sql
from duet.operators.completion import SHARED_ANSWERS, complete_cards, find_partners
from duet.plans import curation as jobs
from oracle import assert_same, duck


def test_completed_cards(spark, sf001, data_dir, tmp_path):
    for name, tables in (("stored", sf001), ("odd", f"{data_dir}/odd")):
        got = jobs.rebuild_lost_cards(spark, tables, str(tmp_path / name))
        assert_same(got, duck(tables, curation_sql.COMPLETED_CARDS_SQL))
        sides = got.selectExpr("wave", "iid", "pid")
        assert sides.exceptAll(got.selectExpr("wave", "pid", "iid")).count() == 0
        unresolved = spark.read.parquet(str(tmp_path / name / "unresolved"))
        assert unresolved.where("pid is not null").count() == 0


def card(card_id, iid, pid, number, partner, dec, dec_o, attr, attr_o):
    values = {"card_id": card_id, "keyed_at": card_id, "wave": 1, "iid": iid, "pid": pid, "id": number, "partner": partner}
    values |= {a: None for s in SHARED_ANSWERS for a in (s, f"{s}_o")}
    return values | {"dec": dec, "dec_o": dec_o, "attr": attr, "attr_o": attr_o}


def test_finds_partners_and_lost_cards(spark):
    """Made-up cards: a lost side, a missing and a mistyped partner, and one that two people could be."""
    rows = [card(1, 10, 20, 1, 2, 1, 0, 7.0, 4.0),                                          # 20's card was lost
            card(2, 11, None, 3, 4, 1, 1, 8.0, 6.0), card(3, 21, 11, 4, 3, 1, 1, 6.5, 8.0),  # 21 points back
            card(4, 12, 12, 5, 6, 0, 1, 3.0, 9.0), card(5, 22, 12, 6, 5, 1, 0, 9.0, 3.0),    # named the rater
            card(6, 13, None, 7, 8, 1, 1, 5.0, 5.0), card(7, 23, 13, 8, 7, 1, 1, 5.0, 5.0), card(8, 24, 13, 8, 7, 0, 1, 2.0, 5.0),
            card(9, 14, None, 9, 9, 1, 1, 5.0, 5.0)]                                         # nobody points back
    schema = ", ".join(f"{c} {'double' if c.split('_')[0] in SHARED_ANSWERS[1:] else 'long'}" for c in rows[0])
    named = find_partners(spark.createDataFrame([tuple(r.values()) for r in rows], schema))
    assert {r.card_id: r.pid for r in named.collect()} == {1: 20, 2: 21, 3: 11, 4: 22, 5: 12, 6: None, 7: 13, 8: 13, 9: None}
    done = {(r.iid, r.pid): (r.card_id, r.rebuilt, r.dec, r.dec_o, r.attr) for r in complete_cards(named).collect()}
    assert done == {(10, 20): (1, False, 1, 0, 7.0), (20, 10): (1, True, 0, 1, 4.0), (11, 21): (2, False, 1, 1, 8.0), (21, 11): (3, False, 1, 1, 6.5),
                    (12, 22): (4, False, 0, 1, 3.0), (22, 12): (5, False, 1, 0, 9.0), (23, 13): (7, False, 1, 1, 5.0), (13, 23): (7, True, 1, 1, 5.0),
                    (24, 13): (8, False, 0, 1, 2.0), (13, 24): (8, True, 1, 0, 5.0)}
