"""The filter audit against running every order of filters document by document."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from duet.llm import filter_audit


def plain(rows):
    """Counts per part, order and step; ``rows`` are ``(part, failed filters, good)``."""
    result = {}
    for part in {r[0] or "" for r in rows}:
        docs = [r for r in rows if (r[0] or "") == part]
        shapley = dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                fails = [r for r in docs if name in r[1]]
                shapley[name] += len(gone)
                result[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone), sum(r[1] == name for r in fails), sum(bool(r[2]) for r in gone)]
        for (key_part, order, step), counts in result.items():
            if key_part == part:
                counts.append(shapley[order[step - 1]])
    return result


def test_equals_every_order_run_by_itself(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["x", "y", None, ""]), "".join(f for f in "ABC" if pick.random() < 0.4), pick.choice([True, False, None])) for _ in range(300)]
    rows.append(("clean", "", True))
    flags = spark.createDataFrame(rows, "source string, failed string, good boolean").select(
        "source", "good", F.lit(1).alias("mask"), F.lit(2).alias("n"), *(F.when(F.col("failed").contains(name), True).alias(name) for name in "ABC"))
    got = filter_audit.audit_filters(flags, "ABC", "source", ["good"])
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got.collect()} == plain(rows)
    assert filter_audit.audit_filters(flags.limit(0), "ABC", "source").count() == 0


def test_counts_do_not_overflow():
    wide = filter_audit._outcomes(5)
    many = (1 << 62) * wide[31] + ((1 << 62) - 1) * wide[0]
    removed, total = filter_audit._fields(many, 5)
    assert removed.shape == (120, 5) and (removed[:, 0] == 1 << 62).all() and not removed[:, 1:].any() and total == (1 << 63) - 1


def test_text_faults(spark):
    many = " ".join(f"w{i}" for i in range(200))
    rows = [(None, "A"), ("", "A"), (" \t\n", "A"), (many, ""), (f"  {many}\n", ""), (many.replace(" ", "\x0b", 3), ""), (many[4:], "A"), ("a b " * 100, "B"), (many.replace("w", "W"), "C"), (many + "|", "D"), ("A&A\xa0A", "ACD")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "i int, text string")
    got = {r.i: "".join(name for name in "ABCD" if r[name]) for r in docs.select("i", *(fault.alias(name) for name, fault in filter_audit.text_faults("text").items())).collect()}
    assert got == {i: failed for i, (_, failed) in enumerate(rows)}


def test_repeats_are_later_ids(spark):
    rows = [(5, "a"), (3, "a"), (3, "a"), (9, "a"), (None, "a"), (1, "b"), (None, "c"), (None, "c"), (3, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, digest string")
    got = sorted((r for r in map(tuple, filter_audit.with_repeats(docs, "doc_id", "digest", "again").collect())), key=str)
    assert got == sorted([(5, "a", True), (3, "a", False), (3, "a", False), (9, "a", True), (None, "a", False), (1, "b", False), (None, "c", False), (None, "c", False), (3, "b", True)], key=str)
