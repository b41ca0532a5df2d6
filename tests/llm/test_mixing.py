"""Targets against the stepwise rule, and the words taken against the targets."""

import random
import re
from collections import Counter, defaultdict

import pytest

from duet.llm import mixing


def stepwise(sizes):
    """Share by weight, stop sources at three times their size, share the excess again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    stopped, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in stopped]
        left, weights = total - sum(stopped.values()), sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / weights > 3 * sizes[s] + 1e-9]
        if not over:
            return stopped | {s: left * weight[s] / weights for s in open_}
        stopped |= {s: 3 * sizes[s] for s in over}


def made_up_docs():
    pick = random.Random(2)
    rows = [(i, f"s{pick.randrange(5)}", "w " * int(pick.paretovariate(1.1) * 20)) for i in range(3000)]
    rows += [(i, "tiny", "a b") for i in range(9000, 9010)] + [(i, None, " x\x0by\t") for i in range(50)] + [(7, "none", None), (7, "none", None)]
    return rows


def test_mix_meets_targets(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(docs.repartition(7), "size").collect()
    assert Counter((r.doc_id, r.source, r.size) for r in mixed) == Counter((i, s, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, s, t in rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    want = stepwise(sizes)
    assert target == pytest.approx(want)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, words in taken.items():
        assert words == pytest.approx(want[source], rel=0.01, abs=max(r.size for r in mixed if r.source == source)), source
    again = mixing.mix_sources(docs.repartition(3), "size").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))


def test_copies_follow_the_running_sum(spark):
    """From the shortest documents of a source on, the copies taken are the expected ones summed up, to less than one copy."""
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, source string, text string").withColumn("size", mixing.word_count("text"))
    sources = defaultdict(list)
    for r in mixing.mix_sources(docs, "size").collect():
        sources[r.source].append(r)
    for source, rows in sources.items():
        rate = rows[0].target / rows[0].source_size if rows[0].source_size else 0
        for longest in {r.size for r in rows if r.size < 25} | {max(r.size for r in rows)}:  # up to 25 words, documents are ordered by size alone
            counted = [r.copies for r in rows if r.size <= longest]
            assert abs(sum(counted) - rate * len(counted)) < 1 + 1e-6, (source, longest)


def test_taken_rows_and_empty_table(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, source string, text string")
    copies = mixing.mix_sources(docs.withColumn("n", mixing.word_count("text")), "n").selectExpr("sum(copies)").first()[0]
    mix = mixing.take_mix(docs)
    assert mix.columns == docs.columns and mix.count() == copies
    assert mixing.take_mix(docs.limit(0)).count() == 0
