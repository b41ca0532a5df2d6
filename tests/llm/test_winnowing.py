"""Winnowed fingerprints against a direct window scan, and the match guarantee."""

import random

from duet.llm import winnowing


def plain(hashes, window):
    """Positions of the rightmost minimum of each window."""
    if not hashes:
        return set()
    chosen = set()
    for start in range(max(1, len(hashes) - window + 1)):
        part = hashes[start:start + window]
        chosen.add(start + max(i for i, h in enumerate(part) if h == min(part)))
    return chosen


def test_selection_matches_direct_scan(spark):
    pick = random.Random(3)
    texts = [None, "", "a", "é" * 9, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa", *("".join(pick.choice("abé日") for _ in range(n)) for n in (3, 6, 7, 11, 12, 80, 300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = {r.doc_id: [x.hash for x in sorted(r.f, key=lambda x: x.position)] for r in winnowing.add_fingerprints(docs, {"text": "f"}, gram=4, window=1).collect()}
    some = {r.doc_id: r.f for r in winnowing.add_fingerprints(docs, {"text": "f"}, gram=4, window=6).collect()}
    for i, text in enumerate(texts):
        assert len(every[i]) == (max(1, len(text) - 3) if text else 0)
        assert {x.position for x in some[i]} == plain(every[i], 6)
        assert all(x.hash == every[i][x.position] for x in some[i])


def test_shared_passage_is_found_and_equal_texts_agree(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(300))
    shared = word()[:winnowing.GRAM + winnowing.WINDOW - 1]
    rows = [(i, word() + shared + word(), shared + word()) for i in range(20)] + [(99, "same", "same"), (100, None, "")]
    pairs = winnowing.add_fingerprints(spark.createDataFrame(rows, "id long, one string, other string"), {"one": "a", "other": "b"})
    found = {r.id: r.near for r in pairs.select("id", winnowing.likeness("a", "b").alias("near")).collect()}
    assert found[99] == found[100] == 1.0
    assert all(0 < found[i] < 1 for i in range(20))
