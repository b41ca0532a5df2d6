"""Repetition rules against a plain per-text count."""

import random
import re

from duet.llm import repetition
from duet.llm.text_blocks import BLOCK_BYTES

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The base counts by direct loops."""
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines, seen, again = (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside))


def made_up_texts():
    """Texts invented for the test: few distinct words, so windows and lines repeat."""
    pick = random.Random(5)
    texts = [None, "", "   \n\t ", "a", "é " * 30, "x\nx\n x\nx", "one two\x0bthree\x85four\n\n"]
    for size in (5, 19, 20, 40, 200):
        for kinds in (2, 3, 50):
            texts.append("".join(pick.choice(["ab", "né", "日本", "#x", "<b>"][:kinds] if kinds < 5 else [f"w{i}" for i in range(kinds)])
                                 + pick.choice(" \n  ") for _ in range(size)))
    return texts + texts[7:9]


def test_counts_match_plain_loops(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, want = rows[i], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_verdict_keeps_varied_text_and_drops_repeated_lines(spark):
    varied = " ".join(f"word{i}" for i in range(300))
    lines = "\n".join(["the same short line"] * 3 + [" ".join(f"v{i}-{j}" for j in range(6)) for i in range(5)])
    long_text = " ".join(f"w{i}" for i in range(BLOCK_BYTES // 4))
    docs = spark.createDataFrame([(1, varied), (2, lines), (3, long_text)], "doc_id long, text string")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in repetition.repetition_rules(docs, keep=["doc_id"]).collect()}
    assert kept == {1: (False, True), 2: (False, False), 3: (False, True)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repetition.repetition_rules(docs).count() == 0
