"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it says again."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from duet.llm.text_blocks import TextBlock, gram_hashes, map_texts, scramble

# Largest share of a text's word characters that may lie in n-grams said before, by n-gram length,
# and largest shares of lines and of their characters that may repeat an earlier line.
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20

# Simple rules that come first: enough words, and few of them in windows that occur twice.
MIN_WORDS, WINDOW, MAX_WINDOW_PERCENT = 20, 8, 30

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of those have come before."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    shared = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    again, rows = shared.copy(), np.flatnonzero(shared)
    again[rows[np.unique(keys[rows], return_index=True)[1]]] = False
    return shared, again


def _covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Words inside at least one of the marked windows of ``size`` words."""
    change = np.zeros(total + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    np.subtract.at(change, at + size, 1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: pa.Array, lengths: Sequence[int]) -> list[pa.Array]:
    block = TextBlock(texts)
    starts, ends, rows = block.words()
    before = block.characters_before()
    chars = before[ends] - before[starts]
    word_hashes = block.hashes(starts, ends)
    salt = scramble(rows.astype(np.uint64) + np.uint64(1))

    def grams(size: int) -> tuple[np.ndarray, np.ndarray]:
        shared, again = np.zeros((2, len(rows)), bool)
        inside = np.flatnonzero(rows[size - 1:] == rows[:len(rows) - size + 1]) if len(rows) >= size else np.zeros(0, np.int64)
        shared[inside], again[inside] = _repeated(gram_hashes(word_hashes, size)[inside] ^ salt[inside])
        return shared, again

    windows = {size: grams(size) for size in {*lengths, WINDOW}}
    line_starts, line_ends, line_rows = block.runs(block.data != 10)
    words_before = np.searchsorted(starts, [line_starts, line_ends])
    spoken = words_before[1] > words_before[0]
    line_starts, line_ends, line_rows = line_starts[spoken], line_ends[spoken], line_rows[spoken]
    _, again = _repeated(block.hashes(line_starts, line_ends) ^ scramble(line_rows.astype(np.uint64) + np.uint64(1)))
    line_chars = before[line_ends] - before[line_starts]
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[block.data])])

    def share(part: np.ndarray, whole: np.ndarray) -> pa.Array:
        return pa.array(part / np.maximum(whole, 1))

    word_chars, lines = block.per_row(rows, chars), block.per_row(line_rows)
    return [
        pa.array(block.per_row(rows)), pa.array(word_chars),
        pa.array(symbols[block.offsets[1:]] - symbols[block.offsets[:-1]]),
        pa.array(block.per_row(line_rows[again])),
        pa.array(block.per_row(rows[_covered(windows[WINDOW][0], WINDOW, len(rows))])),
        share(block.per_row(line_rows[again]), lines),
        share(block.per_row(line_rows[again], line_chars[again]), block.per_row(line_rows, line_chars)),
        *(share(block.per_row(rows, chars * _covered(windows[size][1], size, len(rows))), word_chars) for size in lengths),
    ]


def repetition_rules(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None,
                     gram_limits: dict[int, float] = GRAM_LIMITS) -> DataFrame:
    """Measure each text's repetition and judge it; appends the measures, ``base_failed`` and ``kept``.

    Words are runs without white space.  ``n_repeat_words`` counts words in
    8-word windows that the text holds at least twice; ``repeated_<n>`` is the
    share of word characters inside n-grams said before, ``repeated_lines`` and
    ``repeated_line_chars`` the shares of lines equal to an earlier line.  Windows
    never cross texts.  Null and empty texts have no words and fail the base rule;
    equal rows get equal results; appended columns replace input columns of their names.
    """
    lengths = sorted(gram_limits)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["repeated_lines", "repeated_line_chars", *(f"repeated_{size}" for size in lengths)]
    limits = [LINE_LIMIT, LINE_CHARS_LIMIT, *(gram_limits[size] for size in lengths)]
    measured = map_texts(docs, [text], lambda texts: _measure(texts, lengths),
                         [*(StructField(name, LongType()) for name in counts), *(StructField(name, DoubleType()) for name in shares)],
                         keep)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words"))
    too_much = F.lit(False)
    for name, limit in zip(shares, limits, strict=True):
        too_much = too_much | (F.col(name) > limit)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~too_much)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every stored document, without its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    judged = repetition_rules(docs, keep=["doc_id"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(name for name in judged.columns if name not in first))
