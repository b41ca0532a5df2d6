"""Document fingerprints by winnowing: a few k-gram hashes per text that survive edits elsewhere in it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from duet.llm.text_blocks import TextBlock, map_texts

# Characters per k-gram and k-grams per window: any passage of GRAM + WINDOW - 1 = 64 characters that two
# texts share puts at least one equal hash into both fingerprints.
GRAM, WINDOW = 20, 45

FINGERPRINT = ArrayType(StructType([StructField("hash", LongType()), StructField("position", IntegerType())]), False)


def _window_minima(keys: np.ndarray, size: int) -> np.ndarray:
    """Smallest key of each window of ``size`` neighbours, by doubling."""
    span, least = 1, keys
    while span * 2 <= size:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = size - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _select(texts: pa.Array, gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per selected k-gram: hash, character position in its text; plus the number selected per text."""
    block = TextBlock(texts)
    first = np.flatnonzero((block.data & 0xC0) != 0x80)
    bounds = np.searchsorted(first, block.offsets)  # character number at which each text starts
    chars = np.diff(bounds)
    grams = np.where(chars > 0, np.maximum(chars - gram + 1, 1), 0)
    rows = np.repeat(np.arange(len(block)), grams)
    offsets = np.concatenate([[0], np.cumsum(grams)])
    positions = np.arange(offsets[-1]) - offsets[rows]
    starts = bounds[rows] + positions
    edges = np.append(first, len(block.data))
    hashes = block.hashes(edges[starts], edges[np.minimum(starts + gram, bounds[rows + 1])]) >> np.uint64(32)

    # One key per k-gram: the hash, then later positions first, so a minimum takes the rightmost of equal hashes.
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes << np.uint64(32)) | (last - np.arange(len(hashes), dtype=np.uint64))
    chosen = []
    if len(keys) >= window:
        inside = rows[:len(keys) - window + 1] == rows[window - 1:]
        chosen.append(_window_minima(keys, window)[inside])
    short = np.flatnonzero((grams > 0) & (grams < window))
    if len(short):  # texts with less than a window: the minimum of all they have
        cuts = np.column_stack([offsets[short], offsets[short + 1]]).ravel()
        chosen.append(np.minimum.reduceat(np.append(keys, np.uint64(0)), cuts)[::2])
    at = np.unique(last - (np.concatenate(chosen) & last)).astype(np.int64) if chosen else np.zeros(0, np.int64)
    return hashes[at], positions[at], np.bincount(rows[at], minlength=len(block))


def _fingerprint(columns: Sequence[pa.Array], gram: int, window: int) -> list[pa.Array]:
    """Fingerprints of several text columns; a text that occurs more than once in the block is read once."""
    texts = pa.chunked_array([column.cast(pa.large_string()).fill_null("") for column in columns]).combine_chunks().dictionary_encode()
    hashes, positions, counts = _select(texts.dictionary, gram, window)
    values = pa.StructArray.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(positions.astype(np.int32))], ["hash", "position"])
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
    ends = np.cumsum([0, *map(len, columns)])
    return [lists.take(texts.indices[start:stop]) for start, stop in zip(ends, ends[1:])]


def add_fingerprints(docs: DataFrame, columns: dict[str, str], keep: Sequence[str] | None = None,
                     gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Append the winnowed fingerprint of each text column; ``columns`` maps text columns to result names.

    Every k-gram of characters is hashed; each window of neighbouring k-grams
    keeps its smallest hash, the rightmost one on ties, with its character
    position.  A text shorter than one k-gram is hashed whole, one shorter than a
    window keeps one hash.  Null and empty texts get an empty fingerprint; equal
    texts get equal fingerprints.
    """
    return map_texts(docs, list(columns), lambda *texts: _fingerprint(texts, gram, window),
                     [StructField(name, FINGERPRINT) for name in columns.values()], keep)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Jaccard similarity of two fingerprints' hashes: 0 (nothing shared) to 1; two empty ones are alike."""
    one, other = (F.col(side).getField("hash") if isinstance(side, str) else side.getField("hash") for side in (one, other))
    both = F.size(F.array_union(one, other))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / both)


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as ``hash:position`` pairs, hashes in hexadecimal, separated by blanks."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(F.lower(F.hex(x["hash"])), F.lit(":"), x["position"].cast("string"))), " ")
