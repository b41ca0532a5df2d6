"""Whole-batch views of a text column: bytes, code points, words and their hashes as numpy arrays.

Operators that read every character of every text work on blocks of a few
megabytes, so a task's memory does not depend on the size of its partition; only
a single text larger than a block is held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

BLOCK_BYTES = 2 << 20

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
# One random 64-bit value per byte, the same on every machine.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, dtype=np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _FACTOR), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse, at least ``size`` of each."""
    return _power_tables(1 << max(BLOCK_BYTES.bit_length(), size.bit_length()))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span ``values[start:end]``; equal contents give equal hashes.

    A polynomial hash from prefix sums modulo 2^64, so spans may overlap and
    each costs the same whatever its length.
    """
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring elements (``len(hashes) - size + 1`` values)."""
    count = max(0, len(hashes) - size + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for at in range(size):
        rolled = rolled * _FACTOR + hashes[at:at + count]
    return scramble(rolled)


class TextBlock:
    """Texts of neighbouring rows as one byte array; ``offsets`` has one entry more than rows. Null reads as empty."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        if lower:
            self.data = self.data + ((self.data >= 65) & (self.data <= 90)).astype(np.uint8) * np.uint8(32)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Row that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every word (longest runs without white space)."""
        return self.runs(~IS_SPACE[self.data])

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every longest run of ``member`` bytes within a text."""
        size = len(self.data)
        if not size:
            nothing = np.zeros(0, np.int64)
            return nothing, nothing, nothing
        before, after = np.zeros(size, bool), np.zeros(size, bool)
        before[1:], after[:-1] = member[:-1], member[1:]
        before[self.offsets[:-1][self.offsets[:-1] < size]] = False
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        starts = np.flatnonzero(member & ~before)
        return starts, np.flatnonzero(member & ~after) + 1, self.row_of(starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], starts, ends)

    def characters_before(self) -> np.ndarray:
        """Number of code points that start before each byte position (one entry more than bytes)."""
        counts = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counts[1:])
        return counts

    def per_row(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count, or sum of whole-number ``weights``, by row."""
        return np.bincount(rows, weights, minlength=len(self)).astype(np.int64)


def sliced(batches: Iterator[pa.RecordBatch], texts: Sequence[str], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the named text columns hold at most ``limit`` bytes, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(pc.binary_length(batch.column(name)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                    for name in texts)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            reach = limit + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, reach, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(df: DataFrame, texts: Sequence[str], compute: Callable[..., Sequence[pa.Array]],
              fields: Sequence[StructField], keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``fields`` computed from the ``texts`` columns to the ``keep`` columns (default: all).

    ``compute`` gets one Arrow array per text column for each block of rows and
    returns one array per field.  A field replaces a kept column of its name,
    which Spark compares without case.
    """
    new = [field.name for field in fields]
    replaced = {name.lower() for name in new}
    kept = [name for name in (df.columns if keep is None else keep) if name.lower() not in replaced]
    df = df.select(*[f"`{name}`" for name in dict.fromkeys([*kept, *texts])])
    schema = StructType([*(df.schema[name] for name in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sliced(batches, texts):
            made = compute(*(block.column(name) for name in texts))
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in kept), *made], names=[*kept, *new])

    return df.mapInArrow(run, schema)


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
    """The byte spans ``data[start:end]`` as strings; spans must begin and end between characters."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    picked = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(picked))


class WordMemory:
    """Remembers, by hash, the row under which something worked out for a word is kept."""

    def __init__(self) -> None:
        self._keys, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 for new ones."""
        if not len(self):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self) - 1)
        return np.where(self._keys[at] == keys, self._rows[at], -1)

    def add(self, keys: np.ndarray) -> None:
        """Give the next free rows to new, sorted keys."""
        rows = np.arange(len(self), len(self) + len(keys))
        where = np.searchsorted(self._keys, keys)
        self._keys, self._rows = np.insert(self._keys, where, keys), np.insert(self._rows, where, rows)
