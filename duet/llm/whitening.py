"""Whitening of embeddings from exact whole-number scatter.

Entries are rounded down to whole steps.  Per dimension, each bit of the shifted
values is packed across rows into 64-bit words, so a product sum of two
dimensions is a weighted count of the bits that their words share: exact,
whatever the order of rows or tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

STEPS = 256      # whole steps per unit
COMPONENTS = 4   # returned by default
BLOCK_ROWS = 8192
_LIMB = 32       # bits of exact sums that travel in one long, so that 2^31 tasks can be added up
_LIMBS = 6


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the fitted whole vectors, and their principal axes by falling variance."""

    count: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray         # one row per component
    explained: np.ndarray    # share of the total variance
    identity_error: float | None

    @property
    def usable(self) -> np.ndarray:
        """Components with more variance than rounding alone leaves behind."""
        return _above_rounding(self.variances)


def _above_rounding(variances: np.ndarray) -> np.ndarray:
    return variances > len(variances) * np.finfo(float).eps * max(variances.max(initial=0.0), 0.0)


def _whole_vectors(vectors: pa.Array, size: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that hold ``size`` finite entries, and their entries in whole steps (held at the limits of 64 bits)."""
    lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    values = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * steps)
    whole = np.where(scaled >= 2.0 ** 63, np.iinfo(np.int64).max, np.clip(scaled, -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64))
    return rows[finite], whole


def _packed(whole: np.ndarray) -> pa.Array:
    """Each row's entries as bytes, in the narrowest of three widths that holds them, so that equal rows stay equal."""
    reach = np.maximum(whole.max(axis=1), -(whole.min(axis=1) + 1)) if whole.size else np.zeros(len(whole), np.int64)
    packed = np.empty(len(whole), object)
    for kind, least, most in ((np.int16, -1, 1 << 15), (np.int32, 1 << 15, 1 << 31), (np.int64, 1 << 31, 1 << 63)):
        at = np.flatnonzero((reach >= least) & (reach <= most - 1))
        data, width = whole[at].astype(kind).tobytes(), whole.shape[1] * np.dtype(kind).itemsize
        packed[at] = [data[i * width:(i + 1) * width] for i in range(len(at))]
    return pa.array(packed, pa.binary())


def _unpacked(packed: pa.Array, size: int) -> np.ndarray:
    widths = pc.binary_length(packed).to_numpy(zero_copy_only=False) // size
    whole = np.empty((len(packed), size), np.int64)
    for kind in (np.int16, np.int32, np.int64):
        at = np.flatnonzero(widths == np.dtype(kind).itemsize)
        if len(at):
            whole[at] = np.frombuffer(b"".join(packed.take(pa.array(at)).to_pylist()), kind).reshape(-1, size)
    return whole


def scatter(whole: np.ndarray) -> np.ndarray:
    """Exact sums of products of all columns, with a column of ones in front: count, sums and cross-products."""
    rows, size = whole.shape
    least = whole.min(axis=0)
    shifted = whole.view(np.uint64) - least.view(np.uint64)  # wraps to the true distance
    bits = max(1, int(shifted.max()).bit_length())
    words = -(-rows // 64)
    padded = np.zeros((words * 64, size), np.uint64)
    padded[:rows] = shifted
    planes = np.stack([np.packbits((padded >> np.uint64(bit)).astype(np.uint8) & 1, axis=0).T for bit in range(bits)], axis=1)
    planes = np.ascontiguousarray(planes).reshape(size * bits, words * 8).view(np.uint64)
    shared = np.zeros((size * bits, size * bits), np.int64)
    for at in range(len(planes)):
        shared[at, at:] = np.bitwise_count(planes[at] & planes[at:]).sum(axis=1, dtype=np.int64)
    shared = np.maximum(shared, shared.T).reshape(size, bits, size, bits)
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], kind)
    products = ((shared.astype(kind) @ weights).transpose(0, 2, 1) @ weights).astype(object)
    sums = (np.bitwise_count(planes).sum(axis=1, dtype=np.int64).reshape(size, bits).astype(kind) @ weights).astype(object)
    least = least.astype(object)
    total = np.empty((size + 1, size + 1), object)
    total[0, 0] = rows
    total[0, 1:] = total[1:, 0] = sums + rows * least
    total[1:, 1:] = products + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)
    return total


def _add_up(fitted: DataFrame, size: int) -> np.ndarray:
    """:func:`scatter` of the whole table; tasks send one row per pair of dimensions."""
    pairs = [(a, b) for a in range(size + 1) for b in range(a, size + 1)]
    left, right = np.array(pairs).T

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, rows = 0, [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                waiting.append(_unpacked(batch.column(0).slice(start, BLOCK_ROWS), size))
                rows += len(waiting[-1])
                if rows >= BLOCK_ROWS:
                    total, waiting, rows = total + scatter(np.concatenate(waiting)), [], 0
        if rows:
            total = total + scatter(np.concatenate(waiting))
        if isinstance(total, np.ndarray):
            sums = total[left, right]
            limbs = [(sums >> _LIMB * i) % (1 << _LIMB) for i in range(_LIMBS - 1)] + [sums >> _LIMB * (_LIMBS - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (left, right, *limbs)], names=["a", "b", *(f"v{i}" for i in range(_LIMBS))])

    parts = fitted.mapInArrow(add, ", ".join(f"{name} long" for name in ["a", "b", *(f"v{i}" for i in range(_LIMBS))]))
    total = np.zeros((size + 1, size + 1), object)
    for row in parts.groupBy("a", "b").agg(*(F.sum(f"v{i}").alias(f"v{i}") for i in range(_LIMBS))).collect():
        total[row.a, row.b] = total[row.b, row.a] = sum(row[f"v{i}"] << _LIMB * i for i in range(_LIMBS))
    return total


def fit_whitening(vectors: DataFrame, vector: str = "embedding", steps: int = STEPS) -> Whitening | None:
    """Principal axes of the different whole vectors of a table, each counted once; None if there are none.

    Rows with a null vector, null or non-finite entries are left out, and so are
    vectors whose length is not the table's most common one (of several, the longest).
    The result does not depend on how rows are ordered or divided.  What reaches
    the driver is one number per pair of dimensions.
    """
    lengths = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_packed(_whole_vectors(batch.column(0), size, steps)[1])], names=["whole"])

    total = _add_up(vectors.select(vector).mapInArrow(pack, "whole binary").distinct(), size)
    count, sums = total[0, 0], total[0, 1:]
    if not count:
        return None
    covariance = ((count * total[1:, 1:] - np.outer(sums, sums)) / (count * count)).astype(float)  # exact until this division
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = np.maximum(variances[::-1], 0.0), axes[:, ::-1].T
    trace, used = np.trace(covariance), _above_rounding(variances)
    scaled = axes[used] / np.sqrt(variances[used])[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max()) if len(scaled) else None
    return Whitening(count, list(sums), variances, axes, variances / trace if trace > 0 else np.full(size, np.nan), error)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", components: int = COMPONENTS,
           keep: Sequence[str] | None = None, steps: int = STEPS) -> DataFrame:
    """Append ``deviation`` and ``whitened`` to the ``keep`` columns (default: all) of the usable rows.

    ``deviation`` is the exact squared distance of the whole vector from the mean,
    times the squared number of fitted vectors; null where it exceeds a long.
    ``whitened`` has one value per component, null for one without variance.
    Rows that :func:`fit_whitening` leaves out are left out here too.
    """
    size, top = len(model.sums), min(components, len(model.sums))
    used = model.usable[:top]
    axes = (model.axes[:top] / np.sqrt(np.where(used, model.variances[:top], np.inf))[:, None] / model.count).T
    added = [StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    kept = [name for name in (vectors.columns if keep is None else keep) if name not in {field.name for field in added}]
    source = vectors.select(*[F.col(f"`{name}`") for name in kept], F.col(f"`{vector}`").alias("_vector"))
    schema = StructType([*source.schema.fields[:-1], *added])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, whole = _whole_vectors(batch.column(len(kept)), size, steps)
            reach = max(abs(int(whole.max())), abs(int(whole.min()))) * model.count + max(map(abs, model.sums)) if len(rows) else 0
            kind = np.int64 if reach.bit_length() * 2 + size.bit_length() < 63 else object
            centred = whole.astype(kind) * model.count - np.array(model.sums, kind)
            squares = (centred * centred).sum(axis=1)
            deviation = pa.array([x if x < 1 << 63 else None for x in squares] if kind is object else squares, pa.int64())
            scores = centred.astype(float) @ axes
            values = pa.array(scores.ravel(), mask=np.tile(~used, len(rows)))
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * top, pa.int32()), values)
            picked = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*picked.columns[:-1], deviation, whitened], names=[*kept, "deviation", "whitened"])

    return source.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored embeddings on their four strongest principal axes, one row per vector and component."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(None if np.isnan(x) else float(x)).cast("double") for x in model.explained[:COMPONENTS]))
    return (whiten(vectors, model, keep=["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error")))
