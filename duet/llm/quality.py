"""Text quality by a linear classifier over n-gram indicators that are scaled by their class log-count ratios.

Words are read twice: as they are, and as shapes, in which letters, digits and
repeated characters collapse and a word that repeats the one before it is just
that.  So markup, shouting and stuttering show in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from duet.functions.components import stored
from duet.llm.text_blocks import TextBlock, gram_hashes, map_texts, scramble, sliced, span_hashes

WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3)
MAX_FITTED = 20_000       # most labelled texts that the vocabulary, the classifier and its calibration are learned from
CALIBRATION_SHARE = 0.25  # share of them kept out of the classifier to turn margins into probabilities
MIN_TEXTS = 4             # fitted texts that must hold a gram of the vocabulary
SMOOTHING = 1.0           # added to the class counts of every gram
PENALTY = 1.0             # highest dual weight of a text
GOOD_FROM = 0.3           # score from which a text is predicted good

_REPEATED = np.uint64(0x5851F42D4C957F2D)  # stands for the shape of a word equal to the one before it

_SHAPES = np.arange(256, dtype=np.uint8)   # symbols stand for themselves
_SHAPES[ord("a"):ord("z") + 1] = _SHAPES[128:] = ord("a")
_SHAPES[ord("A"):ord("Z") + 1] = ord("A")
_SHAPES[ord("0"):ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """Hashes of the known grams in order, the weight of each indicator, and the scaling of margins to scores."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _grams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every gram occurrence of a block."""
    starts, ends, rows = block.words()
    words = block.hashes(starts, ends)
    shape = _SHAPES[block.data]
    fresh = np.ones(len(shape), bool)
    fresh[1:] = shape[1:] != shape[:-1]
    fresh[starts] = True
    place = np.zeros(len(shape) + 1, np.int64)
    np.cumsum(fresh, out=place[1:])
    shapes = span_hashes(scramble(shape[fresh].astype(np.uint64) + np.uint64(1)), place[starts], place[ends])
    again = np.flatnonzero((words[1:] == words[:-1]) & (rows[1:] == rows[:-1])) + 1
    shapes[again] = _REPEATED
    found_rows, found = [], []
    for view, (hashes, sizes) in enumerate(((words, WORD_GRAMS), (shapes, SHAPE_GRAMS))):
        for size in sizes:
            grams = gram_hashes(hashes, size)
            whole = rows[:len(grams)] == rows[size - 1:size - 1 + len(grams)]
            found_rows.append(rows[:len(grams)][whole])
            found.append(scramble(grams[whole] + np.uint64(8 * view + size)))
    return np.concatenate(found_rows), np.concatenate(found)


def _indicators(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and vocabulary position of every known gram, once per row; and the number of rows."""
    block = TextBlock(texts)
    rows, hashes = _grams(block)
    if not len(vocabulary) or not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), len(block)
    distinct, same = np.unique(hashes, return_inverse=True)
    at = np.minimum(np.searchsorted(vocabulary, distinct), len(vocabulary) - 1)
    position = np.where(vocabulary[at] == distinct, at, -1)[same]
    pairs = np.unique((rows * len(vocabulary) + position)[position >= 0])
    return pairs // len(vocabulary), pairs % len(vocabulary), len(block)


def _vocabulary(fitted: DataFrame) -> np.ndarray:
    """Hashes of the grams that at least ``MIN_TEXTS`` of the fitted texts hold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sliced(batches, ["_text"]):
            rows, hashes = _grams(TextBlock(block.column("_text")))
            grams, same = np.unique(hashes, return_inverse=True)
            held = np.unique(rows * len(grams) + same) % max(len(grams), 1)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(np.bincount(held, minlength=len(grams)))], names=["gram", "n"])

    counts = fitted.select("_text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= MIN_TEXTS).select("gram").toArrow()["gram"].to_numpy().view(np.uint64))


def _log_count_ratios(labelled: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Log of each gram's share among the good texts' indicators over that among the bad ones', over all labelled texts."""
    shared = labelled.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(shared.value)), np.int64)
        for block in sliced(batches, ["_text"]):
            rows, grams, _ = _indicators(block.column("_text"), shared.value)
            good = block.column("_good").to_numpy()[rows] == 1
            counts += [np.bincount(grams[good == side], minlength=len(shared.value)) for side in (True, False)]
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, counts[:, held])], names=["gram", "good", "bad"])

    rows = labelled.select("_text", "_good").mapInArrow(count, "gram long, good long, bad long").groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow()
    counts = np.full((2, len(vocabulary)), SMOOTHING)
    counts[:, rows["gram"].to_numpy()] += [rows["good"].to_numpy(), rows["bad"].to_numpy()]
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[0] - shares[1]


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, limits: np.ndarray,
              tolerance: float = 1e-3, most_passes: int = 200) -> np.ndarray:
    """Weights that minimise half their squared length plus the hinge losses, each times its row's limit.

    Dual coordinate descent: one row after the other, in a new random order per
    pass, its dual weight moves to the best value between 0 and its limit, until
    no row of a pass would gain.  ``rows`` holds positions and values per row.
    """
    weights, dual, order = np.zeros(size), np.zeros(len(rows)), np.random.default_rng(11)
    squares = np.array([values @ values for _, values in rows])
    for _ in range(most_passes):
        worst = 0.0
        for i in order.permutation(len(rows)):
            if not squares[i]:
                continue
            positions, values = rows[i]
            slope = signs[i] * (weights[positions] @ values) - 1
            gain = min(slope, 0.0) if dual[i] <= 0 else max(slope, 0.0) if dual[i] >= limits[i] else slope
            if gain:
                worst, before = max(worst, abs(gain)), dual[i]
                dual[i] = min(max(before - slope / squares[i], 0.0), limits[i])
                weights[positions] += (dual[i] - before) * signs[i] * values
        if worst < tolerance:
            break
    return weights


def _to_probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to the chance of a good text, lightly smoothed."""
    known = max(good.sum(), 0), max((1 - good).sum(), 0)
    wanted = np.where(good == 1, (known[0] + 1) / (known[0] + 2), 1 / (known[1] + 2))
    x, fit = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - wanted) + 1e-3 * (fit - [1.0, 0.0]))
        fit = fit - step / max(1.0, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(fit[0]), 1e-3), float(fit[1])


def _margins(rows: np.ndarray, grams: np.ndarray, count: int, model: QualityModel) -> np.ndarray:
    """Distance of each text from the classifier's border; the indicators of a text are scaled to unit length."""
    length = np.sqrt(np.bincount(rows, model.ratios[grams] ** 2, count) + 1)
    return np.bincount(rows, (model.ratios * model.weights)[grams], count) / length + model.bias / length


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", max_fitted: int = MAX_FITTED) -> QualityModel:
    """Learn from ``docs`` and the rows of ``labels`` (ids with label 1 good or 0 bad).

    The vocabulary and the classifier come from at most ``max_fitted`` labelled
    texts, picked by hash, which bounds what reaches the driver and what is
    broadcast; the log-count ratios cover every labelled text.  Null ids and
    labels are ignored; an id labelled twice counts as good only if all its
    labels say so.  Both classes weigh alike in the fit.  Without labels every
    text gets the same score.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg((F.min(label) == 1).cast("int").alias("_good")))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    picked = stored(known.join(texts.select("_id").distinct(), "_id").orderBy(F.xxhash64("_id"), "_id").limit(max_fitted))
    fitted = stored(texts.join(F.broadcast(picked), "_id"))
    vocabulary = _vocabulary(fitted)
    ratios = _log_count_ratios(texts.join(known, "_id"), vocabulary)

    def list_indicators(texts: pa.Array) -> list[pa.Array]:
        rows, grams, count = _indicators(texts, vocabulary)
        return [pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), pa.array(grams, pa.int32()))]

    table = map_texts(fitted, ["_text"], list_indicators, [StructField("_grams", ArrayType(IntegerType()))], ["_id", "_good"]).toArrow().sort_by("_id")
    good, lists = table["_good"].to_numpy(), [x.values.to_numpy() for x in table["_grams"]]
    scale = np.random.default_rng(5).random(len(lists)) < CALIBRATION_SHARE
    extended = np.append(ratios, 1.0)  # the last position is the bias

    def row(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.append(grams, len(ratios))
        values = extended[positions]
        return positions, values / np.sqrt(values @ values)

    used = np.flatnonzero(~scale)
    shares = np.bincount(good[used], minlength=2)
    limits = PENALTY * len(used) / (2.0 * np.maximum(shares[good[used]], 1))
    weights = fit_hinge([row(lists[i]) for i in used], 2.0 * good[used] - 1, len(extended), limits)
    model = QualityModel(vocabulary, ratios, weights[:-1], float(weights[-1]), 1.0, 0.0)
    held = np.flatnonzero(scale)
    flat = np.concatenate([np.zeros(0, np.int64), *(lists[i] for i in held)]).astype(np.int64)
    margins = _margins(np.repeat(np.arange(len(held)), [len(lists[i]) for i in held]), flat, len(held), model)
    return QualityModel(vocabulary, ratios, weights[:-1], float(weights[-1]), *_to_probability(margins, good[held]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from a score of 0.3) to each row.

    Whole texts are read; null and empty ones get the score of a text without known grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        margins = _margins(*_indicators(texts, known.grams), known)
        return [pa.array(1 / (1 + np.exp(-np.clip(known.slope * margins + known.offset, -700, 700))))]

    return map_texts(docs, [text], score, [StructField("score", DoubleType())], keep).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are kept for evaluation: a fifth, by checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every stored document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_quality(docs, fit_quality(docs, labels), keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")
