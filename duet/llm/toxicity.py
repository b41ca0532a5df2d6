"""Toxicity by two class-conditional Kneser-Ney character models that share their backoff counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from duet.functions.components import stored
from duet.llm.text_blocks import TextBlock, map_texts, take_spans

ORDER = 8                 # characters per gram of the class models, the predicted one included
BACKOFF = (5, 3, 1)       # characters per gram of the shared distributions that they fall back on
DISCOUNT = 0.75           # taken from every count and given to the backoff distribution
MAX_LABELLED = 200_000    # most labelled rows the class counts and the calibration learn from
CALIBRATION_SHARE = 0.25  # share of them kept out of the counts to calibrate the score
EVIDENCE = 4              # figures per text that the score is computed from
TOXIC_WEIGHT = 2.0        # of toxic rows in the calibration; with it, 0.7 is where toxic is about as likely as not
TOXIC_FROM = 0.7          # score from which a text is predicted toxic

# Words are runs of letters: everything in ASCII that is not one separates them.
NOT_LETTERS = r"[\x00-@\[-`{-\x7F]+"
_LETTER = np.ones(256, dtype=bool)
_LETTER[[x for x in range(128) if not chr(x).isalpha()]] = False

_OPEN, _CLOSE = "\x02" * (ORDER - 1), "\x03"  # around every word, so that a gram knows where words begin and end


@dataclass(frozen=True)
class Ratios:
    """One log-ratio per gram, in the order of the grams' 64-bit hashes."""

    keys: np.ndarray
    values: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Ratio of each hash, NaN where it has none."""
        found = np.full(len(hashes), np.nan)
        if len(self.keys):
            order = np.argsort(hashes)  # neighbouring searches read the same memory
            at = np.minimum(np.searchsorted(self.keys, hashes[order]), len(self.keys) - 1)
            found[order] = np.where(self.keys[at] == hashes[order], self.values[at], np.nan)
        return found


@dataclass(frozen=True)
class ToxicityModel:
    """Log-ratios toxic : ordinary of seen grams and, for unseen ones, of their contexts; and the calibration."""

    grams: Ratios
    contexts: Ratios
    weights: np.ndarray


def _hashes(texts: pa.Array) -> np.ndarray:
    block = TextBlock(texts)
    return block.hashes(block.offsets[:-1], block.offsets[1:])


def _gram_counts(docs: DataFrame, labelled: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Occurrences of every character gram in all texts, in toxic and in ordinary labelled texts."""
    words = (docs.select(F.col(doc_id).alias("_id"), F.lower(text).alias("_text"))
             .join(F.broadcast(labelled), "_id", "left")
             .select("_toxic", F.explode(F.split("_text", NOT_LETTERS)).alias("_word"))
             .where("_word != ''")
             .groupBy("_word").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_toxic") == 1).alias("toxic"), F.count_if(F.col("_toxic") == 0).alias("ordinary")))
    padded = F.concat(F.lit(_OPEN), "_word", F.lit(_CLOSE))
    return (words.select("toxic", "ordinary", F.explode(F.transform(F.sequence(F.lit(1), F.length("_word") + 1), lambda i: F.substr(padded, i, F.lit(ORDER)))).alias("gram"))
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _shared_backoff(grams: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Kneser-Ney probability ``p`` of each gram's last character after the rest, over all texts.

    A gram of ``orders[0]`` characters counts once for every longer gram that ends
    in it, however often that occurs; the orders after it are its own backoff.
    """
    length = orders[0]
    seen = grams.select(F.expr(f"right(gram, {length})").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    context = F.expr(f"left(gram, {length - 1})")
    totals = seen.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    joined = seen.withColumn("context", context).join(totals, "context")
    if len(orders) == 1:
        return joined.select("gram", (F.col("n") / F.col("total")).alias("p"))
    lower = _shared_backoff(seen, orders[1:]).withColumnRenamed("gram", "tail")
    share = (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("p")) / F.col("total")
    return joined.withColumn("tail", F.expr(f"right(gram, {orders[1]})")).join(lower, "tail").select("gram", share.alias("p"))


def _log_ratios(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per seen gram and per context, log of the toxic over the ordinary model's probability.

    An unseen gram gets each model's backoff weight times the same shared
    probability, which cancels out: its ratio depends on the context alone.
    Contexts without labelled text say nothing and are left out.
    """
    sides = ("toxic", "ordinary")
    context = F.expr(f"left(gram, {ORDER - 1})")
    totals = grams.groupBy(context.alias("context")).agg(
        *(F.sum(side).alias(f"{side}_total") for side in sides), *(F.count_if(F.col(side) > 0).alias(f"{side}_kinds") for side in sides))
    # One count more in every context, given to the backoff, keeps both models defined where a class has no text.
    weight = {side: (DISCOUNT * F.col(f"{side}_kinds") + 1) / (F.col(f"{side}_total") + 1) for side in sides}
    backoff = _shared_backoff(grams, BACKOFF).withColumnRenamed("gram", "tail")
    seen = (grams.where("toxic + ordinary > 0").withColumn("context", context).withColumn("tail", F.expr(f"right(gram, {BACKOFF[0]})"))
            .join(totals, "context").join(backoff, "tail"))
    chance = {side: F.greatest(F.col(side) - DISCOUNT, F.lit(0.0)) / (F.col(f"{side}_total") + 1) + weight[side] * F.col("p") for side in sides}
    return (seen.select("gram", F.log(chance["toxic"] / chance["ordinary"]).alias("ratio")),
            totals.where("toxic_total + ordinary_total > 0").select(F.col("context").alias("gram"), F.log(weight["toxic"] / weight["ordinary"]).alias("ratio")))


def _table(ratios: DataFrame) -> Ratios:
    """All log-ratios; grows with the different grams of the labelled texts."""
    hashed = map_texts(ratios.withColumn("ratio", F.col("ratio").cast("float")), ["gram"], lambda texts: [pa.array(_hashes(texts).view(np.int64))],
                       [StructField("hash", LongType())], ["ratio"])
    rows = hashed.toArrow()
    keys = rows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Ratios(keys[order], rows["ratio"].to_numpy()[order].astype(np.float16))


def _evidence(texts: pa.Array, grams: Ratios, contexts: Ratios) -> np.ndarray:
    """Per text the log-ratio per character, that of its strongest word, and the excess of its telling words
    summed and per word."""
    block = TextBlock(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    starts, ends, rows = block.runs(_LETTER[block.data])
    result = np.zeros((len(block), EVIDENCE))
    if not len(rows):
        return result
    _, one, same = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
    padded = TextBlock(pc.binary_join_element_wise(
        pa.scalar(_OPEN, pa.large_string()), take_spans(block.data, starts[one], ends[one]), pa.scalar(_CLOSE, pa.large_string()), pa.scalar("", pa.large_string())))
    edges = np.append(np.flatnonzero((padded.data & 0xC0) != 0x80), len(padded.data))
    bounds = np.searchsorted(edges, padded.offsets)
    counts = np.diff(bounds) - ORDER + 1
    of = np.repeat(np.arange(len(one)), counts)
    at = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[of]
    ratio = grams.look_up(padded.hashes(edges[at], edges[at + ORDER]))
    unseen = np.flatnonzero(np.isnan(ratio))
    ratio[unseen] = np.nan_to_num(contexts.look_up(padded.hashes(edges[at[unseen]], edges[at[unseen] + ORDER - 1])))
    word_ratio, word_size = np.bincount(of, ratio, len(one))[same], counts[same]
    result[:, 0] = np.bincount(rows, word_ratio, len(block)) / np.maximum(np.bincount(rows, word_size, len(block)), 1)
    np.maximum.at(result[:, 1], rows, word_ratio)
    result[:, 2] = np.log1p(np.bincount(rows, np.maximum(word_ratio - 4, 0), len(block)))
    result[:, 3] = np.sqrt(np.bincount(rows, np.maximum(word_ratio - 1, 0), len(block)) / (np.bincount(rows, minlength=len(block)) + 10))
    return result


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression on standardised features, by Newton steps; returns weights for raw ones."""
    if not len(toxic) or toxic.min() == toxic.max():
        return np.array([-4.0, 0.0, 0.0, 2.0, 0.0])
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weight = np.where(toxic == 1, TOXIC_WEIGHT, 1.0)
    w, penalty = np.zeros(EVIDENCE + 1), np.diag([1e-6] + [1.0] * EVIDENCE)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (p - toxic)) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return np.concatenate([[w[0] - (w[1:] * mean / scale).sum()], w[1:] / scale])


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn the model from ``docs`` and the rows of ``labels`` (ids with label 1 toxic or 0 ordinary).

    The shared backoff counts cover every text of ``docs``.  The class counts
    come from at most ``max_labelled`` labelled ids, picked by hash, which bounds
    the one table that is broadcast; a quarter of them only calibrates the score.
    Null labels and ids are ignored; an id labelled twice counts as toxic if any
    of its labels says so.  Without labels every text scores low.
    """
    known = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).alias("_toxic"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    for_scale = F.pmod(F.xxhash64("_id", F.lit("calibration")), F.lit(1000)) < 1000 * CALIBRATION_SHARE
    known = stored(known.withColumn("_scale", for_scale))
    grams = stored(_gram_counts(docs, known.where("not _scale").select("_id", "_toxic"), doc_id, text))
    seen, contexts = (_table(ratios) for ratios in _log_ratios(grams))
    held = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
            .join(F.broadcast(known.where("_scale").select("_id", "_toxic")), "_id"))
    rows = _with_evidence(held, "_text", seen, contexts, ["_toxic"]).toArrow()
    features = np.column_stack([rows[f"_evidence_{i}"].to_numpy() for i in range(EVIDENCE)])
    return ToxicityModel(seen, contexts, _calibrate(features, rows["_toxic"].to_numpy()))


def _with_evidence(docs: DataFrame, text: str, grams: Ratios, contexts: Ratios, keep: Sequence[str] | None) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast((grams, contexts))
    return map_texts(docs, [text], lambda texts: [pa.array(x) for x in _evidence(texts, *tables.value).T],
                     [StructField(f"_evidence_{i}", DoubleType()) for i in range(EVIDENCE)], keep)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from a score of 0.7) to each row.

    Both models read the whole lower-cased text; their log-likelihoods are
    compared per character, for the text and for its most telling words.  Null
    and empty texts give no evidence and get the score of an empty text.
    """
    evidence = [f"_evidence_{i}" for i in range(EVIDENCE)]
    logit = F.lit(float(model.weights[0]))
    for name, weight in zip(evidence, model.weights[1:], strict=True):
        logit = logit + F.col(name) * float(weight)
    scored = _with_evidence(docs, text, model.grams, model.contexts, keep).withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")).drop(*evidence)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are kept for evaluation: a third, by checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from the labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return (score_toxicity(docs, fit_toxicity(docs, labels), keep=["doc_id"])
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))
