"""What each filter of a cleaning job removes, alone and after the others, for every order they can run in.

The filters that a document fails form a mask.  Each mask stands for one wide
integer with a 64-bit field per step of every order: 1 where that step removes
the document.  Adding up these integers adds all fields at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.functions.components import stored

FIELD = 64         # bits per count: no number of documents overflows into the next field
MIN_WORDS = 200
MIN_DISTINCT = 50  # percent of words
MAX_CAPITALS = 2   # percent of characters
SYMBOLS = "[#$%&*|]"
SPACES = " \t\n\x0b\f\r"


@lru_cache(maxsize=4)
def _outcomes(filters: int) -> list[int]:
    """The wide integer of every mask: a field per order and step, then one that counts the document itself."""
    orders = list(permutations(range(filters)))
    wide = []
    for mask in range(1 << filters):
        total = 1 << FIELD * filters * len(orders)
        if mask:
            for at, order in enumerate(orders):
                step = next(i for i, which in enumerate(order) if mask >> which & 1)
                total += 1 << FIELD * (at * filters + step)
        wide.append(total)
    return wide


def _fields(wide: int, filters: int) -> tuple[np.ndarray, int]:
    """Documents removed per order and step, and the number of all documents."""
    steps = filters * len(list(permutations(range(filters))))
    held = np.frombuffer(wide.to_bytes((steps + 1) * FIELD // 8, "little"), np.int64)
    return held[:-1].reshape(-1, filters), int(held[-1])


def audit_filters(flags: DataFrame, filters: Sequence[str], part: str, marks: Sequence[str] = ()) -> DataFrame:
    """One row per ``part``, order of the filters and step in it, with counts of documents.

    ``flags`` has one row per document; of its boolean columns, ``filters`` (up
    to six, named by one letter each) say which filters it fails and ``marks``
    which properties it has.  Null counts as false, a null part as empty.
    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail no
    other filter; ``<mark>_lost`` counts the removed ones with that mark;
    ``shapley`` is what the step's filter removes, summed over all orders.  A
    part without failures has zeros; an empty table gives no rows.

    Equal rows are counted before they are shuffled, so a part adds up at most
    ``2 ** (filters + marks)`` multiples of wide integers, however many documents it has.
    """
    count, size = len(filters), 1 << len(filters)
    held = [F.coalesce(F.col(f"`{name}`"), F.lit(False)) for name in [*filters, *marks]]
    mask = sum((flag.cast("int") * (1 << at) for at, flag in enumerate(held)), F.lit(0))
    counted = flags.groupBy(F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(F.count(F.lit(1)).alias("n"))
    orders = list(permutations(range(count)))
    numbers = ("kept", "removed", "redundant", "unique_fails", *(f"{mark}_lost" for mark in marks), "shapley")

    def add_up(table: pa.Table) -> pa.Table:
        wide = [0] * (len(marks) + 1)
        for mask, n in zip(table["mask"].to_pylist(), table["n"].to_pylist(), strict=True):
            outcome = n * _outcomes(count)[mask % size]
            wide[0] += outcome
            for at in range(len(marks)):
                wide[at + 1] += outcome * (mask >> count + at & 1)
        removed, total = _fields(wide[0], count)
        order = np.array(orders)
        by_filter = np.argsort(order, axis=1)  # step at which each filter runs
        per_filter = np.take_along_axis(removed, by_filter, axis=1)
        fails = np.array([per_filter[by_filter[:, f] == 0, f][0] for f in range(count)])
        only = np.array([per_filter[by_filter[:, f] == count - 1, f][0] for f in range(count)])
        columns = {"kept": total - np.cumsum(removed, axis=1), "removed": removed, "redundant": fails[order] - removed, "unique_fails": only[order],
                   **{f"{mark}_lost": _fields(wide[at + 1], count)[0] for at, mark in enumerate(marks)}, "shapley": per_filter.sum(0)[order]}
        rows = removed.size
        return pa.table({"part": [table["part"][0].as_py()] * rows, "filter_order": ["".join(filters[f] for f in o) for o in orders for _ in o],
                         "step": pa.array(np.tile(np.arange(1, count + 1), len(orders)), pa.int32()), **{name: columns[name].ravel() for name in numbers}})

    return counted.groupBy("part").applyInArrow(add_up, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in numbers))


def text_faults(text: Column | str) -> dict[str, Column]:
    """Four conditions under which a text fails: few words, few different words, many capitals, markup symbols."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed != "", F.split(trimmed, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))
    return {"A": F.size(words) < MIN_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS * F.length(text),
            "D": text.rlike(SYMBOLS)}


def with_repeats(docs: DataFrame, doc_id: str, digest: str, name: str) -> DataFrame:
    """Append ``name``: whether a smaller id has the same ``digest``; false without an id.

    The smallest id of each digest is joined back by id, so a text with many copies is spread over all tasks.
    """
    first = (docs.where(F.col(doc_id).isNotNull()).groupBy(digest).agg(F.min(doc_id).alias(doc_id)).withColumn("_first", F.lit(True)))
    joined = docs.join(first, [doc_id, digest], "left")
    return joined.withColumn(name, F.col(doc_id).isNotNull() & F.col("_first").isNull()).drop("_first")


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters over the stored documents, audited per source: those of :func:`text_faults` and E, repeated texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    faults = text_faults("text")
    flags = stored(docs.select("doc_id", "source", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), *(fault.alias(name) for name, fault in faults.items())))
    labels = (spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    marked = with_repeats(flags, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return audit_filters(marked, "ABCDE", "source", ["good", "toxic"])
