"""Mix sources to target weights by systematic sampling over each source's documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duet.functions.components import stored
from duet.llm.boxed_rows import boxed, unboxed

WEIGHTS = (1.0, 2.0, 3.0)  # given to the sources in turn, in code point order, null last
MAX_COPIES = 3.0           # a source supplies at most this many times its own size

_STEPS = 32    # size classes per doubling: documents of one class differ by about 2%
_SPLITS = 64   # parts per size class, so that a source with most rows is numbered by many tasks


def word_count(text: Column | str) -> Column:
    """Number of runs without white space (blank, tab to carriage return); 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x09-\\x0D ]+", " "))
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "))) + 1).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES) -> DataFrame:
    """Target size per source from a table with one row ``(source, source_size)`` per source.

    Sources share the total by weight; one whose share would exceed
    ``max_copies`` times its size stops there and the others share the rest.
    The sources that stop are the first ones by size over weight, so one running
    sum over the sources finds them.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(position - 1, F.lit(len(weights))) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * max_copies))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everyone = by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier, later = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(later)  # size per weight if every source from here on is below its cap
    opened = ranked.withColumn("level", F.when(F.col("cap") / F.col("weight") >= level, level))
    # The first source that is not stopped sets the level for all after it.
    return (opened.withColumn("level", F.first("level", ignorenulls=True).over(everyone))
            .select("source", "source_size", F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, size: str, **options: object) -> DataFrame:
    """Append ``source_size``, ``target`` and ``copies``: how often the mix takes each document.

    The options are those of :func:`take_mix`.  Input columns of these names are replaced.
    """
    return unboxed(_mixed(docs, F.col(size), **options), docs.columns, {name: F.col(name) for name in ("source_size", "target", "copies")})


def _mixed(docs: DataFrame, size: Column, source: str = "source", tie: Sequence[str] = ("doc_id",),
           weights: Sequence[float] = WEIGHTS, max_copies: float = MAX_COPIES, seed: int = 17) -> DataFrame:
    """The boxed rows of ``docs`` with ``source_size``, ``target`` and ``copies``.

    Every document of a source is expected target / source_size times.  These
    expectations are summed up along the source's documents, ordered by size and
    then by a hash of the ``tie`` columns; after adding one random offset per
    source, a document is taken once for each whole number its sum passes.
    Neighbours have nearly the same size, so the words taken miss the target by
    about the source's largest document at most.  Equal rows are interchangeable; a
    null source is a source of its own; a source of size 0 takes nothing.  The
    result depends on the rows and the seed only, not on their partitions.
    """
    ties = {f"tie_{at}": F.col(name) for at, name in enumerate(tie)}
    size_class = F.floor(F.log2(F.col("size") + 1) * _STEPS).cast("int")
    part = F.pmod(F.xxhash64(*ties, F.lit(seed)), F.lit(_SPLITS)).cast("int")
    rows = (boxed(docs, {"size": size, "_source": F.struct(F.col(source).alias("source")), **ties})
            .withColumn("_part", F.struct(size_class.alias("c"), part.alias("p"))))
    # Documents before each part of each source, from one small row per part.
    parts = rows.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_size"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(F.col("_source.source").alias("source")).agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sums, weights, max_copies).select(F.struct("source").alias("_source"), "source_size", "target")
    offsets = (parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(targets, "_source")
               .select("_source", "_part", "_before", "source_size", "target"))
    within = Window.partitionBy("_source", "_part").orderBy("size", F.xxhash64(*ties, F.lit(seed + 1)), *ties)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    place = F.col("_before") + F.col("_place")
    return (rows.withColumn("_place", F.row_number().over(within)).join(offsets, ["_source", "_part"])
            .withColumn("copies", F.floor(start + expected * place) - F.floor(start + expected * (place - 1)))
            .select("row", "source_size", "target", "copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each stored document, with its source's size and target."""
    docs = stored(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(docs, "size").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, text: str = "text", **options: object) -> DataFrame:
    """The mixed collection itself: each document once per copy the mix takes, columns as in ``docs``.

    ``source`` and ``tie`` name its columns for the source and for telling
    documents apart; ``weights``, ``max_copies`` and ``seed`` set the mix.
    Documents without words have no size and are taken like any other of their source.
    """
    mixed = _mixed(docs, word_count(text), **options).where("copies > 0")
    return unboxed(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs.columns)
