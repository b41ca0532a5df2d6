"""Small stored summaries of the funnel that can be added up later for any mix of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("month", "condtn", "gender")
COUNTS = ("participants", "interactions", "matches")

# log2 of the registers per distinct-count sketch: a standard error of about 0.8% in at most 16 KB.
SKETCH_SIZE = 14


def funnel_summaries(clean_with_condtn: DataFrame, waves_current: DataFrame) -> DataFrame:
    """One row per event month, event format and rater gender, with a sketch of each distinct count.

    Sketches of participants, meetings and matched meetings are built map-side,
    so only they are shuffled.  Events without a record, or without a date, fall
    under the month ``unknown``.
    """
    months = waves_current.select("wave", F.date_format("event_date", "yyyy-MM").alias("month"))
    meeting = F.xxhash64("wave", "lo", "hi")
    keys = [F.coalesce("month", F.lit("unknown")).alias("month"), *(F.col(c).cast("string").alias(c) for c in DIMENSIONS[1:])]
    return clean_with_condtn.join(months, "wave", "left").groupBy(*keys).agg(
        F.hll_sketch_agg("iid", SKETCH_SIZE).alias("participants"),
        F.hll_sketch_agg(meeting, SKETCH_SIZE).alias("interactions"),
        F.hll_sketch_agg(F.when(F.col("match") == 1, meeting), SKETCH_SIZE).alias("matches"))


def funnel_cube(summaries: DataFrame) -> DataFrame:
    """Distinct participants, meetings and matches for every mix of dimensions, from the summaries alone.

    ``all`` stands for any value of a dimension.  Sketches are merged, not
    counts added: whoever came in two months counts once under all months.
    """
    merged = summaries.cube(*DIMENSIONS).agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in COUNTS),
        *(F.grouping(d).alias(f"any_{d}") for d in DIMENSIONS))
    names = [F.when(F.col(f"any_{d}") == 1, "all").otherwise(F.col(d)).alias(d) for d in DIMENSIONS]
    return merged.select(*names, *COUNTS, (F.lit(100.0) * F.col("matches") / F.col("interactions")).alias("match_rate"))
