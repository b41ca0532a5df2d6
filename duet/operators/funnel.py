"""Match funnel: meetings, matches, yes rates and decision breakdowns.

All metrics are conditional aggregates, so each is one scan with map-side
partial aggregation; only pair-level counts shuffle, on the pair key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.operators.curation import clean_encounters, valid_cards


def _rate(num: Column, den: Column, empty: float | None = 0.0) -> Column:
    """``100 * num / den``, or ``empty`` when the denominator is zero."""
    return F.when(den > 0, F.lit(100.0) * num / den).otherwise(F.lit(empty).cast("double"))


def _stack(df: DataFrame, key: str, key_type: str, value_cols: Sequence[tuple[str, str]],
           key_values: Sequence, names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per key value (``stack``), keeping zeros."""
    parts = []
    for kv, cols in zip(key_values, value_cols):
        lit = f"'{kv}'" if key_type == "string" else f"CAST({kv} AS {key_type})"
        parts.append(", ".join([lit, *cols]))
    expr = f"stack({len(key_values)}, {', '.join(parts)}) AS ({key}, {', '.join(names)})"
    return df.selectExpr(expr)


def pair_outcomes(clean: DataFrame, scope: Sequence[str] = ("wave",), extra: Sequence[str] = ()) -> DataFrame:
    """One row per distinct pair ``(*extra, *scope, lo, hi)`` with ``matched`` = any row has match 1.

    A pair counts once whether seen from one side or both.
    """
    return clean.groupBy(*extra, *scope, "lo", "hi").agg(F.max("match").alias("matched"))


def match_kpis(clean: DataFrame) -> DataFrame:
    """Interactions (distinct wave-scoped pairs), matches and match rate, as one row."""
    totals = pair_outcomes(clean).agg(F.count(F.lit(1)).alias("interactions"),
                                      F.count_if(F.col("matched") == 1).alias("matches"))
    return totals.select("interactions", "matches",
                         _rate(F.col("matches"), F.col("interactions")).alias("match_rate"))


def approx_match_kpis(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like :func:`match_kpis`, with HyperLogLog distinct counts instead of a pair shuffle.

    Each task builds a sketch of its pair keys (hashed to one long); only
    sketches move.  ``rsd = 0.01`` selects 2^14 registers, whose standard
    error of about 0.8% keeps the counts within 2% of the exact values in
    about 98% of runs.
    """
    pair = F.xxhash64("wave", "lo", "hi")
    totals = clean.agg(
        F.approx_count_distinct(pair, rsd).alias("interactions"),
        F.approx_count_distinct(F.when(F.col("match") == 1, pair), rsd).alias("matches"))
    return totals.select(F.col("interactions").cast("bigint"), F.col("matches").cast("bigint"),
                         _rate(F.col("matches"), F.col("interactions")).alias("match_rate"))


def yes_rate_by_gender(clean: DataFrame, levels: Sequence[int] = (0, 1)) -> DataFrame:
    """``100 * mean(dec)`` for each gender level, 0 for a level without rows; other levels ignored."""
    wide = clean.agg(*[F.avg(F.when(F.col("gender") == g, F.col("dec"))).alias(f"g{g}") for g in levels])
    rows = _stack(wide, "gender", "int", [[f"g{g}"] for g in levels], levels, ["mean_dec"])
    return rows.select("gender", F.coalesce(F.lit(100.0) * F.col("mean_dec"), F.lit(0.0)).alias("yes_rate"))


# The four cells of the man's decision (dec) against the woman's (dec_o), in report order.
OUTCOMES = (("both_yes", 1, 1), ("male_yes_female_no", 1, 0),
            ("female_yes_male_no", 0, 1), ("both_no", 0, 0))


def decision_counts(clean: DataFrame, side: Column | None = None) -> DataFrame:
    """One wide row of the four decision cells over the man's rows (each meeting once)."""
    side = (F.col("gender") == 1) if side is None else side
    rows = clean.where(side)
    return rows.agg(*[F.count_if((F.col("dec") == d) & (F.col("dec_o") == o)).alias(name)
                      for name, d, o in OUTCOMES])


def decision_breakdown(clean: DataFrame, side: Column | None = None) -> DataFrame:
    """The 2x2 table of decisions with each cell's share; shares are null when there are no rows."""
    names = [n for n, _, _ in OUTCOMES]
    wide = decision_counts(clean, side).withColumn("total", sum((F.col(n) for n in names), F.lit(0)))
    long = _stack(wide, "outcome", "string", [[n, "total"] for n in names], names, ["pairs", "total"])
    return long.select("outcome", "pairs",
                       F.try_divide(F.lit(100.0) * F.col("pairs"), F.col("total").cast("double")).alias("pct"))


# Decision-flow links: source, target and the cells whose counts flow along the link.
FLOW_LINKS = (
    ("All Interactions", "Male Yes", ("both_yes", "male_yes_female_no")),
    ("All Interactions", "Male No", ("female_yes_male_no", "both_no")),
    ("Male Yes", "Mutual Match", ("both_yes",)),
    ("Male Yes", "M Yes, F No", ("male_yes_female_no",)),
    ("Male No", "F Yes, M No", ("female_yes_male_no",)),
    ("Male No", "Both No", ("both_no",)),
)


def decision_flow(clean: DataFrame, side: Column | None = None) -> DataFrame:
    """The six links of the decision flow, zeros kept; flow into each middle node equals flow out."""
    wide = decision_counts(clean, side)
    parts = ", ".join(f"'{s}', '{t}', {' + '.join(cells)}" for s, t, cells in FLOW_LINKS)
    return wide.selectExpr(f"stack({len(FLOW_LINKS)}, {parts}) AS (source, target, value)")


def label_counts(df: DataFrame, label: str = "dec", levels: Sequence[int] = (1, 0),
                 name: str = "label") -> DataFrame:
    """Rows per label level, every level present; nulls count in none."""
    wide = df.agg(*[F.count_if(F.col(label) == lv).alias(f"n{lv}") for lv in levels])
    return _stack(wide, name, "int", [[f"n{lv}"] for lv in levels], levels, ["n"])


def funnel_by(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: interactions, matches, match rate, yes rate and per-gender yes rates.

    Pair counts come from one pair-level aggregate; rates from one row-level
    aggregate; both are keyed by ``keys`` and joined after aggregation, when
    each side has one row per group.
    """
    pairs = pair_outcomes(clean, extra=[k for k in keys if k != "wave"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("interactions"), F.count_if(F.col("matched") == 1).alias("matches"))
    rates = clean.groupBy(*keys).agg(
        F.count_distinct("iid").alias("participants"),
        (F.lit(100.0) * F.avg("dec")).alias("yes_rate"),
        (F.lit(100.0) * F.avg(F.when(F.col("gender") == 0, F.col("dec")))).alias("female_yes_rate"),
        (F.lit(100.0) * F.avg(F.when(F.col("gender") == 1, F.col("dec")))).alias("male_yes_rate"))
    return pairs.join(rates, list(keys)).withColumn(
        "match_rate", _rate(F.col("matches"), F.col("interactions")))


def wave_funnel(clean: DataFrame, waves_current: DataFrame) -> DataFrame:
    """Per wave: participants, interactions, matches, rates, with the event's date and format."""
    per_wave = funnel_by(clean, ["wave"])
    info = waves_current.select("wave", "event_date", "condtn")
    return per_wave.join(info, "wave", "left").select(
        "wave", "event_date", "condtn", "participants", "interactions", "matches", "match_rate",
        "female_yes_rate", "male_yes_rate")


def early_vs_final_funnel(cards: DataFrame, waves_current: DataFrame, days: int = 14) -> DataFrame:
    """Per wave, its match figures ``days`` days after the event began (00:00 UTC) beside the final ones.

    ``cards`` are raw scorecards.  The early figures are computed as if only the
    cards keyed before the cutoff existed, so a card corrected later counts with
    its old values.  Waves without a record, an event date or any figures have
    no row; a side without meetings shows zeros.
    """
    dated = waves_current.where(F.col("event_date").isNotNull()).select(
        "wave", F.timestamp_seconds((F.unix_date("event_date").cast("bigint") + days) * 86_400).alias("cutoff"))
    known = cards.join(dated, "wave")
    sides = []
    for side, rows in (("early", known.where(F.col("keyed_at") < F.col("cutoff"))), ("final", known)):
        pairs = pair_outcomes(clean_encounters(valid_cards(rows)))
        sides.append(pairs.groupBy("wave").agg(F.count(F.lit(1)).alias(f"{side}_interactions"),
                                               F.count_if(F.col("matched") == 1).alias(f"{side}_matches")))
    both = sides[0].join(sides[1], "wave", "full").na.fill(0)
    figures = [c for side in ("early", "final") for c in (
        F.col(f"{side}_interactions"), F.col(f"{side}_matches"),
        _rate(F.col(f"{side}_matches"), F.col(f"{side}_interactions")).alias(f"{side}_rate"))]
    return both.select("wave", *figures)


def condition_funnel(clean_with_condtn: DataFrame) -> DataFrame:
    """Match and yes rate under limited (1) versus extensive (2) choice events."""
    per = funnel_by(clean_with_condtn, ["condtn"])
    return per.select("condtn", "interactions", "matches", "match_rate", "yes_rate")


def monthly_match_trend(clean: DataFrame, waves_current: DataFrame) -> DataFrame:
    """Meetings, matches and match rate per calendar month of the event.

    Pairs are counted per wave first; only the per-wave totals meet the event
    dates, so the join sees one row per wave.
    """
    per_wave = pair_outcomes(clean).groupBy("wave").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_if(F.col("matched") == 1).alias("matches"))
    dated = per_wave.join(waves_current.select("wave", "event_date"), "wave")
    monthly = dated.groupBy(F.date_format("event_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("waves"), F.sum("interactions").alias("interactions"),
        F.sum("matches").alias("matches"))
    return monthly.select("month", "waves", "interactions", "matches",
                          _rate(F.col("matches"), F.col("interactions")).alias("match_rate"))


def field_yes_rates(clean_with_field: DataFrame, codebook: DataFrame) -> DataFrame:
    """Yes and match rate of raters by coded field of study, labelled from the codebook.

    The codebook is a fixed, small dimension and is broadcast; codes without a
    label, and missing codes, fall under ``unknown``.
    """
    labels = (codebook.where(F.col("code_set") == "field_cd")
              .groupBy("code").agg(F.min("label").alias("label")))
    rows = clean_with_field.join(F.broadcast(labels), clean_with_field["field_cd"] == labels["code"], "left")
    return rows.groupBy(F.coalesce(F.col("label"), F.lit("unknown")).alias("label")).agg(
        F.count_distinct("iid").alias("raters"), F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg("dec")).alias("yes_rate"),
        (F.lit(100.0) * F.avg("match")).alias("match_rate"))
