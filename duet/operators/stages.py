"""Staged rating scores: per-card stage scores and their profiles across cards.

A *stage* is an ordered label (first impression, conversation, final), not a
time.  Which raw column feeds which stage is decided from column names when
the plan is built, so the same rule applies to any export layout.  Each
profile below is one aggregate over the cards followed by a ``stack`` into
long form: one scan, partial aggregation, no shuffle of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import row_mean
from duet.operators.prepare import resolve_label

# Attributes with staged scores, in report order.
BASES = ("attr", "fun", "intel", "like", "sinc", "amb")
# Stages that scores are built for, and the full checklist that includes the never-built Stage3.
STAGES = ("Stage1", "Stage2", "Final")
ALL_STAGES = ("Stage1", "Stage2", "Stage3", "Final")


def stage_of(name: str, base: str) -> str | None:
    """The stage a column feeds for ``base``, or None when the column is not about ``base``.

    Names are compared case-insensitively by prefix.  The first rule that
    applies wins: ending in ``1`` or containing ``1_`` is Stage1; ending in 2-5
    is Stage2; the bare base name is Final; anything else is Stage2.
    """
    low = name.lower()
    if not low.startswith(base):
        return None
    if low.endswith("1") or "1_" in low:
        return "Stage1"
    if low[-1:] in ("2", "3", "4", "5"):
        return "Stage2"
    if low == base:
        return "Final"
    return "Stage2"


def stage_columns(columns: Sequence[str], bases: Sequence[str] = BASES) -> dict[tuple[str, str], list[str]]:
    """``{(base, stage): [column, ...]}`` for every base and built stage, in input column order."""
    found = {(b, s): [] for b in bases for s in STAGES}
    for b in bases:
        for c in columns:
            stage = stage_of(c, b)
            if stage is not None:
                found[(b, stage)].append(c)
    return found


def score_name(base: str, stage: str) -> str:
    return f"{base}_{stage}"


def stage_scores(cards: DataFrame, bases: Sequence[str] = BASES,
                 keep: Sequence[str] = ("card_id", "iid", "pid", "match")) -> DataFrame:
    """``keep`` plus one score per base and stage: the row mean of that stage's columns.

    A stage without columns (e.g. like Stage1) is null on every row.
    """
    groups = stage_columns(cards.columns, bases)
    scores = [row_mean(groups[(b, s)]).alias(score_name(b, s)) for b in bases for s in STAGES]
    return cards.select(*keep, *scores)


def _long(wide: DataFrame, cells: Sequence[tuple[str, ...]], key_names: Sequence[str],
          value: str) -> DataFrame:
    """Stack one wide row into rows ``(*keys, value)``; ``cells`` are ``(*key values, wide column)``."""
    parts = []
    for cell in cells:
        *keys, col = cell
        parts.append(", ".join([*(f"'{k}'" for k in keys), f"`{col}`"]))
    expr = f"stack({len(cells)}, {', '.join(parts)}) AS ({', '.join([*key_names, value])})"
    return wide.selectExpr(expr)


def missing_rate_matrix(scores: DataFrame, bases: Sequence[str] = BASES,
                        stages: Sequence[str] = ALL_STAGES) -> DataFrame:
    """Share of null scores per attribute and stage; a stage with no column is 1.0."""
    aggs, cells = [], []
    for b in bases:
        for s in stages:
            name = score_name(b, s)
            alias = f"m_{name}"
            if name in scores.columns:
                aggs.append(F.avg(F.col(name).isNull().cast("double")).alias(alias))
            else:
                aggs.append(F.lit(1.0).alias(alias))
            cells.append((b, s, alias))
    return _long(scores.agg(*aggs), cells, ["attribute", "stage"], "missing_rate")


def stage_means(scores: DataFrame, bases: Sequence[str] = BASES) -> DataFrame:
    """Mean of the non-null scores of each attribute and stage."""
    aggs, cells = [], []
    for b in bases:
        for s in STAGES:
            aggs.append(F.avg(score_name(b, s)).alias(f"m_{b}_{s}"))
            cells.append((b, s, f"m_{b}_{s}"))
    return _long(scores.agg(*aggs), cells, ["attribute", "stage"], "mean")


def stage_means_by_outcome(scores: DataFrame, by: str = "match", levels: Sequence[int] = (0, 1),
                           bases: Sequence[str] = BASES) -> DataFrame:
    """Stage means for each outcome level; every level, attribute and stage present (null when empty)."""
    aggs, cells = [], []
    for lv in levels:
        for b in bases:
            for s in STAGES:
                alias = f"m{lv}_{b}_{s}"
                aggs.append(F.avg(F.when(F.col(by) == lv, F.col(score_name(b, s)))).alias(alias))
                cells.append((str(lv), b, s, alias))
    long = _long(scores.agg(*aggs), cells, [by, "attribute", "stage"], "mean")
    return long.withColumn(by, F.col(by).cast("int"))


def stage_means_by_label(export: DataFrame, labels: Sequence[str] = ("dec", "match"), bases: Sequence[str] = BASES) -> DataFrame:
    """Mean score of yes and no cards per attribute and stage, from whatever stage columns an export has.

    ``columns`` lists the columns that feed each score, in byte order.  The label
    is the first of ``labels`` that the export has, and 0 if it has none; cards
    whose label is null count on neither side.  Every attribute and stage is
    present, with nulls where no column feeds it.
    """
    groups = {cell: sorted(names, key=str.encode) for cell, names in stage_columns(export.columns, bases).items()}
    labelled = resolve_label(export, labels, name="_label")
    scores = labelled.select("_label", *(row_mean([f"`{c}`" for c in names]).alias(score_name(*cell)) for cell, names in groups.items()))
    means = scores.agg(*(F.avg(F.when(F.col("_label") == value, F.col(score_name(*cell)))).alias(f"{side}_{score_name(*cell)}")
                         for cell in groups for value, side in ((1, "yes"), (0, "no"))))
    rows = [F.struct(F.lit(b).alias("attribute"), F.lit(s).alias("stage"), F.array(*map(F.lit, names)).cast("array<string>").alias("columns"),
                     *(F.col(f"{side}_{score_name(b, s)}").alias(f"{side}_mean") for side in ("yes", "no"))) for (b, s), names in groups.items()]
    return means.select(F.inline(F.array(*rows)))


def attach_attribute(df: DataFrame, lookup: DataFrame, on: str = "iid") -> DataFrame:
    """Left join a lookup on ``on``, matching null keys too; a key with several lookup rows fans out."""
    right = lookup.withColumnRenamed(on, "_lk")
    joined = df.join(right, df[on].eqNullSafe(right["_lk"]), "left")
    return joined.drop("_lk")


def attach_gender(scores: DataFrame, cards: DataFrame) -> DataFrame:
    """Stage scores plus the rater's gender, from the distinct ``(iid, gender)`` pairs of ``cards``."""
    lookup = cards.select("iid", "gender").distinct()
    return attach_attribute(scores, lookup, "iid")


# Stage-to-stage shifts: name, later stage, earlier stage.
SHIFTS = (("d12", "Stage2", "Stage1"), ("df2", "Final", "Stage2"))


def stage_shifts(scores: DataFrame, bases: Sequence[str] = BASES) -> DataFrame:
    """Adds ``{b}_d12 = Stage2 - Stage1`` and ``{b}_df2 = Final - Stage2`` per row (null if either is null)."""
    return scores.withColumns({f"{b}_{name}": F.col(score_name(b, later)) - F.col(score_name(b, earlier))
                               for b in bases for name, later, earlier in SHIFTS})


def group_shift_gap(with_group: DataFrame, group: str = "gender", by: str = "match",
                    bases: Sequence[str] = BASES) -> DataFrame:
    """Mean shift of group 0 minus mean shift of group 1, per cohort, attribute and shift.

    Cohorts are ``all`` rows, ``match`` (``by`` = 1) and ``no_match`` (``by`` = 0).
    Shifts are row differences averaged, not differences of stage means.
    Each row is stacked into one value per attribute and shift, and one
    aggregate over those 12 groups takes the six cohort-by-group means; a
    fixed grid of the cells keeps every row present on empty input.
    """
    cells = [(b, name, later, earlier) for b in bases for name, later, earlier in SHIFTS]
    parts = ", ".join(f"'{b}', '{name}', `{score_name(b, later)}` - `{score_name(b, earlier)}`"
                      for b, name, later, earlier in cells)
    long = with_group.selectExpr(f"`{group}` AS _g", f"`{by}` AS _by",
                                 f"stack({len(cells)}, {parts}) AS (attribute, shift, d)")
    cohorts = (("all", F.lit(True)), ("match", F.col("_by") == 1), ("no_match", F.col("_by") == 0))
    means = long.groupBy("attribute", "shift").agg(
        *[(F.avg(F.when(cond & (F.col("_g") == 0), F.col("d")))
           - F.avg(F.when(cond & (F.col("_g") == 1), F.col("d")))).alias(name) for name, cond in cohorts])
    grid = with_group.sparkSession.createDataFrame([(b, name) for b, name, _, _ in cells], "attribute string, shift string")
    means = F.broadcast(grid).join(means, ["attribute", "shift"], "left")
    names = ", ".join(f"'{name}', `{name}`" for name, _ in cohorts)
    return means.selectExpr(f"stack({len(cohorts)}, {names}) AS (cohort, gap)", "attribute", "shift").select(
        "cohort", "attribute", "shift", "gap")


def stage_correlation(scores: DataFrame, bases: Sequence[str] = BASES,
                      stages: Sequence[str] = STAGES) -> DataFrame:
    """Pearson correlation between attributes within each stage, on rows where both are set.

    ``n`` counts those rows; ``r`` is null with fewer than two rows or a
    constant side.  Each card is stacked into one row per stage, and the
    ``regr_*`` aggregates, which skip rows with a null on either side, take all
    attribute pairs side by side; a fixed list of stages keeps every row
    present on empty input.
    """
    pairs = [(a, b) for i, a in enumerate(bases) for b in bases[i + 1:]]
    rows = ", ".join(f"'{s}', " + ", ".join(f"`{score_name(b, s)}`" for b in bases) for s in stages)
    names = ", ".join(f"`{b}`" for b in bases)
    aggs = []
    for a, b in pairs:
        spread = F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b))
        aggs += [F.regr_count(a, b).alias(f"n_{a}_{b}"), F.try_divide(F.regr_sxy(a, b), spread).alias(f"r_{a}_{b}")]
    per_stage = scores.selectExpr(f"stack({len(stages)}, {rows}) AS (stage, {names})").groupBy("stage").agg(*aggs)
    grid = scores.sparkSession.createDataFrame([(s,) for s in stages], "stage string")
    cells = ", ".join(f"'{a}', '{b}', `n_{a}_{b}`, `r_{a}_{b}`" for a, b in pairs)
    long = F.broadcast(grid).join(per_stage, "stage", "left").selectExpr(
        "stage", f"stack({len(pairs)}, {cells}) AS (attr_a, attr_b, n, r)")
    return long.select("stage", "attr_a", "attr_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                       F.when(F.col("n") >= 2, F.col("r")).alias("r"))


def stage_means_by_persona(scores: DataFrame, assigned: DataFrame, personas: Mapping[int, str],
                           bases: Sequence[str] = BASES) -> DataFrame:
    """Number and mean of the scores that each rater persona gives per attribute and stage.

    Raters without a cluster are left out; every persona, attribute and stage is present.
    """
    cells = [(b, s) for b in bases for s in STAGES]
    rated = scores.join(assigned.where(F.col("cluster").isNotNull()).select("iid", "cluster"), "iid")
    wide = rated.groupBy("cluster").agg(*[f(score_name(b, s)).alias(f"{name}_{b}_{s}") for b, s in cells
                                          for name, f in (("n", F.count), ("m", F.avg))])
    grid = scores.sparkSession.createDataFrame(list(personas.items()), "cluster int, name string")
    parts = ", ".join(f"'{b}', '{s}', coalesce(`n_{b}_{s}`, 0L), `m_{b}_{s}`" for b, s in cells)
    return F.broadcast(grid).join(wide, "cluster", "left").selectExpr(
        "cluster", "name", f"stack({len(cells)}, {parts}) AS (attribute, stage, n, mean)")
