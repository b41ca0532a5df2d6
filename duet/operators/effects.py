"""Separates how people rate from how they are rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.functions.components import laid_out
from duet.functions.ranking import with_position
from duet.session import materialize


# People per cell.  Those who met the same people stand next to each other, mostly in one cell.
CELL = 64


def numbered(people: DataFrame, person: str, name: str) -> DataFrame:
    """``people`` with numbers from 0, ordered by ``met``, so that those who met the same people get close numbers."""
    return materialize(with_position(people, [F.col("met"), F.col(person)], name).drop("met"))


def by_cell(values: DataFrame, number: str, value: str, cell: str) -> DataFrame:
    """One row per cell with the array ``value`` of its people's values, in order of their numbers."""
    pairs = F.array_sort(F.collect_list(F.struct(number, value)))
    return values.groupBy(F.floor(F.col(number) / CELL).alias(cell)).agg(pairs[value].alias(value))


def own(values: str, number: str):
    """A person's value from the array of their cell."""
    return F.get(values, (F.col(number) % CELL).cast("int"))


def rating_effects(cards: DataFrame, rater: str = "iid", rated: str = "pid", score: str = "attr",
                   tolerance: float = 1e-9, max_rounds: int = 1_000) -> DataFrame:
    """Per person, how generous they rate and how appealing others find them, whoever they happened to meet.

    Generosity ``g`` and appeal ``r`` minimise the sum over cards of ``(score -
    mean - g(rater) - r(rated))^2`` plus the sum of all ``g^2`` and ``r^2``.
    Cards without a score or partner, and those about the rater, are left out.

    For given generosities the best appeals are plain means, so only the
    generosities are searched for, by conjugate gradients.  A round is two joins
    of the card pairs with one number per person; the driver sees sums only.  It
    ends when no generosity is further than ``tolerance`` from the value that its
    own cards call for, and raises RuntimeError if ``max_rounds`` do not suffice.

    The pairs stay in place, laid out by small cells of people who met the same
    others.  Most of what a person gets in a round is so added up before it moves.
    """
    used = materialize(cards.where(F.col(rater).isNotNull() & F.col(rated).isNotNull() & F.col(score).isNotNull() & (F.col(rated) != F.col(rater)))
                       .select(F.col(rater).alias("i"), F.col(rated).alias("j"), F.col(score).cast("double").alias("score")))
    mean = F.lit(used.agg(F.avg("score")).first()[0]).cast("double")
    pairs = used.groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score") - mean).alias("above"))
    raters = numbered(pairs.groupBy("i").agg(F.min("j").alias("met")), "i", "from")
    others = numbered(pairs.groupBy("j").agg(F.min("i").alias("met"), F.sum("n").alias("received"), F.sum("above").alias("got")), "j", "to")
    by_rater = laid_out(pairs.join(raters, "i").join(others, "j").select(
        "from", "to", "n", "above", "got", (F.col("n") / (F.col("received") + 1)).alias("share"), F.floor(F.col("from") / CELL).alias("rater_cell"),
        F.floor(F.col("to") / CELL).alias("rated_cell")), "rater_cell")
    by_rated = laid_out(by_rater.select("from", "to", "share", "rated_cell"), "rated_cell")

    # What the appeals leave unexplained of each rater's cards, if nobody were generous.
    state = by_rater.groupBy("from").agg(F.sum("n").alias("given"), F.sum(F.col("above") - F.col("share") * F.col("got")).alias("left"))
    state = state.select("from", "given", F.lit(0.0).alias("g"), "left", (F.col("left") / (F.col("given") + 1)).alias("step"))
    for _ in range(max_rounds):
        passed = by_rater.join(by_cell(state, "from", "step", "rater_cell"), "rater_cell").groupBy("to").agg(
            F.sum(F.col("n") * own("step", "from")).alias("passed"))
        back = by_rated.join(by_cell(passed, "to", "passed", "rated_cell"), "rated_cell").groupBy("from").agg(
            F.sum(F.col("share") * own("passed", "to")).alias("back"))
        state = materialize(state.join(back, "from").withColumn("moved", (F.col("given") + 1) * F.col("step") - F.col("back")).drop("back"))
        weight = F.col("given") + 1
        sums = state.agg(F.max(F.abs("left") / weight).alias("worst"), F.sum(F.col("left") ** 2 / weight).alias("old"),
                         F.sum(F.col("step") * F.col("moved")).alias("bend"), F.sum(F.col("left") * F.col("moved") / weight).alias("cross"),
                         F.sum(F.col("moved") ** 2 / weight).alias("square")).first()
        if sums.worst is None or sums.worst <= tolerance:
            break
        size = sums.old / sums.bend
        kept = max(sums.old - 2 * size * sums.cross + size * size * sums.square, 0.0) / sums.old
        left = F.col("left") - size * F.col("moved")
        state = state.select("from", "given", (F.col("g") + size * F.col("step")).alias("g"), left.alias("left"), (left / weight + kept * F.col("step")).alias("step"))
    else:
        raise RuntimeError(f"rating effects still move after {max_rounds} rounds")

    expected = by_rater.join(by_cell(state, "from", "g", "rater_cell"), "rater_cell").groupBy("to").agg(
        F.sum(F.col("n") * own("g", "from")).alias("expected"))
    appeal = others.join(expected, "to").select(F.col("j").alias("person"), "received", ((F.col("got") - F.col("expected")) / (F.col("received") + 1)).alias("r"))
    people = raters.withColumnRenamed("i", "person").join(state.select("from", "given", "g"), "from").join(appeal, "person", "full")
    return people.select(F.col("person").alias(rater), *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("given", "received")),
                         F.coalesce("g", F.lit(0.0)).alias("generosity"), F.coalesce("r", F.lit(0.0)).alias("appeal"))
