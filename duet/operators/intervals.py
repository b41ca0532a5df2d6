"""Match rates with intervals that treat each event as one observation."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duet.functions.expressions import uniform
from duet.session import materialize

FORMATS = {1: "limited", 2: "extensive"}
DRAWS = 2_000  # puts 2.5% of endless draws below a bound to within 0.4 points


def poisson_of_mean_one(draw: Column) -> Column:
    """The number of events that a uniform draw on [0, 1) stands for."""
    reached = [math.exp(-1) * sum(1 / math.factorial(i) for i in range(k + 1)) for k in range(18)]
    return sum(((draw >= limit).cast("int") for limit in reached), F.lit(0))


def match_rate_intervals(clean: DataFrame, draws: int = DRAWS, seed: int = 42) -> DataFrame:
    """Match rate of all, limited and extensive choice events and the gap between the formats, each with a 95% interval.

    ``clean`` rows carry ``condtn``.  Every event counts a random number of times,
    with mean 1 and as a whole, so people who meet at one event may resemble each
    other.  An event's numbers come from a hash of its wave, so the same input
    gives the same rows and all scopes see the same draw.  Cards are reduced to
    one row per event before anything is drawn.  Rates without interactions are
    null, and so are their intervals.
    """
    scopes = F.explode(F.array_compact(F.array(F.lit("all"), *(F.when(F.col("condtn") == code, F.lit(name)) for code, name in FORMATS.items()))))
    pairs = clean.select(scopes.alias("scope"), "wave", "lo", "hi", "match").groupBy("scope", "wave", "lo", "hi").agg(F.max("match").alias("match"))
    events = materialize(pairs.groupBy("scope", "wave").agg(F.count(F.lit(1)).alias("n"), F.sum("match").alias("m")))

    def rates(rows: DataFrame, *keys: str) -> DataFrame:
        """The rate of each scope and of the gap, side by side, per key."""
        def rate(scope: str) -> Column:
            held = F.col("scope") == scope
            return F.try_divide(100.0 * F.sum(F.when(held, F.col("m"))), F.sum(F.when(held, F.col("n"))))
        limited, extensive = (rate(name) for name in FORMATS.values())
        return rows.groupBy(*keys).agg(rate("all").alias("all"), limited.alias("limited"), extensive.alias("extensive"), (extensive - limited).alias("gap"))

    drawn = events.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    times = poisson_of_mean_one(uniform(seed, "events", "wave", "draw"))
    drawn = rates(drawn.withColumn("times", times).where("times > 0").select("draw", "scope", (F.col("times") * F.col("n")).alias("n"), (F.col("times") * F.col("m")).alias("m")), "draw")
    names = {"all": ["all"], **{name: [name] for name in FORMATS.values()}, "gap": list(FORMATS.values())}
    bounds = drawn.agg(*(F.percentile(name, F.array(F.lit(0.025), F.lit(0.975))).alias(name) for name in names)).first()
    counts = events.agg(*(F.count_distinct(F.when(F.col("scope").isin(*of), F.col("wave"))).alias(name) for name, of in names.items())).first()
    found = rates(events).first()
    rows = [(name, counts[name], found[name], *(bounds[name] if found[name] is not None else (None, None))) for name in names]
    return clean.sparkSession.createDataFrame(rows, "scope string, events bigint, rate double, low double, high double")
