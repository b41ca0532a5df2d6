"""Comparison of chosen groups of encounters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duet.functions.components import stored
from duet.functions.expressions import coerce_numeric, mutual_match
from duet.operators.prepare import cast_strict, conform_columns, in_cohort, select_available

WHOLE = {"iid": "bigint", "pid": "bigint", "wave": "bigint", "gender": "int", "dec": "int", "dec_o": "int"}

# Named groups, each by the column values that all must hold.
COHORTS = {"men": {"gender": 1}, "women": {"gender": 0}, "matched": {"match": 1},
           "men_turned_down": {"gender": 1, "dec": 1, "dec_o": 0}, "women_turned_down": {"gender": 0, "dec": 1, "dec_o": 0}}


def compare_cohorts(export: DataFrame, cohorts: Mapping[str, Mapping[str, object]] = COHORTS) -> DataFrame:
    """Encounters, people, meetings, yes rate and mean liking of each cohort; cohorts may overlap.

    The export may hold numbers as text.  Cards without a decision of both sides
    or without a partner are left out; ids, decisions, waves and genders must be
    numbers, or the query fails and names the column.  ``match`` is taken from the
    two decisions.  An export without ``like`` gives null means.
    """
    named = {name for conditions in cohorts.values() for name in conditions} - {"match"}
    rows = conform_columns(select_available(export, list(dict.fromkeys([*WHOLE, "like", *sorted(named)]))), required=["like"])
    complete = F.expr(" and ".join(f"{c} is not null" for c in ("dec", "dec_o", "iid", "pid")))
    # Incomplete rows get nulls.  Storing the values checks each column, also those that no cohort needs, and reads their
    # text once: otherwise it would be parsed again in every condition.
    typed = stored(cast_strict(rows, WHOLE, complete)).where(" and ".join(f"{c} is not null" for c in WHOLE)).withColumn("match", mutual_match())
    flags = [f"in_{k}" for k in range(len(cohorts))]
    rows = typed.select("iid", "wave", F.least("iid", "pid").alias("lo"), F.greatest("iid", "pid").alias("hi"), "dec", coerce_numeric("like").alias("like"),
                        *(in_cohort(conditions).alias(flag) for flag, conditions in zip(flags, cohorts.values())))

    # People and meetings are marked with their cohorts once each, instead of once more for every cohort and count.
    def distinct(name: str, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.bool_or(flag).alias(flag) for flag in flags)).agg(F.array(*(F.count_if(flag) for flag in flags)).alias(name))

    sums = rows.agg(F.array(*(F.struct(F.count_if(flag).alias("encounters"), F.avg(F.when(F.col(flag), F.col("dec"))).alias("yes"),
                                       F.avg(F.when(F.col(flag), F.col("like"))).alias("mean_like")) for flag in flags)).alias("sums"))
    names = F.array(*(F.lit(name) for name in cohorts)).alias("names")
    found = sums.crossJoin(distinct("people", "iid")).crossJoin(distinct("meetings", "wave", "lo", "hi")).select(
        F.inline(F.arrays_zip(names, "sums", "people", "meetings")))
    return found.select(F.col("names").alias("cohort"), "sums.encounters", "people", "meetings",
                        F.coalesce(100 * F.col("sums.yes"), F.lit(0.0)).alias("yes_rate"), "sums.mean_like")
