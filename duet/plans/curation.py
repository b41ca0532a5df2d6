"""Curation jobs: valid cards, the curated encounter table, the wave dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duet.operators import completion, curation
from duet.plans import inputs
from duet.session import fresh_dir, materialize
from duet.sources.tables import read_table
from duet.sources.versions import publish, read_current

CURATED_COLUMNS = ("card_id", "keyed_at", "wave", "iid", "pid", "dec", "dec_o", "match", "attr",
                   "in_quarantine")


def curated_view(curated: DataFrame) -> DataFrame:
    """The reported columns of curated cards, with the quarantine flag."""
    return curated.select(*CURATED_COLUMNS[:-1], curation.quarantine_flag().alias("in_quarantine"))


def publish_quarantine(curated: DataFrame, out: str) -> None:
    """Publish the curated cards with out-of-range values as ``quarantine`` below ``out``."""
    publish(curated.where(curation.quarantine_flag()), f"{out}/quarantine")


def curate_scorecards(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Curate raw scorecards into the encounter table.

    Reads with the declared schema, drops re-sent copies, keeps the latest
    correction per ``wave, iid, pid``, and publishes two tables below
    ``output_dir``: ``curated`` (all card columns, partitioned by wave) and
    ``quarantine`` (valid cards with out-of-range values, also kept in
    ``curated``).  Returns the curated cards read back from disk, so the
    curation runs once.  Running it twice, or on doubled input, gives the same rows.
    """
    out = output_dir or fresh_dir(spark, "curate_scorecards")
    curated = publish(curation.valid_cards(inputs.cards(spark, tables_dir), "wave"), f"{out}/curated", partition_by="wave")
    publish_quarantine(curated, out)
    return curated_view(curated)


def clean_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-complete encounter rows with recomputed match and node/pair keys."""
    return inputs.clean(spark, tables_dir)


def merge_waves(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Maintain the wave dimension: merge event-record versions into one current row per wave.

    The versions are merged into the ``waves`` table found below ``output_dir``,
    which keeps waves that are no longer sent; returns the merged table read back.
    """
    versions = read_table(spark, tables_dir, "waves")
    table = f"{output_dir or fresh_dir(spark, 'merge_waves')}/waves"
    return publish(curation.merge_waves(versions.unionByName(read_current(spark, table, versions.schema))), table)


def latest_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each participant's latest follow-up survey answer, all columns as stored."""
    fu = inputs.followups_latest(spark, tables_dir)
    return fu.select("iid", *[c for c in fu.columns if c != "iid"])


def rebuild_lost_cards(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scorecards completed so that every meeting has both sides.

    Cards whose partner cannot be told are written as ``unresolved`` below ``output_dir``.
    """
    answers = [c for a in completion.SHARED_ANSWERS for c in (a, f"{a}_o")]
    valid = inputs.valid(spark, tables_dir).select("card_id", "keyed_at", "wave", "iid", "pid", "id", "partner", *answers)
    cards = materialize(completion.find_partners(materialize(valid)))
    cards.where("pid is null").write.parquet(f"{output_dir or fresh_dir(spark, 'rebuild_lost_cards')}/unresolved")
    return completion.complete_cards(cards)
