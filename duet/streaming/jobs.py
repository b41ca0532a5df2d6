"""Streaming jobs over arriving scorecards and follow-up surveys.

Each job takes in what has arrived since its last run, publishes its tables
(:mod:`duet.sources.versions`) below ``output_dir`` and stops.  Calling it again
with the same ``output_dir`` and ``checkpoint_dir`` resumes where it stopped.
There is no watermark: a card or correction counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duet.operators import curation, funnel
from duet.plans import inputs
from duet.plans.curation import curated_view, publish_quarantine
from duet.schemas import schema_of
from duet.session import fresh_dir
from duet.sources.tables import read_table_stream
from duet.sources.versions import publish
from duet.streaming.upsert import Resolve, fold_log, log_stream

# Card columns that clean encounters, and so the match figures, are made from.
ENCOUNTER_COLUMNS = ("card_id", "keyed_at", "iid", "pid", "wave", "gender", "dec", "dec_o", "age",
                     "attr3_1", "sinc3_1", "intel3_1", "fun3_1", "amb3_1")


def _keep_current(spark: SparkSession, tables_dir: str, table: str, resolve: Resolve, out: str, name: str,
                  checkpoint_dir: str | None, max_files_per_trigger: int | None, key: str,
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Take in new rows of ``table`` and return the resolved table kept as ``name`` below ``out``."""
    declared = schema_of(table)
    schema = StructType([declared[c] for c in columns or declared.names])
    stream = read_table_stream(spark, tables_dir, table, max_files_per_trigger).select(*schema.names)
    log_stream(stream, f"{out}/{name}_log", checkpoint_dir or f"{out}/_checkpoint")
    return fold_log(spark, f"{out}/{name}_log", f"{out}/{name}", schema, resolve, key)


def curate_scorecards_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             checkpoint_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the curated encounter table current while scorecards arrive.

    Re-sent copies fold into one row, and a correction replaces the earlier card
    of its ``wave, iid, pid`` even if that card was published before.  Writes
    the ``curated`` and ``quarantine`` tables of the batch job and returns the
    curated cards with the quarantine flag.
    """
    out = output_dir or fresh_dir(spark, "curate_scorecards_stream")
    curated = _keep_current(spark, tables_dir, "scorecards", curation.valid_cards, out, "curated", checkpoint_dir,
                            max_files_per_trigger, "wave")
    publish_quarantine(curated, out)
    return curated_view(curated)


def _encounters(spark: SparkSession, tables_dir: str, out: str, checkpoint_dir: str | None,
                max_files_per_trigger: int | None) -> DataFrame:
    return curation.clean_encounters(_keep_current(
        spark, tables_dir, "scorecards", curation.valid_cards, out, "cards", checkpoint_dir, max_files_per_trigger,
        "wave", ENCOUNTER_COLUMNS))


def match_kpis_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Headline match counts kept current while scorecards arrive; writes the ``metrics`` row."""
    out = output_dir or fresh_dir(spark, "match_kpis_stream")
    clean = _encounters(spark, tables_dir, out, checkpoint_dir, max_files_per_trigger)
    return publish(funnel.match_kpis(clean), f"{out}/metrics")


def stream_wave_funnel(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The per-event funnel kept current while scorecards arrive; writes ``funnel``, one row per event."""
    out = output_dir or fresh_dir(spark, "stream_wave_funnel")
    clean = _encounters(spark, tables_dir, out, checkpoint_dir, max_files_per_trigger)
    return publish(funnel.wave_funnel(clean, inputs.waves_current(spark, tables_dir)), f"{out}/funnel")


def latest_followups_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            checkpoint_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each participant's latest follow-up answer current as responses arrive late and twice."""
    out = output_dir or fresh_dir(spark, "latest_followups_stream")
    latest = _keep_current(spark, tables_dir, "followups", curation.latest_followups, out, "followups",
                           checkpoint_dir, max_files_per_trigger, "iid")
    return latest.select("iid", *[c for c in latest.columns if c != "iid"])
