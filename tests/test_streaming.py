"""Streaming jobs: final tables equal the batch results, across restarts and re-sent input."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duet.operators import curation_sql, funnel_sql
from duet.plans import curation
from duet.schemas import schema_of
from duet.sources.versions import read_current
from duet.streaming import jobs
from oracle import assert_same, duck


def _split(src_dir, table, dst, parts):
    """Write ``table`` as ``parts`` files in shuffled row order: arrival order differs from keying order."""
    os.makedirs(dst, exist_ok=True)
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    import numpy as np
    order = np.random.default_rng(7).permutation(t.num_rows)
    t = t.take(order)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dst}/part-{i:03d}.parquet")
    return t


@pytest.fixture()
def arrivals(tmp_path, sf0001):
    """Stored cards arriving in four files, the first file twice (a re-sent delivery)."""
    src = tmp_path / "incoming"
    _split(sf0001, "scorecards", str(src / "scorecards.parquet"), 4)
    _split(sf0001, "followups", str(src / "followups.parquet"), 3)
    shutil.copy(src / "scorecards.parquet" / "part-000.parquet", src / "scorecards.parquet" / "part-900.parquet")
    return src


def test_curated_stream_equals_batch(spark, sf0001, arrivals, tmp_path):
    got = jobs.curate_scorecards_stream(spark, str(arrivals), str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same(got, duck(sf0001, curation_sql.CURATED_CARDS_SQL))


def test_curated_stream_restart(spark, sf0001, tmp_path):
    src = tmp_path / "in" / "scorecards.parquet"
    t = _split(sf0001, "scorecards", str(tmp_path / "all"), 4)
    os.makedirs(src)
    for i in range(2):
        shutil.copy(tmp_path / "all" / f"part-{i:03d}.parquet", src / f"part-{i:03d}.parquet")
    out = str(tmp_path / "out")
    jobs.curate_scorecards_stream(spark, str(tmp_path / "in"), out, max_files_per_trigger=1)
    for i in range(2, 4):
        shutil.copy(tmp_path / "all" / f"part-{i:03d}.parquet", src / f"part-{i:03d}.parquet")
    got = jobs.curate_scorecards_stream(spark, str(tmp_path / "in"), out, max_files_per_trigger=1)
    assert_same(got, duck(sf0001, curation_sql.CURATED_CARDS_SQL))


def test_kpi_stream_equals_batch(spark, sf0001, arrivals, tmp_path):
    got = jobs.match_kpis_stream(spark, str(arrivals), str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same(got, duck(sf0001, funnel_sql.MATCH_KPIS_SQL))


def test_followups_stream_equals_batch(spark, sf0001, arrivals, tmp_path):
    got = jobs.latest_followups_stream(spark, str(arrivals), str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same(got, duck(sf0001, curation_sql.LATEST_FOLLOWUPS_SQL))


def test_kpi_stream_restart(spark, sf0001, tmp_path):
    src = tmp_path / "in" / "scorecards.parquet"
    _split(sf0001, "scorecards", str(tmp_path / "all"), 5)
    os.makedirs(src)
    out = str(tmp_path / "out")
    for upto in (2, 5):
        for i in range(upto):
            shutil.copy(tmp_path / "all" / f"part-{i:03d}.parquet", src / f"part-{i:03d}.parquet")
        got = jobs.match_kpis_stream(spark, str(tmp_path / "in"), out, max_files_per_trigger=1)
    assert_same(got, duck(sf0001, funnel_sql.MATCH_KPIS_SQL))


def test_wave_funnel_stream_equals_batch(spark, sf0001, arrivals, tmp_path):
    shutil.copy(f"{sf0001}/waves.parquet", arrivals / "waves.parquet")
    got = jobs.stream_wave_funnel(spark, str(arrivals), str(tmp_path / "out"), max_files_per_trigger=2)
    assert_same(got, duck(sf0001, funnel_sql.WAVE_FUNNEL_SQL))


def test_stored_tables_equal_batch_after_replay(spark, sf0001, arrivals, tmp_path):
    """The tables on disk are those of the batch job, also when the last micro-batch is handled again."""
    streamed, batch = str(tmp_path / "streamed"), str(tmp_path / "batch")
    # A made-up card with an impossible rating, so that the quarantine holds something.
    odd = pq.read_table(arrivals / "scorecards.parquet" / "part-000.parquet").slice(0, 1)
    for name, value in (("card_id", -1), ("attr", 99.0), ("pid", None)):
        at = odd.schema.get_field_index(name)
        odd = odd.set_column(at, odd.schema.field(at), pa.array([value], odd.schema.field(at).type))
    pq.write_table(odd, arrivals / "scorecards.parquet" / "part-950.parquet")
    curation.curate_scorecards(spark, str(arrivals), batch)
    for _ in range(2):
        jobs.curate_scorecards_stream(spark, str(arrivals), streamed, max_files_per_trigger=1)
        for table in ("curated", "quarantine"):
            want = read_current(spark, f"{batch}/{table}", schema_of("scorecards"))
            assert want.count() > 0
            assert_same(read_current(spark, f"{streamed}/{table}", schema_of("scorecards")), want.toPandas())
        commits = tmp_path / "streamed" / "_checkpoint" / "commits"
        last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
        (commits / f".{last.name}.crc").unlink()
        last.unlink()  # as if the run had stopped before it noted the batch as done


def test_one_new_card_rewrites_one_bucket(spark, sf0001, tmp_path):
    """A made-up correction arrives alone: only its event's bucket is written again, and the table equals the batch job's."""
    folder, out = tmp_path / "in", tmp_path / "out"
    cards = _split(sf0001, "scorecards", str(folder / "scorecards.parquet"), 1)
    jobs.curate_scorecards_stream(spark, str(folder), str(out))
    before = set((out / "curated").glob("version-*/bucket=*"))
    row = cards.slice(0, 1)
    changed = {"card_id": 10 ** 15, "keyed_at": row["keyed_at"][0].as_py().replace(year=2099), "attr": 1.5}
    for name, value in changed.items():
        at = row.schema.get_field_index(name)
        row = row.set_column(at, row.schema.field(at), pa.array([value], row.schema.field(at).type))
    pq.write_table(row, folder / "scorecards.parquet" / "part-100.parquet")
    got = jobs.curate_scorecards_stream(spark, str(folder), str(out))
    assert len(before) > 1 and len(set((out / "curated").glob("version-*/bucket=*")) - before) == 1
    want = curation.curate_scorecards(spark, str(folder), str(tmp_path / "batch"))
    assert_same(got, want.toPandas())


def test_batches_are_logged_as_they_come(spark, arrivals, tmp_path):
    """Re-sent cards are dropped when batches are folded into the table, not by a shuffle of each batch before."""
    jobs.curate_scorecards_stream(spark, str(arrivals), str(tmp_path / "out"))
    arrived = spark.read.parquet(str(arrivals / "scorecards.parquet"))
    logged = spark.read.parquet(str(tmp_path / "out" / "curated_log" / "batch-*"))
    assert logged.count() == arrived.count() > arrived.select("card_id").distinct().count()
