"""Published tables: repeated runs on one folder, merging, and failed writes."""

from duet.operators import curation_sql
from duet.operators.curation import valid_cards
from duet.plans import curation
from duet.schemas import schema_of
from duet.sources.tables import read_table
from duet.sources.versions import current_number, publish, read_current
from oracle import assert_same, duck


def test_curation_runs_twice_on_one_folder(spark, sf0001, tmp_path):
    for _ in range(2):
        got = curation.curate_scorecards(spark, sf0001, str(tmp_path))
        assert_same(got, duck(sf0001, curation_sql.CURATED_CARDS_SQL))


def test_waves_merge_into_the_stored_table(spark, sf0001, tmp_path):
    waves = spark.read.parquet(f"{sf0001}/waves.parquet")
    first = waves.agg({"wave": "min"}).first()[0]
    early, late = tmp_path / "early", tmp_path / "late"
    waves.where(f"wave = {first}").write.parquet(f"{early}/waves.parquet")
    waves.where(f"wave != {first}").write.parquet(f"{late}/waves.parquet")
    for source in (early, late, early):
        got = curation.merge_waves(spark, str(source), str(tmp_path / "out"))
    assert_same(got, duck(sf0001, curation_sql.CURRENT_WAVES_SQL))


def test_unfinished_version_is_not_read(spark, tmp_path):
    table = str(tmp_path / "t")
    schema = schema_of("codebook")
    assert current_number(spark, table) == -1 and read_current(spark, table, schema).count() == 0
    publish(spark.createDataFrame([("goal", 1, "fun")], schema), table)
    (tmp_path / "t" / "version-000000000001-unfinished").mkdir()
    assert [tuple(r) for r in read_current(spark, table, schema).collect()] == [("goal", 1, "fun")]


def test_cards_laid_out_by_event_move_once(spark, sf0001):
    """Valid cards come in order of their event after one shuffle, which no sort of whole cards precedes."""
    cards = read_table(spark, sf0001, "scorecards")
    laid = valid_cards(cards, "wave")
    plan = laid._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Sort " not in plan[plan.index("Exchange "):]
    waves = [row.wave for row in laid.select("wave").collect()]
    assert waves == sorted(waves)
    assert_same(laid, valid_cards(cards).toPandas())
