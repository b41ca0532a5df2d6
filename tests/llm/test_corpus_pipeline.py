"""The five stages from stored documents to piece ids, on a small made-up collection with odd rows."""

import random

import pytest

import corpus_pipeline


def words(pick, count):
    return " ".join("".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(3, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up texts: plain ones, copies, near copies, shared lines and ones with an invented bad word."""
    folder, pick = str(tmp_path_factory.mktemp("tables")), random.Random(8)
    texts = [words(pick, 60) for _ in range(60)]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(100 + i, f"zorgblat {words(pick, 6)} zorgblat {words(pick, 5)} zorgblat") for i in range(40)]
    rows += [(200, texts[0]), (201, texts[1][:-4] + " end"), (202, f"{texts[2]}\n{words(pick, 30)}"), (203, None), (204, ""), (None, words(pick, 30)), (None, words(pick, 30)), (5, texts[5])]
    documents = [(i, text, "en", None if i == 3 else f"s{(i or 0) % 3}", len(text or ""), "x", "y") for i, text in rows]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long, target string, _kept string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(100 <= i < 200)) for i in [*range(60), *range(100, 140)]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_what_they_should(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left[name] = [(r.doc_id, r.text) for r in docs.collect()]
    assert not [i for i, _ in left["toxicity"] if i and 100 <= i < 200] and {0, 30, 59, 203, 204, None} <= {i for i, _ in left["toxicity"]}
    after_lines = {i for i, _ in left["line dedup"]}
    assert 200 not in after_lines and 201 not in after_lines and {0, 1, 202, 203, 204} <= after_lines
    assert sum(i is None for i, _ in left["line dedup"]) == 2
    assert sorted({str(x) for x in left["near-duplicates"]}) == sorted({str(x) for x in left["line dedup"]})
    assert {i for i, _ in left["mixing"]} <= {i for i, _ in left["near-duplicates"]}


def test_runs_from_end_to_end(spark, tables):
    result = corpus_pipeline.run(spark, tables)
    assert "doc_id" in result.columns and result.count() > 40


def test_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
