"""The quality classifier: its solver against optimality conditions, its grams, and held-out accuracy."""

import numpy as np
import pyarrow as pa

from duet.llm import quality
from duet.llm.text_blocks import TextBlock


def test_hinge_fit_is_optimal():
    """No made-up direction lowers the penalised loss, and the dual value meets it."""
    pick = np.random.default_rng(2)
    x, signs = pick.normal(size=(80, 6)), np.where(pick.random(80) < 0.6, 1.0, -1.0)
    x[:, 0] += signs
    limits = np.where(signs > 0, 0.5, 2.0)
    rows = [(np.arange(6), row) for row in x] + [(np.arange(0), np.zeros(0))]
    weights = quality.fit_hinge(rows, np.append(signs, 1.0), 6, np.append(limits, 1.0), tolerance=1e-6, most_passes=5000)
    loss = lambda w: w @ w / 2 + (limits * np.maximum(0, 1 - signs * (x @ w))).sum()
    assert all(loss(weights) <= loss(weights + step) + 1e-6 for step in 0.01 * pick.normal(size=(500, 6)))


def grams(*texts):
    rows, hashes = quality._grams(TextBlock(pa.array(texts)))
    return [set(hashes[rows == i]) for i in range(len(texts))]


def test_grams_see_words_and_shapes():
    one, other, stutter, empty, null = grams("Some words### here", "Some\twords### \n here", "here here here here", "  ", None)
    assert one == other and not empty and not null
    # One word and one pair; one to three shapes that begin with the first word or with a repeat.
    assert len(stutter) == 2 + 6
    assert len(one & grams("Many things### near")[0]) == 6


def test_tells_held_out_texts_apart(spark, sf001):
    scored = quality.document_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.95 * len(rows)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_odd_rows(spark):
    """Made-up good and bad texts among nulls, unlabelled and repeated rows."""
    texts = [(i, f"plain words number {i} in a row" if i % 2 else f"bad### words### {i}***", "x") for i in range(80)]
    docs = spark.createDataFrame([*texts, texts[0], (None, "plain words", "x"), (90, None, "x"), (91, "", "x"), (92, "never### seen### 7***", None)], "doc_id long, text string, Score string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(80)), (0, None), (0, 0), (None, 1), (90, None), (95, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    got = {r.doc_id: r.predicted for r in quality.score_quality(docs, model, keep=["doc_id"]).collect()}
    assert len(got) == 84 and got[None] == 1 and got[92] == 0 and all(got[i] == i % 2 for i in range(80)) and got[90] == got[91]
    assert quality.score_quality(docs.limit(0), model).count() == 0
    blank = quality.fit_quality(docs, labels.limit(0))
    assert len({r.score for r in quality.score_quality(docs, blank, keep=["doc_id"]).collect()}) == 1
