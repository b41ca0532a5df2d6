"""Held-out accuracy and edge cases of the toxicity models."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duet.llm import toxicity


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    scored = toxicity.document_toxicity(spark, tables).where("held_out")
    rows = scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    recall, precision = hits / sum(r.toxic for r in rows), hits / max(1, sum(r.predicted for r in rows))
    assert recall > 0.8 and precision > 0.95


def test_odd_rows(spark):
    """Made-up texts: 'blargo' marks the toxic ones."""
    texts = [(i, f"some plain words here {i % 7} and more", 0) for i in range(60)] + [(100 + i, f"you blargo{i} are here", 1) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in texts] + [(500, None, "x"), (501, "", "x"), (501, "", "x"), (502, "what a blargo", "x"), (503, "plain words", "x"), (None, "plain", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, x) for i, _, x in texts] + [(1, 0), (None, 1), (503, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(rows) == 96 and all(0 <= r.score <= 1 for r in rows)
    assert score[500] == score[501] < score[502] and score[503] < 0.5 < score[502]
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels.limit(0))).count() == 0


def test_every_gram_keeps_its_own_ratio(spark):
    """Many made-up grams with ratios of their own, and others that have none."""
    ratios = spark.range(300_000).select(F.format_string("%08d", "id").alias("gram"), (F.col("id") % 7).cast("double").alias("ratio"))
    table = toxicity._table(ratios)
    look_up = lambda ids: table.look_up(toxicity._hashes(pa.array([f"{i:08d}" for i in ids])))
    assert (look_up(range(300_000)) == np.arange(300_000) % 7).all()
    assert np.isnan(look_up(range(300_000, 400_000))).all()


def test_ratios_equal_directly_computed_probabilities(spark):
    """Made-up texts, toxic (1), ordinary (0) or without a label; every probability is counted from their words."""
    texts = [("You blargo, you blargest BLARGO", 1), ("go away blargo", 1), ("the largest cargo goes away", 0), ("you are the best", 0), ("embargo on all cargo", None)]
    grams = {1: Counter(), 0: Counter(), None: Counter()}
    for text, toxic in texts:
        for word in re.findall("[a-z]+", text.lower()):
            padded = "\x02" * 7 + word + "\x03"
            grams[toxic].update(padded[i:i + 8] for i in range(len(padded) - 7))
    longer, kinds = set().union(*grams.values()), {}
    for length in (5, 3, 1):  # each gram counts once per different longer gram that ends in it
        kinds[length] = Counter(g[-length:] for g in longer)
        longer = set(kinds[length])

    def shared(gram):
        counts = {g: n for g, n in kinds[len(gram)].items() if g[:-1] == gram[:-1]}
        if len(gram) == 1:
            return counts[gram] / sum(counts.values())
        return (counts[gram] - 0.75 + 0.75 * len(counts) * shared(gram[-(len(gram) - 2):])) / sum(counts.values())

    def rest(side, context):
        counts = [n for g, n in grams[side].items() if g[:-1] == context]
        return (0.75 * len(counts) + 1) / (sum(counts) + 1), sum(counts) + 1

    def chance(side, gram):
        weight, total = rest(side, gram[:-1])
        return max(grams[side][gram] - 0.75, 0) / total + weight * shared(gram[-5:])

    labelled = set(grams[1]) | set(grams[0])
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, (_, x) in enumerate(texts) if x is not None], "_id long, _toxic int")
    seen, contexts = toxicity._log_ratios(toxicity._gram_counts(docs, labels, "doc_id", "text"))
    assert {r.gram: r.ratio for r in seen.collect()} == pytest.approx({g: math.log(chance(1, g) / chance(0, g)) for g in labelled})
    assert {r.gram: r.ratio for r in contexts.collect()} == pytest.approx({c: math.log(rest(1, c)[0] / rest(0, c)[0]) for c in {g[:-1] for g in labelled}})
