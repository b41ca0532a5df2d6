"""Turn the stored documents into training data: five stages, each written before the next one reads it.

Toxic documents go, repeated lines go, one document of each group of
near-duplicates stays, sources are mixed to their target weights, and the result
is encoded as piece ids.

No stage needs a text, an id or a source: null and empty texts are kept as they
are, a null source is a source of its own, and an empty table gives an empty one.
Of texts or lines that are equal, the one with the smallest id stays.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duet.llm.line_dedup import remove_repeated_lines
from duet.llm.mixing import take_mix, word_count
from duet.llm.piece_graph import encode_pieces
from duet.llm.shingle_join import one_per_group
from duet.llm.toxicity import fit_toxicity, held_out, score_toxicity
from duet.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents not predicted toxic, by a model learned from the labels outside the held-out third."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("predicted = 0").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines said before; one that has no words left was a copy and goes."""
    left = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (word_count("text") > 0))
    return left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text").cast("long"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_per_group(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each text, with the model in the folder that TOKENIZER_DIR names."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, with one Parquet table per stage in the shared folder."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
