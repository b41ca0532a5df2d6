"""Token counts and piece ids against the tokenizers' own libraries."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from duet.llm import piece_graph, token_counts

COUNTS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    """Invented texts with white space, contractions, marks and control strings in odd places."""
    pick = random.Random(1)
    parts = ["don't", "'s", "''", "'re", " ", "  ", "\n", "\t", "\x0b", " ", "　", "é", "日本", "🎉", "12", "½", "ab", "the", "<|endoftext|>", "<s>", "<0x41>", "!!", "\x00", "\x85", "Ünder", "á"]
    return [None, "", *parts, *("".join(pick.choices(parts, k=pick.randrange(2, 30))) for _ in range(600)), "a" * 500]


@pytest.mark.parametrize("chunk", [token_counts.CHUNK, 7])
def test_counts_equal_library(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    library, texts = Tokenizer.from_file(COUNTS), made_up_texts()
    want = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert token_counts.TokenCounter(COUNTS).count(pa.array(texts)).tolist() == want


def test_pieces_equal_library_and_restore_text():
    library, graph, texts = sentencepiece.SentencePieceProcessor(model_file=PIECES), piece_graph.PieceGraph(PIECES), made_up_texts()
    ids = graph.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode([text or "" for text in texts], num_threads=1)
    assert graph.decode(ids).to_pylist() == [text or "" for text in texts]


def test_on_tables(spark, data_dir):
    docs = spark.createDataFrame([(1, None, 5), (1, "a b", 5), (1, "a b", 5)], "doc_id long, text string, n_tokens int")
    assert sorted(r.n_tokens for r in token_counts.count_tokens(docs, COUNTS).collect()) == [0, 2, 2]
    assert piece_graph.encode_pieces(docs.limit(0), PIECES).count() == 0
    restored = piece_graph.document_pieces(spark, f"{data_dir}/sf0.001", PIECES).groupBy("restored").count().collect()
    assert [r.restored for r in restored] == [True]
