"""SentencePiece encoding as a shortest path through a weighted graph of pieces, and decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from duet.llm.merge_rules import MergeRules, endings
from duet.llm.text_blocks import TextBlock, WordMemory, map_texts, take_spans

MAX_KNOWN = 1_000_000  # encoded words kept per Python process; beyond that it starts afresh

_BLANK = "▁"  # stands for a blank in pieces
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)
_FALLBACK_COST = 1e6  # of a byte, so that bytes serve only characters that no piece covers


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = number() if key & 7 == 2 else {1: 8, 5: 4}[key & 7]
            yield key >> 3, message[at:at + size]
            at += size


class PieceGraph:
    """A model's normaliser, pieces and byte fallback, compiled for shortest-path encoding.

    Each piece is an edge over its characters and costs its negated score; costs
    add up along a path and the cheapest path wins.  In a byte-pair model an edge
    is open only after pieces that it can follow, which leaves exactly the path
    that merging would build.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = list(_fields(file.read()))
        pieces = [dict(_fields(value)) for key, value in model if key == 1]
        trainer = dict(_fields(next((value for key, value in model if key == 2), b"")))
        normalizer = dict(_fields(next((value for key, value in model if key == 3), b"")))
        if normalizer.get(2):
            raise ValueError("models that map characters before encoding are not supported")
        self._prefix, self._squeeze = normalizer.get(3, 1), normalizer.get(4, 1)
        texts = [piece[1].decode() for piece in pieces]
        kinds = [piece.get(3, _NORMAL) for piece in pieces]
        scores = [float(np.frombuffer(piece.get(2, b"\0" * 4), "<f4")[0]) for piece in pieces]
        if _USER in kinds:
            raise ValueError("models with user-defined pieces are not supported")
        self._ids = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
        self._costs = {text: -scores[i] for text, i in self._ids.items()}
        self._ends = endings(list(self._ids))
        self._bytes = {int(text[3:5], 16): i for i, text in enumerate(texts) if kinds[i] == _BYTE}
        self._unknown = kinds.index(_UNKNOWN)
        merging = trainer.get(3, 1) == 2
        self._rules = MergeRules(lambda a, b: self._costs.get(a + b)) if merging else None
        # Texts can be cut, and the parts encoded apart, between characters that stand side by side in no piece.
        self._blanks_open = not any(_BLANK in text.lstrip(_BLANK) for text in self._ids)
        self._joined = np.zeros((256, 256), bool)
        for text in self._ids:
            raw = text.encode()
            self._joined[list(raw[:-1]), list(raw[1:])] = True
        shown = {_CONTROL: lambda text: b"", _UNUSED: lambda text: b"", _UNKNOWN: lambda text: " ⁇ ".encode(), _BYTE: lambda text: bytes([int(text[3:5], 16)])}
        said = [shown.get(kind, lambda text: text.replace(_BLANK, " ").encode())(text) for text, kind in zip(texts, kinds, strict=True)]
        self._said = np.frombuffer(b"".join(said), np.uint8)
        self._said_at = np.concatenate([[0], np.cumsum([len(x) for x in said])])
        self._known, self._flat, self._at = WordMemory(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def shortest_paths(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Piece ids of each normalised word; sorted words share the work on their common beginnings."""
        cost, back, last, before = [0.0], [0], [None], ""
        costs, ends, rules = self._costs, self._ends, self._rules
        for word in words:
            shared = len(os.path.commonprefix([before, word]))
            del cost[shared + 1:], back[shared + 1:], last[shared + 1:]
            for stop in range(shared + 1, len(word) + 1):
                least, start_of, piece_of = float("inf"), stop - 1, word[stop - 1]
                if piece_of not in costs:
                    least = cost[stop - 1] + _FALLBACK_COST
                for start in range(stop - 1, -1, -1):
                    piece = word[start:stop]
                    if piece not in ends:
                        break
                    price = costs.get(piece)
                    if price is not None and cost[start] + price < least and (rules is None or rules.follows(last[start], piece)):
                        least, start_of, piece_of = cost[start] + price, start, piece
                        if rules is not None:  # no other edge is open here
                            break
                cost.append(least)
                back.append(start_of)
                last.append(piece_of)
            before, ids, at = word, [], len(word)
            while at:
                found = self._ids.get(last[at])
                ids += [found] if found is not None else [self._bytes.get(byte, self._unknown) for byte in reversed(last[at].encode())]
                at = back[at]
            yield ids[::-1]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._squeeze:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), " +", " ")
        if self._prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))
        block = TextBlock(pc.replace_substring(texts, " ", _BLANK))
        data = block.data
        if not len(data):
            return pa.array([[]] * len(block), pa.list_(pa.int32()))
        starts = np.zeros(len(data) + 1, bool)
        starts[block.offsets] = True
        if self._blanks_open:
            blank = np.zeros(len(data), bool)
            blank[:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
            starts[:-1] |= blank & ~np.concatenate([[False] * 3, blank])[:len(data)]
        starts[1:-1] |= ~self._joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
        begin = np.flatnonzero(starts[:-1])
        end = np.append(begin[1:], len(data))
        keys, one, same = np.unique(block.hashes(begin, end), return_index=True, return_inverse=True)
        if len(self._known) > MAX_KNOWN:
            self._known, self._flat, self._at = WordMemory(), np.zeros(0, np.int32), np.zeros(1, np.int64)
        new = self._known.find(keys) < 0
        words = take_spans(data, begin[one[new]], end[one[new]]).to_pylist()
        order = sorted(range(len(words)), key=words.__getitem__)
        paths: list[list[int]] = [[]] * len(words)
        for at, path in zip(order, self.shortest_paths([words[at] for at in order]), strict=True):
            paths[at] = path
        self._known.add(keys[new])
        self._flat = np.concatenate([self._flat, np.array([i for path in paths for i in path], np.int32)])
        self._at = np.concatenate([self._at, self._at[-1] + np.cumsum([len(path) for path in paths], dtype=np.int64)])
        rows = self._known.find(keys)[same]
        sizes = self._at[rows + 1] - self._at[rows]
        ends = np.cumsum(sizes)
        ids = self._flat[np.repeat(self._at[rows] - (ends - sizes), sizes) + np.arange(ends[-1])]
        offsets = np.concatenate([[0], ends])[np.searchsorted(begin, block.offsets)]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

    def decode(self, rows: pa.Array) -> pa.Array:
        """Text of each list of piece ids; null and empty lists give an empty text."""
        rows = rows.fill_null([])
        ids = rows.flatten().to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).to_numpy(zero_copy_only=False))]).astype(np.int64)
        starts, ends = self._said_at[ids], self._said_at[ids + 1]
        if self._prefix and len(ids):
            first = offsets[:-1][np.diff(offsets) > 0]
            starts[first] += (ends[first] > starts[first]) & (self._said[np.minimum(starts[first], len(self._said) - 1)] == 0x20)
        sizes = np.concatenate([[0], np.cumsum(ends - starts)])
        raw = take_spans(self._said, starts, ends).buffers()[2].to_pybytes()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(sizes[offsets[:-1]].tolist(), sizes[offsets[1:]].tolist(), strict=True)], pa.string())


@cache
def _graph(name: str) -> PieceGraph:
    """One compiled model per Python process."""
    return PieceGraph(SparkFiles.get(name))


def _shipped(spark: SparkSession, model: str) -> str:
    spark.sparkContext.addFile(model)
    return os.path.basename(model)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", into: str = "pieces", keep: Sequence[str] | None = None) -> DataFrame:
    """Append the piece ids of each whole text, as the model's own library gives them without begin or end pieces.

    ``model`` is the path of a SentencePiece file, shipped to the executors with
    the job.  Null and empty texts give an empty list.
    """
    name = _shipped(docs.sparkSession, model)
    return map_texts(docs, [text], lambda texts: [_graph(name).encode(texts)], [StructField(into, ArrayType(IntegerType(), False))], keep)


def decode_pieces(docs: DataFrame, model: str, pieces: str = "pieces", into: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Append the text that each list of piece ids stands for; bytes that form no character become U+FFFD."""
    name = _shipped(docs.sparkSession, model)
    kept = [column for column in (docs.columns if keep is None else keep) if column != into]
    rows = docs.select(*[f"`{column}`" for column in dict.fromkeys([*kept, pieces])])
    schema = rows.select(*[f"`{column}`" for column in kept]).schema.add(into, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                block = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*(block.column(column) for column in kept), _graph(name).decode(block.column(pieces))], names=[*kept, into])

    return rows.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every stored document as piece ids, and whether decoding them gives its text again; the model defaults to one in TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model), model, into="decoded")
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
