"""Count the tokens of texts with a byte-level tokenizer compiled to a counting transducer."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cache, reduce
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from duet.llm.merge_rules import MergeRules, beginnings
from duet.llm.text_blocks import BLOCK_BYTES, TextBlock, WordMemory, map_texts

CHUNK = BLOCK_BYTES      # characters of a long text that are read at once
MAX_STATES = 300_000     # compiled states kept per Python process; beyond that it starts afresh
MAX_KNOWN = 4_000_000    # counted words kept per Python process

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((kinds.get(category(chr(code))[0], _OTHER) for code in range(0x110000)), np.int8, 0x110000)
    table[_WHITE_SPACE] = _SPACE
    return table


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, as characters to bytes."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class CountingTransducer:
    """Reads a word byte by byte; every transition carries the change in its number of tokens.

    A state stands for all that later bytes can depend on: each ending of the
    word so far that begins a longer token, with the token before that ending and
    the number of tokens up to it relative to now.  States and transitions are
    compiled when a text first needs them.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self._tokens = {bytes([byte]) for byte in range(256)} | {a + b for a, b in merges}
        self._begins = beginnings(list(self._tokens))
        self._rules = MergeRules(lambda a, b: ranks.get((a, b)))
        self._reset()

    def _reset(self) -> None:
        start = ((b"", None, 0),)
        self._states, self._numbers = [start], {start: 0}
        self._moves: dict[int, int] = {}  # state and byte to next state and change, each pair in one number

    def _compile(self, state: int, byte: int) -> int:
        endings = [(ending + bytes([byte]), before, tokens) for ending, before, tokens in self._states[state]]
        last, tokens = next((ending, tokens + 1) for ending, before, tokens in endings
                            if ending in self._tokens and self._rules.follows(before, ending))
        reached = (*((e, before, t - tokens) for e, before, t in endings if e in self._begins), (b"", last, 0))
        number = self._numbers.setdefault(reached, len(self._states))
        if number == len(self._states):
            self._states.append(reached)
        move = self._moves[state << 8 | byte] = number << 8 | tokens + 128
        return move

    def count(self, word: bytes) -> int:
        """Number of tokens of one word."""
        if len(self._states) > MAX_STATES:
            self._reset()
        state, total, moves = 0, 0, self._moves
        for byte in word:
            move = moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move >> 8
            total += (move & 255) - 128
        return total


class TokenCounter:
    """Counts tokens of many texts at once, word by distinct word."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        if stored["model"]["type"] != "BPE" or (stored["pre_tokenizer"] or {}).get("type") != "ByteLevel" or stored["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer can be compiled")
        self._prefix = stored["pre_tokenizer"].get("add_prefix_space", False)
        letters = _byte_letters()
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in stored["model"]["merges"])
        self._words = CountingTransducer([tuple(bytes(letters[x] for x in side) for side in pair) for pair in pairs])
        self._special = [token["content"] for token in stored["added_tokens"]]
        self._known, self._counts = WordMemory(), np.zeros(0, np.int32)

    def _starts(self, block: TextBlock) -> np.ndarray:
        """Byte positions at which words start: letters, numbers or signs with one blank before them, contractions, white space."""
        first = np.flatnonzero((block.data & 0xC0) != 0x80)
        codes = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kind = _classes()[codes]
        opens = np.zeros(len(codes) + 1, bool)
        opens[np.searchsorted(first, block.offsets)] = True
        left = np.where(opens[:-1], -1, np.concatenate([[-1], kind[:-1]]))
        right = np.where(opens[1:], -1, np.concatenate([kind[1:], [-1]]))
        blank_before = np.concatenate([[False], codes[:-1] == 0x20]) & ~opens[:-1]
        white = kind == _SPACE
        start = np.where(white, (left != _SPACE) | ((right != _SPACE) & (right != -1)), (left != kind) & ~blank_before)
        for at in np.flatnonzero(start & (codes == 0x27) & (right == _LETTER)):
            for ending in _CONTRACTIONS:
                stop = at + 1 + len(ending)
                if codes[at + 1:stop].tolist() == [*map(ord, ending)] and not opens[at + 1:stop].any():
                    start[at + 1:stop] = False
                    start[stop:stop + 1] = True
                    break
        return first[start]

    def _texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, none of which holds a special token."""
        block = TextBlock(texts)
        if not len(block.data):
            return np.zeros(len(block), np.int64)
        starts = self._starts(block)
        ends = np.append(starts[1:], len(block.data))
        keys, one, same = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > MAX_KNOWN:
            self._known, self._counts = WordMemory(), np.zeros(0, np.int32)
        rows = self._known.find(keys)
        new, data = rows < 0, block.data.tobytes()
        counted = [self._words.count(data[a:b]) for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)]
        found = np.zeros(len(keys), np.int64)
        found[new], found[~new] = counted, self._counts[rows[~new]]
        self._known.add(keys[new])
        self._counts = np.append(self._counts, np.array(counted, np.int32))
        return block.per_row(block.row_of(starts), found[same])

    def _one(self, text: str) -> int:
        return int(self._texts(pa.array([text], pa.large_string()))[0]) if text else 0

    def _map(self, chunk: str) -> tuple[str, int | None, str]:
        """What a chunk does to any text around it: an open beginning, the tokens between, an open end.

        White space after anything else always starts a word, so the tokens
        between the first and the last such place stand whatever comes before or
        after.  A chunk without one stays open altogether (None tokens).
        """
        white = _classes()[np.frombuffer(chunk.encode("utf-32-le"), np.uint32)] == _SPACE
        cuts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
        if not len(cuts):
            return chunk, None, ""
        return chunk[:cuts[0]], self._one(chunk[cuts[0]:cuts[-1]]), chunk[cuts[-1]:]

    def _compose(self, one: tuple[str, int | None, str], two: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks; associative, so chunks can be combined in any grouping."""
        if one[1] is None and two[1] is None:
            return self._map(one[0] + two[0])
        if one[1] is None:
            head, between, _ = self._map(one[0] + two[0])
            return (one[0] + two[0], two[1], two[2]) if between is None else (head, between + self._one(_) + two[1], two[2])
        if two[1] is None:
            joined = one[2] + two[0]
            return one[0], one[1], joined
        return one[0], one[1] + self._one(one[2] + two[0]) + two[1], two[2]

    def _long(self, text: str) -> int:
        head, between, tail = reduce(self._compose, (self._map(text[at:at + CHUNK]) for at in range(0, len(text), CHUNK)))
        return self._one(head) + (between or 0) + self._one(tail)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; special tokens inside a text count as one each."""
        texts = texts.cast(pa.large_string()).fill_null("")
        special = reduce(pc.or_, (pc.match_substring(texts, token) for token in self._special), pa.scalar(False))
        apart = pc.or_(special, pc.greater(pc.binary_length(texts), CHUNK))
        total = self._texts(pc.if_else(apart, "", texts))
        for at in np.flatnonzero(apart.to_numpy(zero_copy_only=False)):
            parts, tokens = [texts[at].as_py()], 0
            for token in self._special:
                cut = [part.split(token) for part in parts]
                tokens += sum(len(pieces) - 1 for pieces in cut)
                parts = [piece for pieces in cut for piece in pieces]
            total[at] = tokens + sum(self._long(part) for part in parts if part)
        return total


@cache
def _counter(name: str) -> TokenCounter:
    """One counter per Python process, so that compiled states serve all its tasks."""
    return TokenCounter(SparkFiles.get(name))


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library; it is shipped to the executors with the job.  The counts are those of
    that library without added begin or end tokens.  Null reads as empty: 0 tokens.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def count(texts: pa.Array) -> list[pa.Array]:
        sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
        return [sizes, pa.array(_counter(name).count(texts))]

    return map_texts(docs, [text], count, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())], keep)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every stored document and whether they exceed ``limit``; the tokenizer defaults to one in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, tokenizer, keep=["doc_id"]).withColumn("over_limit", F.col("n_tokens") > limit)
