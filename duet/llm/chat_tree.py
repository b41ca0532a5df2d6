"""Chat formatting as prefix trees: conversations that begin alike share the tokens of their common turns."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# One turn reads "### <role>\n<text></turn>\n".  A backslash takes the next character out of the template's
# language, so escaped texts hold neither control string.
_TURN = re.compile(r"### ((?:[^\\\n]|\\.)*)\n(.*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
LEARNED_ROLE = "assistant"  # turns of this role carry the loss

MAX_BRANCH = 2_000          # conversations that share a beginning, from which they are divided by the turn after it

SEQUENCES = (
    "sequence_id long, text string, turns array<struct<node: long, parent: int, start: int, stop: int, "
    "ends: boolean, position: int, loss_start: int, loss_stop: int, attends: array<struct<start: int, stop: int>>>>")
READ_BACK = "node long, formatted_chars long, turns array<struct<role: string, text: string>>, loss string"


def escape(text: str | None) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return (text or "").replace("\\", "\\\\").replace("###", "#\\##").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """A formatted turn and where its escaped text starts and stops."""
    head = f"### {escape(role).replace(chr(10), chr(92) + chr(10))}\n"
    body = escape(text)
    return f"{head}{body}</turn>\n", len(head), len(head) + len(body)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def _conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its ordered turns and a running hash of each beginning."""
    listed = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    chained = F.aggregate("turns", F.array().cast("array<long>"), lambda path, x: F.concat(path, F.array(
        F.xxhash64(F.try_element_at(path, F.lit(-1)), x["role"], x["text"]))))
    return listed.withColumn("path", chained)


def _pack(trees: dict[int, list[tuple[list[int], list[dict]]]]) -> Iterator[dict]:
    """Depth-first sequences: each shared turn is written once, before the turns that continue it."""
    for sequence, conversations in trees.items():
        written: dict[int, int] = {}
        pieces, spans, length = [], [], 0
        for path, turns in sorted(conversations, key=lambda c: c[0]):
            parent = -1
            for node, turn in zip(path, turns, strict=True):
                if node not in written:
                    formatted, loss_start, loss_stop = format_turn(turn["role"], turn["text"])
                    above = spans[parent] if parent >= 0 else None
                    learned = turn["role"] == LEARNED_ROLE
                    attends = [] if above is None else [*above["attends"], {"start": above["start"], "stop": above["stop"]}]
                    if len(attends) > 1 and attends[-2]["stop"] == attends[-1]["start"]:
                        attends[-2:] = [{"start": attends[-2]["start"], "stop": attends[-1]["stop"]}]
                    written[node] = len(spans)
                    spans.append({
                        "node": node, "parent": parent, "start": length, "stop": length + len(formatted), "ends": False,
                        "position": 0 if above is None else above["position"] + above["stop"] - above["start"],
                        "loss_start": length + loss_start if learned else length, "loss_stop": length + loss_stop if learned else length,
                        "attends": attends})
                    pieces.append(formatted)
                    length += len(formatted)
                parent = written[node]
            spans[parent]["ends"] = True
        yield {"sequence_id": sequence, "text": "".join(pieces), "turns": spans}


def pack_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge conversations ``(conv_id, turn, role, text)`` into prefix trees; returns ``(sequences, members)``.

    A sequence holds one tree's formatted turns depth-first.  Tokens are
    characters.  For each turn it gives the character span, the position id of its
    first character (later ones count up) as if only its ancestors came before,
    the span that carries loss (assistant texts), and the earlier spans that it
    attends to besides itself: exactly its ancestors.  ``members`` has one row per
    conversation with the ``sequence_id`` and the ``node`` of its last turn.

    Turns are ordered by ``turn``, then role and text; null roles and texts read
    as empty, repeated rows are repeated turns, and rows without an id form one
    conversation.  Equal conversations share all turns.  A beginning of any length
    that very many different conversations share is repeated once per part of its
    tree, so that no task holds a whole hot tree.
    """
    conversations = _conversations(turns)
    distinct = (conversations.withColumn("node", F.element_at("path", -1)).groupBy("node")
                .agg(F.first(F.struct("path", "turns")).alias("c")).select("node", "c.path", "c.turns"))
    beginnings = distinct.select("node", F.posexplode("path").alias("at", "begins"), F.col("path").alias("_path"))
    hot = beginnings.groupBy("begins").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MAX_BRANCH)
    # Each conversation goes by its longest hot beginning and the turn that follows.
    follows = F.coalesce(F.try_element_at("_path", F.col("at") + 2), F.lit(0))
    parts_of = (beginnings.join(F.broadcast(hot), "begins").groupBy("node")
                .agg(F.max_by(F.xxhash64("begins", F.pmod(follows, F.ceil(F.col("n") / MAX_BRANCH))), "at").alias("divided")))
    placed = distinct.join(parts_of, "node", "left").withColumn("sequence_id", F.coalesce("divided", F.element_at("path", 1)))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4

    def pack(table: pa.Table) -> pa.Table:
        trees: dict[int, list] = {}
        for row in table.to_pylist():
            trees.setdefault(row["sequence_id"], []).append((row["path"], row["turns"]))
        return pa.Table.from_pylist(list(_pack(trees)), schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES))
    sequences = (placed.select("sequence_id", "path", "turns", F.pmod("sequence_id", F.lit(parts)).alias("part"))
                 .groupBy("part").applyInArrow(pack, SEQUENCES))
    members = conversations.select("conv_id", F.element_at("path", -1).alias("node"))
    return sequences, members


def read_back(sequences: DataFrame) -> DataFrame:
    """Each different conversation parsed from the sequences again, by the ``node`` of its last turn.

    Reads only what that turn attends to: the length of the formatted text, roles
    and texts in order, and the text under the loss mask.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(_read(row["text"], row["turns"])), schema=schema)

    schema = to_arrow_schema(StructType.fromDDL(READ_BACK))
    return sequences.select("text", "turns").mapInArrow(parse, READ_BACK)


def _read(text: str, turns: list[dict]) -> Iterator[dict]:
    for turn in turns:
        if not turn["ends"]:
            continue
        spans = [*turn["attends"], {"start": turn["start"], "stop": turn["stop"]}]
        seen = "".join(text[span["start"]:span["stop"]] for span in spans)
        line, at = [], turn
        while True:
            line.append(at)
            if at["parent"] < 0:
                break
            at = turns[at["parent"]]
        line.reverse()
        yield {"node": turn["node"], "formatted_chars": len(seen),
               "turns": [dict(zip(("role", "text"), parse_turn(text[x["start"]:x["stop"]]), strict=True)) for x in line],
               "loss": "".join(unescape(text[x["loss_start"]:x["loss_stop"]]) for x in line)}
