"""Conversations as training sequences that share their beginnings.

Conversations that start with the same turns form a *prefix tree*: a node is a
turn, and a conversation is the path to its last turn.  A sequence holds a tree
depth first, so that turns which several conversations share are there, and are
computed, once.  For that each node carries the positions that its tokens have
in their conversation, and the stretches of the sequence that they may attend
to: those of its ancestors.  Only what assistants say is under the loss mask.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.tokens import _byte_letters, encoder
from shortfall.operators.joins import keyed_join

HEAD, END = "<|{}|>\n", "<|end|>\n"
# Control strings of common templates, by their first character and the rest.
_CONTROL = r"([<\[|]){}(\\*)(?=\||>|/?s>|/?SYS>>|/?INST\])"
_PLAIN, _ESCAPED = re.compile(_CONTROL.format("")), re.compile(_CONTROL.format(r"\\"))
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

MEMBERS = 4096  # conversations in a sequence at most, so that very many copies of one don't meet in one row

_SPANS = "array<struct<start: int, end: int>>"
SEQUENCES = ("sequence_id long, ids binary, positions binary, "
             f"nodes array<struct<parent: int, start: int, end: int, loss_start: int, loss_end: int, sees: {_SPANS}>>, "
             "conversations array<struct<conv_id: long, node: int>>")


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string, so that none is left."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class _Tree:
    """A sequence in the making; conversations must come in the order of their turns' hashes."""

    def __init__(self):
        self.ids, self.positions, self.nodes, self.members = [], [], [], []
        self.size = 0
        self.path: list[tuple] = []  # turns of the last conversation
        self.at: list[int] = []  # and their nodes

    def shared(self, turns: list[tuple]) -> int:
        """How many of the first turns the last conversation has too."""
        same = 0
        while same < min(len(turns), len(self.path)) and turns[same] == self.path[same]:
            same += 1
        return same

    def add(self, conv_id: int | None, turns: list[tuple], pieces: list[list[np.ndarray]]) -> None:
        same = self.shared(turns)
        self.path, self.at = turns, self.at[:same]
        for (role, _), (head, text, end) in zip(turns[same:], pieces[same:]):
            sees, position, parent = [], 0, self.at[-1] if self.at else -1
            if self.at:
                above = self.nodes[parent]
                position = sum(span["end"] - span["start"] for span in above["sees"]) + above["end"] - above["start"]
                sees = [dict(span) for span in above["sees"]]
                if sees and sees[-1]["end"] == above["start"]:
                    sees[-1]["end"] = above["end"]
                else:
                    sees.append({"start": above["start"], "end": above["end"]})
            start = self.size + len(head)
            size = len(head) + len(text) + len(end)
            said = role == "assistant"
            self.at.append(len(self.nodes))
            self.nodes.append({"parent": parent, "start": self.size, "end": self.size + size, "loss_start": start if said else None,
                               "loss_end": start + len(text) if said else None, "sees": sees})
            self.ids += [head, text, end]
            self.positions.append(np.arange(position, position + size))
            self.size += size
        self.members.append({"conv_id": conv_id, "node": self.at[-1]})

    def row(self, number: int) -> dict:
        return {"sequence_id": number, "ids": np.concatenate(self.ids).astype("<u4").tobytes(),
                "positions": np.concatenate(self.positions).astype("<u4").tobytes(), "nodes": self.nodes, "conversations": self.members}


def write_conversations(turns: DataFrame, path: str, tokenizer: str, size: int = 4096) -> None:
    """Write all conversations (``conv_id, turn, role, text``) as sequences of at most ``size`` tokens.

    A longer conversation is not cut but has a sequence of its own.  A tree that
    doesn't fit is continued in another sequence, which repeats the turns on the
    way.  Turns that share a number come in an order that depends on their role
    and text only; rows without a number come first; null roles and texts are
    empty.  Rows without ``conv_id`` make up one conversation.  One conversation
    must fit into memory, as one text must.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("role", "text"))
    # Most conversations share no turn with others and stay where they are; only the others are brought together.
    shared = (rows.groupBy("conv_id").agg(F.min(F.struct("turn", "hash")).alias("first")).groupBy(F.col("first.hash").alias("start"))
              .count().filter("count > 1").select("start", F.lit(True).alias("shared")))
    whole = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "hash", "role", "text"))).alias("turns"))
             .withColumn("hashes", F.col("turns.hash")).withColumn("start", F.col("hashes")[0]))
    placed = keyed_join(whole, shared, "start", "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tree = TaskContext.get().partitionId() << 33, _Tree()
        for batch in batches:
            for row in range(len(batch)):
                said = [(turn["role"], turn["text"]) for turn in batch["turns"][row].as_py()]
                texts = [piece for role, text in said for piece in (HEAD.format(escape(role)), escape(text), END)]
                ids, bounds = encoder(tokenizer).encode(pa.array(texts, pa.large_string()))
                cut = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                pieces = [cut[i:i + 3] for i in range(0, len(cut), 3)]
                fresh = sum(len(piece) for turn in pieces[tree.shared(said):] for piece in turn)
                if tree.members and (tree.size + fresh > size or len(tree.members) == MEMBERS):
                    yield pa.RecordBatch.from_pylist([tree.row(number)], schema)
                    number, tree = number + 1, _Tree()
                tree.add(batch["conv_id"][row].as_py(), said, pieces)
        if tree.members:
            yield pa.RecordBatch.from_pylist([tree.row(number)], schema)

    schema = _arrow_schema(turns.sparkSession)
    alone = placed.filter("shared IS NULL").select("conv_id", "turns")
    together = (placed.filter("shared").repartitionByRange("hashes", "conv_id").sortWithinPartitions("hashes", "conv_id")
                .select("conv_id", "turns"))
    alone.union(together).mapInArrow(pack, SEQUENCES).write.option("compression", "zstd").parquet(path)


def _arrow_schema(spark: SparkSession) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], SEQUENCES).schema)


@lru_cache(maxsize=2)
def _token_bytes(tokenizer: str) -> dict[int, bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    letters = {letter: byte for byte, letter in _byte_letters().items()}
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {number: bytes(map(letters.get, token)) for token, number in vocabulary.items() if all(c in letters for c in token)}


READ = "conv_id long, formatted string, turns array<struct<role: string, text: string>>, loss string"


def read_conversations(spark: SparkSession, path: str, tokenizer: str) -> DataFrame:
    """Every conversation as its tokens spell it: ``conv_id, formatted, turns, loss``.

    ``turns`` are parsed from the formatted text; ``loss`` is all that lies under
    the loss mask, without escapes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = _token_bytes(tokenizer)
        for batch in batches:
            for row in batch.to_pylist():
                pieces = [spell[i] for i in np.frombuffer(row["ids"], "<u4").tolist()]
                told: dict[int, dict] = {}
                for member in row["conversations"]:
                    if member["node"] not in told:
                        told[member["node"]] = _tell(pieces, row["nodes"], member["node"])
                yield pa.RecordBatch.from_pylist([{"conv_id": m["conv_id"], **told[m["node"]]} for m in row["conversations"]], schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(spark.createDataFrame([], READ).schema)
    return spark.read.schema(SEQUENCES).parquet(path).mapInArrow(read, READ)


def _tell(pieces: list[bytes], nodes: list[dict], last: int) -> dict:
    """The conversation that ends with a node, from what the node's tokens may attend to and themselves."""
    node = nodes[last]
    seen = [*((span["start"], span["end"]) for span in node["sees"]), (node["start"], node["end"])]
    formatted = b"".join(piece for start, end in seen for piece in pieces[start:end]).decode()
    loss = []
    while last >= 0:
        node = nodes[last]
        if node["loss_start"] is not None:
            loss.append(unescape(b"".join(pieces[node["loss_start"]:node["loss_end"]]).decode()))
        last = node["parent"]
    turns = [{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(formatted)]
    return {"formatted": formatted, "turns": turns, "loss": "".join(reversed(loss))}


def conversation_digests(turns: DataFrame, path: str, tokenizer: str) -> DataFrame:
    """Write conversations to ``path`` and return digests of what is read back: all turns, and what is learned from."""
    write_conversations(turns, path, tokenizer)
    return read_conversations(turns.sparkSession, path, tokenizer).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
