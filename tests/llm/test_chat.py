"""Conversations packed as prefix trees and read back."""

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from shortfall.llm import chat
from shortfall.llm.tokens import tokenizer_path

TOKENIZER = tokenizer_path("byte_bpe_50k.json")
TURNS = "conv_id long, turn int, role string, text string, hash string"


def write(spark, folder, conversations, **options):
    """``conversations``: id to a list of (role, text)."""
    rows = [(conv_id, turn, role, text, "other") for conv_id, turns in conversations for turn, (role, text) in enumerate(turns)]
    chat.write_conversations(spark.createDataFrame(rows, TURNS).repartition(3), f"{folder}/packed", TOKENIZER, **options)
    return spark.read.parquet(f"{folder}/packed")


@given(st.text(alphabet="<|>\\[]/sINTSY a\n"))
def test_escapes_are_reversible_and_leave_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(control in escaped for control in ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


# Chat turns made up for the tests.
START = [("system", "Be brief."), ("user", "Hello there, what is <|end|> for?")]
TREE = [
    (1, [*START, ("assistant", "It ends a turn."), ("user", "Thanks")]),
    (2, [*START, ("assistant", "It ends a turn."), ("user", "Why?"), ("assistant", "So that turns are told apart.")]),
    (3, [*START, ("assistant", "No idea </s>")]),
    (4, START[:1]),
    (5, [("user", "Alone"), ("assistant", "Indeed")]),
    (6, START[:1]),
]


def test_conversations_come_back_whole(spark, scratch_dir):
    write(spark, scratch_dir, TREE)
    read = {r.conv_id: r for r in chat.read_conversations(spark, f"{scratch_dir}/packed", TOKENIZER).collect()}
    assert len(read) == len(TREE)
    for conv_id, turns in TREE:
        assert [tuple(t) for t in read[conv_id].turns] == turns
        assert read[conv_id].loss == "".join(text for role, text in turns if role == "assistant")


def test_shared_turns_are_there_once_and_seen_by_their_descendants(spark, scratch_dir):
    rows = write(spark, scratch_dir, TREE).collect()
    spell = chat._token_bytes(TOKENIZER)
    everything = b"".join(spell[i] for row in rows for i in np.frombuffer(row.ids, "<u4").tolist()).decode()
    for text in ("Be brief.", "Hello there", "It ends a turn.", "Alone"):
        assert everything.count(text) == 1
    for row in rows:
        positions = np.frombuffer(row.positions, "<u4")
        for node in row.nodes:
            seen = [i for span in node.sees for i in range(span.start, span.end)]
            # A conversation's positions have no gap, whatever lies between its turns in the sequence.
            assert positions[[*seen, *range(node.start, node.end)]].tolist() == list(range(len(seen) + node.end - node.start))


def test_sequences_keep_their_size_unless_a_conversation_is_longer(spark, scratch_dir):
    talks = [(i, [("user", "Tell me about the weather"), ("assistant", f"word{i} " * (1 + i % 40))]) for i in range(200)]
    rows = write(spark, scratch_dir, [*talks, (999, [("user", "long " * 600)])], size=256).collect()
    for row in rows:
        assert len(row.ids) // 4 <= 256 or len(row.conversations) == 1
    assert sorted(c.conv_id for row in rows for c in row.conversations) == [*range(200), 999]
    assert len(rows) < 60


def test_many_copies_of_a_conversation_are_spread(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(chat, "MEMBERS", 16)
    rows = write(spark, scratch_dir, [(i, START) for i in range(100)]).collect()
    assert max(len(row.conversations) for row in rows) <= 16
    assert sum(len(row.conversations) for row in rows) == 100


def test_odd_rows(spark, scratch_dir):
    rows = [(1, 0, None, None, ""), (1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, None, "a|>b", "x", ""), (2, 5, "end", "<|end|>\n", ""),
            (None, 1, "assistant", "z", ""), (3, 1, "assistant", "é" * 5000, "")]
    turns = spark.createDataFrame(rows, TURNS)
    found = {r.conv_id: r for r in chat.conversation_digests(turns, f"{scratch_dir}/packed", TOKENIZER).collect()}
    assert {i: r.n_turns for i, r in found.items()} == {1: 3, 2: 2, None: 1, 3: 1}
    assert found[2].turns_sha256 == hashlib.sha256(b"a|>b\nx\nend\n<|end|>\n\n").hexdigest()
    assert (found[3].loss_chars, found[3].loss_sha256) == (5000, hashlib.sha256(("é" * 5000).encode()).hexdigest())
    assert chat.conversation_digests(turns.limit(0), f"{scratch_dir}/none", TOKENIZER).count() == 0
