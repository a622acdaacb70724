"""Token ids and token counts of whole texts, by the file of a public tokenizer.

A byte-pair tokenizer spends its time on merging letters, and the same words
come again and again.  So texts are cut at *safe boundaries*, across which no
token can lie, and each distinct piece of a batch is encoded once by the
tokenizer's own library.  A long text is thereby encoded in small pieces too,
with the same ids as if it had been encoded whole.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.llm.texts import flat, slices

# Texts encoded at once, and the bytes of distinct pieces remembered between batches.
BATCH_BYTES = 2 << 20
MEMORY_BYTES = 48 << 20
PIECE_BYTES = 160  # that a remembered piece takes besides its text
LINE_WORDS = 1 << 8
CALL_PIECES = 1 << 14  # pieces given to the library at once: its results take far more memory than their ids


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _piece_starts(data: np.ndarray, bounds: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where pieces begin: each text's start, white space after a visible character, a mark after a letter.

    Only characters that surely aren't white space count as visible: printable
    ASCII, and two-byte letters from U+00C0 on.  ``marks`` says for each byte
    value whether it is punctuation that ends a word.
    """
    space = (data == 32) | (data == 10)
    lower = data | 32
    wide = np.zeros(len(data), bool)
    wide[1:] = (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    visible = (data > 32) & (data < 127) | wide
    letter = (lower >= 97) & (lower <= 122) & (data < 127)
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & visible[:-1] | marks[data[1:]] & letter[:-1]
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies spell each byte.

    Visible Latin-1 characters stand for themselves, the rest for U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Encoder:
    """Encodes batches of texts with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    Texts are cut only for byte-level tokenizers, which split texts into words,
    numbers and runs of marks before they merge.  Others get each distinct text whole.
    """

    def __init__(self, path: str):
        self.cuts = False
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts.to_pylist(), num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
            import tokenizers

            self.library = tokenizers.Tokenizer.from_file(path)
            self.library.no_truncation()
            self.library.no_padding()
            parts = json.loads(self.library.to_str())
            split = parts["pre_tokenizer"] or {}
            added = "".join(token["content"] for token in parts["added_tokens"])
            self.cuts = (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
                         and not parts["normalizer"] and not any(map(str.isspace, added)))
            # Words need no further splitting than at the marks between them.
            self.words = tokenizers.Tokenizer(self.library.model)
            self.letters = _byte_letters()
            self.words.pre_tokenizer = tokenizers.pre_tokenizers.Split(self.letters[10], "isolated")
            self.mark = self.library.token_to_id(self.letters[10])
            self.marks = np.zeros(256, bool)
            self.marks[[ord(c) for c in "!#$%&*+,-./:;=?@" if c not in added]] = True
            self._encode = self._encode_texts
        self._forget()

    def _encode_texts(self, texts: pa.Array) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)`` of single words, which are encoded in long lines with a mark after each word."""
        data, bounds = flat(words)
        spelled = np.insert(data, bounds[1:], 10).tobytes().decode("latin-1").translate(self.letters)
        cuts = bounds[::LINE_WORDS] + np.arange(len(bounds))[::LINE_WORDS]
        lines = [spelled[start:end] for start, end in zip(cuts, [*cuts[1:], None]) if start < len(spelled)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.words.encode_batch_fast(lines, add_special_tokens=False)])
        marks = np.flatnonzero(ids == self.mark)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _encode_new(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(order, ids, counts)``: the pieces' places in the order in which their ids come."""
        if not self.cuts:
            order, words = np.arange(len(pieces)), pieces.slice(0, 0)
        else:
            word = pc.match_substring_regex(pieces, r"^ ?\p{L}+$").to_numpy(zero_copy_only=False)
            order = np.argsort(~word, kind="stable")
            words = pieces.filter(pa.array(word))
        ids, counts = [], []
        for start in range(0, len(words), CALL_PIECES):
            found = self._encode_words(words.slice(start, CALL_PIECES))
            ids.append(found[0])
            counts.append(found[1])
        others = pieces.take(pa.array(order[len(words):]))
        for start in range(0, len(others), CALL_PIECES):
            found = self._encode(others.slice(start, CALL_PIECES))
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(counts[-1].sum())))
        return order, np.concatenate(ids), np.concatenate(counts)

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}  # the place of each remembered piece
        self.held = 0
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)  # of each piece's ids, after a leading 0

    def _slots(self, pieces: pa.Array) -> np.ndarray:
        """The place of each distinct piece in memory, after encoding the new ones."""
        if self.held > MEMORY_BYTES:
            self._forget()
        texts, known = pieces.to_numpy(zero_copy_only=False).tolist(), len(self.slots)
        slots = np.fromiter(map(self.slots.get, texts, repeat(-1)), np.int64, len(texts))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new = pieces.take(pa.array(missing))
            order, ids, counts = self._encode_new(new)
            self.ids = np.concatenate([self.ids, ids])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
            slots[missing[order]] = np.arange(known, known + len(new))
            self.slots.update((texts[i], slot) for i, slot in zip(missing.tolist(), slots[missing].tolist()))
            self.held += new.nbytes + PIECE_BYTES * len(new)
        return slots

    def _located(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(slots, first)``: memory slots of all pieces in order, and each text's first piece."""
        data, bounds = flat(texts)
        starts = _piece_starts(data, bounds, self.marks) if self.cuts else bounds[:-1][np.diff(bounds) > 0]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        coded = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(np.ascontiguousarray(data)))
        coded = coded.dictionary_encode()
        return self._slots(coded.dictionary)[coded.indices.to_numpy()], np.searchsorted(starts, bounds)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        slots, first = self._located(texts)
        total = np.concatenate(([0], np.cumsum(np.diff(self.ends)[slots])))
        return total[first[1:]] - total[first[:-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: all ids in order, and where each text's ids begin."""
        slots, first = self._located(texts)
        counts = np.diff(self.ends)[slots]
        total = np.concatenate(([0], np.cumsum(counts)))
        source = np.arange(total[-1]) + np.repeat(self.ends[slots] - total[:-1], counts)
        return self.ids[source], total[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a file; Python workers keep it from task to task."""
    return Encoder(path)


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of a text, as the tokenizer's library gives them; 0 for null.

    No begin, end or other special tokens are added.
    """

    @F.arrow_udf("long")
    def sizes(texts: pa.Array) -> pa.Array:
        counts = [encoder(path).count(part) for part in slices(texts, BATCH_BYTES)]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return sizes(text)


def count_tokens(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """Sizes of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows each give a row.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
