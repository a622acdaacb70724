"""Hashed character n-grams of texts, as sparse counts or presence vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shortfall.llm.texts import flat


def letters_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, bounds)`` of the texts in lower case, anything but letters turned into single spaces.

    Works on UTF-8 bytes: A-Z and the capitals of Latin-1 are lowered, other
    characters beyond ASCII stay as they are.
    """
    data, bounds = flat(texts)
    lower = data | 32
    ascii_letter = (lower >= 97) & (lower <= 122) & (data < 128)
    clean = np.where(ascii_letter, lower, np.where(data >= 128, data, 32)).astype(np.uint8)
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    clean[capital] += 32
    keep = np.ones(len(data), bool)
    keep[1:] = (clean[1:] != 32) | (clean[:-1] != 32)
    kept = np.concatenate(([0], np.cumsum(keep)))
    return clean[keep], kept[bounds]


def codes(data: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """The bucket of the n-gram of ``size`` bytes that begins at each byte; shorter at the very end."""
    value = np.zeros(len(data), np.uint64)
    padded = np.concatenate([data, np.zeros(size, np.uint8)])
    for step in range(size):
        value = value * np.uint64(257) + padded[step:step + len(data)] + np.uint64(1)
    value *= np.uint64(0x9E3779B97F4A7C15)
    return ((value >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)


def count_matrix(data: np.ndarray, bounds: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """How often each text holds each bucket's n-grams: a row per text, ``float32``."""
    gram = codes(data, size, buckets)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # An n-gram that would run into the next text is none, but a short text still has one.
    position = np.arange(len(data))
    whole = (position + size <= bounds[text + 1]) | (position == bounds[text])
    flat_counts = np.bincount(text[whole] * buckets + gram[whole], minlength=(len(bounds) - 1) * buckets)
    return flat_counts.reshape(-1, buckets).astype(np.float32)
