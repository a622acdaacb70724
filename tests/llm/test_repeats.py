"""Runs of repeated words against a search that tries every period at every word."""

import hashlib
import random

import numpy as np

from shortfall.llm import repeats
from shortfall.llm.repeats import find_runs, run_digests, run_parts, z_function


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(spark, texts):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    rows = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs, text
        collapsed = plain_collapse(words, runs)
        assert rows[i].collapsed == (collapsed if runs else None)
        assert rows[i].collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words = [rng.choice("ab") if rng.random() < 0.9 else rng.choice("cdefgh") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            motif = [rng.choice("abcd") for _ in range(rng.randrange(1, 40))]
            size = int(len(motif) * rng.uniform(2, 9))
            at = rng.randrange(len(words) + 1)
            words[at:at] = (motif * 9)[:size]
        texts.append(" ".join(words))
    check(spark, texts)


def test_odd_texts(spark):
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 16:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    check(spark, [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "é\x0bé\fé é\ré\né é", "a a a a", " x y x y x y x y",
                  "w " * 3000, "u v " * 1500 + "u", fibonacci[-1], f"{'p q r ' * 40}s {'p q r ' * 40}", f"{'n ' * 7}m " * 30])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a " * 9), (1, "a " * 9), (None, "b " * 6)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.runs[0].length) for r in find_runs(docs).collect()) == [(0, 6), (1, 9), (1, 9)]
    assert find_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d d d d d d d d"), (2, "a b")], "doc_id long, text string")
    first, second = run_digests(docs).orderBy("doc_id").collect()
    assert first[:6] == (1, 3, 6, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"0,6,1\n6,8,2\n14,8,1\n").hexdigest()
    assert second[:6] == (2, 0, None, None, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_long_runs_are_solved_once(monkeypatch):
    """Not at each of their words, nor for multiples of their period."""
    solved, solve = [], repeats._solve
    monkeypatch.setattr(repeats, "_solve", lambda *args: solved.append(args) or solve(*args))
    others = np.arange(10, 60)
    words = np.concatenate([others, np.full(900, 1), others, np.tile([2, 3, 4], 300), others])
    parts = run_parts(np.concatenate([words, words]), np.array([0, len(words), 2 * len(words)]))
    assert parts == {text: {(1, 50, 950), (3, 1000, 1900)} for text in (0, 1)}
    assert len(solved) == 4


def test_z_function():
    s = [1, 1, 2, 1, 1, 2, 1, 3]
    assert z_function(s).tolist() == [0, 1, 0, 4, 1, 0, 1, 0]
