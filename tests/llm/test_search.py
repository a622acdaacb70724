"""Ranked search against a plain search that scores every document for every item."""

import math
import re
from collections import Counter

from shortfall.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def plain_search(docs, items, k):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    held = [c for _, c in counts if c]
    n_docs, length = len(held), sum(c.total() for c in held)
    answers = []
    for item_id, text in items:
        terms = set(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in held) + 1))) for t in terms}
        scores = []
        for doc_id, count in counts:
            if count:
                damping = 10 + 90 * count.total() * n_docs // length
                scores.append((-sum(weight[t] * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * damping)) for t in terms), doc_id))
        answers += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(answers)


def run(spark, folder, docs, items, k=10):
    search.write_index(spark.createDataFrame([(*d, "other") for d in docs], DOCS).repartition(3), f"{folder}/index")
    found = search.search_index(spark, f"{folder}/index", spark.createDataFrame([(*i, 7) for i in items], ITEMS), k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


def made_up_docs():
    # Words come with very unequal frequencies; lengths run from one word to thousands.
    docs, state = [], 7
    for doc_id in range(300):
        words = []
        for _ in range(1 + (doc_id * doc_id) % 400 + (3000 if doc_id % 97 == 0 else 0)):
            state = (state * 48271) % 2147483647
            words.append(f"w{int(400 ** (state / 2147483647))}")
        docs.append((doc_id, " ".join(words)))
    return docs


def test_finds_what_scoring_every_document_finds(spark, scratch_dir, monkeypatch):
    docs = made_up_docs()
    items = [(i, " ".join(docs[i * 7][1].split()[:1 + 3 * i])) for i in range(30)] + [(99, "w1"), (100, "nowhere")]
    monkeypatch.setattr(search, "ITEMS", 8)
    assert run(spark, scratch_dir, docs, items) == plain_search(docs, items, 10)


def test_odd_rows(spark, scratch_dir):
    docs = [(1, None), (2, ""), (3, "!?"), (4, "Één één ÉÉN x_y"), (5, "één"), (5, "één"), (-6, "X y 10"), (7, "x" * 70_000)]
    items = [(1, "ÉÉN X"), (2, None), (3, ""), (4, "één, één; één"), (5, "x" * 70_000), (-1, "10")]
    assert run(spark, scratch_dir, docs, items, k=3) == plain_search(docs, items, 3)


def test_rows_that_share_an_item_id_are_one_item(spark, scratch_dir):
    docs = [(1, "a b"), (2, "b c"), (3, "d")]
    assert run(spark, scratch_dir, docs, [(1, "a"), (1, "c"), (1, "c")]) == plain_search(docs, [(1, "a c")], 10)


def test_empty_tables(spark, scratch_dir):
    assert run(spark, f"{scratch_dir}/a", [], [(1, "a")]) == []
    assert run(spark, f"{scratch_dir}/b", [(1, "a")], []) == []
