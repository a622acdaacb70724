"""Products that run short together, on made-up tasks."""

from collections import Counter
from itertools import combinations

import pytest

from shortfall.operators.together import short_together
from shortfall.sources.tables import ASSEMBLIES, PRODUCTS


@pytest.mark.parametrize("block", [3, 64])
def test_pairs_of_large_and_small_tasks(spark, block):
    # Made-up tasks: one lacks every product, some lack a few, one is in the central warehouse, one has no row.
    codes = [f"{i:08d}" for i in range(40)]
    lacking = {1: codes, **{t: codes[t % 5:t % 5 + 3] for t in range(2, 30)}, **{t: codes[20:22] for t in range(30, 34)}}
    tasks = [{"id": t, "assembly_zone": None if t % 2 else "A"} for t in lacking] + [{"id": 90, "assembly_zone": "WH"}]
    short = [(t, c, 1) for t, held in lacking.items() for c in held]
    other = [(1, codes[0], 1), (90, codes[20], 1), (90, codes[21], 1), (91, codes[0], 1), (2, codes[30], 2), (3, codes[30], 5)]
    lines = [{"id": i, "assembly_id": t, "lm_code": c, "quantity": 2, "collected_quantity": got, "black_list": i % 3 == 0}
             for i, (t, c, got) in enumerate(short + other)]
    found = short_together(spark.createDataFrame(tasks, ASSEMBLIES), spark.createDataFrame(lines, PRODUCTS), block=block)
    single = Counter(c for held in lacking.values() for c in held)
    both = Counter(p for held in lacking.values() for p in combinations(sorted(held), 2))
    expected = {(a, b, single[a], single[b], k, k * len(lacking) / (single[a] * single[b])) for (a, b), k in both.items()
                if k >= 5 and k * len(lacking) > single[a] * single[b]}
    assert (codes[20], codes[21]) in {row[:2] for row in expected}
    assert sorted(found.collect()) == sorted(expected)


def test_no_tasks(spark):
    assert short_together(spark.createDataFrame([], ASSEMBLIES), spark.createDataFrame([], PRODUCTS)).count() == 0
