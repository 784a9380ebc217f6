"""The fetch plan: no origin twice within the gap, one URL a slot, and as short as that allows."""

import random
from collections import Counter, defaultdict

import pytest

from sitelens.operators.schedule import fetch_schedule

CHANCE = random.Random(4)
CASES = {
    "one busy site": ([7, 1, 1], 3),
    "busy sites and many others": ([9, 9, 8, 8, 8, 3, 2, 1, 1], 4),
    "hardly any pause": ([5, 4, 4, 4, 4, 4, 4], 6),
    "more busy sites than the gap": ([4] * 9 + [3, 3, 1], 5),
    "single pages": ([1] * 12, 20),
    "random": ([CHANCE.randint(1, 12) for _ in range(25)], 20),
    "random and short": ([CHANCE.randint(1, 12) for _ in range(25)], 3),
    "no gap": ([3, 2], 1),
}


@pytest.mark.parametrize("case", CASES)
def test_plan_keeps_its_rules(spark, case):
    sizes, gap = CASES[case]
    rows = [(f"https://s{o}.example/{i}", f"https://s{o}.example") for o, size in enumerate(sizes) for i in range(size)]
    frontier = spark.createDataFrame(rows, "url string, origin string")
    plan = fetch_schedule(frontier.repartition(3), gap).collect()
    assert sorted((r.url, r.origin) for r in plan) == sorted(rows)
    assert len({r.slot for r in plan}) == len(rows) and min(r.slot for r in plan) == 0
    slots = defaultdict(list)
    for r in plan:
        slots[r.origin].append(r.slot)
    for own in map(sorted, slots.values()):
        assert all(b - a >= gap for a, b in zip(own, own[1:]))
    most, count = max(sizes), Counter(sizes)[max(sizes)]
    assert max(r.slot for r in plan) == max(len(rows), (most - 1) * gap + count) - 1
    assert sorted(map(tuple, fetch_schedule(frontier.coalesce(1), gap).collect())) == sorted(map(tuple, plan))


def test_nothing_to_fetch(spark):
    assert fetch_schedule(spark.createDataFrame([], "url string, origin string")).collect() == []
