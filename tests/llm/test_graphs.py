"""Connected parts, compared with a plain search over the links."""

import random

import numpy as np
import pytest

from sitelens.llm import graphs


def _expected(links):
    part = {}
    for a, b in links:
        one, other = part.setdefault(a, {a}), part.setdefault(b, {b})
        if one is not other:
            one |= other
            part.update(dict.fromkeys(other, one))
    return {(x, min(own)) for x, own in part.items() if len(own) > 1}


def _cases():
    chance = random.Random(7)
    chain = [(i, i + 1) for i in range(400)]
    star = [(1000 + i, 5) for i in range(500)]
    sparse = [(chance.randrange(600), chance.randrange(600)) for _ in range(350)]
    far = [(-2 ** 63, 2 ** 63 - 1), (0, -2 ** 63), (3, 3), (7, 7)]
    return {"chain": chain, "star": star * 2, "sparse": sparse, "far": far, "none": []}


@pytest.mark.parametrize("case", _cases())
def test_components_equal_a_search(spark, case):
    links = _cases()[case]
    random.Random(1).shuffle(links)
    table = spark.createDataFrame(links, "a long, b long").repartition(6)
    parts = graphs.components(table)
    assert len({tuple(r) for r in parts.collect()}) == parts.count()
    assert {tuple(r) for r in graphs.with_least(parts).select("id", "component").collect()} == _expected(links)


def test_links_of_one_task():
    nodes, names = graphs.joined(np.array([4, 2, 9]), np.array([2, 8, 9]))
    assert nodes.tolist() == [2, 4, 8, 9]
    assert len(set(names[:3].tolist())) == 1 and names[0] in (2, 4, 8) and names[3] == 9
