"""Near copies by MinHash, compared with the Jaccard similarity of all pairs."""

import random

import numpy as np

from sitelens.llm import minhash


def _sets(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _expected(rows, n, percent):
    sets = {i: _sets(text, n) for i, text in rows}
    part = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


def _texts():
    chance = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        text = chance.choices(words, k=chance.choice([3, 8, 30, 120]))
        for _ in range(chance.randint(1, 6)):
            rows.append(" ".join(text))
            text = list(text)
            text[chance.randrange(len(text))] = chance.choice(words)
    rows += [None, "", " \n", "one", "ONE", "a b c d e f g h", "a b c d e f g h i", "common line " * 50, "common line " * 60]
    return list(enumerate(rows, 100))


def test_groups_equal_all_pairs(documents):
    rows = _texts()
    for n, similarity in ((4, 0.8), (5, 0.8)):
        found = minhash.near_copies(documents(*rows).repartition(4), n, similarity)
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _expected(rows, n, round(similarity * 100))


def test_repeated_rows_clashing_names_and_empty_tables(documents, spark):
    twice = documents((1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")).selectExpr("*", "1 AS id", "2 AS component", "3 AS n")
    assert sorted(map(tuple, minhash.near_copies(twice).collect())) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert minhash.near_copies(twice.where("false")).collect() == []


def test_signatures_shift_one_permutation():
    table = minhash.ranks(16)
    assert (table[5][1:] == table[6][:-1]).all()  # a shift by one cell
    assert len(np.unique(table[:, 0])) == minhash.CELLS  # each rank once
    one, other = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    same = np.mean(minhash.signature(one, 4000) == minhash.signature(other, 4000))
    assert abs(same - 800 / 1200) < 0.1
