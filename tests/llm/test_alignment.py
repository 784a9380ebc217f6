"""Alignment of two tokenizers, compared with whole-text encoding and a search over all token pairs."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sitelens.llm import alignment

LETTERS = ["a", "b", "the", "The", " ", " ", "  ", "\n", "\t", "\r", ".", ",", "'s", "é", " ", "▁", "日本", "🙂",
           "1", "23", "<|endoftext|>", "</s>", " ", "\x00"]


def _overlaps(a_ends, b_ends):
    starts = lambda ends: [0, *ends[:-1]]
    return [(i, j) for i, (s, e) in enumerate(zip(starts(a_ends), a_ends))
            for j, (t, f) in enumerate(zip(starts(b_ends), b_ends)) if s < f and t < e]


@pytest.mark.parametrize("work", [1, 3, 256])
def test_merge_path_finds_all_overlaps_in_order(work):
    chance = random.Random(work)
    for size in (1, 2, 7, 60):
        for _ in range(20):
            a, b = (sorted({size, *(chance.randint(1, size) for _ in range(chance.randint(0, size)))}) for _ in "ab")
            found = alignment.merge_path(np.array(a), np.array(b), work)
            assert list(zip(*(x.tolist() for x in found))) == _overlaps(a, b)
    assert [len(x) for x in alignment.merge_path(np.empty(0, int), np.empty(0, int))] == [0, 0]


def _expected(texts, byte_level, sentence_piece):
    """Row for row what :func:`alignment.aligned` returns, from whole texts and all pairs of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=sentence_piece)
    a.encode_special_tokens = True
    links, rows = [], []
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        b_bytes = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in b_ids]
        if text and b"".join(b_bytes) != b" " + text.encode():
            a_ids, b_ids, b_bytes = [], [], []
        a_ends = np.cumsum([len(a.id_to_token(i)) for i in a_ids]).tolist()
        b_ends = np.cumsum([len(x) for x in b_bytes]).tolist()
        own = _overlaps(a_ends, b_ends)
        links.append([(a_ids[i], b_ids[j]) for i, j in own])
        cuts = [0, *sorted(set(a_ends) & set(b_ends))]
        named = ";".join("|".join(",".join(str(i) for i, e in zip(ids, ends) if s < e <= t)
                                  for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))) for s, t in zip(cuts, cuts[1:]))
        rows.append((len(a_ids), len(b_ids), len(cuts) - 1, len(own), hashlib.sha256(named.encode()).hexdigest() if named else ""))
    counts = Counter(link for own in links for link in own)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return [(n_a, n_b, groups, n, sum(counts[x] == most[x[1]] for x in own), sum(counts[x] for x in own), digest)
            for (n_a, n_b, groups, n, digest), own in zip(rows, links)]


def test_alignment_equals_brute_force(documents, tokenizer, monkeypatch):
    chance = random.Random(5)
    texts = ["".join(chance.choices(LETTERS, k=chance.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " ", "hello", "hello", "hello ", "word " * 3000, "x" * 5000]
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    found = alignment.aligned(documents(*enumerate(texts)).repartition(5), *files).collect()
    got = {r.doc_id: tuple(r)[1:] for r in found}
    assert len(found) == len(texts)
    assert [got[k] for k in range(len(texts))] == _expected(texts, *files)


def test_repeated_rows_count_and_empty_tables_work(documents, tokenizer):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    twice = alignment.aligned(documents((1, "hello there"), (1, "hello there")), *files).collect()
    once = alignment.aligned(documents((1, "hello there")), *files).first()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].count_sum == 2 * once.count_sum
    assert alignment.aligned(documents((1, "a")).where("false"), *files).collect() == []
