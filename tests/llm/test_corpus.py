"""Near copies, contamination, lines, shards, archives and the pipeline. All texts are made up for the tests."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import decontaminate, lines, ngrams, sharding, warc

WORDS = [f"w{i}" for i in range(500)]


def near_copies(seed: int, groups: int, size: int) -> list:
    """Texts of 8 to 120 words, each with copies that have a few words changed."""
    random.seed(seed)
    texts = [None, "", "one", "One", "two words"]
    for _ in range(groups):
        base = random.choices(WORDS, k=random.randrange(8, 120))
        for _ in range(size):
            copy = list(base)
            for _ in range(random.randrange(4)):
                copy[random.randrange(len(copy))] = random.choice(WORDS)
            texts.append(" ".join(copy))
    random.shuffle(texts)
    return list(enumerate(texts))


def brute_groups(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if group[b] < group[a] and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("tile_rows", [1000, 3])
def test_groups_equal_brute_force(documents, monkeypatch, tile_rows):
    monkeypatch.setattr(ngrams, "TILE_ROWS", tile_rows)
    rows = near_copies(1, 12, 8)
    found = ngrams.similar_groups(documents(*rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 4, 85)


def test_documents_without_given_ids(spark, documents):
    docs = documents(*[(i, f"text {i}") for i in range(2000)], (7, "again"), (None, "no id"))
    left = ngrams.without(docs, spark.createDataFrame([(7,), (7,), (1500,), (99999,)], "id long"))
    assert sorted(left.collect(), key=repr) == sorted(docs.where("doc_id is null or doc_id not in (7, 1500)").collect(), key=repr)


def test_documents_without_copies_stay_in_their_partition(spark, documents):
    import corpus_pipeline as pipeline

    rows = [(i, " ".join(f"w{i % 190}x{k}" for k in range(9))) for i in range(200)]
    docs = documents(*rows).repartitionByRange(4, "doc_id").withColumn("home", F.spark_partition_id())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were many copies
    try:
        left = pipeline.drop_near_copies(spark, docs, "").withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(r.doc_id for r in left) == list(range(190))
    assert all(r.home == r.now for r in left)


def test_texts_that_share_only_a_common_line_are_not_all_compared(documents, monkeypatch):
    compared, link = [], ngrams.tile_links
    monkeypatch.setattr(ngrams, "TILE_ROWS", 5)
    monkeypatch.setattr(ngrams, "tile_links", lambda tiles, *how: compared.append(tiles.count()) or link(tiles, *how))
    line = "ten words that stand in each of these texts alike"
    rows = [(i, f"{line} " + " ".join(f"w{i}x{k}" for k in range(7))) for i in range(60)]
    rows += [(100 + i, f"{text} more") for i, text in rows[::20]]
    found = ngrams.similar_groups(documents(*rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 4, 85)
    assert sum(compared) < 3 * len(rows)


def test_short_texts_right_at_the_limit_are_linked(documents):
    words = "one two three four five six seven eight nine ten eleven twelve".split()
    rows = [(1, " ".join(words[:8])), (2, " ".join(words[:9])), (3, " ".join(words[4:12])), (4, " ".join(words[3:12])),
            (5, " ".join(words[:3] * 5)), (6, " ".join(words[:7]))]
    found = ngrams.similar_groups(documents(*rows), n=5, similarity=0.8).collect()
    expected = brute_groups(rows, 5, 80)
    assert expected[2] == (5, 1) and expected[4] == (5, 3)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_block_keys_from_the_smallest_size_that_can_have_a_link(percent):
    smallest = next(n for n in range(1, 100) if n * 100 >= percent * (n + 1))
    ngram_set = np.arange(1, smallest + 2).astype(np.uint64)
    keys = [ngrams.block_keys(ngram_set[:n], percent / 100) for n in (smallest - 1, smallest, smallest + 1)]
    assert not keys[0].size and np.intersect1d(keys[1], keys[2]).size


def test_groups_of_an_empty_table(documents):
    assert ngrams.similar_groups(documents((1, "x")).limit(0)).count() == 0


def test_overlap_counts_thin_and_dense_columns():
    random.seed(2)
    sets = [np.unique(np.array(random.choices(range(60), k=30) + random.choices(range(60, 4000), k=30), np.uint64))
            for _ in range(50)]
    expected = [[len(set(a.tolist()) & set(b.tolist())) for b in sets] for a in sets]
    assert (ngrams.overlap_counts(sets) == np.array(expected)).all()


def test_block_keys_find_pairs_at_the_limit():
    rng = np.random.default_rng(4)
    for size in (7, 12, 40, 300, 2000):
        for _ in range(30):
            pool = rng.integers(0, 2**63, size * 2).astype(np.uint64)
            fewer = int(size * 0.15)
            whole, part = np.unique(pool[:size]), np.unique(pool[:size - fewer])
            assert np.intersect1d(ngrams.block_keys(whole, 0.85), ngrams.block_keys(part, 0.85)).size


def test_contamination_spans_point_to_the_original(spark, documents):
    item = "Who wrote, in 1900, the ÉTUDE that every pupil of the old school had to learn by heart?"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "Short one"), (3, None), (None, "lost id")], "item_id long, text string")
    docs = documents((1, "é!  " + item.replace(" ", "\n")), (2, "a short, ONE it is"), (3, None), (4, "shortone"), (5, "lost id"),
                     (6, " ".join(item.split()[:12])))
    found = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, benchmark).withColumn("bad", decontaminate.contaminated()).collect()}
    assert found[1].hits["n_hit"] == 18 and found[1].hits["items"] == ["1"] and found[1].bad
    span = found[1].hits["spans"][0]
    assert found[1].text[span["start"]:span["end"]].split() == item.rstrip("?").split()
    assert found[2].hits["items"] == ["2"] and found[2].hits["n_hit"] == 2
    assert found[5].hits["n_hit"] == 2 and found[5].hits["items"] == []
    assert [found[i].hits["n_hit"] for i in (3, 4, 6)] == [0, 0, 0] and found[3].hits["n_words"] == 0
    passes = decontaminate.benchmark_hits(docs, benchmark, runs_per_pass=1).collect()
    assert {r.doc_id: r.hits for r in passes} == {i: r.hits for i, r in found.items()}


def test_widespread_lines_stay_in_one_document(documents):
    rows = [(i, f"own {i}\n menu \nshared by few" if i < 3 else f"own {i}\nmenu\r", None, f"s{i % 8}") for i in range(20)]
    rows += [(50, None, None, "s1"), (51, "", None, None), (52, "own 52\nown 52", None, "s1")]
    found = {r.doc_id: r for r in lines.drop_widespread_lines(documents(*rows), min_sites=8).collect()}
    assert found[0].text == rows[0][1] and found[0].n_lines_dropped == 0
    assert found[1].text == "own 1\nshared by few" and found[19].text == "own 19"
    assert found[1].n_chars == len(found[1].text) and found[0].n_chars == len(rows[0][1])
    assert found[50].text is None and found[52].text == "own 52\nown 52" and len(found) == len(rows)


def test_shards_are_contiguous_and_even(spark):
    random.seed(6)
    rows = [(i, random.randrange(100)) for i in range(3000)] + [(5000, None), (5000, 3)]
    found = sharding.balanced_shards(spark.createDataFrame(rows, "id long, size long"), "size", ["id"], 7).collect()
    ordered = sorted(found, key=lambda r: (r.shard, r.slot))
    assert [r.id for r in ordered] == sorted(i for i, _ in rows)
    parts = [[r for r in ordered if r.shard == s] for s in range(7)]
    sizes = [sum(r.size or 0 for r in p) for p in parts]
    assert max(sizes) - min(sizes) <= 200 and all([r.slot for r in p] == list(range(len(p))) for p in parts)


def test_archives_round_trip(spark, tmp_path):
    html = {3: "é" * 4000, 1: None, 2: "", 7: "é" * 4000, 9: "x\r\n\r\ny", 5: "é" * 4000}
    pages = spark.createDataFrame([(i, f"https://a.example/{i}\n", h) for i, h in html.items()], "page_id long, url string, html string")
    files = warc.archive_pages(pages.repartition(2), str(tmp_path / "archives"))
    chunks = warc.read_archives(files, size=1000).collect()
    read = {}
    for c in sorted(chunks, key=lambda c: c.chunk):
        read[c.record_id] = read.get(c.record_id, b"") + c.data
        if c.record_type == "response":
            assert c.digest_so_far == base64.b32encode(hashlib.sha1(read[c.record_id]).digest()).decode()
    assert read == {f"urn:page:{i}": b"" if i in (5, 7) else (h or "").encode() for i, h in html.items()
                    } | {"urn:page:2": b""}
    listed = {r.page_id: r for r in warc.archived_pages(spark, pages, str(tmp_path / "again")).collect()}
    assert {i: r.refers_to for i, r in listed.items()} == {3: None, 1: None, 2: 1, 7: 3, 9: None, 5: 3}
    assert listed[7].payload_bytes == 8000 and listed[7].payload_digest == listed[3].payload_digest


def test_pipeline_keeps_clean_documents(spark, small, tokenizer):
    import corpus_pipeline as pipeline

    docs = pipeline.table(spark, small, "documents")
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
        kept = pipeline.stored(kept, "test-stage")
        assert docs.count() * 0.8 < kept.count() <= docs.count()
        docs = kept
    packed = pipeline.pack_sequences(spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()
