"""The shingle join against a comparison of every pair."""

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from riskframe.llm import hashing, ngram_join
from riskframe.llm.components import connected_components
from riskframe.llm.ngram_join import similar_documents


def brute_force(rows):
    sets = []
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = {doc_id: doc_id for doc_id, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(s), group[doc_id]) for doc_id, s in sets}


@pytest.mark.parametrize("limit", [64, 1])
def test_groups_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(ngram_join, "PAIRWISE_LIMIT", limit)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(ngram_join, "LEADERS", 2)
    draw = random.Random(5)
    words = [f"W{i}" for i in range(400)]
    passage = " ".join(draw.choices(words, k=60))
    rows = []
    for group in range(25):
        text = draw.choices(words, k=draw.choice([3, 5, 6, 9, 20, 60, 200]))
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(text)
            for _ in range(draw.choice([0, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy) + draw.choice(["", "", " " + passage]))
    # Invented odd rows: null, blank, one word, other white space, a tie of exact copies.
    rows += [None, "", " \t\n", "one", "ONE", "a\x0bb\x0cc d  e f", "A b c d e f", " x éÉ", rows[0], rows[0]]
    rows = list(enumerate(rows))
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as set_id", "1 as n")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame).collect()}
    assert found == brute_force(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_copies_without_ids(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text), (None, text + " end"), (4, text + " other")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in found] == [4, 4, 4]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_hashing_a_large_batch_takes_little_memory():
    texts = pa.array([" ".join(f"word{i * j % 997}" for j in range(300)) for i in range(2000)])
    hashing._powers.cache_clear()
    tracemalloc.start()
    try:
        for _, _, data, offsets in hashing.text_slices(texts):
            hashing.shingle_sets(data, offsets)
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()
