"""Source targets against step-by-step filling, and the words taken against the targets."""

import random
from collections import defaultdict

import pytest

from riskframe.llm.mixing import mix, mixed_documents, source_targets


def filled(sizes, weights, share, epochs):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = share * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > epochs * sizes[s]}
        for s in full or open_:
            target[s] = epochs * sizes[s] if full else level * weight[s]
            left -= target[s]
        open_ -= full or open_
    return target


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 10, "c": 50, None: 40}, {"a": 5, "b": 5}, {"x": 7}, {"a": 0, "b": 3}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(frame).collect()}
    assert found == pytest.approx(filled(sizes, (3, 1, 2), 1.5, 2))


def test_words_taken_meet_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", None]), " ".join(["w"] * draw.randrange(0, 90)), "clash")
            for i in range(300)] + [(300, "b", None, "clash"), (7, "a", "again again", "clash")]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    found = mix(frame)
    assert found.columns == ["doc_id", "source", "text", "size", "mix"]
    taken, target = defaultdict(int), {}
    for r in found.collect():
        assert r.mix.size == len((r.text or "").split()) and 0 <= r.mix.taken <= 2 * r.mix.size
        taken[r.source] += r.mix.taken
        target[r.source] = r.mix.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sorted(map(str, found.collect())) == sorted(map(str, mix(frame.repartition(7)).collect()))
    copies = mixed_documents(frame)
    assert copies.columns == frame.columns
    assert abs(sum(len(r.text.split()) for r in copies.collect()) - sum(target.values())) < 3 * 90
    assert mix(frame.limit(0)).count() == 0
