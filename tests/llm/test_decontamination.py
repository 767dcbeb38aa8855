"""Benchmark passages planted in made-up documents."""

import random

from pyspark.sql import functions as F

from riskframe.llm.decontamination import leaks


def test_planted_passages_are_found(spark):
    draw = random.Random(4)
    words = [f"v{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(12, 60)))) for i in range(30)]
    documents, planted = [], {}
    for doc in range(60):
        text = draw.choices(words, k=draw.randrange(0, 400))
        if doc % 2:
            item = draw.choice(items)
            passage = item[1].upper().split()
            if doc % 4 == 1 and len(passage) > 50:
                passage[len(passage) - 2] = "changed"
            at = draw.randrange(len(text) + 1)
            text[at:at] = passage
            planted[doc] = (item[0], at)
        documents.append((doc, "\n".join(text)))
    documents += [(100, None), (101, "")]
    benchmark = spark.createDataFrame(items + [(90, None), (91, ""), (92, "too short"), items[0]],
                                      "item_id long, text string")
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    found = {r.doc_id: [(x.item_id, x.first_word) for x in r.leaks]
             for r in frame.select("doc_id", leaks(F.col("text"), benchmark).alias("leaks")).collect() if r.leaks}
    assert {k: {item for item, _ in v} for k, v in found.items()} == {k: {v[0]} for k, v in planted.items()}
    assert frame.select(F.size(leaks(F.col("text"), benchmark.limit(0)))).distinct().first()[0] == 0


def test_document_that_is_an_item_cut_short(spark):
    item = [f"v{i}" for i in range(50)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "other words " * 30)], "item_id long, text string")
    cuts = {"end": item[:-3], "start": item[3:], "both": item[2:-2], "too short": item[:35]}
    frame = spark.createDataFrame([(name, " ".join(words)) for name, words in cuts.items()], "name string, text string")
    found = {r.name: [(x.item_id, round(x.similarity, 3), x.first_word, x.words) for x in r.leaks]
             for r in frame.select("name", leaks(F.col("text"), benchmark).alias("leaks")).collect()}
    assert found == {"end": [(1, 0.935, 0, 47)], "start": [(1, 0.935, 0, 47)], "both": [(1, 0.913, 0, 46)], "too short": []}
