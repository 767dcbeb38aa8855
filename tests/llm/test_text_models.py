"""Toxicity and language models on held-out texts made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import language, toxicity


def test_pair_of_words_matters_more_than_each_alone():
    machine = toxicity.FactorizationMachine(-4.0, np.array([1, 2]), np.zeros(2), np.array([[3.0], [3.0]]))
    alone_and_together = machine.probability(np.array([0, 1, 2, 2]), np.array([1, 2, 1, 2]), 3)
    assert (alone_and_together[:2] < 0.05).all() and alone_and_together[2] > 0.95


def test_held_out_toxic_texts_are_found(spark):
    draw = random.Random(3)
    def text(toxic):
        words = [f"w{''.join(draw.choices('abcdefgh', k=2))}" for _ in range(draw.randrange(5, 300))]
        return " ".join(words + ["Grolp"] * toxic)  # an insult invented for the test
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.where("doc_id < 1000"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0), (-3, "GROLP!!", 1)], frame.schema)
    scored = frame.where("doc_id >= 1000").unionByName(odd).withColumn("p", toxicity.score(model, F.col("text"), spark))
    assert scored.where((F.col("p") >= 0.5) != (F.col("toxic") == 1)).count() == 0


def test_words_toxic_only_together_are_learned(spark):
    draw = random.Random(8)
    # Invented words: "grolp" is an insult, "zarn" and "vims" are harmful only in one text.
    kinds = [("grolp", 1)] * 350 + [("zarn vims", 1)] * 40 + [("zarn", 0)] * 180 + [("vims", 0)] * 180 + [("", 0)] * 1250
    rows = [(" ".join(draw.choices([f"w{a}{b}" for a in "abcdefgh" for b in "abcdefgh"], k=20)) + " " + words, toxic)
            for words, toxic in kinds]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([("zarn wab vims", 1), ("zarn wab", 0), ("wab vims", 0), ("grolp", 1), ("wab", 0)],
                                  "text string, toxic int")
    found = asked.select("toxic", toxicity.score(model, F.col("text"), spark).alias("p")).collect()
    assert [int(r.p >= 0.5) for r in found] == [r.toxic for r in found]


def test_no_labels_scores_nothing(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    assert spark.range(1).select(toxicity.score(model, F.lit("any"), spark)).first()[0] < 0.01


def test_code_lengths_sum_to_one():
    counts = np.zeros(language.SYMBOLS**3, dtype=int)
    counts[np.random.default_rng(1).integers(0, len(counts), 5000)] += 3
    total = np.exp2(-language.code_lengths(counts)).reshape(-1, language.SYMBOLS).sum(1)
    assert np.allclose(total, 1)


def test_languages(spark):
    samples = {"aa": "the quick reader likes these other things and that ", "bb": "der schnelle Leser mag diese Dinge über alles "}
    rows = [(i, lang, samples[lang] * (1 + i % 3)) for i in range(40) for lang in samples]
    trees = language.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    asked = [("other readers think", "aa"), ("LESER ÜBER DINGE", "bb"), (None, "und"), ("", "und"), ("12 !?", "und")]
    frame = spark.createDataFrame(asked, "text string, lang string").withColumn(
        "found", language.identify(trees, F.col("text"), spark))
    assert [r.found.lang for r in frame.collect()] == [lang for _, lang in asked]
    assert all(0 <= r.found.score <= 1 for r in frame.collect())
    nothing = language.fit(spark.createDataFrame([], "doc_id long, lang string, text string"))
    assert frame.select(language.identify(nothing, F.col("text"), spark).lang).distinct().first()[0] == "und"
