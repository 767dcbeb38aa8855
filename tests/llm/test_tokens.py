"""Token output as an exact round trip; counts after edits against counting anew."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from riskframe.llm.token_counts import CountTree, apply_edits, count_tree
from riskframe.llm.token_output import permuted, read_training_order, write_training_order
from riskframe.llm.tokens import SharedEncoder

PIECES = ["word", " ", "  ", "   ", "\n", " \n", "\t", "it's", "don't", "Éà", "漢字", "12", "3.5", "!?", "'", "ll", " ", "\x00", "🙂", "a" * 50,
          "<|endoftext|>"]


def texts(count, seed=1):
    draw = random.Random(seed)
    return ["".join(draw.choices(PIECES, k=draw.randrange(0, 400))) for _ in range(count)]


@pytest.fixture(scope="module")
def encoder(spark):
    return SharedEncoder(spark, os.environ["TOKENIZER_DIR"]).get()


def test_decoding_restores_the_text(encoder):
    for text in ["", *texts(200)]:
        ids = encoder.encode(text)
        assert encoder.decode(ids) == text and encoder.count(text) == len(ids) // 2


def test_tokens_follow_the_usual_split_pattern(spark, encoder):
    usual = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("usual", pat_str=usual, mergeable_ranks=encoder._encoding._mergeable_ranks, special_tokens={})
    signs = [*PIECES, "\x1c", "\x85", "\u3000", "\u2028", "\r\n", "\u200b", "'ve"]
    draw = random.Random(4)
    for _ in range(2000):
        text = "".join(draw.choices(signs, k=draw.randrange(0, 40)))
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == plain.encode(text, disallowed_special=())


def test_edits_keep_counts_exact(spark, encoder):
    draw = random.Random(8)
    for text in texts(60, 2):
        tree = CountTree.build(text, encoder)
        for _ in range(5):
            start = draw.randrange(len(text) + 1)
            end = min(len(text), start + draw.choice([0, 1, 5, 700]))
            expected = text[:start] + (new := "".join(draw.choices(PIECES, k=draw.choice([0, 1, 3])))) + text[end:]
            text, _ = tree.edit(text, start, end, new, encoder)
            assert text == expected and sum(tree.chars[1:2]) == len(text)
            assert sum(tree.tokens[1:2]) == encoder.count(text)
    rows = [(1, "some text", [(0, 4, "More"), None]), (2, None, [(9, 9, "new")]), (3, "kept", None)]
    frame = spark.createDataFrame(rows, "id int, text string, edits array<struct<start: int, length: int, text: string>>")
    edited = frame.withColumn("tree", count_tree(F.col("text"), spark)).withColumn(
        "edited", apply_edits(F.col("text"), F.col("tree"), F.col("edits"), spark))
    assert [r.edited.text for r in edited.orderBy("id").collect()] == ["More text", "new", "kept"]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 4097])
def test_order_is_a_permutation(size):
    places = permuted(np.arange(size), size, key=5)
    assert sorted(places) == list(range(size))
    assert size < 100 or (places != permuted(np.arange(size), size, key=6)).any()


def test_round_trip(spark, encoder, tmp_path):
    rows = list(enumerate(texts(80, 3))) + [(None, "no id " * 20), (-1, "real id"), (500, None), (501, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "in"))
    documents = spark.read.parquet(str(tmp_path / "in"))
    size = write_training_order(documents, str(tmp_path / "out"), sequence_tokens=16, shard_sequences=100)
    found = read_training_order(spark, str(tmp_path / "out"), 16, 100).orderBy("doc_id", "part").collect()
    assert sorted(r.place for r in found) == list(range(size))
    tokens = {}
    for r in found:
        tokens.setdefault(r.doc_id, []).extend(r.tokens[:r.n_tokens])
    expected = {i: [*np.frombuffer(encoder.encode(t or ""), "<u2").tolist(), 50256] for i, t in rows}
    assert tokens == expected
    assert write_training_order(documents.where("doc_id < -1"), str(tmp_path / "none")) == 0
    assert read_training_order(spark, str(tmp_path / "none")).count() == 0
