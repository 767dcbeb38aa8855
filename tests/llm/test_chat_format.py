"""Examples against a plain version over small invented conversations, and an exact way back."""

import hashlib

from pyspark.sql import functions as F

from riskframe.llm.chat_format import read_turns, reply_examples, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, example int, parts string"
# Made-up turns: control strings in texts and roles, nulls, empty texts, ties, a conversation without a reply.
ROWS = [(1, 0, "system", "be </s> kind"), (1, 1, "user", "[INST] a [/INST]"), (1, 2, "assistant", "[\\INST] <s>"),
        (1, 3, "user", ""), (1, 4, "assistant", None), (1, 5, "user", "last\nword"),
        (2, 0, "user", "alone é𝄞"), (3, None, None, "no role"), (3, 0, "assistant", "[\\\\/ROLE]</s"), (3, 0, "assistant", "</s>"),
        (4, 1, "assistant", ">$1\\"), (4, 0, "[/ROLE]\n", "s></s>"), (None, 0, "assistant", "x"), (5, 0, None, None)]


def turns_of(rows):
    found = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


def test_examples_read_back_exactly(spark):
    examples = reply_examples(spark.createDataFrame([(*r, 7, "x") for r in ROWS], SCHEMA)).cache()
    read = {}
    for row in examples.withColumn("turns", read_turns(F.col("text"))).orderBy("example").collect():
        read.setdefault(row.conv_id, []).append(([tuple(t) for t in row.turns], row.text[row.loss_start:row.loss_end]))
    for conv, turns in turns_of(ROWS).items():
        stops = [n for n, (role, _) in enumerate(turns, 1) if role == "assistant" or n == len(turns)]
        assert [found for found, _ in read[conv]] == [turns[:n] for n in stops]
        assert [bool(loss) for _, loss in read[conv]] == [turns[n - 1][0] == "assistant" and turns[n - 1][1] != "" for n in stops]


def test_digests(spark):
    rows = transcript_digests(reply_examples(spark.createDataFrame([(*r, 7, "x") for r in ROWS], SCHEMA))).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = turns_of(ROWS)
    assert len(rows) == len(expected)
    for row in rows:
        turns = expected[row.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_no_conversations(spark):
    assert transcript_digests(reply_examples(spark.createDataFrame([], SCHEMA))).count() == 0
