"""Chat transcripts as training examples: every assistant turn is learned once, after all turns before it.

A conversation with three replies gives three examples. Each holds the whole
conversation up to and including one reply, and a span that marks this reply as
the only text to learn. The turns are written as

- user: ``[INST]text[/INST]``
- assistant: ``text</s>``
- any other role: ``[ROLE]role[/ROLE]text</s>``

after one ``<s>``. A control string inside a text gets a backslash after its first
character (``[\\INST]``), and one that has backslashes there gets one more, so a text
can't end a turn and reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
_CONTROL = r"/?(?:INST\]|ROLE\]|s>)"
_TURN = r"(?s)\[INST\].*?\[/INST\]|\[ROLE\].*?</s>|.*?</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*{_CONTROL})", "$1$2")


def _written_turn(role: Column, text: Column) -> Column:
    return (F.when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
            .when(role == "assistant", F.concat(text, F.lit(END)))
            .otherwise(F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE]"), text, F.lit(END))))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per reply: ``conv_id, example, text, loss_start, loss_end``.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn``, null first, ties by role and text; repeated rows
    are turns of their own. A null role or text counts as empty, and rows without a
    ``conv_id`` form one conversation. The loss covers the characters from
    ``loss_start`` up to, not including, ``loss_end`` (counted from 0): one reply
    without its end mark. Turns after the last reply come as a last example with an
    empty span, so that no turn is lost; leave it out by ``loss_start < loss_end``
    where only learnable rows are wanted.

    An example repeats everything before its reply, so the text of a conversation
    grows with the square of its replies. Examples are made one at a time from the
    turns of their conversation.
    """
    turns = (conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                      F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    parts = turns.select("conv_id", F.transform("turns", lambda turn: F.struct(
        _written_turn(turn["role"], escape(turn["text"])).alias("written"),
        F.when(turn["role"] == "assistant", F.length(escape(turn["text"]))).alias("learned"))).alias("parts"))
    last = F.size("parts")
    stops = F.filter(F.sequence(F.lit(1), last), lambda place: (place == last) | F.element_at("parts", place)["learned"].isNotNull())
    return (parts.select("conv_id", "parts", F.posexplode(stops).alias("example", "stop"))
            .select("conv_id", (F.col("example") + 1).alias("example"),
                    F.concat(F.lit(START), F.array_join(F.slice(F.col("parts.written"), F.lit(1), F.col("stop")), "")).alias("text"),
                    F.element_at("parts", F.col("stop"))["learned"].alias("learned"))
            .select("conv_id", "example", "text",
                    (F.length("text") - F.coalesce(F.col("learned") + len(END), F.lit(0))).alias("loss_start"),
                    (F.length("text") - F.when(F.col("learned").isNull(), 0).otherwise(len(END))).alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of ``role, text``."""
    written = F.regexp_extract_all(F.substring(text, len(START) + 1, 2**31 - 1), F.lit(_TURN), F.lit(0))

    def turn(part: Column) -> Column:
        named = part.startswith("[ROLE]")
        role = F.when(part.startswith("[INST]"), "user").when(named, unescape(F.regexp_extract(part, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)))
        marks = r"(?s)^(?:\[INST\]|\[ROLE\].*?\[/ROLE\])|(?:\[/INST\]|</s>)$"
        return F.struct(F.coalesce(role, F.lit("assistant")).alias("role"),
                        unescape(F.regexp_replace(part, marks, "")).alias("text"))

    return F.transform(written, turn)


def transcript_digests(examples: DataFrame) -> DataFrame:
    """Read finished examples back and sum up each conversation, to compare them with their source.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn, taken
    from the longest example. ``loss_chars`` and ``loss_sha256`` cover all text under
    the loss spans in order, without escapes and with nothing between.
    ``formatted_chars`` is the length of all examples.
    """
    learned = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", learned.alias("text")))).alias("learned"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return (whole.withColumns({"turns": read_turns(F.col("text")), "learned": F.array_join("learned.text", "")})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
