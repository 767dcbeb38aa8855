"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at spaces where the tokenizer always cuts too, so leaves
encode on their own. A binary tree holds the characters and tokens below each
node. An edit encodes only the leaves it touches, with the characters next to
it, and updates the sums on their way to the root.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tokens import Encoder, SharedEncoder

LEAF_CHARS = 256

TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITED = f"struct<text: string, tree: {TREE}, encoded_chars: long>"
_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


class CountTree:
    """Sums over the leaves of one text, as heaps: node i has the children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, encoder: Encoder) -> CountTree:
        leaves, start = [], 0
        while start < len(text):
            end = start + LEAF_CHARS
            while (end := text.find(" ", end)) > 0 and text[end - 1].isspace():
                end += 1
            end = len(text) if end < 0 else end
            leaves.append(text[start:end])
            start = end
        width = 1 << max(0, len(leaves) - 1).bit_length()
        chars, tokens = [0] * 2 * width, [0] * 2 * width
        for place, leaf in enumerate(leaves, width):
            chars[place], tokens[place] = len(leaf), encoder.count(leaf)
        for place in range(width - 1, 0, -1):
            chars[place] = chars[2 * place] + chars[2 * place + 1]
            tokens[place] = tokens[2 * place] + tokens[2 * place + 1]
        return cls(chars, tokens)

    def _leaf(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        place, start = 1, 0
        while 2 * place < len(self.chars):
            place *= 2
            if char >= start + self.chars[place]:
                start += self.chars[place]
                place += 1
        return place, start

    def _set(self, place: int, chars: int, tokens: int) -> None:
        self.chars[place], self.tokens[place] = chars, tokens
        while place := place // 2:
            self.chars[place] = self.chars[2 * place] + self.chars[2 * place + 1]
            self.tokens[place] = self.tokens[2 * place] + self.tokens[2 * place + 1]

    def edit(self, text: str, start: int, end: int, new: str, encoder: Encoder) -> tuple[str, int]:
        """Replace ``text[start:end]``; returns the new text and how many characters were encoded."""
        if not text:
            self.__dict__.update(CountTree.build(new, encoder).__dict__)
            return new, len(new)
        # The characters beside the edit decide whether the cuts next to it still hold.
        first, low = self._leaf(max(0, start - 1))
        last, high = self._leaf(min(end, len(text) - 1))
        high += self.chars[last]
        region = text[low:start] + new + text[end:high]
        text = text[:low] + region + text[high:]
        for place in range(first + 1, last + 1):
            self._set(place, 0, 0)
        self._set(first, len(region), encoder.count(region))
        if len(region) > 8 * LEAF_CHARS and len(region) > len(text) // 2:
            self.__dict__.update(CountTree.build(text, encoder).__dict__)  # one leaf outgrew the tree
            return text, len(region) + len(text)
        return text, len(region)


def count_tree(text: Column, spark: SparkSession, vocabulary_folder: str | None = None) -> Column:
    """Tree of a text; its token count is ``tokens[1]``. A null text counts as an empty one."""
    encoder = SharedEncoder(spark, vocabulary_folder)

    @F.arrow_udf(TREE)
    def build(texts: pa.Array) -> pa.Array:
        return pa.array([vars(CountTree.build(text.as_py() or "", encoder.get())) for text in texts], _TREE)

    return build(text)


def apply_edits(text: Column, tree: Column, edits: Column, spark: SparkSession,
                vocabulary_folder: str | None = None) -> Column:
    """Apply ``edits``, an array of ``struct<start: int, length: int, text: string>``, one after the other.

    Positions count characters of the text as it stands before that edit and are
    clipped to it. Returns a struct of the new ``text``, its ``tree`` and
    ``encoded_chars``. Null edits and null texts change nothing.
    """
    encoder = SharedEncoder(spark, vocabulary_folder)
    kind = pa.struct([("text", pa.string()), ("tree", _TREE), ("encoded_chars", pa.int64())])

    @F.arrow_udf(EDITED)
    def edit(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        edited = []
        for text, tree, change in zip(texts, trees, changes):
            text, held, encoded = text.as_py() or "", CountTree(**tree.as_py()), 0
            for one in change.as_py() or []:
                if one is not None:
                    start = min(max(0, one["start"] or 0), len(text))
                    end = min(len(text), start + max(0, one["length"] or 0))
                    text, chars = held.edit(text, start, end, one["text"] or "", encoder.get())
                    encoded += chars
            edited.append({"text": text, "tree": vars(held), "encoded_chars": encoded})
        return pa.array(edited, kind)

    return edit(text, tree, edits)
