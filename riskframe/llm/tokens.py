"""Encoding with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Id after the last of the vocabulary, free to mark the end of a text.
END_OF_TEXT = 50256

_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The last sign of a longer run of white space belongs to what follows. Cutting texts there first
#: leaves a split pattern without look-ahead, which runs in one pass.
_RUN = re.compile(f"[{_WHITE}]{{2}}")
_CUT = re.compile(f"(?<=[{_WHITE}])(?=[{_WHITE}][^{_WHITE}])")
_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""


class Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        # Without any special token the encoder looks for an empty one at every sign. In a text, this one is plain text.
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={"<|endoftext|>": END_OF_TEXT})

    def _ids(self, text: str) -> np.ndarray:
        parts = _CUT.split(text) if _RUN.search(text) else [text]
        ids = [self._encoding.encode_to_numpy(part, disallowed_special=()) for part in parts]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian 16-bit numbers."""
        return self._ids(text).astype("<u2").tobytes()

    def count(self, text: str) -> int:
        return len(self._ids(text))

    def decode(self, ids: bytes) -> str:
        return self._encoding.decode(np.frombuffer(ids, dtype="<u2").tolist())


class SharedEncoder:
    """An encoder that each Python worker builds once from the broadcast vocabulary."""

    _built: dict[int, Encoder] = {}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._ranks = spark.sparkContext.broadcast(ranks)

    def get(self) -> Encoder:
        if 0 not in self._built:
            self._built[0] = Encoder(self._ranks.value)
        return self._built[0]
