"""Language identification by prediction by partial matching.

One context tree per language gives every symbol a code length from the two
symbols before it; symbols not seen there pay an escape and are coded by the
shorter context. The counts are frozen after fitting, so the code length of a
text is a sum of table entries. The language that codes a text shortest wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.tables import read_table

SYMBOLS = 64
#: Each language is learned from about this many documents, picked by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 1000


def _symbol_table() -> np.ndarray:
    """Byte to symbol: 0 between words, 1 to 26 for letters, the rest for parts of other characters."""
    table = np.zeros(256, dtype=np.uint8)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % (SYMBOLS - 27)
    return table


_TABLE = _symbol_table()


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, code)`` of every symbol, where the code joins it with the two before it.

    White space, digits and punctuation count as one gap between words.
    """
    if len(data):
        accented = data.copy()
        small = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
        accented[small] += 0x20  # capital accented letters read as small ones
        data = accented
    symbols = _TABLE[data]
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    places = np.flatnonzero(kept)
    rows = np.searchsorted(offsets, places, side="right") - 1
    symbols = symbols[places].astype(np.int32)
    before = np.concatenate([[0], symbols[:-1]])
    earlier = np.concatenate([[0], before[:-1]])
    first = np.concatenate([[True], rows[1:] != rows[:-1]])[:len(rows)]
    second = np.concatenate([[False], first[:-1]])[:len(rows)]
    before, earlier = before[:len(rows)], earlier[:len(rows)]
    before[first] = 0
    earlier[first | second] = 0
    return rows, (earlier * SYMBOLS + before) * SYMBOLS + symbols


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every symbol after every two symbols, from counts of three in a row."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    probability = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total = seen.sum(-1, keepdims=True)
        kinds = (seen > 0).sum(-1, keepdims=True)
        lower = np.broadcast_to(probability, seen.shape)
        left = np.where(seen > 0, 0, lower).sum(-1, keepdims=True)
        # Without unseen symbols there is nothing to escape to.
        escape = np.where(left > 0, kinds, 0)
        weight = np.maximum(total + escape, 1)
        coded = np.where(seen > 0, seen / weight, lower * escape / weight / np.where(left > 0, left, 1))
        probability = np.where(total > 0, coded, lower)
    return -np.log2(probability).ravel()


@dataclass
class ContextTrees:
    languages: list[str]
    bits: np.ndarray  # one row per context and symbol, one column per language

    def identify(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language with the shortest code, and its share of the likelihood."""
        count = len(offsets) - 1
        rows, codes = contexts(data, offsets)
        length = np.stack([np.bincount(rows, column[codes], count) for column in self.bits.T], axis=1)
        best = length.argmin(axis=1)
        behind = np.minimum(length - length[np.arange(count), best][:, None], 1000)
        return best, 1 / np.exp2(-behind).sum(axis=1)


def _context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column(0).to_numpy(zero_copy_only=False)
        for first, _, data, offsets in hashing.text_slices(batch.column(1)):
            rows, codes = contexts(data, offsets)
            bounds = np.searchsorted(rows, np.arange(len(offsets)))
            for k in range(len(offsets) - 1):
                held = counts.setdefault(languages[first + k], np.zeros(SYMBOLS**3, dtype=np.int64))
                np.add.at(held, codes[bounds[k]:bounds[k + 1]], 1)
    for language, held in counts.items():
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen),
                                          pa.array(held[seen])], names=["lang", "code", "count"])


def fit(labelled: DataFrame) -> ContextTrees:
    """Learn one tree per value of ``labelled(lang, text)``, from a bounded sample of each."""
    sizes = labelled.groupBy("lang").count().orderBy("lang").collect()
    kept = F.lit(False)
    for row in sizes:  # one entry per language
        share = min(1_000_000, 1_000_000 * DOCUMENTS_PER_LANGUAGE // row["count"])
        kept = kept | ((F.col("lang") == row["lang"])
                       & (F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share))
    counts = (labelled.where(kept).select("lang", "text").mapInArrow(_context_counts, "lang string, code long, count long")
              .groupBy("lang", "code").agg(F.sum("count").alias("count")).toPandas())
    languages = [row["lang"] for row in sizes]
    bits = np.zeros((SYMBOLS**3, len(languages)))
    for k, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        bits[:, k] = code_lengths(np.bincount(own["code"], own["count"], SYMBOLS**3))
    return ContextTrees(languages, bits)


def identify(trees: ContextTrees, text: Column, spark: SparkSession) -> Column:
    """Struct ``(lang, score)`` of a text; ``und`` with score 0 for null, and where no letter is found."""
    if not trees.languages:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("lang string, score double")
    def languages(texts: pa.Array) -> pa.Array:
        parts = [shared.value.identify(data, offsets) for _, _, data, offsets in hashing.text_slices(texts)]
        best = np.concatenate([np.zeros(0, dtype=int), *(b for b, _ in parts)])
        return pa.StructArray.from_arrays(
            [pa.array(shared.value.languages, pa.string()).take(pa.array(best)),
             pa.array(np.concatenate([np.zeros(0), *(s for _, s in parts)]))], names=["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    found = languages(text)
    return F.when(text.rlike(r"\p{L}"), found).otherwise(unknown)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; one in three is held out of the fit, by a hash of its id.

    Returns ``doc_id, held_out, lang_pred, score``. Ties go to the language that sorts first.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trees = fit(documents.where(~held_out & F.col("lang").isNotNull()))
    return (documents.select("doc_id", held_out.alias("held_out"), identify(trees, F.col("text"), spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
