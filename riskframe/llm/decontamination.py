"""Finding passages of an evaluation benchmark inside documents.

Every window of a document that is as long as a benchmark item gets a SimHash
fingerprint. A document shorter than an item is one window itself, so that items
cut short are found too. A multi-index over four blocks of 16 bits finds all items whose
fingerprint lies within the radius: if two fingerprints differ in at most
``RADIUS`` bits, some block differs in at most a quarter of that. Candidates are
then compared exactly, by the weighted Jaccard similarity of their five-word
shingles, each weighing as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.tables import read_table

SIMILARITY = 0.8
#: Fingerprints of windows at the similarity threshold differ in ten bits on average and in more
#: than this many about once in a thousand (once in a hundred for whole documents of eight words).
#: An exact passage has the item's own fingerprint.
RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16
#: Benchmark items are broadcast in groups of this many, however many there are.
ITEMS_PER_INDEX = 2000
WINDOWS_AT_ONCE = 4096

LEAKS = "array<struct<item_id: bigint, similarity: double, first_word: int, words: int>>"


def fingerprints(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """64-bit SimHash of the ``length`` shingles from each start."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), dtype=np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(sums[starts + length] - sums[starts] > 0, axis=1).view(np.uint64).ravel()


def weighted_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two bags of shingles."""
    _, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.bincount(place[:len(left)], minlength=len(place)), np.bincount(place[len(left):], minlength=len(place))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class BenchmarkIndex:
    """Fingerprints of one group of benchmark items, reachable by any nearly equal block."""

    def __init__(self, ids: list[int], texts: list[str]):
        column = pa.array(texts, pa.string())
        self.ids, self.bags = [], []
        for first, end, data, offsets in hashing.text_slices(column):
            for row in range(end - first):
                text = data[offsets[row]:offsets[row + 1]]
                words = hashing.hash_words(text, np.array([0, len(text)]))[0]
                if len(words) >= hashing.SHINGLE_WORDS:
                    self.ids.append(ids[first + row])
                    self.bags.append(hashing.shingle_positions(words))
        self.lengths = np.array([len(b) for b in self.bags], dtype=int)
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.bags]))
        self.prints = np.array([fingerprints(b, np.array([0]), len(b))[0] for b in self.bags], dtype=np.uint64)
        near = [sum(1 << bit for bit in chosen) for count in range(RADIUS // BLOCKS + 1)
                for chosen in combinations(range(BLOCK_BITS), count)]
        self.first, self.items = [], []
        for block in range(BLOCKS):
            values = self._block(self.prints, block)
            reached = (values[:, None] ^ np.array(near)[None, :]).ravel()
            order = np.argsort(reached, kind="stable")
            self.items.append(np.repeat(np.arange(len(values)), len(near))[order].astype(np.int32))
            self.first.append(np.searchsorted(reached[order], np.arange((1 << BLOCK_BITS) + 1)))

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(block * BLOCK_BITS)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def _near(self, found: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """``(place in found, item)`` of all items of these lengths within the radius of a fingerprint."""
        pairs = []
        for block in range(BLOCKS):
            values = self._block(found, block)
            firsts = self.first[block][values]
            sizes = self.first[block][values + 1] - firsts
            places = np.repeat(np.arange(len(found)), sizes)
            items = self.items[block][np.arange(len(places)) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)]
            near = ((self.lengths[items] >= shortest) & (self.lengths[items] <= longest)
                    & (np.bitwise_count(self.prints[items] ^ found[places]) <= RADIUS))
            pairs.append(places[near] * len(self.ids) + items[near])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))

    def leaks(self, shingles: np.ndarray, hits: np.ndarray) -> list[dict]:
        """The best window for every item found in one document.

        ``hits`` counts the shingles known from the benchmark before each place.
        A window needs most of its shingles from the benchmark to reach the
        threshold, so only such windows get a fingerprint.
        """
        best: dict[int, tuple[float, int, int]] = {}

        def compare(starts: np.ndarray, length: int, longest: int) -> None:
            found = fingerprints(shingles[starts[0]:starts[-1] + length], starts - starts[0], length)
            for place, item in zip(*self._near(found, length, longest)):
                start = starts[place]
                similarity = weighted_similarity(shingles[start:start + length], self.bags[item])
                if similarity >= SIMILARITY and similarity > best.get(item, (0,))[0]:
                    best[item] = (similarity, int(start), int(length))

        # Longer items can only match the whole document, and only up to this length.
        longest = int(len(shingles) / SIMILARITY)
        if hits[-1] >= SIMILARITY * len(shingles):
            compare(np.array([0]), len(shingles), longest)
        for length in np.unique(self.lengths[(self.lengths < len(shingles)) & (self.lengths * SIMILARITY <= hits[-1])]):
            starts = np.flatnonzero(hits[length:] - hits[:-length] >= SIMILARITY * length)
            for first in range(0, len(starts), WINDOWS_AT_ONCE):
                compare(starts[first:first + WINDOWS_AT_ONCE], length, length)
        return [{"item_id": self.ids[item], "similarity": similarity, "first_word": start,
                 "words": length + hashing.SHINGLE_WORDS - 1}
                for item, (similarity, start, length) in sorted(best.items())]


def _found(index: BenchmarkIndex, data: np.ndarray, offsets: np.ndarray) -> Iterator[list[dict]]:
    words, _, starts, _ = hashing.hash_words(data, offsets)
    shingles = hashing.shingle_positions(words)
    bounds = np.searchsorted(starts, offsets)
    at = np.minimum(np.searchsorted(index.known, shingles), len(index.known) - 1)
    hit = np.concatenate([[0], np.cumsum(index.known[at] == shingles)])
    for low, high in zip(bounds[:-1], bounds[1:]):
        last = max(low, high - hashing.SHINGLE_WORDS + 1)
        yield index.leaks(shingles[low:last], hit[low:last + 1] - hit[low]) if last > low and hit[last] > hit[low] else []


def leaks(text: Column, benchmark: DataFrame) -> Column:
    """Array of the benchmark items found in a text, with similarity and place in words.

    ``benchmark`` has ``item_id, text``. Items of fewer than five words are
    ignored: they can't be told from common phrases. A null text has no leaks.
    """
    spark = benchmark.sparkSession
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct().orderBy(
        "item_id", "text").toLocalIterator()
    columns, group = [], []

    def indexed(items: list) -> Column | None:
        index = BenchmarkIndex([r[0] for r in items], [r[1] for r in items])
        if not index.ids:
            return None
        shared = spark.sparkContext.broadcast(index)

        @F.arrow_udf(LEAKS)
        def search(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                       ("first_word", pa.int32()), ("words", pa.int32())]))
            return pa.array([found for _, _, data, offsets in hashing.text_slices(texts)
                             for found in _found(shared.value, data, offsets)], kind)

        return search(text)

    for row in rows:
        group.append(row)
        if len(group) == ITEMS_PER_INDEX:
            columns.append(indexed(group))
            group = []
    columns = [c for c in [*columns, indexed(group)] if c is not None]
    return reduce(F.concat, columns) if columns else F.array().cast(LEAKS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document: ``doc_id, item_id, similarity, first_word, words``."""
    found = leaks(F.col("text"), read_table(spark, data_dir, "benchmark"))
    return read_table(spark, data_dir, "documents").select("doc_id", F.inline(found))
