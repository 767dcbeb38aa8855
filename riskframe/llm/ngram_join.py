"""Exact similarity join of whole documents on their sets of five-word shingles.

All shingles have one global order: by hash, with those that very many
documents share moved to its end. Two sets of similarity 0.8 or more must share
one of the first fifth of their shingles in that order, so only these are
matched. The order is then cut into fragments; the overlap of each candidate
pair is counted in each fragment on its own and summed per pair.

Documents with the same set count as one node. Within a group of near copies
each member is first compared with a few leaders. Only sets whose groups are
still apart after that are compared further: pair by pair where few share a
shingle, otherwise in blocks of a few hundred sets that return one link per
joined set. So a group of thousands of near copies never turns into rows for
all its pairs, and no link that joins two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.components import connected_components
from riskframe.llm.tables import read_table, written

PERCENT = 80
FRAGMENTS = 4
#: Members of each group of matches that all others are compared with first.
LEADERS = 5
#: Sets that share one shingle are compared in blocks of this many once there are more than the limit.
BLOCK_SETS = 512
PAIRWISE_LIMIT = 64
#: Size of the broadcast bitmap of documents to read again, 8 MB for any number of documents.
BITMAP_BITS = 1 << 26
#: Bound of the broadcast list of widespread shingles (8 bytes each). The order of shingles does
#: not change the result, so a shingle left out of the list costs time only.
MAX_WIDESPREAD = 1 << 20
#: A shingle is widespread if this many documents have it, whatever their total: so the number of
#: sets that meet at any other shingle, and their pairs, don't grow with the corpus.
WIDESPREAD = 24


def _repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents near each other share, with their counts."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values[counts > 1].view(np.int64)), pa.array(counts[counts > 1])],
                                          names=["shingle", "documents"])

    held, size = [], 0
    for batch in batches:
        for _, _, data, offsets in hashing.text_slices(batch.column(0)):
            sets = hashing.shingle_sets(data, offsets)
            held, size = held + sets, size + sum(map(len, sets))
            if size > 1 << 21:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def widespread_shingles(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that very many documents share."""
    found = (documents.select("text").mapInArrow(_repeated_shingles, "shingle long, documents long")
             .groupBy("shingle").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= WIDESPREAD)
             .orderBy(F.desc("documents"), "shingle").limit(MAX_WIDESPREAD).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _set_id(shingles: np.ndarray) -> int:
    """One 63-bit name for a set, whatever documents have it."""
    return int(hashing.scramble(shingles.sum(keepdims=True) ^ hashing.scramble(
        np.bitwise_xor.reduce(shingles, keepdims=True)))[0] >> np.uint64(1))


def describe_sets(documents: DataFrame, widespread: np.ndarray) -> DataFrame:
    """Per document: the name of its shingle set, the set's size, and the shingles to match on."""
    known = documents.sparkSession.sparkContext.broadcast(widespread)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in hashing.text_slices(batch.column(1)):
                sets = hashing.shingle_sets(data, offsets)
                firsts = []
                for shingles in sets:
                    # The number of a shingle in the global order: widespread ones after all others.
                    common = _is_in(shingles, known.value).astype(np.uint64)
                    ordered = np.sort(shingles >> np.uint64(2) | common << np.uint64(62))
                    firsts.append(ordered[:len(shingles) - -(-len(shingles) * PERCENT // 100) + 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()), hashing.list_column(firsts)],
                    names=["doc_id", "set_id", "n_shingles", "firsts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, set_id long, n_shingles long, firsts array<long>")


def _marked_documents(wanted: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with the bits of all wanted ``doc_id`` set, a null one as 0; other ids may share a bit."""
    bit = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(BITMAP_BITS)) + 1
    rows = (wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bitmap = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for row in rows:
        first = (row.bucket - 1) * len(row.bits)
        bitmap[first:first + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap


def _sets_of(wanted: DataFrame, documents: DataFrame, names: DataFrame, fragments: int) -> DataFrame:
    """Shingles of the wanted sets, cut at fixed places of the order: ``set_id, fragment, size, shingles``.

    Reads the texts again where they lie instead of shuffling them. A few other
    sets may come along, and copies repeat theirs. Within a fragment 32 bits tell
    shingles apart: for two texts of 500 words the chance to count one shingle
    too many is about one in 100,000.
    """
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _marked_documents(wanted.distinct().join(names, "set_id").select("doc_id")))
    cuts = np.array([(k << 64) // fragments for k in range(1, fragments)], dtype=np.uint64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).fill_null(0).to_numpy() % BITMAP_BITS
            marked = bitmap.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
            for _, _, data, offsets in hashing.text_slices(batch.column(1).filter(pa.array(marked == 1))):
                ids, numbers, sizes, parts = [], [], [], []
                for shingles in hashing.shingle_sets(data, offsets):
                    for number, part in enumerate(np.split(shingles, np.searchsorted(shingles, cuts))):
                        if len(part):
                            ids.append(_set_id(shingles))
                            numbers.append(number)
                            sizes.append(len(part))
                            parts.append(part.astype(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int64()),
                                                  pa.array(sizes, pa.int64()), hashing.list_column(parts, np.int32)],
                                                 names=["set_id", "fragment", "size", "shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "set_id long, fragment long, size long, shingles array<int>")


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop pairs that differ too much already where the order begins.

    A link allows for one differing shingle per nine in both sets together.
    """
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("firsts").alias("of_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("firsts").alias("of_b")), "b"))
    known = F.least(F.element_at("of_a", -1), F.element_at("of_b", -1))
    differing = sum(F.size(F.filter(F.array_except(x, y), lambda shingle: shingle <= F.col("known")))
                    for x, y in (("of_a", "of_b"), ("of_b", "of_a")))
    return (both.withColumn("known", known).where(differing * (100 + PERCENT) <= (F.col("n_a") + F.col("n_b"))
                                                  * (100 - PERCENT)).select(pairs.columns).distinct())


def _verified(pairs: DataFrame, documents: DataFrame, names: DataFrame) -> DataFrame:
    """The pairs ``(a, b, n_a, n_b)`` whose similarity reaches the threshold."""
    fragments = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("set_id")), documents, names, FRAGMENTS)
    left = fragments.select(F.col("set_id").alias("a"), "fragment", F.col("shingles").alias("of_a"))
    right = fragments.select(F.col("set_id").alias("b"), "fragment", F.col("shingles").alias("of_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .groupBy("a", "b", "n_a", "n_b", "fragment")
               .agg(F.max(F.size(F.array_intersect("of_a", "of_b"))).alias("shared"))
               .groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared")))
    return overlap.where(F.col("shared") * 100 >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("shared"))
                         ).select("a", "b")


def _may_link() -> F.Column:
    """Whether two sets can still share enough if this is the first shingle in the order that both have.

    A linked pair passes at its first common shingle. ``ahead`` counts a set's shingles from this one on.
    """
    return F.least("ahead", "ahead_other") * (100 + PERCENT) >= (F.col("n") + F.col("n_other")) * PERCENT


def _leader_pairs(met: DataFrame) -> DataFrame:
    """Pair every set with the first few sets of each shingle it shares."""
    whole_group = (Window.partitionBy("shingle").orderBy("set_id")
                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    leaders = F.array(*(F.nth_value(F.struct("set_id", "n", "ahead"), k + 1).over(whole_group) for k in range(LEADERS)))
    paired = met.withColumn("leaders", leaders).select("set_id", "n", "ahead", F.explode("leaders").alias("to"))
    return _ordered_pairs(paired.where("to.set_id < set_id")
                          .select("set_id", "n", "ahead", F.col("to.set_id").alias("other"), F.col("to.n").alias("n_other"),
                                  F.col("to.ahead").alias("ahead_other")))


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct ``(a, b, n_a, n_b)`` with ``a < b`` whose sizes and places in the order allow a link."""
    low, high = F.struct("set_id", "n"), F.struct(F.col("other").alias("set_id"), F.col("n_other").alias("n"))
    return (pairs.where(_may_link()).select(F.least(low, high).alias("x"), F.greatest(low, high).alias("y"))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"), F.col("x.n").alias("n_a"),
                    F.col("y.n").alias("n_b")).distinct())


def _still_apart(met: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of shingles whose sets lie in more than one group, with those groups."""
    by_shingle = Window.partitionBy("shingle")
    return (met.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id"))
            .withColumns({"low": F.min("component").over(by_shingle), "high": F.max("component").over(by_shingle),
                          "family": F.min("set_id").over(by_shingle), "sets": F.count("*").over(by_shingle)})
            .where("low <> high").drop("low", "high"))


def _links_in_block(table: pa.Table) -> pa.Table:
    """Link every set of a block to the smallest set it reaches inside the block."""
    ids = table["set_id"].to_numpy()
    sizes = table["size"].to_numpy()
    rows = np.repeat(np.arange(len(ids)), sizes)
    values, column, counts = np.unique(table["shingles"].combine_chunks().flatten().to_numpy(),
                                       return_inverse=True, return_counts=True)
    shared = np.zeros((len(ids), len(ids)), dtype=np.float32)
    repeated = np.flatnonzero(counts > 1)
    place = np.full(len(values), -1)
    place[repeated] = np.arange(len(repeated))
    column = place[column]
    for first in range(0, len(repeated), 4096):
        inside = (column >= first) & (column < first + 4096)
        has = np.zeros((len(ids), min(4096, len(repeated) - first)), dtype=np.float32)
        has[rows[inside], column[inside] - first] = 1
        shared += has @ has.T
    linked = shared * 100 >= PERCENT * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        lower = np.where(linked, label[None, :], len(ids)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    joined = label != np.arange(len(ids))
    return pa.table({"a": ids[label[joined]], "b": ids[joined]})


def _family_links(apart: DataFrame, documents: DataFrame, names: DataFrame) -> DataFrame:
    """Links among sets that share a shingle with many others, found in blocks."""
    members = apart.where(F.col("sets") > PAIRWISE_LIMIT).select("family", "set_id").distinct()
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    placed = (members.join(sizes, "family")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("family", "set_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    sets = _sets_of(members.select("set_id"), documents, names, 1).dropDuplicates(["set_id"])
    return (placed.join(sets, "set_id").groupBy("family", "i", "j")
            .applyInArrow(_links_in_block, "a long, b long").distinct())


def linked_sets(met: DataFrame, documents: DataFrame, names: DataFrame, chosen: DataFrame) -> DataFrame:
    """Group the sets that share a matching shingle: ``(node, component)`` for those with a link."""
    tested = written(_leader_pairs(met), "leader-pairs")
    links = written(_verified(written(_plausible(tested, chosen), "plausible-pairs"), documents, names), "leader-links")
    apart = written(_still_apart(met, connected_components(links)), "groups-apart")
    few = apart.where(F.col("sets") <= PAIRWISE_LIMIT)
    other = few.select("shingle", F.col("set_id").alias("other"), F.col("n").alias("n_other"), F.col("ahead").alias("ahead_other"),
                       F.col("component").alias("component_other"))
    rest = few.join(other, "shingle").where((F.col("set_id") < F.col("other"))
                                            & (F.col("component") != F.col("component_other")))
    rest = _ordered_pairs(rest).join(tested.select("a", "b"), ["a", "b"], "left_anti")
    rest = written(_plausible(rest, chosen), "remaining-pairs")
    return connected_components(links.unionByName(_verified(rest, documents, names))
                                .unionByName(_family_links(apart, documents, names)))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Group documents linked by a shingle similarity of 0.8 or more, directly or in steps.

    Returns ``doc_id, n_shingles, component_id``, one row per row of ``documents``;
    ``component_id`` is the smallest ``doc_id`` of the group. Null and blank texts
    have no shingles and stand alone. Repeated rows come back as often as they
    came. A null ``doc_id`` joins its group but never names one. Other columns
    are ignored.
    """
    described = written(describe_sets(documents, widespread_shingles(documents)), "shingle-sets")
    full = described.where("set_id is not null")
    # Copies bring the same shingles: one of them is enough.
    chosen = written(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
                                                F.first("firsts").alias("firsts")), "distinct-sets")
    names = chosen.select("set_id", "doc_id")
    by_shingle = Window.partitionBy("shingle")
    met = written(chosen.select("set_id", "n", F.posexplode("firsts").alias("place", "shingle"))
                  .select("set_id", "n", (F.col("n") - F.col("place")).alias("ahead"), "shingle")
                  .withColumns({"low": F.min("set_id").over(by_shingle), "high": F.max("set_id").over(by_shingle)})
                  .where("low <> high").drop("low", "high"), "shared-shingles")
    groups = linked_sets(met, documents, names, chosen)
    placed = (described.select("doc_id", "set_id", "n_shingles")
              .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    lowest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
