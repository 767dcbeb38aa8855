"""Writing a corpus as token ids in a random training order.

Every sequence has a number. A keyed Feistel permutation of all numbers gives its
place in the training order, so the order needs no global shuffle table and can
be computed again from the key. Shards hold ranges of places, as records of
fixed size; training can resume at any place by seeking to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.hashing import scramble
from riskframe.llm.tables import read_table
from riskframe.llm.tokens import END_OF_TEXT, SharedEncoder
from riskframe.session import scratch_dir

SEQUENCE_TOKENS = 256
SHARD_SEQUENCES = 8192


def record_type(sequence_tokens: int = SEQUENCE_TOKENS) -> np.dtype:
    """One record: the document's id, which of its sequences, its tokens, then two zero bytes.

    Sequences of documents without an id count down from -1 instead of up from 0.
    """
    return np.dtype([("doc_id", "<i8"), ("part", "<i4"), ("n_tokens", "<i4"), ("tokens", "<u2", sequence_tokens),
                     ("end", "<u2")])


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map the numbers below ``size`` one to one onto themselves in a keyed random order."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    values, walking = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(walking):
        left, right = values[walking] >> half, values[walking] & mask
        for step in range(4):
            mixed = scramble(right + np.uint64((key * 1_000_003 + step * 7919 + 1) % 2**63)) & mask
            left, right = right, left ^ mixed
        values[walking] = left << half | right
        walking = walking[values[walking] >= size]  # out of range: permute again until inside
    return values.astype(np.int64)


def _sequences(count: int, length: int) -> int:
    return -(-(count + 1) // length)


def write_training_order(documents: DataFrame, path: str, key: int = 0, sequence_tokens: int = SEQUENCE_TOKENS,
                         shard_sequences: int = SHARD_SEQUENCES, vocabulary_folder: str | None = None) -> int:
    """Write ``documents(doc_id, text)`` to ``path`` and return the number of sequences.

    Each document ends with an end token and is cut into sequences, the last
    filled up with end tokens; a null or empty text gives one such sequence.
    Repeated rows are written as often as they occur. Shard ``k`` is the one file
    in ``path/shard=k`` and holds the records of places ``k * shard_sequences``
    and on, in order. The documents are read twice, first to count, and must come
    in the same partitions both times, as stored tables do; a difference is an
    error.
    """
    encoder = SharedEncoder(documents.sparkSession, vocabulary_folder)
    documents = documents.select(F.col("doc_id").cast("long"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_sequences(encoder.get().count(text.as_py() or ""), sequence_tokens)
                    for batch in batches for text in batch.column(1))
        yield pa.RecordBatch.from_pydict({"partition": [TaskContext.get().partitionId()], "sequences": [total]})

    counts = documents.mapInArrow(count, "partition long, sequences long").toPandas().sort_values("partition")
    ends = np.cumsum(counts["sequences"].to_numpy())
    first = dict(zip(counts["partition"].tolist(), zip([0, *ends[:-1].tolist()], ends.tolist())))
    size = int(ends[-1]) if len(ends) else 0
    kind = record_type(sequence_tokens)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, end = first[TaskContext.get().partitionId()]
        for batch in batches:
            for start in range(0, len(batch), 512):
                rows = batch.slice(start, 512).to_pylist()
                ids = [np.frombuffer(encoder.get().encode(row["text"] or ""), dtype="<u2") for row in rows]
                parts = np.array([_sequences(len(i), sequence_tokens) for i in ids])
                made = np.zeros(parts.sum(), dtype=kind)
                made["tokens"] = END_OF_TEXT
                flat, at = made["tokens"], 0
                for row, own, some in zip(rows, ids, parts):
                    block = np.full(some * sequence_tokens, END_OF_TEXT, dtype="<u2")
                    block[:len(own)] = own
                    flat[at:at + some] = block.reshape(some, sequence_tokens)
                    made["doc_id"][at:at + some] = row["doc_id"] or 0
                    made["part"][at:at + some] = ~np.arange(some) if row["doc_id"] is None else np.arange(some)
                    made["n_tokens"][at:at + some] = np.clip(
                        len(own) + 1 - np.arange(some) * sequence_tokens, 0, sequence_tokens)
                    at += some
                places = permuted(np.arange(number, number + len(made)), size, key)
                number += len(made)
                raw = made.tobytes()
                width = kind.itemsize
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places // shard_sequences), pa.array(places),
                     pa.array([raw[k:k + width - 2] for k in range(0, len(raw), width)], pa.binary())],
                    names=["shard", "place", "record"])
        if number != end:
            raise ValueError("the documents changed between counting and writing")

    # The text writer puts the bytes of each value and then the separator, on any file system.
    (documents.mapInArrow(records, "shard long, place long, record binary").repartition("shard")
     .sortWithinPartitions("shard", "place").select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\0\0").text(path))
    return size


def read_training_order(spark: SparkSession, path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                        shard_sequences: int = SHARD_SEQUENCES, with_tokens: bool = True) -> DataFrame:
    """Read written shards back: ``place, shard, doc_id, part, n_tokens`` and, if asked for, ``tokens``."""
    kind = record_type(sequence_tokens)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(content.as_buffer(), dtype=kind)
                columns = {"place": shard * shard_sequences + np.arange(len(found)), "shard": np.full(len(found), shard),
                           "doc_id": pa.array(found["doc_id"], mask=found["part"] < 0),
                           "part": np.where(found["part"] < 0, ~found["part"], found["part"]).astype(np.int64),
                           "n_tokens": found["n_tokens"].astype(np.int64)}
                if with_tokens:
                    columns["tokens"] = list(found["tokens"].astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "place long, shard long, doc_id long, part long, n_tokens long" + ", tokens array<int>" * with_tokens
    if not spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").head(1):
        return spark.createDataFrame([], schema)
    return (spark.read.format("binaryFile").load(path).select(F.col("shard").cast("long"), "content")
            .mapInArrow(unpack, schema))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents in training order and list every sequence as it stands in the shards."""
    path = scratch_dir(spark, "training-order")
    write_training_order(read_table(spark, data_dir, "documents"), path)
    return read_training_order(spark, path, with_tokens=False)
