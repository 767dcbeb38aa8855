"""The tree of shared conversation beginnings, and what storing each beginning once saves.

Conversations are dealt out in the order of their turns, so each shard holds a part of
the tree in which only two paths, its first and its last, continue in a neighbour. A
shard writes its part as balanced parentheses: the matching parenthesis delimits a
subtree, the rank of leaf pairs counts its leaves, and running totals give members and
savings. The few nodes on shared paths are then added up over their shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.mixing import WORD
from riskframe.llm.parentheses import BalancedParentheses
from riskframe.llm.tables import read_table, written

#: A shard holds about this many turns at most, where a single conversation has no more.
SHARD_TURNS = 1 << 19
_KEY_BYTES = 16
_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = ("node binary, parent binary, shard int, conv_id long, depth long, parent_conv_id long, "
         + ", ".join(f"{name} long" for name in _COUNTS) + ", ends string")
_RESULT = "conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", ends_sha256 string"


def keyed_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as ``key`` (a digest of role and text) and ``words``.

    Turns are ordered by ``turn``, null first, ties by role and key. A null role or text counts as empty.
    Texts are reduced to digests before any rows are exchanged.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "key", "words")))
    return (conversations.select("conv_id", "turn", role.alias("role"), key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words"))
            .groupBy("conv_id").agg(F.transform(turns, lambda turn: F.struct(turn["key"].alias("key"), turn["words"].alias("words"))).alias("turns")))


def _shared_turns(left: Column, right: Column) -> Column:
    """Number of equal leading elements; -1 if a side is null."""
    equal = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    stop = F.array_position(equal, False)
    return F.coalesce(F.when(stop == 0, F.size(equal)).otherwise(stop - 1), F.lit(-1)).cast("int")


class _Shard:
    """The part of the tree under conversations that are sorted by their turns.

    ``before`` and ``after`` are the depths down to which the first and the last path
    also stand in the shard before and after this one; -1 where there is none.
    """

    def __init__(self, paths: list[bytes], ids: np.ndarray, words: list[np.ndarray], before: int, after: int):
        self.paths, self.ids, self.before, self.after = paths, ids, before, after
        lengths = np.array([len(path) // _KEY_BYTES for path in paths], dtype=np.int64)
        shared = np.array([-1, *(self._common(a, b) for a, b in zip(paths, paths[1:]))], dtype=np.int64)
        opened = lengths - shared  # nodes that each conversation adds; the first adds the root too
        closed = np.append(lengths[:-1] - shared[1:], lengths[-1] + 1)
        self.tree = tree = BalancedParentheses(np.repeat(np.tile(np.array([1, -1], dtype=np.int8), len(paths)),
                                                         np.stack([opened, closed], axis=1).ravel()))
        self.row = np.repeat(np.arange(len(paths)), opened)  # the conversation that adds a node
        self.depth = tree.excess[tree.opens] - 1
        flat = np.concatenate([np.zeros(0, dtype=np.int64), *words])
        starts = np.cumsum(lengths) - lengths
        self.words = np.where(self.depth > 0, np.append(flat, 0)[starts[self.row] + self.depth - 1], 0)
        # A conversation ends at the node that was deepest when it came: the last one opened, or that of its copy before.
        self.end_node = np.cumsum(opened) - 1
        self.close = tree.find_close(tree.opens)
        # Nodes and conversations below each node are ranges, as both are in pre-order.
        self.last_node = np.searchsorted(tree.opens, self.close)
        self.reached = np.searchsorted(self.end_node, np.arange(len(tree.opens) + 1))
        self.first_row, self.last_row = self.reached[:-1], self.reached[self.last_node]

    @staticmethod
    def _common(left: bytes, right: bytes) -> int:
        size = min(len(left), len(right))
        if left[:size] == right[:size]:
            return size // _KEY_BYTES
        pair = np.frombuffer(left, np.uint8, size) != np.frombuffer(right, np.uint8, size)
        return int(pair.argmax()) // _KEY_BYTES

    def _parents(self) -> np.ndarray:
        """The last node before each one that is a level higher; -1 for the root."""
        count = len(self.depth)
        own = self.depth * count + np.arange(count)
        order = np.argsort(own)
        found = order[np.searchsorted(own[order], own - count) - 1]
        return np.where(self.depth > 0, found, -1)

    def _smallest_ids(self) -> np.ndarray:
        """Smallest id of each node's range of conversations, from the minima of two overlapping powers of two."""
        levels = [self.ids]
        while 2 << (len(levels) - 1) <= len(self.ids):
            step = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
        size = self.last_row - self.first_row
        power = np.frexp(size.astype(float))[1] - 1
        found = np.empty(len(size), dtype=np.int64)
        for level, least in enumerate(levels):
            at = np.flatnonzero(power == level)
            found[at] = np.minimum(least[self.first_row[at]], least[self.last_row[at] - (1 << level)])
        return found

    def _ids_below(self, path: bytes) -> list[bytes]:
        """A digest of the path down to each of its nodes, the root first."""
        running, found = hashlib.md5(), []
        for end in range(0, len(path) + 1, _KEY_BYTES):
            running.update(path[max(0, end - _KEY_BYTES):end])
            found.append(running.digest())
        return found

    def nodes(self, shard: int) -> pa.Table:
        count = len(self.depth)
        members = self.last_row - self.first_row
        parent, smallest = self._parents(), self._smallest_ids()
        # Nodes that the shard before has too were counted there, as children and as words stored once.
        old = (self.row == 0) & (self.depth <= self.before)
        total = lambda values: np.concatenate([[0], np.cumsum(values)])
        stored = total(members * self.words - np.where(old, 0, self.words))
        leaves = self.tree.leaf_ranks()
        n_leaves = leaves[self.close] - leaves[self.tree.opens]
        if self.depth[-1] <= self.after:
            # The last node also stands in the next shard, which tells whether it is a leaf.
            n_leaves[self.last_node == count] -= 1
        children = np.bincount(parent[(parent >= 0) & ~old], minlength=count)
        shared: list[bytes | None] = [None] * count
        for row, depth in ((0, self.before), (len(self.paths) - 1, self.after)):
            on_path = np.flatnonzero((self.first_row <= row) & (self.last_row > row) & (self.depth <= depth))
            for node, name in zip(on_path, self._ids_below(self.paths[row])):
                shared[node] = name
        is_shared = np.array([name is not None for name in shared])
        under = (parent >= 0) & is_shared[parent]
        text = self.ids.astype(str)
        ends = [",".join(text[first:last]) for first, last in zip(self.reached[:-1], self.reached[1:])]
        nothing = hashlib.sha256(b"").hexdigest()
        ends = [own if name else hashlib.sha256(own.encode()).hexdigest() if own else nothing for own, name in zip(ends, shared)]
        columns = [pa.array(shared, pa.binary()), pa.array([shared[p] if p >= 0 else None for p in parent], pa.binary()),
                   pa.array(np.full(count, shard, dtype=np.int32)), pa.array(smallest), pa.array(self.depth),
                   pa.array(smallest[parent], mask=(parent < 0) | under), pa.array(members), pa.array(children),
                   pa.array(n_leaves), pa.array(stored[self.last_node] - stored[:-1]), pa.array(ends, pa.string())]
        return pa.table(columns, names=[part.split()[0] for part in _NODE.split(", ")])


def _encode(conversations: pa.Table, limits: pa.Table) -> pa.Table:
    """Sort the conversations of one shard and return its nodes."""
    turns = conversations["turns"].combine_chunks()
    stops = np.cumsum(np.diff(turns.offsets.to_numpy()))
    every = b"".join(turns.flatten().field("key").to_pylist())
    keys = [every[first * _KEY_BYTES:stop * _KEY_BYTES] for first, stop in zip([0, *stops[:-1]], stops)]
    words = np.split(turns.flatten().field("words").to_numpy(), stops[:-1])
    ids = conversations["conv_id"].to_numpy()
    order = sorted(range(len(keys)), key=lambda n: (keys[n], ids[n]))
    shard = _Shard([keys[n] for n in order], ids[order], [words[n] for n in order], limits["before"][0].as_py(), limits["after"][0].as_py())
    return shard.nodes(limits["shard"][0].as_py())


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each shared node, which come one after another in the order of their shards."""
    node, done = None, []
    names = [part.split()[0] for part in _NODE.split(", ")]

    def finished() -> pa.RecordBatch:
        nonlocal done
        rows, done = done, []
        columns = [[row[name] for row in rows] for name in ("node", "parent", "conv_id", "depth", *_COUNTS, "ends")]
        types = [pa.binary(), pa.binary(), *[pa.int64()] * (2 + len(_COUNTS)), pa.string()]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["node", "parent", "conv_id", "depth", *_COUNTS, "ends_sha256"])

    def close() -> None:
        if node is not None:
            done.append(node | {"ends": node["ends"].hexdigest()})

    for batch in batches:
        for values in zip(*(batch.column(name) for name in names)):
            row = {name: value.as_py() for name, value in zip(names, values)}
            if node is None or row["node"] != node["node"]:
                close()
                node = row | {"ends": hashlib.sha256(row["ends"].encode()), "any": bool(row["ends"])}
                continue
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            for name in _COUNTS:
                node[name] += row[name]
            if row["ends"]:
                node["ends"].update((("," if node["any"] else "") + row["ends"]).encode())
                node["any"] = True
        if len(done) >= 10_000:
            yield finished()
    close()
    yield finished()


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (``depth`` 0) included.

    ``conversations`` has ``conv_id, turns`` as :func:`keyed_turns` returns them; ``turns`` may
    be empty or null, and such a conversation belongs to the root alone. Other columns are
    ignored, rows without a ``conv_id`` too; rows that repeat an id count as often as they come.
    No conversations give no nodes. Returned are

    - ``conv_id``, ``n_convs``: smallest and number of the members, the conversations that begin so;
    - ``depth``: number of turns; ``parent_conv_id``: smallest member one turn shorter (root: null);
    - ``n_children``, ``n_leaves``: nodes one turn longer, and nodes below without any such;
    - ``saved_tokens``: words saved by storing each turn below once, not once per member;
    - ``ends_sha256``: digest of the ids, ascending and joined by commas, of members with no further turn.

    Shards are ranges of the sorted conversations, so copies of one conversation and a
    beginning that most share are split as well. A conversation stays in one task, at 20
    bytes per turn.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = written(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), turns.alias("turns")), "turn-keys")
    size = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_TURNS))
    rows = written(rows.repartitionByRange(shards, F.col("turns.key"), "conv_id").withColumn("shard", F.spark_partition_id()), "turn-shards")
    in_order = Window.orderBy("shard")  # one row per shard
    ends = rows.groupBy("shard").agg(F.min("turns.key").alias("first"), F.max("turns.key").alias("last"))
    limits = ends.select("shard", _shared_turns(F.lag("last").over(in_order), F.col("first")).alias("before"),
                         _shared_turns(F.lead("first").over(in_order), F.col("last")).alias("after"))
    nodes = written(rows.groupBy("shard").cogroup(limits.groupBy("shard")).applyInArrow(_encode, _NODE), "tree-nodes")
    spine = written(nodes.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard").mapInArrow(
        _merge, "node binary, parent binary, conv_id long, depth long, " + ", ".join(f"{name} long" for name in _COUNTS)
        + ", ends_sha256 string"), "tree-spine")
    parents = spine.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    own = nodes.where("node IS NULL").withColumnRenamed("ends", "ends_sha256").drop("node", "shard")
    every = own.unionByName(spine.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return every.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).select(
        *(part.split()[0] for part in _RESULT.split(", ")))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of all conversations as they are stored."""
    return prefix_tree(keyed_turns(read_table(spark, data_dir, "conversations")))
