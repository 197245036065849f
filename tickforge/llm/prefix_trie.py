"""A trie of conversation prefixes, with what sharing each prefix would save.

A conversation is a path of turn codes. Paths are dealt to shards by range, so that
equal beginnings lie together, and each shard builds a ternary search tree of its
own. Only the prefixes of a shard's first and last path can also occur in another
shard. Their counts are sums, so they are merged afterwards; what two neighbouring
shards both counted once per prefix is taken off again.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickforge.sources.sinks import materialize
from tickforge.workdir import new_run_dir

# A turn's code: 16 bytes of digest and 4 of length.
CODE = 20
SHARD_TURNS = 200_000
TIE_CHARS = 64
NONE = hashlib.sha256(b"").hexdigest()

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
RESULT = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
BATCH_NODES = 10_000


_SUM_FIELDS = [(name, pa.int64()) for name in SUMS]
PATHS = pa.schema([("conv_id", pa.int64()), ("path", pa.binary())])
NODES = pa.schema([
    ("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), *_SUM_FIELDS, ("ends_sha256", pa.string()), ("ends", pa.string()),
    ("first_path", pa.binary()), ("last_path", pa.binary()),
])
MERGED = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), *_SUM_FIELDS,
    ("shards", pa.list_(pa.int32())), ("ends_sha256", pa.string()),
])


def turn_code(role: str | Column = "role", text: str | Column = "text") -> Column:
    """A turn as 40 hexadecimal digits: the MD5 of role and text, and the text's length in code points."""
    role, text = (F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))


def conversation_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, codes) with each conversation's turn codes in order of ``turn``, null first.

    Equal turn numbers are ordered by role and the beginning of the text. Rows
    without a conv_id belong to no conversation. One row holds a conversation, at
    some 100 bytes a turn.
    """
    order = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.left(F.coalesce("text", F.lit("")), F.lit(TIE_CHARS)).alias("text"), turn_code().alias("code"))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(order)).alias("turns"))
    return listed.select("conv_id", F.col("turns.code").alias("codes"))


def _prefix_keys(path: bytes, depth: int | None = None) -> list[bytes]:
    """A key for each prefix of a path, from the root's on, down to ``depth``."""
    running = hashlib.md5()
    keys = [running.digest()]
    for at in range(0, len(path) if depth is None else depth * CODE, CODE):
        running.update(path[at:at + CODE])
        keys.append(running.digest())
    return keys


class SearchTree:
    """A ternary search tree of paths: each node has its turn, smaller and larger siblings, and the next turns.

    Nodes are numbered in order of their creation, a parent before its children.
    """

    def __init__(self):
        self.turn, self.low, self.high, self.next, self.parent, self.depth = [-1], [-1], [-1], [-1], [-1], [0]

    def _grow(self, parent: int, turn: int) -> int:
        for column, value in ((self.turn, turn), (self.low, -1), (self.high, -1), (self.next, -1), (self.parent, parent), (self.depth, self.depth[parent] + 1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, path: list[int]) -> int:
        """The node at the end of ``path``, made if it is new."""
        here = 0
        for turn in path:
            side, at = self.next, here
            while side[at] >= 0 and self.turn[side[at]] != turn:
                at = side[at]
                side = self.low if turn < self.turn[at] else self.high
            if side[at] < 0:
                side[at] = self._grow(here, turn)
            here = side[at]
        return here


def _median_order(size: int) -> Iterator[int]:
    """0 .. size - 1 so that the middle of each half comes before its parts, which keeps search trees flat."""
    waiting = [(0, size)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: int, ids: np.ndarray, paths: list[bytes]) -> pa.Table:
    """The trie nodes of one shard, whose rows are sorted by (path, id)."""
    starts = [0] + [k for k in range(1, len(paths)) if paths[k] != paths[k - 1]]
    ends = starts[1:] + [len(paths)]
    distinct = [paths[k] for k in starts]
    codes, turns = np.unique(np.frombuffer(b"".join(distinct), f"S{CODE}"), return_inverse=True)
    lengths = np.frombuffer(b"".join(code.ljust(CODE, b"\0")[-4:] for code in codes.tolist()), ">u4")
    cuts = np.cumsum([0] + [len(path) // CODE for path in distinct])
    tree, last = SearchTree(), {}
    for k in _median_order(len(distinct)):
        last[k] = tree.insert(turns[cuts[k]:cuts[k + 1]].tolist())
    size = len(tree.turn)
    convs, children, leaves, saved = ([0] * size for _ in SUMS)
    least, ending = [None] * size, [None] * size
    for k, node in last.items():
        convs[node], least[node], ending[node] = ends[k] - starts[k], int(ids[starts[k]]), k
    weight = [0, *lengths[tree.turn[1:]].tolist()] if size > 1 else [0]
    # Children have larger numbers than their parents, so one pass backwards sums up every subtree.
    for node in range(size - 1, -1, -1):
        saved[node] += (convs[node] - 1) * weight[node]
        leaves[node] += children[node] == 0
        up = tree.parent[node]
        if up >= 0:
            convs[up] += convs[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
    key = [None] * size
    for k in {0, len(distinct) - 1}:
        node = last[k]
        for name in reversed(_prefix_keys(distinct[k])):
            key[node], node = name, tree.parent[node]
    joined = [None if k is None else ",".join(map(str, ids[starts[k]:ends[k]].tolist())) for k in ending]
    shared = [name is not None for name in key]
    parent_shared = [up >= 0 and shared[up] for up in tree.parent]
    rows = {
        "shard": [shard] * size, "key": key, "parent_key": [key[up] if known else None for up, known in zip(tree.parent, parent_shared)],
        "conv_id": least, "depth": tree.depth, "parent_conv_id": [None if known or up < 0 else least[up] for up, known in zip(tree.parent, parent_shared)],
        "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [None if known else NONE if text is None else hashlib.sha256(text.encode()).hexdigest() for known, text in zip(shared, joined)],
        "ends": [text if known else None for known, text in zip(shared, joined)],
        "first_path": [distinct[0]] + [None] * (size - 1), "last_path": [distinct[-1]] + [None] * (size - 1),
    }
    return pa.table(rows, NODES)


def double_counts(shard: int, last_path: bytes, next_path: bytes) -> pa.Table:
    """Corrections for the prefixes that a shard's last path shares with the next shard's first path.

    Each such prefix was one node too many: as a child, as one copy of its text that
    must be kept, and as a leaf if the shard's last path ends there.
    """
    turns, following = ([path[at:at + CODE] for at in range(0, len(path), CODE)] for path in (last_path, next_path))
    depth = next((k for k, pair in enumerate(zip(turns, following)) if pair[0] != pair[1]), min(len(turns), len(following)))
    lengths = [0] + [int.from_bytes(turn[-4:], "big") for turn in turns[:depth]]
    saved = np.cumsum(lengths[::-1])[::-1]
    size = depth + 1
    rows = {name.name: [None] * size for name in NODES} | {
        "shard": [shard] * size, "key": _prefix_keys(last_path, depth), "depth": list(range(size)), "n_convs": [0] * size,
        "n_children": [-1] * depth + [0], "n_leaves": [-int(depth == len(turns))] * size, "saved_tokens": saved.tolist(),
    }
    return pa.table(rows, NODES)


def _merged_nodes(edges: DataFrame) -> DataFrame:
    """One row per prefix that shards may share, from their parts and the corrections.

    SHA-256 takes its input in order, so the ids of equal conversations pass through
    one task as a stream of texts, one per shard; they are never held together.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], MERGED)

        for batch in batches:
            for part in batch.to_pylist():
                ends, shard = part.pop("ends"), part.pop("shard")
                if node is None or node["key"] != part["key"]:
                    if node is not None:
                        yield finished()
                    node, digest, empty = part | {"shards": []}, hashlib.sha256(), True
                else:
                    for name in SUMS:
                        node[name] += part[name]
                    node["conv_id"] = min((k for k in (node["conv_id"], part["conv_id"]) if k is not None), default=None)
                    node["parent_key"] = node["parent_key"] or part["parent_key"]
                if part["conv_id"] is not None:
                    node["shards"].append(shard)
                if ends is not None:
                    digest.update(ends.encode() if empty else b"," + ends.encode())
                    empty = False
        if node is not None:
            yield finished()

    columns = edges.select("shard", "key", "parent_key", "conv_id", "depth", *SUMS, "ends")
    return columns.repartition("key").sortWithinPartitions("key", "shard").mapInArrow(merge, from_arrow_schema(MERGED))


def trie_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations (conv_id, codes), the empty one included.

    Returns (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256). A node is named by its depth and the smallest conv_id that begins
    so. ``saved_tokens`` is what its subtree saves if each turn's text is kept once
    rather than once per conversation, in code points. ``ends_sha256`` digests the ids of
    the conversations that end at the node. A shard holds about ``shard_turns`` turns,
    which bounds a task's memory. Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    work = new_run_dir(spark, "prefix-trie")
    paths = materialize(conversations.select("conv_id", F.unhex(F.array_join("codes", "")).alias("path")), f"{work}/paths")
    turns = (paths.agg(F.sum(F.octet_length("path") + CODE)).first()[0] or 0) // CODE
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(turns / shard_turns))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches, PATHS)
        if len(shard):
            yield from shard_nodes(TaskContext.get().partitionId(), shard["conv_id"].to_numpy(), shard["path"].to_pylist()).to_batches(BATCH_NODES)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from double_counts(**row).to_batches()

    ordered = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = materialize(ordered.mapInArrow(grow, from_arrow_schema(NODES)), f"{work}/nodes")
    # One row per shard.
    borders = nodes.where("first_path is not null").select("shard", "last_path", F.lead("first_path").over(Window.orderBy("shard")).alias("next_path"))
    corrections = borders.where("next_path is not null").mapInArrow(correct, from_arrow_schema(NODES))
    merged = materialize(_merged_nodes(nodes.where("key is not null").unionByName(corrections)), f"{work}/merged")
    parents = merged.select(F.explode("shards").alias("shard"), F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = nodes.where("key is null and parent_key is not null").select("shard", "parent_key", *RESULT)
    top = merged.select(F.col("shards")[0].alias("shard"), "parent_key", *[F.lit(None).cast("long").alias(c) if c == "parent_conv_id" else c for c in RESULT])
    named = below.unionByName(top).join(parents, ["shard", "parent_key"], "left").withColumn("parent_conv_id", F.col("_parent"))
    return nodes.where("key is null and parent_key is null").select(*RESULT).unionByName(named.select(*RESULT))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of a table of turns (conv_id, turn, role, text); see ``conversation_turns`` and ``trie_nodes``.

    Null roles and texts count as empty, repeated rows as turns of their own. Other
    columns are not read.
    """
    return trie_nodes(conversation_turns(turns))
