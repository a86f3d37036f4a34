"""The tree of all conversations: one node for every way that a conversation begins.

A node at depth d stands for a sequence of d turns (role and text); its members are the
conversations that begin with it.  The tree tells which beginnings are worth storing or computing
once, and how many words that saves.

Every distinct turn gets a number, so a conversation is a list of numbers.  Conversations are
range-partitioned by these lists, and each shard goes into ternary search trees of bounded size:
siblings hang in a binary search tree, which stays balanced because the sorted lists are inserted
median first.  One pass over the nodes, children before parents, adds up members, leaves and
savings.  Only nodes on the way to a tree's first or last conversation can go on in a neighbouring
tree.  These are merged by the digest of their path, and a walk over them alone completes their sums.

Defined results: null roles and texts are empty; turns are ordered by number, null first, and turns
with the same number by their content; conversations without turns belong to the root alone; an
empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Turns that go into one tree, about; a node takes some 300 bytes.
TREE_TURNS = 200_000

COUNTS = "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``side`` is 0 for nodes that are complete, 1 for those on the way to a tree's first conversation, and 2
#: for the others on the way to its last; ``ends`` is the digest of the ids that end here, or still the ids.
PARTS = f"{COUNTS}, parent_conv_id long, tree long, side int, words long, path binary, parent_path binary, ends string"


class TernaryTree:
    """A ternary search tree of turn numbers; node 0 is the root, and link 0 means none."""

    def __init__(self):
        self.turn, self.words, self.parent = array("q", [-1]), array("q", [0]), array("q", [-1])
        self.low, self.high, self.down = array("q", [0]), array("q", [0]), array("q", [0])
        self.ends: dict[int, list[int]] = {}

    def insert(self, turns: list[int], words: list[int], conv_ids: list[int]) -> None:
        node = 0
        for turn, size in zip(turns, words):
            links, at = self.down, node
            while links[at]:
                at = links[at]
                if turn == self.turn[at]:
                    break
                links = self.low if turn < self.turn[at] else self.high
            else:
                links[at] = len(self.turn)
                at = links[at]
                for column, value in zip(
                    (self.turn, self.words, self.parent, self.low, self.high, self.down), (turn, size, node, 0, 0, 0)
                ):
                    column.append(value)
            node = at
        self.ends[node] = conv_ids

    def way(self, turns: list[int]) -> list[int]:
        """Nodes from the root to the end of an inserted list."""
        nodes = [0]
        for turn in turns:
            at = self.down[nodes[-1]]
            while turn != self.turn[at]:
                at = self.low[at] if turn < self.turn[at] else self.high[at]
            nodes.append(at)
        return nodes


def medians_first(count: int) -> Iterator[int]:
    """All of 0 to ``count`` - 1, the middle of each range before its halves."""
    ranges = [(0, count)]
    while ranges:
        start, stop = ranges.pop()
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, stop)]


def digest_of(conv_ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def tree_nodes(sequences: list[tuple[list[int], list[int], list[int]]], number: int) -> pa.RecordBatch:
    """The nodes of one tree, from sorted distinct (turns, words, ids of the conversations)."""
    tree = TernaryTree()
    for i in medians_first(len(sequences)):
        tree.insert(*sequences[i])
    size = len(tree.turn)
    first, last = tree.way(sequences[0][0]), tree.way(sequences[-1][0])
    side = dict.fromkeys(last, 2) | dict.fromkeys(first, 1)
    paths = {0: b""}
    for node in (*first[1:], *last[1:]):
        step = tree.turn[node].to_bytes(8, "little")
        paths[node] = hashlib.blake2b(paths[tree.parent[node]] + step, digest_size=16).digest()

    depth, members, least = array("q", [0]) * size, array("q", [0]) * size, array("q", [(1 << 63) - 1]) * size
    children, leaves, saved = array("q", [0]) * size, array("q", [0]) * size, array("q", [0]) * size
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node, conv_ids in tree.ends.items():
        members[node], least[node] = len(conv_ids), conv_ids[0]
    for node in range(size - 1, 0, -1):  # a parent was inserted before its children
        parent = tree.parent[node]
        members[parent] += members[node]
        least[parent] = min(least[parent], least[node])
        if node not in side:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * tree.words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    open_parent = [tree.parent[node] in side for node in range(size)]
    ends = [
        (",".join(map(str, tree.ends.get(node, []))) if node in side else digest_of(tree.ends.get(node, [])))
        for node in range(size)
    ]
    columns = [
        depth, least, members, children, leaves, saved,
        [None if is_open or not node else least[tree.parent[node]] for node, is_open in enumerate(open_parent)],
        [number] * size, [side.get(node, 0) for node in range(size)], tree.words,
        [paths.get(node) for node in range(size)],
        [paths[tree.parent[node]] if is_open else None for node, is_open in enumerate(open_parent)],
        ends,
    ]
    kinds = [pa.int64()] * 8 + [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.string()]
    names = [part.split()[0] for part in PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def build_trees(tree_turns: int):
    """Task: trees of the sorted conversations of a shard, one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for conv_id, ids, words in zip(*(batch[c] for c in ("conv_id", "ids", "words"))):
                conv_id, ids, words = conv_id.as_py(), ids.as_py(), words.as_py()
                if turns >= tree_turns:
                    yield tree_nodes(held, number)
                    held, turns, number = [], 0, number + 1
                if held and held[-1][0] == ids:
                    held[-1][2].append(conv_id)
                    turns += 1
                else:
                    held.append((ids, words, [conv_id]))
                    turns += len(ids) + 1
        if held:
            yield tree_nodes(held, number)

    return run


def close_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: complete the sums of merged nodes, which come in depth-first order."""
    names = [*(part.split()[0] for part in COUNTS.split(", ")), "parent_conv_id", "path"]
    way: list[dict] = []
    done: list[dict] = []

    def leave(depth: int) -> None:
        while way and way[-1]["depth"] >= depth:
            node = way.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            node["parent_conv_id"] = way[-1]["conv_id"] if way else None
            if way:
                way[-1]["n_children"] += 1
                way[-1]["n_leaves"] += node["n_leaves"]
                way[-1]["saved_tokens"] += node["saved_tokens"]
            done.append({name: node[name] for name in names})

    schema = pa.schema([(name, pa.binary() if name == "path" else pa.int64()) for name in names])
    for batch in batches:
        for node in batch.to_pylist():
            leave(node["depth"])
            way.append(node)
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    leave(0)
    yield pa.RecordBatch.from_pylist(done, schema)


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: one digest of each path's ids, which come in order and in parts."""
    path, digest = None, None
    for batch in batches:
        found = []
        for own, ends in zip(batch["path"].to_pylist(), batch["ends"].to_pylist()):
            if own != path:
                if digest:
                    found.append({"path": path, "ends_sha256": digest.hexdigest()})
                path, digest = own, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_pylist(found, pa.schema([("path", pa.binary()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"path": [path], "ends_sha256": [digest.hexdigest()]})


def encoded_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``ids`` (numbers of its turns) and ``words`` (of each turn) of every conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", "turn", content.alias("content"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    numbers = rows.groupBy("content").agg(F.first("words").alias("words"))
    numbers = checkpointed(numbers.withColumn("id", F.monotonically_increasing_id()))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "content", "id", "words")))
    encoded = rows.drop("words").join(numbers, "content").groupBy("conv_id").agg(ordered.alias("turns"))
    none = F.array().cast("array<long>")
    return conversations.join(encoded, "conv_id", "left").select(
        "conv_id",
        F.coalesce(F.transform("turns", lambda t: t["id"]), none).alias("ids"),
        F.coalesce(F.transform("turns", lambda t: t["words"].cast("long")), none).alias("words"),
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> DataFrame:
    """One row per node of the tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` (the smallest member) and ``depth`` identify a node, ``parent_conv_id`` and the depth
    above its parent.  ``n_leaves`` and ``saved_tokens`` cover the whole subtree: the words of a node's
    last text count once for every member but one.  ``ends_sha256`` is the digest of the ids of
    conversations that end there.  ``conversations`` names all of them where some have no turns.
    """
    turns = turns.withColumn("conv_id", F.col("conv_id").cast("long"))
    if conversations is None:
        conversations = turns
    everyone = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    shards = encoded_conversations(turns, everyone).repartitionByRange("ids", "conv_id")
    parts = checkpointed(shards.sortWithinPartitions("ids", "conv_id").mapInArrow(build_trees(tree_turns), PARTS))

    # nodes that several trees have: the first place among all trees gives the depth-first order
    edges = parts.where("side > 0")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = edges.groupBy("path", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.min(F.struct("tree", "side", "depth")).alias("place")
    )
    closed = merged.coalesce(1).sortWithinPartitions("place").drop("place")
    closed = checkpointed(closed.mapInArrow(close_paths, f"{COUNTS}, parent_conv_id long, path binary"))
    ends = edges.where("ends != ''").select("path", "tree", "ends").repartition("path").sortWithinPartitions("path", "tree")
    ends = ends.mapInArrow(digest_ends, "path binary, ends_sha256 string")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = parts.where("side = 0").withColumnRenamed("ends", "ends_sha256")
    above = closed.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    return (
        inner.where("parent_path is null").select(columns)
        .unionByName(inner.where("parent_path is not null").drop("parent_conv_id").join(above, "parent_path").select(columns))
        .unionByName(
            closed.join(ends, "path", "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()}).select(columns)
        )
    )
