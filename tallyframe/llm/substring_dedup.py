"""Removing passages that an earlier document has already.

A word goes if it lies in a window of ``WINDOW`` consecutive words that also starts in a document with a
smaller id.  Windows are judged on the input, not on what is left of it.

The suffixes of all texts are split by how they begin into groups that fit in memory: by their first
word, or by up to ``SEED`` words where fewer are too frequent.  Not every suffix is sent: each window
elects one of those that start inside it, by a hash of its first ``SEED`` words, so equal windows elect the
same one.  It travels with the words around it, which all windows that elected it need.

Each group builds the suffix tree of its windows, level by level: a node is split by the next word of
its leaves, and one with a single leaf is left.  The nodes ``WINDOW`` words deep are the repeats, decided on
the words themselves.  All their leaves go but those of the smallest document.

Stretches that are equal as a whole are settled where they meet, so a passage that very many documents
share reaches its group once for each task.  Suffixes whose first words are very frequent are elected
only by windows that have no other.

Words are runs of bytes other than space and U+0009 to U+000D.  Defined results: null texts have no
words; texts shorter than the window stay whole; rows that share an id don't affect each other, also when
their texts are equal; rows without an id count as the last documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.llm import byte_repeats as transport
from tallyframe.llm.phrases import MARK, split_words
from tallyframe.llm.staging import small_batches
from tallyframe.session import checkpointed, read_table

WINDOW, SEED = 13, 5
#: Bytes of text that a task works on at a time, and those whose suffixes make up a group.
BLOCK_BYTES, GROUP_BYTES = 4_000_000, 16_000_000
#: A prefix that starts more than this part of a group's suffixes is split further ...
SHARE = 8
#: ... but no more prefixes of each length than this, so that every task can hold the list.
MOST_PREFIXES = 1 << 17

MIXERS = np.random.default_rng(7).integers(1, 1 << 63, SEED + 1, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Plan:
    """The number of groups, and hashes of frequent prefixes by their length."""

    groups: int
    frequent: list[np.ndarray] = field(default_factory=lambda: [np.empty(0, np.uint64)] * SEED)

    @property
    def buckets(self) -> int:
        """Of documents."""
        return 4 * self.groups


@dataclass
class Block:
    """Texts one after the other: their words with one space between them, and a mark between texts."""

    ids: np.ndarray
    checks: np.ndarray
    begins: np.ndarray  # of each text, in words
    ends: np.ndarray
    text: bytes
    places: np.ndarray  # of each word, in bytes
    hashes: np.ndarray


def blocks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """All texts, a few megabytes at a time, in the order of their documents."""
    held, size = [], 0
    for batch in batches:
        for doc_id, check, text in zip(batch["id"], batch["check"], batch["text"].cast(pa.binary())):
            held.append((doc_id.as_py(), check.as_py(), text.as_py() or b""))
            size += len(held[-1][2])
            if size >= BLOCK_BYTES:
                yield make_block(sorted(held))
                held, size = [], 0
    if held:
        yield make_block(sorted(held))


def make_block(docs: list[tuple[int, int, bytes]]) -> Block:
    ids, checks, texts = zip(*docs)
    words = split_words(b" ".join([MARK, (b" " + MARK + b" ").join(texts), MARK]))
    codes = words.dictionary_encode()
    hashes = pd.util.hash_array(np.array(codes.dictionary.view(pa.binary()).to_pylist(), object), categorize=False)
    hashes ^= hashes >> np.uint64(29)
    numbers = codes.indices.to_numpy()
    marks = np.flatnonzero(numbers == 0)  # the mark is the first word of all
    sizes = np.diff(np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset)) + 1
    places = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ").view(pa.binary())[0].as_py()
    return Block(np.array(ids), np.array(checks), marks[:-1] + 1, marks[1:], text, places, hashes[numbers])


def prefix_hashes(hashes: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the first ``length`` words of the suffixes from all places or from ``starts`` on."""
    count = max(0, len(hashes) - SEED + 1)
    total = np.zeros(count if starts is None else len(starts), np.uint64)
    for i in range(length):
        total += (hashes[i : i + count] if starts is None else hashes[starts + i]) * MIXERS[i]
    return (total ^ (total >> np.uint64(32))) * MIXERS[SEED]


def frequent_prefixes(least: float):
    """Task: prefixes that start this part of a block's suffixes, or more; length 0 has all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of_words(batches):
            starts = np.arange(max(0, len(block.hashes) - SEED + 1))
            enough = max(2, least * len(starts))
            yield pa.RecordBatch.from_pydict({"length": np.zeros(1, np.int32), "key": np.zeros(1, np.int64), "n": np.array([len(starts)])})
            for length in range(1, SEED + 1):
                keys, numbers, counts = np.unique(prefix_hashes(block.hashes, length, starts), return_inverse=True, return_counts=True)
                often = counts >= enough
                columns = {"length": np.full(often.sum(), length, np.int32), "key": keys[often].view(np.int64)}
                yield pa.RecordBatch.from_pydict(columns | {"n": counts[often]})
                starts = starts[often[numbers]]

    return run


def make_plan(docs: DataFrame) -> Plan:
    """Choose groups of suffixes from the frequencies of prefixes in all texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    plan = Plan(int(-(-size // GROUP_BYTES)) or 1)
    least = max(1 / (plan.groups * SHARE), 1 / MOST_PREFIXES)
    # blocks where a prefix is less than half as frequent don't tell of it; the others have half of it, or more
    counts = docs.mapInArrow(frequent_prefixes(least / 2), "length int, key long, n long")
    counts = checkpointed(counts.groupBy("length", "key").agg(F.sum("n").alias("n")))
    suffixes = counts.where("length = 0").select(F.sum("n")).first()[0] or 0
    found = counts.where("length > 0").where(F.col("n") >= max(2, least / 2 * suffixes)).toPandas()
    for length, keys in found.groupby("length")["key"]:
        plan.frequent[length - 1] = np.sort(keys.to_numpy().view(np.uint64))
    return plan


def assign_groups(hashes: np.ndarray, starts: np.ndarray, plan: Plan) -> np.ndarray:
    """Group of the suffixes from ``starts`` on: by their shortest prefix that is not frequent."""
    keys = prefix_hashes(hashes, 1, starts)
    open_ = np.arange(len(starts))
    for length in range(1, SEED):
        open_ = open_[np.isin(keys[open_], plan.frequent[length - 1])]
        keys[open_] = prefix_hashes(hashes, length + 1, starts[open_])
    return ((keys >> np.uint64(20)) % np.uint64(plan.groups)).astype(np.int64)


def settled_copies(first: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments that a smaller document has as a whole, and those that are still open.

    ``first`` has the first equal segment of each.  Others of that one's document share its fate.
    """
    later = ids != ids[first]
    return np.flatnonzero(later), np.flatnonzero(~later)


def ship_suffixes(shared):
    """Task: the elected suffixes of its texts for each group, with the words around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for block in blocks_of_words(batches):
            if len(block.hashes) < WINDOW:
                continue
            elected = transport.elected_seeds(prefix_hashes(block.hashes, SEED), plan.frequent[-1], WINDOW - SEED + 1)
            owners = np.searchsorted(block.ends, np.arange(len(elected)), "right")
            owners = np.minimum(owners, len(block.ends) - 1)
            windows = np.arange(len(elected))
            inside = (windows >= block.begins[owners]) & (windows + WINDOW <= block.ends[owners])
            new = np.ones(len(elected), bool)
            new[1:] = (elected[1:] != elected[:-1]) | (inside[1:] != inside[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(elected)))
            starts, counts = starts[inside[starts]], counts[inside[starts]]
            if not len(starts):
                continue
            begins, ends = block.places[starts], block.places[starts + counts + WINDOW - 1] - 1
            owners = owners[starts]
            columns = [block.ids[owners], block.checks[owners], starts - block.begins[owners], counts, elected[starts] - starts]
            copies, open_ = settled_copies(transport.first_copies(block.text, begins, ends), columns[0])
            if len(copies):
                yield transport.packed(int(copies[0]) % plan.groups, transport.merged_runs([c[copies] for c in columns]), None)
            groups = assign_groups(block.hashes, elected[starts[open_]], plan)
            order = np.argsort(groups, kind="stable")
            present, firsts = np.unique(groups[order], return_index=True)
            for group, own in zip(present.tolist(), np.split(open_[order], firsts[1:])):
                texts = b"\n".join([block.text[a:b] for a, b in zip(begins[own].tolist(), ends[own].tolist())])
                yield transport.packed(group, [c[own] for c in columns], texts)

    return run


def repeated_windows(codes: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the windows from ``starts`` on a smaller document has too.

    This is the suffix tree of these windows, built from the root down: at each level, leaves of one
    node go to its children by their next word, and nodes with a single leaf are done.
    """
    leaves, nodes = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(WINDOW):
        _, nodes, sizes = np.unique(nodes << 32 | codes[starts[leaves] + depth], return_inverse=True, return_counts=True)
        several = sizes[nodes] > 1
        leaves, nodes = leaves[several], nodes[several]
    repeated = np.zeros(len(starts), bool)
    if len(leaves):
        order = np.argsort(nodes, kind="stable")
        firsts = np.flatnonzero(np.diff(nodes[order], prepend=-1))
        least = np.minimum.reduceat(ids[leaves[order]], firsts)
        repeated[leaves[order]] = ids[leaves[order]] > np.repeat(least, np.diff(np.append(firsts, len(order))))
    return repeated


def group_repeats(table: pa.Table) -> list[np.ndarray]:
    """Runs of repeated windows among a group's suffixes."""
    ids, checks, starts, counts, seeds = transport.unpacked(table)
    segments = [s for texts in table["texts"].to_pylist() for s in transport.restored(texts).split(b"\n")]
    order = np.lexsort([starts, checks, ids])
    ids, checks, starts, counts, seeds = (c[order] for c in (ids, checks, starts, counts, seeds))
    segments = [segments[i] for i in order.tolist()]
    known: dict[bytes, int] = {}
    whole, rest = settled_copies(np.array([known.setdefault(s, i) for i, s in enumerate(segments)]), ids)
    codes = split_words(b" ".join([segments[i] for i in rest.tolist()])).dictionary_encode().indices.to_numpy()
    sizes = counts[rest] + WINDOW - 1
    places = np.cumsum(sizes) - sizes
    # only suffixes that share their first words with others can have a repeat
    seed, node = places + seeds[rest], np.zeros(len(rest), np.int64)
    for depth in range(SEED):
        _, node, times = np.unique(node << 32 | codes[seed + depth], return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[node] > 1)
    rest, places = rest[shared], places[shared]
    columns = [ids[whole], checks[whole], starts[whole], counts[whole]]
    number = np.repeat(np.arange(len(rest)), counts[rest])
    offset = np.arange(len(number)) - np.repeat(np.cumsum(counts[rest]) - counts[rest], counts[rest])
    gone = np.flatnonzero(repeated_windows(codes, places[number] + offset, ids[rest][number]))
    if len(gone):
        number, offset = number[gone], offset[gone]
        found = [ids[rest][number], checks[rest][number], starts[rest][number] + offset, np.ones(len(gone), np.int64)]
        columns = [np.concatenate(both) for both in zip(columns, transport.merged_runs(found))]
    return columns


def cut_text(text: bytes, runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[str, int, int]:
    """The words that stay, how many there were, and how many went."""
    words = text.split()
    edges = np.zeros(len(words) + 1, np.int64)
    for starts, counts in runs:
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + counts + WINDOW - 1, -1)
    gone = np.cumsum(edges)[:-1] > 0
    kept = [word for word, cut in zip(words, gone.tolist()) if not cut] if runs else words
    return b" ".join(kept).decode(), len(words), int(gone.sum())


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: cut the documents of each bucket."""
    for rows, texts in transport.documents_with_repeats(batches):
        kept, words, removed = zip(*[cut_text(*both) for both in texts]) if texts else ((), (), ())
        columns = [pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays([rows, *columns], ["row", "kept", "n_words", "n_removed"])


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (the other columns of the input row) with ``kept`` (the words that stay, one space between
    them), ``n_words`` and ``n_removed``."""
    small_batches(df)
    own_id = F.coalesce(F.col(doc_id).cast("long"), F.lit(transport.LAST_ID)).alias("id")
    docs = df.select(own_id, F.xxhash64(text).alias("check"), F.col(text).alias("text"))
    plan = make_plan(docs)
    shared = df.sparkSession.sparkContext.broadcast(plan)
    repeats = (
        docs.mapInArrow(ship_suffixes(shared), transport.SEGMENTS)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(transport.find_repeats(plan.buckets, group_repeats), transport.REPEATS)
    )
    both = transport.in_buckets(df, repeats, plan.buckets, own_id, text)
    result = StructType([both.schema["row"]]).add("kept", "string").add("n_words", "long").add("n_removed", "long")
    return both.mapInArrow(cut_texts, result)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many of them earlier documents have, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
