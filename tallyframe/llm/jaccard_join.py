"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents are alike if their sets of five consecutive words have a Jaccard similarity of 0.8 or
more.  Distinct texts meet in buckets of equal MinHash bands.  Of two texts that meet, more
and more MinHash values are compared, and the pair is dropped as soon as the posterior
probability that it reaches the threshold is below a tolerance.  What is left forms clusters,
and inside each cluster the pairs that pass the same pruning are verified on their full sets.

No step writes out the pairs of a group: tasks compare blocks of vectors and pass on only the
trees that connect what they found, and a count of links for each text.  Groups too large for
one task are split into blocks, and each pair of blocks is a task of its own.

Defined results: a text of fewer than five words has one n-gram, all of it; texts without words
(null, empty, blank) are like nothing but their exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import connected_components
from tallyframe.llm.staging import small_batches
from tallyframe.session import checkpointed, read_table

WORDS = 5
THRESHOLD = 0.8
#: Two texts at the threshold share at least one of the bands but for three cases in a million.
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
#: Pairs are dropped when they reach the threshold with less than this probability.
TOLERANCE = 1e-6
STEP = 16  # MinHash values compared at a time
#: Texts, and n-grams of texts, that one task compares with each other or with as many others.
BLOCK_TEXTS, BLOCK_GRAMS = 1024, 2_000_000
CHUNK = 4096

_random = np.random.default_rng(20)
MIXERS = _random.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS = _random.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def word_grams(text: str | None) -> np.ndarray:
    """Hashes of the distinct n-grams of a text's words, sorted."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, object), categorize=False)
    count = max(1, len(words) - WORDS + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(min(WORDS, len(words))):
        grams += (hashed[i : i + count] ^ (hashed[i : i + count] >> np.uint64(29))) * MIXERS[i]
    return np.unique(grams ^ (grams >> np.uint64(32)))


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """The text's MinHash values, 32 bits each."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(grams), CHUNK):
        mixed = (grams[start : start + CHUNK, None] * FACTORS) >> np.uint64(32)
        np.minimum(least, mixed.min(axis=0), out=least)
    return least


@lru_cache(maxsize=8)
def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of steps, how many equal values a pair needs to stay.

    Values are compared by one byte, so different ones are equal once in 256 times.  With a
    uniform prior, the probability that the true share is above p after m equal values of n is
    that of a binomial variable of n + 1 trials and chance p being at most m.
    """
    p = threshold + (1 - threshold) / 256
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        reach, m = 0.0, 0
        while (reach := reach + comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)) < tolerance:
            m += 1
        needed.append(m)
    return needed


def likely(values: np.ndarray, a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which of the pairs (``a``, ``b``) of rows stay after comparing ever more values."""
    left = np.arange(len(a))
    equal = np.zeros(len(a), np.int64)
    for step, least in enumerate(needed):
        part = slice(step * STEP, (step + 1) * STEP)
        equal = equal + (values[a[left], part] == values[b[left], part]).sum(axis=1)
        stay = equal >= least
        left, equal = left[stay], equal[stay]
    return left


class Forest:
    """Union-find over row numbers; ``root`` is kept flat."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = self.find(x), self.find(y)
            self.root[max(x, y)] = min(x, y)

    def find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = x = self.root[self.root[x]]
        return x

    def flatten(self) -> np.ndarray:
        while (self.root != self.root[self.root]).any():
            self.root = self.root[self.root]
        return self.root


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``group``, in tables that hold every group as a whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch["group"].to_numpy()
        cut = int(np.searchsorted(groups, groups[-1]))
        if held and (cut or groups[0] != held[-1]["group"][-1].as_py()):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def fixed_bytes(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A binary column of equal lengths as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def groups_of(table: pa.Table) -> Iterator[tuple[int, int]]:
    groups = table["group"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    yield from zip(starts.tolist(), [*starts[1:].tolist(), len(groups)])


def connect_buckets(needed: list[int]):
    """Task: trees that connect the texts of each bucket that are likely alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            groups, nodes, sides = (table[c].to_numpy() for c in ("group", "node", "side"))
            values = fixed_bytes(table["values"], HASHES)
            forest = Forest(len(groups))
            first, distance = np.arange(len(groups)), 0
            while len(first):
                distance += 1
                first = first[first + distance < len(groups)]
                first = first[groups[first] == groups[first + distance]]
                # only what is not yet connected matters here
                open_ = first[forest.root[first] != forest.root[first + distance]]
                open_ = open_[(sides[open_] != sides[open_ + distance]) | (sides[open_] < 0)]
                found = open_[likely(values, open_, open_ + distance, needed)]
                if len(found):
                    forest.join(found, found + distance)
                    forest.flatten()
            linked = np.flatnonzero(forest.root != np.arange(len(groups)))
            yield pa.RecordBatch.from_pydict({"a": nodes[forest.root[linked]], "b": nodes[linked]})

    return run


def verify_clusters(needed: list[int], threshold: float):
    """Task: count each text's true links, and connect linked texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            nodes, sides, copies = (table[c].to_numpy() for c in ("node", "side", "copies"))
            values = fixed_bytes(table["values"], HASHES)
            grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
            sizes = np.array([*map(len, grams)])
            links, forest = np.zeros(len(nodes), np.int64), Forest(len(nodes))
            for start, stop in groups_of(table):
                vocabulary, numbers = np.unique(np.concatenate(grams[start:stop]), return_inverse=True)
                ends = np.concatenate([np.zeros(start + 1, np.int64), np.cumsum(sizes[start:stop])])
                present = np.zeros(len(vocabulary), bool)
                for one in range(start, stop - 1):
                    others = np.arange(one + 1, stop)
                    if sides[one] >= 0:
                        others = others[sides[others] != sides[one]]
                    others = others[likely(values, np.full(len(others), one), others, needed)]
                    if not len(others):
                        continue
                    own = numbers[ends[one] : ends[one + 1]]
                    present[own] = True
                    before = np.cumsum(sizes[others]) - sizes[others]
                    places = np.repeat(ends[others] - before, sizes[others]) + np.arange(sizes[others].sum())
                    common = np.add.reduceat(present[numbers[places]], before, dtype=np.int64)
                    present[own] = False
                    others = others[common >= threshold * (sizes[one] + sizes[others] - common) - 1e-9]
                    links[one] += copies[others].sum()
                    links[others] += copies[one]
                    forest.join(np.full(len(others), one), others)
            yield pa.RecordBatch.from_pydict({"a": nodes[forest.flatten()], "b": nodes, "links": links})

    return run


def in_blocks(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deal large groups out to tasks: one for each block, and one for each pair of blocks.

    ``side`` tells the two blocks of a pair apart; it is -1 where all rows are to be compared.
    """
    own = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1))
    return (
        members.withColumn("own", own)
        .withColumn("other", other)
        .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")))
        .withColumn("group", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other", blocks)
    )


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (the smallest id of all documents connected
    by links), ``n_links`` (documents alike to this one, copies included), ``digest`` (of the text)
    and ``first`` (whether id and text are those of the class's first document)."""

    @F.arrow_udf("struct<bands: array<long>, values: binary>")
    def sketch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            grams = word_grams(text.as_py())
            least = min_hashes(grams)
            bands = least.reshape(BANDS, BAND_ROWS) * MIXERS[:BAND_ROWS] + np.arange(BANDS, dtype=np.uint64)[:, None]
            bands = np.bitwise_xor.reduce(bands ^ (bands >> np.uint64(31)), axis=1) * MIXERS[4]
            rows.append({"bands": bands.view(np.int64) if len(grams) else [], "values": least.astype(np.uint8).tobytes()})
        kind = pa.struct([("bands", pa.list_(pa.int64())), ("values", pa.binary())])
        return pa.array(rows, kind)

    @F.arrow_udf("binary")
    def gram_set(texts: pa.Array) -> pa.Array:
        return pa.array([word_grams(text.as_py()).tobytes() for text in texts], pa.binary())

    small_batches(df)
    needed = least_matches(threshold, TOLERANCE)
    docs = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))

    # distinct texts, each with a number
    owners = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    owners = checkpointed(owners.withColumn("node", F.monotonically_increasing_id()))
    sketches = docs.select("digest", sketch("text").alias("sketch")).groupBy("digest").agg(F.first("sketch").alias("sketch"))
    texts = checkpointed(owners.join(sketches, "digest").select("node", "sketch.*"))

    # candidates: texts that share a band, pruned by their MinHash values
    bands = texts.select("node", F.explode("bands").alias("band"))
    shared = checkpointed(bands.groupBy("band").count().where("count > 1"))
    met = bands.join(shared, "band").withColumn("blocks", F.ceil(F.col("count") / BLOCK_TEXTS))
    met = in_blocks(met, "band", "blocks").select("group", "node", "side")
    met = met.join(texts.select("node", "values"), "node").repartition("group").sortWithinPartitions("group")
    clusters = connected_components(met.mapInArrow(connect_buckets(needed), "a long, b long"))

    # verification on full sets, cluster by cluster
    members = checkpointed(clusters.join(owners, "node"))
    full = (
        docs.join(members.withColumnRenamed("doc_id", "owner"), "digest")
        .where(F.col("doc_id").eqNullSafe(F.col("owner")))
        .select("node", "component", "copies", gram_set("text").alias("grams"))
        .dropDuplicates(["node"])
    )
    full = checkpointed(full.join(texts.select("node", "values"), "node"))
    sizes = full.groupBy("component").agg(
        F.greatest(F.ceil(F.sum(F.length("grams")) / (8 * BLOCK_GRAMS)), F.ceil(F.count("*") / BLOCK_TEXTS)).alias("blocks")
    )
    tasks = in_blocks(full.join(checkpointed(sizes), "component"), "component", "blocks")
    verified = checkpointed(
        tasks.select("group", "node", "side", "copies", "values", "grams")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(verify_clusters(needed, threshold), "a long, b long, links long")
    )
    links = verified.groupBy(F.col("b").alias("node")).agg(F.sum("links").alias("links"))
    classes = connected_components(verified.where("a != b").select("a", "b"))

    # back to documents
    numbered = checkpointed(
        owners.join(classes, "node", "left")
        .join(links, "node", "left")
        .select(
            "digest",
            "doc_id",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    # different texts can have the same id; rows without an id come last
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    named = numbered.groupBy("component").agg(first)
    named = checkpointed(numbered.join(named, "component").select("digest", "n_links", "first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    return docs.select("doc_id", "digest").join(named, "digest").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", "digest", is_first.alias("first")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, and how many documents it is alike to."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("digest", "first")


def keep_one_of_each(df: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    Rows that share both id and text stay or go together.
    """
    extra = checkpointed(near_duplicates(df).where("not first").select("doc_id", "digest").distinct())
    digest = F.unhex(F.sha2(F.coalesce(df["text"], F.lit("")), 256))
    return df.join(extra, df["doc_id"].eqNullSafe(extra["doc_id"]) & (digest == extra["digest"]), "left_anti")
