"""Phrases whose words stand together more often than their parts would have them.

The suffixes of all pieces of text, cut to the length of the longest phrase, are split by how they
begin into groups that fit in memory: by their first word, or by more words where one alone is too
frequent.  Each group builds its part of the suffix tree on its own, and every node's count is the
total of the leaves below it.  Counts of the few nodes above a group's prefixes are added up.

Texts are lower-cased (A to Z) and split into pieces at punctuation and line breaks, pieces into
words at spaces and tabs; phrases don't cross pieces.  A phrase cut in two has the score
``2 * f(phrase) / (f(first part) + f(rest))`` in millionths, and the worst cut counts.

Defined results: null and empty texts have no words; rows without a language count as ``und``;
repeated rows count each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.jaccard_join import whole_groups
from tallyframe.llm.staging import small_batches
from tallyframe.session import checkpointed, read_table

LONGEST = 4
#: Bytes of text whose suffixes a task counts before it passes them on, and those that make up a group.
BLOCK_BYTES, GROUP_BYTES = 8_000_000, 12_000_000
#: A prefix that starts more than this part of a group's suffixes is split further ...
SHARE = 8
#: ... but no more prefixes of each length than this, so that every task can hold the list.
MOST_PREFIXES = 1 << 20

#: Lower case; one mark between pieces; one kind of space.
MARK = b"\xff"
CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + MARK * 10 + b" ")
MIXERS = np.random.default_rng(11).integers(1, 1 << 63, LONGEST + 1, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Split:
    """How suffixes are split: the number of groups, and hashes of frequent prefixes by their length."""

    groups: int
    frequent: list[np.ndarray] = field(default_factory=lambda: [np.empty(0, np.uint64)] * (LONGEST - 1))


@dataclass
class Suffixes:
    """Distinct suffixes of a block: up to ``LONGEST`` words each (0: none), and how often they occur."""

    words: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each distinct pair, in the order of the pairs."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]


def sorted_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts the rows of ``codes``, and where in it each distinct row starts."""
    ranks = pair_ranks(pair_ranks(codes[:, 0], codes[:, 1]), pair_ranks(codes[:, 2], codes[:, 3]))
    order = np.argsort(ranks, kind="stable")
    return order, np.flatnonzero(np.diff(ranks[order], prepend=-1))


def split_words(text: bytes) -> pa.Array:
    return pc.ascii_split_whitespace(pa.array([text], pa.binary()).view(pa.string())).values


def block_suffixes(texts: list[bytes]) -> Suffixes | None:
    """The suffixes of all pieces of these texts."""
    marked = MARK.join(texts).translate(CLEANED).replace(MARK, b" " + MARK + b" ")
    words = split_words(b" ".join([MARK, marked, MARK])).dictionary_encode()
    # the mark comes first, so it has number 0
    codes = np.append(words.indices.to_numpy(), np.zeros(LONGEST, np.int32))
    starts = np.flatnonzero(codes)
    if not len(starts):
        return None
    columns = [codes[starts]]
    for i in range(1, LONGEST):
        columns.append(np.where(columns[-1], codes[starts + i], 0))
    codes = np.stack(columns, axis=1)
    order, starts = sorted_rows(codes)
    names = np.array(words.dictionary.view(pa.binary()).to_pylist(), object)
    return Suffixes(names, codes[order[starts]], np.diff(np.append(starts, len(order))))


def short_parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a block's size at most, cut between its pieces."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        cut = max(text.rfind(end, start, start + BLOCK_BYTES) for end in (b"\n", b".", b","))
        if cut < start:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def prefix_hashes(suffixes: Suffixes) -> list[np.ndarray]:
    """Hashes of the first word of each suffix, its first two words, and so on."""
    hashed = pd.util.hash_array(suffixes.words, categorize=False)
    hashed ^= hashed >> np.uint64(29)
    total, found = np.zeros(len(suffixes.codes), np.uint64), []
    for i in range(LONGEST):
        total = total + hashed[suffixes.codes[:, i]] * MIXERS[i]
        found.append((total ^ (total >> np.uint64(32))) * MIXERS[LONGEST])
    return found


def language_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Suffixes]]:
    """The suffixes of each language, a few megabytes of text at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            for part in short_parts(text.as_py()):
                held.setdefault(lang, []).append(part)
                sizes[lang] += len(part)
                if sizes.total() >= BLOCK_BYTES:
                    most = max(sizes, key=sizes.get)
                    del sizes[most]
                    if suffixes := block_suffixes(held.pop(most)):
                        yield most, suffixes
    for lang, texts in held.items():
        if suffixes := block_suffixes(texts):
            yield lang, suffixes


def frequent_prefixes(least: float):
    """Task: prefixes that start at least this part of a block's suffixes, and length 0 for all suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, suffixes in language_blocks(batches):
            hashes = [np.zeros(len(suffixes.codes), np.uint64), *prefix_hashes(suffixes)[:-1]]
            for length, own in enumerate(hashes):
                keys, numbers = np.unique(own, return_inverse=True)
                counts = np.bincount(numbers, suffixes.counts)
                often = counts >= least * suffixes.counts.sum()
                columns = {"length": np.full(often.sum(), length, np.int32), "key": keys[often].view(np.int64)}
                yield pa.RecordBatch.from_pydict(columns | {"n": counts[often].astype(np.int64)})

    return run


def choose_split(texts: DataFrame) -> Split:
    """Choose groups of suffixes from the frequencies of prefixes in all texts."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    split = Split(int(-(-size // GROUP_BYTES)) or 1)
    least = max(1 / (split.groups * SHARE), 1 / MOST_PREFIXES)
    # blocks where a prefix is less than half as frequent don't tell of it; the others have half of it, or more
    counts = texts.mapInArrow(frequent_prefixes(least / 2), "length int, key long, n long")
    counts = checkpointed(counts.groupBy("length", "key").agg(F.sum("n").alias("n")))
    words = counts.where("length = 0").select(F.sum("n")).first()[0] or 0
    for length, keys in counts.where("length > 0").where(F.col("n") >= least / 2 * words).toPandas().groupby("length")["key"]:
        split.frequent[length - 1] = keys.to_numpy().view(np.uint64)
    return split


SHIPPED = "group int, lang string, words binary, codes binary, counts binary, prefixes binary"


def ship_suffixes(shared):
    """Task: its suffixes, one row for each group and language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = shared.value
        for lang, suffixes in language_blocks(batches):
            hashes = prefix_hashes(suffixes)
            lengths, key = np.ones(len(hashes[0]), np.int8), hashes[0].copy()
            for length in range(1, LONGEST):
                longer = (lengths == length) & np.isin(hashes[length - 1], split.frequent[length - 1])
                lengths[longer] += 1
                key[longer] = hashes[length][longer]
            groups = ((key >> np.uint64(20)) % np.uint64(split.groups)).astype(np.int32)
            order = np.argsort(groups, kind="stable")
            present, starts = np.unique(groups[order], return_index=True)
            for group, own in zip(present, np.split(order, starts[1:])):
                used, codes = np.unique(np.append(0, suffixes.codes[own]), return_inverse=True)
                cells = (
                    b" ".join(suffixes.words[used].tolist()),
                    codes[1:].reshape(-1, LONGEST).T.astype(np.int32).tobytes(),
                    suffixes.counts[own].astype(np.int32).tobytes(),
                    lengths[own].tobytes(),
                )
                columns = [pa.array([group], pa.int32()), pa.array([lang]), *(pa.array([c], pa.binary()) for c in cells)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "lang", "words", "codes", "counts", "prefixes"])

    return run


def merged_suffixes(rows: list[dict]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes of several blocks together: words, codes and counts, and the length of each one's prefix."""
    named = [split_words(row["words"]) for row in rows]
    words = pa.chunked_array(named).combine_chunks().dictionary_encode()
    numbers = np.split(words.indices.to_numpy(), np.cumsum([len(own) for own in named])[:-1])
    codes = np.concatenate([own[np.frombuffer(row["codes"], np.int32).reshape(LONGEST, -1).T] for own, row in zip(numbers, rows)])
    counts = np.concatenate([np.frombuffer(row["counts"], np.int32) for row in rows])
    lengths = np.concatenate([np.frombuffer(row["prefixes"], np.int8) for row in rows])
    order, starts = sorted_rows(codes)
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
    first = order[starts]
    return words.dictionary, codes[first], totals, lengths[first]


def count_nodes(least: int):
    """Task: build each group's part of the suffix tree, and count the leaves below its nodes.

    Nodes that start fewer than ``least`` suffixes go, unless other groups have a part of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            for (_, lang), rows in groupby(table.to_pylist(), itemgetter("group", "lang")):
                words, codes, leaves, lengths = merged_suffixes(list(rows))
                phrases, counts, sizes = [""], [leaves.sum()], [0]
                differs = np.zeros(len(codes), bool)
                differs[0] = True
                for depth in range(1, LONGEST + 1):
                    column = codes[:, depth - 1]
                    differs[1:] |= column[1:] != column[:-1]
                    starts = np.flatnonzero(differs)
                    totals = np.add.reduceat(leaves, starts)
                    kept = (column[starts] > 0) & ((totals >= least) | (lengths[starts] > depth))
                    named = words.take(pa.array(codes[starts[kept], :depth].reshape(-1))).to_pylist()
                    phrases += [" ".join(named[i : i + depth]) for i in range(0, len(named), depth)]
                    counts += totals[kept].tolist()
                    sizes += [depth] * int(kept.sum())
                columns = [pa.array([lang] * len(phrases)), pa.array(phrases), pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    return run


def phrase_counts(df: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``n`` of every phrase that occurs ``least`` times.

    The empty phrase has the number of all words.
    """
    small_batches(df)
    texts = df.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text")).where("text is not null")
    shared = df.sparkSession.sparkContext.broadcast(choose_split(texts))
    nodes = (
        texts.mapInArrow(ship_suffixes(shared), SHIPPED)
        .repartition("group")
        .sortWithinPartitions("group", "lang")
        .mapInArrow(count_nodes(least), "lang string, phrase string, size int, n long")
    )
    counts = nodes.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("size") == 0))


def part(first, size):
    return F.array_join(F.slice("words", first, size), " ")


def best_phrases(
    df: DataFrame, least: int = 30, count: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``count`` best phrases of two to four words of each language.

    ``a`` is the phrase's frequency, ``l`` and ``r`` those of the two parts at its worst cut, and
    ``n`` the number of words of the language.  Phrases that mostly occur inside a longer one (80%
    or more) are left out.
    """
    counts = checkpointed(phrase_counts(df, least, text, lang))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20)) * 2000000) div (cast(l as decimal(20)) + r)").alias("score")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.groupBy("lang", part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (F.expr("cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * 80"))
    found = worst.join(inner, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "cut.*")

    # the best of each part first, so that no task gets all phrases of a language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    found = found.where(F.col("rank") <= count)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = counts.where("size = 0").select("lang", "n")
    return found.where(F.col("rank") <= count).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language of the documents."""
    return best_phrases(read_table(spark, folder, "documents"))
