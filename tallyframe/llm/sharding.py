"""Shuffling a dataset into shards of exact size.

The shuffle is uniform, and no task ever needs more than its own partition: how many rows go
from which partition to which shard is drawn first, from the distribution such counts have
under a uniform shuffle (multivariate hypergeometric).  Then each partition permutes its rows
and deals them out by its counts, the rows are exchanged, and each shard permutes what it got.

Shards are made of cells of bounded size, so that the second permutation is bounded too.  A
task derives its own row of the count matrix from the partition sizes by halving the range of
partitions, with one seeded draw for each half; the matrix never exists as a whole, and a task
that runs again draws the same counts.

Defined results: row counts of shards differ by one at most, the first shards having more;
equal or null rows are dealt like any others; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpointed, read_table

CELL_ROWS = 1 << 17
FEW_ROWS = 64
#: Bits of monotonically_increasing_id() that number the rows of one partition.
ROW_BITS = 33


def split_counts(rng: np.random.Generator, sizes: np.ndarray, drawn: int) -> np.ndarray:
    """Draw ``drawn`` rows out of cells of the given sizes, without putting any back; the number from each cell.

    Every row is drawn with the same chance first, which gives about as many as wanted.  The few too many
    are then drawn out of these, or the few that are missing out of the others, in the same way.  However
    many rows there are, that ends after a few rounds with some rows that are drawn one by one.
    """
    total = int(sizes.sum())
    if 2 * drawn > total:
        return sizes - split_counts(rng, sizes, total - drawn)
    if drawn <= FEW_ROWS:
        rows = rng.choice(total, drawn, replace=False, shuffle=False)
        return np.bincount(np.searchsorted(np.cumsum(sizes), rows, "right"), minlength=len(sizes))
    taken = rng.binomial(sizes, drawn / total)
    extra = int(taken.sum()) - drawn
    if extra > 0:
        return taken - split_counts(rng, taken, extra)
    return taken + split_counts(rng, sizes - taken, -extra)


def matrix_row(partition: int, ends: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """How many rows a partition sends to each cell.

    ``ends`` has 0 and then the running total of the partitions' row counts.
    """
    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        first = split_counts(rng, sizes, int(ends[middle] - ends[low]))
        if partition < middle:
            sizes, high = first, middle
        else:
            sizes, low = sizes - first, middle
    return sizes


def cell_sizes(rows: int, shards: int, cell_rows: int) -> tuple[np.ndarray, int]:
    """Sizes of all cells, shard by shard, and the number of cells in a shard."""
    each = max(1, -(-rows // shards // cell_rows))
    shard_rows = rows // shards + (np.arange(shards) < rows % shards)
    cells = shard_rows[:, None] // each + (np.arange(each) < (shard_rows % each)[:, None])
    return cells.ravel(), each


def first_slot(cell: Column, rows: int, shards: int, cells_per_shard: int) -> Column:
    """Where a cell starts in its shard: the first shards have one more row, and so do the first cells."""
    shard, place = F.floor(cell / cells_per_shard), cell % cells_per_shard
    shard_rows = rows // shards + (shard < rows % shards).cast("long")
    return place * F.floor(shard_rows / cells_per_shard) + F.least(place, shard_rows % cells_per_shard)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (position in the shard, gapless from 0)."""
    kept = checkpointed(df.select(F.struct("*").alias("row")))
    place = F.monotonically_increasing_id()
    counts = kept.groupBy(F.shiftright(place, ROW_BITS).alias("partition")).count().collect()
    per_partition = np.zeros(kept.rdd.getNumPartitions(), np.int64)
    for partition, count in counts:
        per_partition[partition] = count
    ends = np.concatenate([[0], np.cumsum(per_partition)])
    sizes, cells_per_shard = cell_sizes(int(ends[-1]), shards, cell_rows)
    shared = df.sparkSession.sparkContext.broadcast((ends, sizes))

    @F.arrow_udf("int")
    def deal(places: pa.Array) -> pa.Array:
        where = places.to_numpy()
        if not len(where):
            return pa.array([], pa.int32())
        order, bounds = _dealt(shared, int(where[0]) >> ROW_BITS, seed)
        drawn = order[where & ((1 << ROW_BITS) - 1)]
        return pa.array(np.searchsorted(bounds, drawn, side="right").astype(np.int32))

    shuffled = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed), "place"), "place")
    return (
        kept.withColumn("place", place)
        .withColumn("cell", deal("place"))
        .withColumn("slot", first_slot(F.col("cell"), int(ends[-1]), shards, cells_per_shard) + F.row_number().over(shuffled) - 1)
        .select("row.*", F.expr(f"int(cell div {cells_per_shard})").alias("shard"), F.col("slot").cast("long"))
    )


@lru_cache(maxsize=2)
def _dealt(shared, partition: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A random order of a partition's rows, and where in it each cell's share ends."""
    ends, sizes = shared.value
    rng = np.random.default_rng([seed, partition])
    order = rng.permutation(int(ends[partition + 1] - ends[partition]))
    return order, np.cumsum(matrix_row(partition, ends, sizes, seed))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its size and the checksum of its text."""
    data = F.col("text").cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
