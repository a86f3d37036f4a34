"""Exact deduplication by deterministic block naming.

Texts are cut into blocks of fixed size.  The distinct blocks are sorted and named by integers;
then adjacent pairs of names are named in turn, until one name is left of each document.  Two
documents have the same name if and only if their texts are the same, byte for byte: names are
given to sorted distinct contents, so unlike fingerprints they can't collide.

Copies meet in map-side aggregations, so a text that a third of all rows share costs no more
than any other.  The long blocks themselves move once; documents find the names of theirs by a
short key, which is checked to be different for all distinct blocks.

Defined results: a null text counts as empty; texts are compared unchanged.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import checkpointed, read_table

BLOCK_BYTES = 16_384


def text_blocks(text: str, size: int) -> Column:
    """The text's UTF-8 bytes in blocks; one empty block for no text."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    last = F.greatest(F.lit(0), F.expr(f"int((octet_length(coalesce(`{text}`, '')) - 1) div {size})"))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def block_key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def sorted_names(df: DataFrame, contents: list[str], keep: list[Column]) -> DataFrame:
    """Give each distinct row of ``contents`` an integer, in sorted order within each partition."""
    distinct = df.select(*contents).distinct().sortWithinPartitions(*contents)
    return checkpointed(distinct.select(*keep, F.monotonically_increasing_id().alias("name")))


def name_blocks(df: DataFrame, text: str, size: int) -> tuple[DataFrame, int]:
    """Names of all distinct blocks by their keys, and the seed with which no two keys are equal."""
    blocks = df.select(F.explode(text_blocks(text, size)).alias("block"))
    for seed in count():
        names = sorted_names(blocks, ["block"], [block_key(F.col("block"), seed).alias("key")])
        if names.groupBy("key").count().where("count > 1").isEmpty():
            return names, seed
    raise AssertionError("unreachable")


def document_names(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: ``row`` (a number), ``doc_id``, ``text_sha256`` and ``identity``,
    which is equal for rows with equal texts and for no others."""
    names, seed = name_blocks(df, text, size)
    keys = F.transform(text_blocks(text, size), lambda block: block_key(block, seed))
    rows = checkpointed(
        df.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(doc_id).alias("doc_id"),
            F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("text_sha256"),
            keys.alias("keys"),
        )
    )
    longest = rows.agg(F.max(F.size("keys"))).first()[0] or 1
    owner = ["row", "doc_id", "text_sha256"]
    parts = (
        rows.select(*owner, F.size("keys").alias("parts"), F.posexplode("keys").alias("at", "key"))
        .join(names, "key")
        .select(*owner, "parts", "at", "name")
    )
    level, done = 0, []
    while True:
        if longest > 1:
            parts = checkpointed(parts)
        done.append(parts.where("parts = 1").select(*owner, F.struct(F.lit(level).alias("level"), "name").alias("identity")))
        if longest <= 1:
            break
        pairs = checkpointed(
            parts.where("parts > 1")
            .groupBy(*owner, F.expr("int((parts + 1) div 2)").alias("parts"), F.expr("int(at div 2)").alias("at"))
            .agg(
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        names = sorted_names(pairs, ["left", "right"], [F.col("left"), F.col("right")])
        parts = pairs.join(names, ["left", "right"]).select(*owner, "parts", "at", "name")
        longest, level = (longest + 1) // 2, level + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def copy_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: the id that stays of its group of equal texts (the largest), the
    group's size, and whether this row is the one that stays.

    Of rows that repeat both id and text, one stays.
    """
    named = checkpointed(document_names(df, doc_id, text, size))
    groups = checkpointed(
        named.groupBy("identity").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    )
    return named.join(groups, "identity").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return copy_groups(read_table(spark, folder, "documents"))


def drop_copies(df: DataFrame) -> DataFrame:
    """Documents without exact copies: of equal texts the row with the largest id stays."""
    decided = checkpointed(copy_groups(df).select("doc_id", "text_sha256", "kept"))
    by_row = checkpointed(
        decided.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    )
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)

    def listed(rows: DataFrame, how: str, chosen: DataFrame) -> DataFrame:
        same = rows["doc_id"].eqNullSafe(chosen["doc_id"]) & (digest == chosen["text_sha256"])
        return rows.join(chosen, same, how)

    left = listed(df, "left_anti", by_row.where("not kept"))
    repeated = by_row.where("kept and rows > 1")
    if repeated.isEmpty():
        return left
    return listed(left, "left_anti", repeated).unionByName(
        listed(left, "left_semi", repeated).dropDuplicates(["doc_id", "text"])
    )


COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
