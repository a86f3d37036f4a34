"""Byte-level BPE encoding and decoding with a local rank file.

Each text is encoded as the tiktoken library would encode it, without special tokens.  Long
texts are first cut where no match of the split pattern can cross (before white space that
follows something else), and very long runs of white space, on which the library's pattern
matcher gives up, are handed over as the single match they are.  Decoding returns raw bytes,
so ids that end inside a character are no problem.

Defined results: a null text counts as empty and has no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyframe.llm.staging import small_batches
from tallyframe.session import read_table

#: How text is split before merging; the public pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
PIECE = 1 << 18
#: Python's \s also has the separators U+001C to U+001F, the split pattern's has not.
LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{4096,}")
CUT = re.compile(r"(?<=\S)[ \t\n\r]")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str) -> Iterator[str]:
    """Cut a text into pieces of about ``PIECE`` characters that encode independently."""
    start = 0
    while len(text) - start > PIECE:
        cut = CUT.search(text, start + PIECE)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Ids of one whole text."""
    text = text or ""
    if len(text) <= 4096:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    start = 0
    for gap in LONG_GAP.finditer(text):
        # a gap is one match, without its last character where more text follows
        end = gap.end() - (gap.end() < len(text))
        for piece in safe_pieces(text[start : gap.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += encoding._encode_single_piece(text[gap.start() : end])
        start = end
    for piece in safe_pieces(text[start:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode(df: DataFrame, ranks: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text as an array column."""
    small_batches(df)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks or default_ranks())
        each = [np.array(encode_text(encoding, t.as_py()), np.int32) for t in texts]
        offsets = np.cumsum([0, *map(len, each)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*each, np.empty(0, np.int32)]))

    # or else Spark encodes anew wherever the ids are used
    return df.withColumn(ids, encoded.asNondeterministic()(F.col(text)))


def decode(df: DataFrame, ranks: str | None = None, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the raw bytes that each row's ids stand for."""
    small_batches(df)

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks or default_ranks())
        return pa.array([encoding.decode_bytes(x.as_py() or []) for x in lists], pa.binary())

    return df.withColumn(data, decoded(F.col(ids)))


@F.arrow_udf(StringType())
def ids_sha256(lists: pa.Array) -> pa.Array:
    """Digest of each list of ids written as little-endian unsigned 32-bit integers."""
    values = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
    ends = lists.offsets.to_numpy()
    return pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())


def round_trip(df: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and keep both."""
    return decode(encode(df, ranks), ranks)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's ids, and digest of what they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return round_trip(docs).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
