"""Token files: ids ranked by frequency, in one to four bytes each.

A file holds documents in ascending order of their ids, in blocks of whole documents.  A block
lists its token ids by falling frequency; a token is stored as its rank in that list, in as few
bytes as the rank needs.  The byte counts stand apart from the data, four to a control byte, so
numpy decodes a whole block with one table lookup and one masked copy.

Spark writes the blocks as rows of Parquet files (columns ``part``, ``block``, ``first``,
``doc_ids``, ``counts``, ``ids``, ``control``, ``data``), so a lost task leaves no half-written file.

Defined results: a null text counts as empty and has only the end id; documents that repeat an
id are ordered by their text's hash; null ids come first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.staging import small_batches
from tallyframe.session import fresh_location, read_table

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1 << 22
CACHED_WORDS = 1_300_000
WORDS_AT_ONCE = 1 << 14
CHARS_AT_ONCE = 1 << 22
#: White space and what follows it: no match of the tokenizer's split pattern crosses its end.
WORD = re.compile(r"\s*\S+|\s+")
#: Where a text has none of these, it may be cut before any space, line break, comma or full stop.
UNSAFE = re.compile(r"[ \n,.](?:(?<=\s[ \n])|(?<=[\W_][,.]))")
#: Separators that only Python takes for white space.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: For each control byte, the number of bytes of each of its four values.
LENGTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)

BLOCK = (
    "part int, block int, first long, doc_ids array<long>, counts array<long>, "
    "ids binary, control binary, data binary"
)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def marked(text: str, mark: str) -> str:
    """The text with a mark wherever it may be cut before encoding."""
    if SEPARATORS.search(text):
        return text
    if UNSAFE.search(text):
        return mark.join(WORD.findall(text))
    for char in " \n,.":
        text = text.replace(char, mark + char)
    return text


class WordEncoder:
    """Encodes texts, asking the tokenizers library once for each distinct word."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        """Start with no known words; ``ends`` says where each word's ids end in ``ids``."""
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        ids, ends = [self.ids], [self.ends]
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = words[start : start + WORDS_AT_ONCE]
            each = [found.ids for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
            ids.append(np.fromiter(chain.from_iterable(each), np.uint32))
            ends.append(ends[-1][-1] + np.cumsum([*map(len, each)]))
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and how many each text has."""
        mark = next(c for c in map(chr, range(0xE000, 0x10FFFF)) if not any(c in text for text in texts))
        split = pc.split_pattern(pa.array([marked(text, mark) for text in texts], pa.string()), mark)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if new := [word for word in words if word not in self.known]:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.forget()
                new = words
            self.learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        after = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[numbers] - after[:-1], sizes) + np.arange(after[-1])]
        return ids, np.diff(after[split.offsets.to_numpy()])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pack_ids(tokens: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The distinct ids by falling frequency, control bytes, and the ranks' bytes."""
    seen = np.bincount(tokens)
    ids = np.argsort(-seen, kind="stable")[: np.count_nonzero(seen)]
    rank = np.zeros(len(seen), "<u4")
    rank[ids] = np.arange(len(ids))
    ranks = rank[tokens]
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    wide = int(extra.max(initial=0)) + 1
    data = ranks.view(np.uint8).reshape(-1, 4)[:, :wide][np.arange(wide, dtype=np.uint8) <= extra[:, None]]
    fours = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = (fours << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return ids.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(ids: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The token ids that ``pack_ids`` packed."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ranks = np.zeros((count, 4), np.uint8)
    wide = int(lengths.max(initial=1))
    ranks[:, :wide][np.arange(wide, dtype=np.uint8) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ids, "<u4")[ranks.view("<u4").ravel()]


def batches_of(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[list[int], list[str]]]:
    """Document ids and texts in lists of about ``chars`` characters."""
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write_tokens(df: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text (``doc_id``, ``text``) and write its ids, then ``end_id``, to a new folder."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(BLOCK))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary or default_vocabulary())
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        size = 0

        def packed() -> pa.RecordBatch:
            ids, control, data = pack_ids(np.concatenate(texts))
            row = (part, block, first, doc_ids, np.concatenate(sizes), ids, control, data)
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

        for some_ids, some_texts in batches_of(batches, CHARS_AT_ONCE):
            tokens, counts = encoder.encode(some_texts)
            doc_ids += some_ids
            texts.append(np.insert(tokens, np.cumsum(counts), end_id))
            sizes.append(counts + 1)
            size += len(texts[-1])
            if size >= BLOCK_IDS:
                yield packed()
                block, first = block + 1, first + size
                doc_ids, texts, sizes, size = [], [], [], 0
        if texts:
            yield packed()

    small_batches(df)
    order = [F.col("doc_id"), F.xxhash64("text")]
    docs = df.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, BLOCK).write.parquet(folder)


def read_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids start, how many there are, and their checksum, from the files."""
    files = spark.read.schema(BLOCK).parquet(folder)
    sizes = (
        files.groupBy("part")
        .agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
        .orderBy("part")
        .collect()
    )
    before = np.cumsum([0, *(row["n"] for row in sizes)]).tolist()
    starts = {row["part"]: start for row, start in zip(sizes, before)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            counts = np.array(row["counts"])
            tokens = unpack_ids(row["ids"], row["control"], row["data"], int(counts.sum()))
            ends = np.cumsum(counts)
            checks = [zlib.crc32(tokens[end - n : end].astype("<u4").tobytes()) for end, n in zip(ends, counts)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": starts[row["part"]] + row["first"] + ends - counts,
                    "n_tokens": counts,
                    "ids_crc32": pa.array(checks, pa.int64()),
                }
            )

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files and report each document as the files hold it."""
    target = fresh_location(spark, "token_files")
    write_tokens(read_table(spark, folder, "documents"), target)
    return read_token_table(spark, target)
