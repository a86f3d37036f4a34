"""Finding test-set items in training documents, small edits included.

An item may differ from its place in a document by an error budget of ``error_rate`` times its
length.  Cut into one piece more than the budget allows errors, at least one piece must
survive unchanged wherever the item occurs, so an Aho-Corasick automaton of all pieces finds
every candidate place in one pass over a text, and Myers' bit-parallel edit distance decides.

The test set is read in blocks of bounded size, each broadcast to all tasks; documents are
never shuffled.  Letter case and the amount of white space make no difference.

Defined results: null or empty texts match nothing; items of fewer than ``SHORT_CHARS``
characters are found only word for word, as whole words; an item listed twice is reported under
both ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.staging import small_batches
from tallyframe.session import checkpointed, read_table

ERROR_RATE = 0.08
SHORT_CHARS = 32
BLOCK_CHARS = 8_000_000  # of test items searched for at once

MATCHES = "array<struct<item_id: long, distance: int, start: int>>"


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


@dataclass
class Item:
    item_id: int
    text: str
    budget: int
    short: bool
    masks: dict[str, int]


def piece_spans(length: int, budget: int) -> Iterator[tuple[int, int]]:
    """``budget + 1`` spans of near equal length that cover an item."""
    for i in range(budget + 1):
        yield i * length // (budget + 1), (i + 1) * length // (budget + 1)


def build_index(items: list[tuple[int, str]], error_rate: float) -> ahocorasick.Automaton:
    """Automaton whose words are the items' pieces, each with its items and offsets."""
    pieces: dict[str, list[tuple[Item, int]]] = {}
    for item_id, text in items:
        masks: dict[str, int] = {}
        for i, char in enumerate(text):
            masks[char] = masks.get(char, 0) | 1 << i
        short = len(text) < SHORT_CHARS
        item = Item(item_id, text, 0 if short else int(len(text) * error_rate), short, masks)
        for start, end in piece_spans(len(text), item.budget):
            pieces.setdefault(text[start:end], []).append((item, start))
    index = ahocorasick.Automaton()
    for piece, places in pieces.items():
        index.add_word(piece, (len(piece), places))
    if pieces:
        index.make_automaton()
    return index


def edit_distance_within(item: Item, text: str) -> int:
    """Smallest edit distance between the item and any stretch of ``text`` (Myers 1999)."""
    size = len(item.text)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = size
    for char in text:
        equal = item.masks.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        plus = down | (full & ~(horizontal | up))
        minus = up & horizontal
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
        plus, minus = plus << 1, minus << 1
        up = full & (minus | ~(vertical | plus))
        down = full & plus & vertical
        best = min(best, score)
    return best


def cuts_word(text: str, at: int) -> bool:
    """Whether a word of ``text`` goes on across position ``at``."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


def find_items(index: ahocorasick.Automaton, text: str) -> list[dict]:
    """Each item found in a normalized text, with its smallest distance and about where."""
    if not len(index) or not text:
        return []
    found: dict[int, dict] = {}
    tried: dict[int, int] = {}
    for end, (size, places) in index.iter(text):
        for item, offset in places:
            start = end + 1 - size - offset
            best = found.get(id(item))
            if best and not best["distance"]:
                continue
            if item.short and (cuts_word(text, start) or cuts_word(text, end + 1)):
                continue
            # hits of one place lie within the budget of each other; one look covers them
            if abs(tried.get(id(item), -(1 << 60)) - start) <= item.budget:
                continue
            tried[id(item)] = start
            if text.startswith(item.text, max(start, 0)):
                distance = 0
            else:
                reach = 2 * item.budget
                distance = edit_distance_within(item, text[max(0, start - reach) : start + len(item.text) + reach])
            if distance <= item.budget and (not best or distance < best["distance"]):
                found[id(item)] = {"item_id": item.item_id, "distance": distance, "start": max(start, 0)}
    return sorted(found.values(), key=lambda match: match["item_id"])


@lru_cache(maxsize=1)
def _index_of(shared: Broadcast, error_rate: float) -> ahocorasick.Automaton:
    return build_index(shared.value, error_rate)


def item_blocks(benchmark: DataFrame, item_id: str, text: str, min_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The normalized test items, in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield [(i, t) for i, t in ((i, normalized(t)) for i, t in rows) if len(t) >= min_chars]


def item_search(items: Broadcast, error_rate: float):
    """A column function that lists the items found in each text."""

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        index = _index_of(items, error_rate)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32())]))
        return pa.array([find_items(index, normalized(t.as_py())) for t in texts], kind)

    return search


def with_matches(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    error_rate: float = ERROR_RATE,
    min_chars: int = 1,
) -> DataFrame:
    """Add ``matches``: the test items (``item_id``, ``text``) found in each document's whole text.

    Items of fewer than ``min_chars`` characters are not looked for.  A column named ``matches`` is replaced.
    Each block of items has a pass over the documents of its own, so a worker builds each index once.
    """
    small_batches(df)
    context = df.sparkSession.sparkContext
    found = None
    for items in item_blocks(benchmark, "item_id", "text", min_chars):
        matches = item_search(context.broadcast(items), error_rate)(F.col(text))
        if found is None:
            found = df.withColumn("matches", matches)
        else:
            found = checkpointed(found).withColumn("matches", F.concat("matches", matches))
    return found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its edit distance."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_matches(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def drop_contaminated(df: DataFrame, benchmark: DataFrame, min_chars: int = SHORT_CHARS) -> DataFrame:
    """Documents in which no benchmark item of at least ``min_chars`` characters was found.

    Shorter items are common phrases too often to cost a document its place; 1 counts them all.
    """
    found = with_matches(df.select(F.struct("*").alias("row"), "text"), benchmark, min_chars=min_chars)
    return found.where(F.size("matches") == 0).select("row.*")
