"""Formatting conversations for training, shared beginnings once.

Conversations that start with the same turns are merged into a prefix tree.  Sorted by their
turns, they stand in the tree's depth-first order, so each task packs a stretch of the sorted
order: every turn's tokens are written once for all conversations in the pack that share the
way to it.  Position ids count from the conversation's start, and each turn lists the token
intervals of its ancestors, the only earlier tokens it may attend to.  A pack that is full
ends; the next one starts with a whole conversation again, so a beginning that very many
conversations share is neither one task nor one row.

A turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.  Control
strings inside texts and roles get a backslash after their first character, which reading back
removes; a text can thus never end its own turn.

Defined results: null texts and roles are empty; turns are ordered by number, role and text, so
repeated rows stay, next to each other; null turn numbers come first.  Rows without a conversation id
are one conversation.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm import bpe
from tallyframe.llm.staging import small_batches
from tallyframe.session import fresh_location

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates in common use give a meaning.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
MARKED = re.compile("|".join(rf"({re.escape(c[0])})(\\*)({re.escape(c[1:])})" for c in CONTROL))
LEARNED_ROLE = "assistant"
PACK_TOKENS = 65_536
#: Text that is handed back at a time.  Copies of a conversation add hardly anything to a pack, but are all read back.
PORTION_CHARS = 1 << 20
#: Spark reads up to 4,096 rows of a row group at once, which would be gigabytes of packs.
PACKS_READ_AT_ONCE = 8

SPAN = "struct<start: int, stop: int>"
TURN = f"struct<header: int, body: int, footer: int, stop: int, learned: boolean, attends: array<{SPAN}>>"
PACK = f"tokens array<int>, positions array<int>, turns array<{TURN}>, members array<struct<conv_id: long, turn: int>>"


def escape(text: str) -> str:
    """Add a backslash to each control string, and to each that has some already."""

    def longer(match: re.Match) -> str:
        first, slashes, rest = (g for g in match.groups() if g is not None)
        return f"{first}\\{slashes}{rest}"

    return MARKED.sub(longer, text)


def unescape(text: str) -> str:
    def shorter(match: re.Match) -> str:
        first, slashes, rest = (g for g in match.groups() if g is not None)
        return first + slashes[1:] + rest

    return MARKED.sub(shorter, text)


def escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


@dataclass
class Pack:
    """One training sequence: a part of the prefix tree in depth-first order."""

    tokens: array = field(default_factory=lambda: array("i"))
    positions: array = field(default_factory=lambda: array("i"))
    turns: list[dict] = field(default_factory=list)
    members: list[dict] = field(default_factory=list)
    #: Role and text of each turn on the way to the newest one, and the turns' numbers.
    way: list[tuple[str, str]] = field(default_factory=list)
    numbers: list[int] = field(default_factory=list)

    def add(self, encoding, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.way)) and turns[shared] == self.way[shared]:
            shared += 1
        del self.way[shared:], self.numbers[shared:]
        for role, text in turns[shared:]:
            attends, position = [], 0
            if self.numbers:
                parent = self.turns[self.numbers[-1]]
                position = self.positions[parent["stop"] - 1] + 1
                attends = [*parent["attends"], {"start": parent["header"], "stop": parent["stop"]}]
                if len(attends) > 1 and attends[-2]["stop"] == attends[-1]["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "stop": attends[-1]["stop"]}]
            start = len(self.tokens)
            edges = []
            for part in (f"{OPEN}{escape_role(role)}\n", escape(text), CLOSE):
                edges.append(len(self.tokens))
                self.tokens.extend(bpe.encode_text(encoding, part))
            stop = len(self.tokens)
            self.positions.extend(range(position, position + stop - start))
            self.numbers.append(len(self.turns))
            self.way.append((role, text))
            learned = role == LEARNED_ROLE
            self.turns.append(dict(zip(("header", "body", "footer"), edges), stop=stop, learned=learned, attends=attends))
        self.members.append({"conv_id": conv_id, "turn": self.numbers[-1]})

    def full(self, tokens: int) -> bool:
        return max(len(self.tokens), len(self.members)) >= tokens

    def row(self) -> dict:
        numbers = {name: np.array(getattr(self, name), np.int32) for name in ("tokens", "positions")}
        return numbers | {"turns": self.turns, "members": self.members}


def _arrow(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def pack_conversations(df: DataFrame, ranks: str | None = None, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of all conversations in ``df`` (``conv_id``, ``turn``, ``role``, ``text``)."""
    small_batches(df)
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    conversations = (
        df.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .withColumn("way", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
        .repartitionByRange("way", "conv_id")
        .sortWithinPartitions("way", "conv_id")
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    )
    schema = _arrow(PACK)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = bpe.load_encoding(ranks or bpe.default_ranks())
        current = Pack()
        for batch in batches:
            for conv_id, turns in zip(batch.column(0), batch.column(1)):
                if current.full(pack_tokens):
                    yield pa.RecordBatch.from_pylist([current.row()], schema)
                    current = Pack()
                current.add(encoding, conv_id.as_py(), [tuple(t.values()) for t in turns.as_py()])
        if current.members:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return conversations.mapInArrow(pack, PACK)


def write_packs(packs: DataFrame, folder: str) -> None:
    """Write packs in row groups that are small enough to be read back whole."""
    packs.write.option("parquet.block.row.count.limit", PACKS_READ_AT_ONCE).parquet(folder)


TEXTS = "conv_id long, turns array<struct<role: string, text: string, learned: string>>, formatted_chars long"


def conversations_of(encoding, tokens: np.ndarray, turns: list[dict], members: pa.ListScalar) -> Iterator[dict]:
    """The conversations of one pack; a turn that many of them share is decoded once."""

    @cache
    def decoded(number: int) -> tuple[dict, int]:
        turn = turns[number]
        whole = encoding.decode(tokens[turn["header"] : turn["stop"]].tolist())
        role, _, text = whole.removeprefix(OPEN).removesuffix(CLOSE).partition("\n")
        body = tokens[turn["body"] : turn["footer"]].tolist()
        learned = unescape(encoding.decode(body)) if turn["learned"] else None
        return {"role": unescape_role(role), "text": unescape(text), "learned": learned}, len(whole)

    starts = np.array([t["header"] for t in turns])
    for member in members:
        conv_id, number = member.as_py().values()
        last = turns[number]
        seen = [*last["attends"], {"start": last["header"], "stop": last["stop"]}]
        way = [decoded(i) for s in seen for i in range(*np.searchsorted(starts, [s["start"], s["stop"]]))]
        yield {"conv_id": conv_id, "turns": [turn for turn, _ in way], "formatted_chars": sum(size for _, size in way)}


def in_portions(conversations: Iterator[dict]) -> Iterator[list[dict]]:
    """Some conversations at a time, of about ``PORTION_CHARS`` in all."""
    held, size = [], 0
    for conversation in conversations:
        held.append(conversation)
        size += conversation["formatted_chars"]
        if size >= PORTION_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def read_conversations(packs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Every conversation as the packs hold it: roles and texts, and what of each turn is learned."""
    schema = _arrow(TEXTS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = bpe.load_encoding(ranks or bpe.default_ranks())
        for batch in batches:
            for tokens, turns, members in zip(*(batch[name] for name in ("tokens", "turns", "members"))):
                found = conversations_of(encoding, tokens.values.to_numpy(), turns.as_py(), members)
                for rows in in_portions(found):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return packs.select("tokens", "turns", "members").mapInArrow(read, TEXTS)


def formatted_digests(df: DataFrame) -> DataFrame:
    """Format conversations, write the packs, and describe each conversation as read back."""
    spark = df.sparkSession
    folder = fresh_location(spark, "chat_packs")
    write_packs(pack_conversations(df), folder)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.concat_ws("", F.transform("turns", lambda t: t["learned"]))
    return read_conversations(spark.read.parquet(folder)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
