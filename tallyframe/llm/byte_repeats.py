"""Removing long byte strings that occurred before, wherever they start.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with a
smaller id, or further ahead in the same one.

To bring equal strings together without sending every position, each string of that length elects
one of the short seeds inside it, by its hash alone, so equal strings elect the same one at the same
place.  Neighbouring strings mostly share theirs; together they make a segment, and segments travel to
the group of their seed.  A group concatenates its segments and sorts the suffixes at which strings
start.  Two suffixes are compared by their longest common beginning, found by binary search over hashes
of beginnings (differences of one running polynomial hash), so a comparison takes logarithmic time.
Neighbours in the order that agree on ``LENGTH`` bytes are equal strings, and all but the earliest go.
Their bytes are compared too, and the sort starts again with another base if a hash was wrong.

Equal segments are settled where they meet: by the task that reads the texts, and again by the group.
Seeds that are very frequent are elected only where a string has no other.  So a passage that very many
documents share reaches its group once for each task, whatever surrounds it.

Defined results: null texts are empty; texts shorter than ``LENGTH`` stay whole; rows without an id come
last; rows with the same id are separate documents, in the order of their texts' digests; rows that
share both id and text count as one document, so none of them goes because of the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyframe.llm.jaccard_join import whole_groups
from tallyframe.llm.staging import small_batches
from tallyframe.session import checkpointed, read_table

LENGTH, SEED = 100, 24
#: Seeds that a string chooses from.
CHOICE = LENGTH - SEED + 1
#: Bytes of text that a task works on at a time, and those whose segments make up a group.
BLOCK_BYTES, GROUP_BYTES = 2_000_000, 16_000_000
#: Bytes of segments that are sorted at a time; sorting takes more than a hundred times as much memory.
SORTED_BYTES = 1_000_000
#: A seed is frequent if it is more than this part of all seeds.
FREQUENT = 1 / (1 << 17)
LAST_ID = (1 << 63) - 1
PLACE_BITS = 24  # for the place of a seed in a block

MIXERS = np.random.default_rng(13).integers(1, 1 << 63, 4, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Plan:
    groups: int
    frequent: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @property
    def buckets(self) -> int:
        """Of documents."""
        return 4 * self.groups


@dataclass
class Part:
    """Bytes of one document from ``start`` on; parts of a long one overlap by all but one byte of a string."""

    doc_id: int
    check: int
    start: int
    data: bytes


def blocks_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Part]]:
    """All texts, a few megabytes at a time, in the order of their documents."""
    held, size = [], 0
    for batch in batches:
        for doc_id, check, text in zip(batch["id"], batch["check"], batch["text"].cast(pa.binary())):
            text = text.as_py() or b""
            for start in range(0, len(text) - LENGTH + 1, BLOCK_BYTES):
                held.append(Part(doc_id.as_py(), check.as_py(), start, text[start : start + BLOCK_BYTES + LENGTH - 1]))
                size += len(held[-1].data)
                if size >= BLOCK_BYTES:
                    yield sorted(held, key=lambda p: (p.doc_id, p.check, p.start))
                    held, size = [], 0
    if held:
        yield sorted(held, key=lambda p: (p.doc_id, p.check, p.start))


def eight_bytes(text: np.ndarray, places: np.ndarray | slice, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each place on, as a number."""
    rows = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))
    return np.ascontiguousarray(rows[places]).view(kind)[:, 0]


def seed_hashes(text: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """A hash of the ``SEED`` bytes from each place on, or from all."""
    count = len(text) - SEED + 1
    total = np.zeros(count if places is None else len(places), np.uint64)
    for i, mixer in zip(range(0, SEED, 8), MIXERS):
        total = (total ^ eight_bytes(text, slice(i, i + count) if places is None else places + i)) * mixer
        total ^= total >> np.uint64(32)
    return total * MIXERS[3]


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each value and those after it, ``width`` in all."""
    count = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    so_far = np.minimum.accumulate(rows, axis=1).reshape(-1)
    to_come = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(to_come[:count], so_far[width - 1 : width - 1 + count])


def elected_seeds(hashes: np.ndarray, frequent: np.ndarray, choice: int = CHOICE) -> np.ndarray:
    """The place of the seed that the string from each place on elects out of its first ``choice`` ones."""
    ranked = hashes >> np.uint64(1)
    if len(frequent):
        # a table of the first bits tells most seeds apart from the frequent ones
        table = np.zeros(1 << 20, bool)
        table[frequent >> np.uint64(44)] = True
        maybe = np.flatnonzero(table[hashes >> np.uint64(44)])
        ranked[maybe[np.isin(hashes[maybe], frequent)]] |= np.uint64(1 << 63)
    low = np.uint64((1 << PLACE_BITS) - 1)
    ranked = ranked & ~low | np.arange(len(ranked), dtype=np.uint64)
    return (least_ahead(ranked, choice) & low).astype(np.int64)


def frequent_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the seeds that are frequent in a block, with their counts; key 0 has all of the block's."""
    for parts in blocks_of_parts(batches):
        hashes = np.sort(seed_hashes(np.frombuffer(b"".join(p.data for p in parts), np.uint8)))
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        counts = np.diff(np.append(starts, len(hashes)))
        often = counts >= max(2, len(hashes) * FREQUENT / 2)
        keys = np.append(hashes[starts[often]].view(np.int64), 0)
        yield pa.RecordBatch.from_pydict({"key": keys, "n": np.append(counts[often], len(hashes))})


def make_plan(docs: DataFrame) -> Plan:
    """The number of groups, and the seeds to avoid: 2 / ``FREQUENT`` of them at most."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = checkpointed(docs.mapInArrow(frequent_seeds, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    seeds = counts.where("key = 0").select(F.sum("n")).first()[0] or 0
    frequent = counts.where("key != 0").where(F.col("n") >= max(8, seeds * FREQUENT / 2)).select("key").toPandas()
    return Plan(int(-(-size // GROUP_BYTES)) or 1, np.sort(frequent["key"].to_numpy(np.int64).view(np.uint64)))


#: Segments of a block for one group: whose they are (``COLUMNS``), and their texts.  Without texts, the
#: strings are settled already.
SEGMENTS = "group int, columns binary, texts binary"
#: A segment has ``counts`` strings, the first at ``starts``; they elected the seed ``seeds`` bytes further on.
COLUMNS = ["ids", "checks", "starts", "counts", "seeds"]
CODEC = pa.Codec("zstd", 3)


def shrunk(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + CODEC.compress(data, asbytes=True)


def restored(data: bytes) -> bytes:
    return CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def packed(group: int, columns: list[np.ndarray], texts: bytes | None) -> pa.RecordBatch:
    # first all lowest bytes, then all second ones: most of the others are alike
    numbers = np.stack(columns).astype(np.int64).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    texts = None if texts is None else shrunk(texts)
    cells = [pa.array([shrunk(numbers.tobytes())], pa.binary()), pa.array([texts], pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), *cells], ["group", "columns", "texts"])


def unpacked(table: pa.Table) -> list[np.ndarray]:
    rows = [np.frombuffer(restored(c), np.uint8).reshape(len(COLUMNS), 8, -1) for c in table["columns"].to_pylist()]
    numbers = np.concatenate(rows, axis=2).transpose(0, 2, 1)
    return list(np.ascontiguousarray(numbers).view(np.int64)[:, :, 0])


def ship_segments(shared):
    """Task: the distinct segments of its texts for each group; repeated ones are settled here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for parts in blocks_of_parts(batches):
            data = b"".join(p.data for p in parts)
            hashes = seed_hashes(np.frombuffer(data, np.uint8))
            elected = elected_seeds(hashes, plan.frequent)
            ends = np.cumsum([len(p.data) for p in parts])
            begins = ends - [len(p.data) for p in parts]
            inside = np.zeros(len(elected) + 1, np.int8)
            np.add.at(inside, begins, 1)
            np.add.at(inside, np.minimum(ends - LENGTH + 1, len(elected)), -1)
            inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
            # a segment: neighbouring strings of one document with the same seed
            new = np.ones(len(elected), bool)
            new[1:] = (elected[1:] != elected[:-1]) | (inside[1:] != inside[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(elected)))
            starts, counts = starts[inside[starts]], counts[inside[starts]]
            seeds = hashes[elected[starts]]
            owners = np.searchsorted(ends, starts, "right")
            first = first_copies(data, starts, starts + counts + LENGTH - 1)
            ids, checks, offsets = (np.array([getattr(p, c) for p in parts])[owners] for c in ("doc_id", "check", "start"))
            columns = [ids, checks, starts - begins[owners] + offsets, counts, elected[starts] - starts]
            copies = later_copies(first, columns)
            if len(copies):
                yield packed(int(seeds[0] % np.uint64(plan.groups)), merged_runs([c[copies] for c in columns]), None)
            kept = np.flatnonzero(first == np.arange(len(first)))
            groups = (seeds[kept] % np.uint64(plan.groups)).astype(np.int64)
            order = np.argsort(groups, kind="stable")
            present, firsts = np.unique(groups[order], return_index=True)
            for group, own in zip(present.tolist(), np.split(kept[order], firsts[1:])):
                texts = b"".join([data[a:b] for a, b in zip(starts[own].tolist(), (starts + counts + LENGTH - 1)[own].tolist())])
                yield packed(group, [c[own] for c in columns], texts)

    return run


def first_copies(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """For each segment of the data, the number of the first one that is equal."""
    known: dict[bytes, int] = {}
    spans = enumerate(zip(starts.tolist(), stops.tolist()))
    return np.array([known.setdefault(data[start:stop], i) for i, (start, stop) in spans], np.int64)


def later_copies(first: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """Segments with an equal one before them, unless that is the same place in a repeated row."""
    return np.flatnonzero(np.any([column != column[first] for column in columns[:3]], axis=0))


def merged_runs(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Segments that follow each other in a document become one."""
    ids, checks, starts, counts, *others = columns
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1]) | (starts[1:] != starts[:-1] + counts[:-1])
    firsts = np.flatnonzero(new)
    return [ids[firsts], checks[firsts], starts[firsts], np.add.reduceat(counts, firsts), *(o[firsts] for o in others)]


class Beginnings:
    """Hashes of all substrings of a text, from one running polynomial hash."""

    def __init__(self, text: np.ndarray, base: int):
        self.text = text
        self.powers = np.full(len(text) + 1, base, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the first ``LENGTH`` bytes from ``a`` and ``b`` on agree."""
        least, most = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        up_a, up_b = self.powers[a], self.powers[b]
        from_a, from_b = self.sums[a], self.sums[b]
        while (least < most).any():
            middle = (least + most + 1) >> 1
            equal = (self.sums[a + middle] - from_a) * up_b == (self.sums[b + middle] - from_b) * up_a
            least, most = np.where(equal, middle, least), np.where(equal, most, middle - 1)
        return least

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether the suffixes from ``a`` on come before those from ``b`` on."""
        common = self.common(a, b)
        same = common == LENGTH
        at = np.where(same, 0, common)
        return np.where(same, or_equal, self.text[a + at] < self.text[b + at])


def merge_sort(hashed: Beginnings, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first ``LENGTH`` bytes; equal ones keep their order.

    They are sorted by eight bytes first.  Then sorted runs are merged two by two, in all stretches
    that agree on these bytes at once: each suffix finds its place in the other run by binary search.
    """
    keys = eight_bytes(hashed.text, suffixes, ">u8").astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = suffixes[order], keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    width = 1
    while (sizes > width).any():
        starts, sizes = starts[sizes > width], sizes[sizes > width]
        first, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        rank = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        run = rank // width
        low = np.minimum((run ^ 1) * width, size)
        high = np.minimum(low + width, size)
        other, own, is_right = low.copy(), suffixes[first + rank], run % 2 == 1
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) >> 1
            ahead = hashed.before(suffixes[first[open_] + middle], own[open_], is_right[open_])
            low[open_[ahead]], high[open_[~ahead]] = middle[ahead] + 1, middle[~ahead]
        place = (run // 2) * 2 * width + rank % width + low - other
        suffixes[first + place] = own
        width *= 2
    return suffixes


def repeated_strings(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Which of the strings from these places on are equal to one that is listed earlier."""
    base = 0x9E3779B97F4A7C15
    while True:
        hashed = Beginnings(text, base)
        number = np.empty(len(text), np.int64)
        number[suffixes] = np.arange(len(suffixes))
        order = merge_sort(hashed, suffixes)
        same = np.flatnonzero(hashed.common(order[1:], order[:-1]) == LENGTH)
        strings = np.lib.stride_tricks.as_strided(text, (len(text) - LENGTH + 1, LENGTH), (1, 1))
        chunks = np.array_split(same, len(same) // 100_000 + 1)
        if all((strings[order[1:][c]] == strings[order[:-1][c]]).all() for c in chunks):
            repeated = np.zeros(len(suffixes), bool)
            repeated[number[order[1:][same]]] = True
            return repeated
        base = base * 6364136223846793005 + 1442695040888963406 & (1 << 64) - 1 | 1


#: Strings of the documents of one bucket that go, in runs: ``counts`` of them from ``starts`` on.
REPEATS = "bucket int, ids binary, checks binary, starts binary, counts binary"


def find_repeats(buckets: int, group_repeats: Callable[[pa.Table], list[np.ndarray]]):
    """Task: tell which strings go, from what is settled already and what each group finds."""

    def told(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        owners = columns[1] % buckets
        order = np.argsort(owners, kind="stable")
        present, firsts = np.unique(owners[order], return_index=True)
        for bucket, own in zip(present, np.split(order, firsts[1:])):
            cells = [pa.array([c[own].tobytes()], pa.binary()) for c in columns[:4]]
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), *cells], ["bucket", *COLUMNS[:4]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            groups = table["group"].to_numpy()
            for group in np.unique(groups):
                own = table.filter(pa.array(groups == group))
                settled = own.filter(own["texts"].is_null())
                if len(settled):
                    yield from told(unpacked(settled))
                fresh = own.filter(own["texts"].is_valid())
                if len(fresh):
                    yield from told(group_repeats(fresh))

    return run


def by_seed(seeds: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Portions of segments to sort on their own, in their order: equal strings have the same seed."""
    order = np.argsort(seeds, kind="stable")
    firsts = np.flatnonzero(np.diff(seeds[order], prepend=-1))
    before = np.cumsum(sizes[order]) - sizes[order]
    portions = np.repeat(before[firsts] // SORTED_BYTES, np.diff(np.append(firsts, len(order))))
    for portion in np.unique(portions):
        yield np.sort(order[portions == portion])


def group_repeats(table: pa.Table) -> list[np.ndarray]:
    """Runs of repeated strings in a group's segments."""
    ids, checks, starts, counts, seeds = unpacked(table)
    text = b"".join(restored(texts) for texts in table["texts"].to_pylist())
    sizes = counts + LENGTH - 1
    places = np.cumsum(sizes) - sizes
    seeds = seed_hashes(np.frombuffer(text, np.uint8), places + seeds)
    # only segments whose seed others have too matter
    _, numbers, times = np.unique(seeds, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times[numbers] > 1)
    shared = shared[np.lexsort([starts[shared], checks[shared], ids[shared]])]
    first = first_copies(text, places[shared], (places + sizes)[shared])
    whole = shared[later_copies(first, [ids[shared], checks[shared], starts[shared]])]
    rest = shared[first == np.arange(len(first))]
    # a seed may have only copies of one segment
    _, numbers, times = np.unique(seeds[rest], return_inverse=True, return_counts=True)
    rest, numbers = rest[times[numbers] > 1], numbers[times[numbers] > 1]
    found = []
    for portion in by_seed(numbers, sizes[rest]):
        part = rest[portion]
        own = np.frombuffer(b"".join([text[a:b] for a, b in zip(places[part].tolist(), (places + sizes)[part].tolist())]), np.uint8)
        number = np.repeat(np.arange(len(part)), counts[part])
        offset = np.arange(len(number)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
        begins = np.cumsum(sizes[part]) - sizes[part]
        gone = np.flatnonzero(repeated_strings(own, begins[number] + offset))
        if len(gone):
            number, offset = part[number[gone]], offset[gone]
            found.append(merged_runs([ids[number], checks[number], starts[number] + offset, np.ones(len(gone), np.int64)]))
    columns = [ids[whole], checks[whole], starts[whole], counts[whole]]
    if found:
        runs = [np.concatenate(each) for each in zip(*found)]
        order = np.lexsort([runs[2], runs[1], runs[0]])
        columns = [np.concatenate(both) for both in zip(columns, merged_runs([r[order] for r in runs]))]
    return columns


def cut_text(text: bytes, runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[bytes, int, int, int]:
    """The bytes that stay, how many there were, how many went, and in how many spans."""
    edges = np.zeros(len(text) + 1, np.int64)
    for starts, counts in runs:
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + counts + LENGTH - 1, -1)
    gone = np.cumsum(edges)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans


def documents_with_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple[bytes, list]]]]:
    """The rows of each batch, and their texts with the runs that go, from what the groups say."""
    bucket, repeats = None, {}
    for batch in batches:
        cut = []
        for i, (own, doc_id, check) in enumerate(zip(*(batch[c].to_pylist() for c in ("bucket", "id", "check")))):
            if own != bucket:
                bucket, repeats = own, {}
            if doc_id is None:
                read_repeats(batch["repeats"][i].as_py(), repeats)
            else:
                cut.append((restored(batch["text"][i].as_py()), repeats.get((doc_id, check), [])))
        yield batch["row"].filter(batch["id"].is_valid()), cut


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: cut the documents of each bucket."""
    for rows, texts in documents_with_repeats(batches):
        cut = [cut_text(text, runs) if runs else (text, len(text), 0, 0) for text, runs in texts]
        kept, *numbers = zip(*cut) if cut else ((), (), (), ())
        columns = [pa.array(kept, pa.binary()), *(pa.array(n, pa.int64()) for n in numbers)]
        yield pa.RecordBatch.from_arrays([rows, *columns], ["row", "kept", "n_bytes", "n_removed", "n_spans"])


def shrink_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: compress texts for the way to their bucket."""
    for batch in batches:
        texts = [shrunk(text.as_py() or b"") for text in batch["text"].cast(pa.binary())]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def read_repeats(row: dict, repeats: dict) -> None:
    """Add what one group says to the runs of its documents."""
    ids, checks, starts, counts = (np.frombuffer(row[name], np.int64) for name in COLUMNS[:4])
    order = np.lexsort([checks, ids])
    ids, checks, starts, counts = ids[order], checks[order], starts[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (checks[1:] != checks[:-1])]))
    for at, own in zip(new.tolist(), zip(np.split(starts, new[1:]), np.split(counts, new[1:]))):
        repeats.setdefault((int(ids[at]), int(checks[at])), []).append(own)


def remove_repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (the other columns of the input row) with ``kept`` (the bytes that stay), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (unbroken stretches that went)."""
    small_batches(df)
    own_id = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("id")
    docs = df.select(own_id, F.xxhash64(text).alias("check"), F.col(text).alias("text"))
    plan = make_plan(docs)
    shared = df.sparkSession.sparkContext.broadcast(plan)
    repeats = (
        docs.mapInArrow(ship_segments(shared), SEGMENTS)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(find_repeats(plan.buckets, group_repeats), REPEATS)
    )
    both = in_buckets(df, repeats, plan.buckets, own_id, text)
    result = StructType([both.schema["row"]]).add("kept", "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        result = result.add(name, "long")
    return both.mapInArrow(cut_texts, result)


def in_buckets(df: DataFrame, repeats: DataFrame, buckets: int, own_id: Column, text: str) -> DataFrame:
    """What the groups say about the documents of each bucket, and then these documents one by one."""
    others = F.struct(*[F.col(c) for c in df.columns if c != text])
    rows = df.select(others.alias("row"), own_id, F.xxhash64(text).alias("check"), F.col(text).alias("text"))
    rows = rows.withColumn("bucket", F.pmod("check", F.lit(buckets)).cast("int"))
    shipped = StructType([f if f.name != "text" else StructField("text", BinaryType()) for f in rows.schema])
    rows = rows.mapInArrow(shrink_texts, shipped)
    said = repeats.select("bucket", F.struct(*COLUMNS[:4]).alias("repeats"))
    return said.unionByName(rows, allowMissingColumns=True).repartition("bucket").sortWithinPartitions("bucket", "id")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document, how many of them occurred before, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
