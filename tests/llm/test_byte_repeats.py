import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import byte_repeats as b
from tests.llm.helpers import documents, words


def brute_force(rows):
    """What stays of each text, from a table of all strings that were seen."""
    seen, out = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - b.LENGTH + 1):
            string = data[at : at + b.LENGTH]
            if string in seen:
                gone[at : at + b.LENGTH] = True
            seen.add(string)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(data)))
        out[doc_id] = (bytes(x for x, cut in zip(data, gone) if not cut), len(data), int(gone.sum()), spans)
    return out


def texts():
    """Made-up texts that share passages of many lengths; some repeat themselves."""
    rng = random.Random(8)
    passages = ["é" * 49 + "x", "é" * 55, " ".join(words(15, 90)), " ".join(words(18, 91)), " ".join(words(40, 92))]
    out = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "ab" * 400, "a" * 5000, "abc" * 90 + "ab" * 90]
    for seed in range(70):
        parts = [" ".join(words(rng.randint(0, 50), seed)), rng.choice(passages), passages[4] if seed % 2 else ""]
        rng.shuffle(parts)
        out.append(rng.choice(["", " ", "\n"]).join(parts))
    near = " ".join(words(120, 5))
    out += [near[:cut] + rng.choice("xyz") + near[cut + 1 :] for cut in range(5, 700, 45)]
    return out + out[12:20]


@pytest.mark.parametrize("block,group", [(b.BLOCK_BYTES, b.GROUP_BYTES), (3000, 4000), (150, 700)])
def test_same_as_brute_force(spark, monkeypatch, block, group):
    monkeypatch.setattr(b, "BLOCK_BYTES", block)
    monkeypatch.setattr(b, "GROUP_BYTES", group)
    df = documents(spark, texts()).withColumn("id", F.lit(1)).withColumn("bucket", F.lit(1)).repartition(4)
    got = b.remove_repeats(df).select("row.doc_id", "row.id", "kept", "n_bytes", "n_removed", "n_spans").collect()
    assert len(got) == df.count()
    assert {r[0]: (bytes(r.kept), *r[3:]) for r in got} == brute_force(enumerate(texts()))


def test_frequent_seeds_are_avoided(spark):
    common = "this line is in every text of all"
    rows = [" ".join([*words(20, seed), common, *words(20, seed + 500)]) for seed in range(100)]
    docs = documents(spark, rows).select(F.col("doc_id").alias("id"), F.hash("text").alias("check"), "text")
    frequent = b.make_plan(docs).frequent
    hashes = b.seed_hashes(np.frombuffer(rows[0].encode(), np.uint8))
    assert len(common) - b.SEED + 1 <= np.isin(hashes, frequent).sum() < 20
    assert not np.isin(hashes[b.elected_seeds(hashes, frequent)], frequent).any()


def test_suffixes_are_sorted_in_spite_of_a_bad_hash(monkeypatch):
    rng = random.Random(2)
    text = np.frombuffer("".join(rng.choice("ab") * rng.randint(1, 60) for _ in range(60)).encode() * 3, np.uint8)
    suffixes = np.arange(len(text) - b.LENGTH + 1)
    strings = [text[i : i + b.LENGTH].tobytes() for i in suffixes]
    order = b.merge_sort(b.Beginnings(text, 0x9E3779B97F4A7C15), suffixes)
    assert order.tolist() == sorted(suffixes, key=lambda i: (strings[i], i))

    bases, make = [], b.Beginnings.__init__

    def first_one_is_bad(self, text, base):
        bases.append(base)
        make(self, text, base if len(bases) > 1 else 2)  # a power of two forgets all but some bytes

    monkeypatch.setattr(b.Beginnings, "__init__", first_one_is_bad)
    repeated = b.repeated_strings(text, suffixes)
    assert len(bases) > 1 and repeated.tolist() == [s in strings[:i] for i, s in enumerate(strings)]


def test_shared_and_missing_ids(spark):
    passage = "".join(words(60, 1))
    df = documents(spark, [passage + "x", passage + "x", "y" + passage, passage])
    df = df.withColumn("doc_id", F.when(F.col("doc_id") < 3, F.lit(5)))
    got = sorted((r.doc_id or 99, r.n_removed, r.n_bytes) for r in b.remove_repeats(df).select("row.doc_id", "n_removed", "n_bytes").collect())
    size = len(passage)
    # one of the two different texts with id 5 comes first, and the repeated row stays as it is
    assert got in ([(5, 0, size + 1)] * 2 + [(5, size, size + 1), (99, size, size)], [(5, 0, size + 1), *[(5, size, size + 1)] * 2, (99, size, size)])
    assert b.remove_repeats(df.limit(0)).count() == 0


def test_segments_are_sorted_in_portions_that_keep_seeds_together():
    rng = np.random.default_rng(1)
    seeds, sizes = rng.integers(0, 500, 5_000), rng.integers(100, 2_000, 5_000)
    portions = list(b.by_seed(seeds, sizes))
    assert len(portions) > 3
    assert sorted(np.concatenate(portions)) == list(range(5_000))
    assert sum(len(np.unique(seeds[p])) for p in portions) == len(np.unique(seeds))
    largest_seed = np.bincount(seeds, sizes).max()
    assert all(sizes[p].sum() < b.SORTED_BYTES + largest_seed and (np.diff(p) > 0).all() for p in portions)
