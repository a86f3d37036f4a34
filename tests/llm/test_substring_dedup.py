import random
import re

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import substring_dedup as s
from tests.llm.helpers import documents, words


def brute_force(rows):
    """What stays of each text, from a table of all windows and their smallest document."""
    split = [(i, re.findall(r"[^\x20\x09-\x0d]+", text or "")) for i, text in rows]
    first = {}
    for doc_id, own in split:
        for at in range(len(own) - 12):
            key = tuple(own[at : at + 13])
            first[key] = min(doc_id, first.get(key, doc_id))
    out = {}
    for doc_id, own in split:
        gone = {at + i for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < doc_id for i in range(13)}
        out[doc_id] = (" ".join(w for i, w in enumerate(own) if i not in gone), len(own), len(gone))
    return out


def texts():
    """Texts that share passages, among them one that most have."""
    rng = random.Random(4)
    passages = [" ".join(words(rng.randint(10, 40), seed)) for seed in range(12)]
    out = [None, "", " \n ", "short", " x \x1cy\x0b" * 9, "the " * 60, "the " * 40]
    for seed in range(80):
        parts = [" ".join(words(rng.randint(0, 30), 100 + seed)), passages[0] if seed % 3 else "", rng.choice(passages)]
        rng.shuffle(parts)
        out.append("\n".join(parts))
    return out + out[10:15]


@pytest.mark.parametrize("block_bytes,group_bytes", [(s.BLOCK_BYTES, s.GROUP_BYTES), (3000, 5000), (400, 300)])
def test_same_as_brute_force(spark, monkeypatch, block_bytes, group_bytes):
    monkeypatch.setattr(s, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(s, "GROUP_BYTES", group_bytes)
    df = documents(spark, texts()).withColumn("id", F.lit(1)).withColumn("cut", F.lit(1)).repartition(4)
    got = s.remove_repeats(df).select("row.doc_id", "kept", "n_words", "n_removed").collect()
    assert len(got) == df.count()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == brute_force(list(enumerate(texts())))


def test_frequent_prefixes_are_split(spark, monkeypatch):
    monkeypatch.setattr(s, "GROUP_BYTES", 1000)
    docs = documents(spark, texts()).select(F.col("doc_id").alias("id"), F.hash("doc_id", "text").alias("check"), "text")
    plan = s.make_plan(docs)
    assert plan.groups > 10 and all(len(hashes) for hashes in plan.frequent)


def test_tree_levels_agree_with_slices():
    rng = random.Random(6)
    codes = s.np.array([rng.randrange(2) for _ in range(3000)] + [5] * 40)
    starts = s.np.arange(len(codes) - s.WINDOW + 1)
    ids = s.np.array([rng.randrange(50) for _ in starts])
    least = {}
    for start, own in zip(starts, ids):
        key = tuple(codes[start : start + s.WINDOW])
        least[key] = min(own, least.get(key, own))
    expected = [least[tuple(codes[start : start + s.WINDOW])] < own for start, own in zip(starts, ids)]
    assert s.repeated_windows(codes, starts, ids).tolist() == expected and 0 < sum(expected) < len(starts)


def test_shared_and_missing_ids(spark):
    passage = " ".join(words(20, 1))
    df = documents(spark, [passage, passage, passage + " more", passage]).withColumn(
        "doc_id", F.when(F.col("doc_id") < 3, F.lit(5))
    )
    got = sorted((r.doc_id or 99, r.n_removed) for r in s.remove_repeats(df).select("row.doc_id", "n_removed").collect())
    assert got == [(5, 0), (5, 0), (5, 0), (99, 20)]
    assert s.remove_repeats(df.limit(0)).count() == 0


def test_very_many_rows_without_an_id(spark):
    # made up: 100,000 short texts and two that share a passage, none with an id
    passage = " ".join(words(20, 1))
    texts = spark.range(100_000).selectExpr("concat_ws(' ', transform(sequence(1, 14), i -> id * i)) AS text")
    both = spark.createDataFrame([(passage,), (passage + " more",)], "text string")
    df = texts.unionByName(both).selectExpr("CAST(NULL AS long) AS doc_id", "text")
    total = s.remove_repeats(df).agg(F.count("*"), F.sum("n_removed")).first()
    assert tuple(total) == (100_002, 0)
