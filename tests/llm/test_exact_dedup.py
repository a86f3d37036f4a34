import hashlib
import random

from pyspark.sql import functions as F

from tallyframe.llm import exact_dedup
from tests.conftest import assert_same_rows, duck_rows
from tests.llm.helpers import documents


def expected(rows):
    """Brute force: id that stays and size of the group of each row's text."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return {d: (max(g), len(g), d == max(g), hashlib.sha256((t or "").encode()).hexdigest()) for d, t in rows for g in [groups[t or ""]]}


def test_matches_brute_force_with_small_blocks(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "é" * 9, "é" * 9, "a" * 8, "a" * 9, "a" * 16] + [
        "".join(rng.choices("ab", k=rng.choice([1, 3, 4, 5, 8, 9, 40]))) for _ in range(300)
    ]
    texts += [texts[-1]] * 50 + ["ab" * 500, "ab" * 500, "ab" * 499 + "aa"]
    df = documents(spark, texts).withColumn("name", F.lit(1)).withColumn("block", F.lit("b"))
    got = exact_dedup.copy_groups(df, size=4).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected(list(enumerate(texts)))


def test_equal_keys_are_noticed_and_keyed_anew(spark, monkeypatch):
    real = exact_dedup.block_key
    weak = F.struct(F.lit(1).cast("long").alias("a"), F.lit(1).cast("long").alias("b"))
    monkeypatch.setattr(exact_dedup, "block_key", lambda block, seed: real(block, seed) if seed else weak)
    got = exact_dedup.copy_groups(documents(spark, ["x", "y", "x"])).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 2, 1: 1, 2: 2}


def test_drop_copies_keeps_one_row_of_each_text(spark):
    df = documents(spark, ["x", "y", "x", None, "", "z"])
    df = df.unionByName(documents(spark, ["z"], first=5)).unionByName(df.where("doc_id = 1").withColumn("doc_id", F.lit(None)))
    kept = exact_dedup.drop_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, "y"), (2, "x"), (4, ""), (5, "z")]
    assert exact_dedup.drop_copies(df.limit(0)).count() == 0


def test_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(exact_dedup.document_copies(spark, folder), duck_rows(folder, exact_dedup.COPIES_SQL))
