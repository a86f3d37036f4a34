import random

from pyspark.sql import functions as F

from tallyframe.llm import decontamination as d
from tests.llm.helpers import documents, words


def edit_distance_inside(item, text):
    """Plain dynamic programming: the smallest distance of the item to any stretch of the text."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        previous, row[0] = row[0], 0
        for i, own in enumerate(item, 1):
            previous, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, previous + (own != char))
        best = min(best, row[-1])
    return best


def test_finds_what_brute_force_finds():
    rng = random.Random(5)
    items = [(i, " ".join(words(12, i))) for i in range(6)]
    index = d.build_index(items, 0.1)
    hits = 0
    for seed in range(60):
        chars = list(rng.choice(items)[1])
        for _ in range(rng.randrange(10)):
            at = rng.randrange(len(chars))
            chars[at : at + rng.randrange(2)] = rng.choice(["", "x", "w", " "])
        text = " ".join(words(8, 100 + seed)) + " " + "".join(chars) + " " + " ".join(words(8, 200 + seed))
        expected = {i: n for i, t in items if (n := edit_distance_inside(t, text)) <= int(len(t) * 0.1)}
        assert {m["item_id"]: m["distance"] for m in d.find_items(index, text)} == expected
        hits += bool(expected)
    assert 10 < hits < 60


def test_leaks_and_odd_rows(spark):
    item = " ".join(words(20, 1))
    benchmark = spark.createDataFrame(
        [(0, item), (1, item), (2, None), (3, ""), (4, "short"), (None, item)], "item_id long, text string"
    )
    texts = [None, "", "short", item, "a " + item.upper().replace(" ", "\n ") + " b", item[:40], "clean " * 30_000 + item]
    df = documents(spark, texts).withColumn("item_id", F.lit("x"))
    found = d.with_matches(df, benchmark)
    assert {r.doc_id: [m.item_id for m in r.matches] for r in found.collect() if r.matches} == {2: [4], 3: [0, 1], 4: [0, 1], 6: [0, 1]}
    kept = d.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 5}


def test_test_set_in_blocks_finds_the_same(spark, monkeypatch):
    items = [(i, " ".join(words(15, i))) for i in range(9)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = documents(spark, [f"{a} and {b}" for (_, a), (_, b) in zip(items, items[1:])])
    monkeypatch.setattr(d, "BLOCK_CHARS", 100)
    got = {r.doc_id: sorted(m.item_id for m in r.matches) for r in d.with_matches(df, benchmark).collect()}
    assert got == {i: [i, i + 1] for i in range(8)}


def test_empty_tables(spark):
    df, none = documents(spark, ["some text"]), spark.createDataFrame([], "item_id long, text string")
    assert d.drop_contaminated(df, none).count() == 1
    assert d.drop_contaminated(df.limit(0), none).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(0, "Who wrote Emma?"), (1, "art")], "item_id long, text string")
    df = documents(spark, ["so: who  wrote emma? she did", "who wrote emms?", "party, then art.", "smart start", "art"])
    found = d.with_matches(df, benchmark).collect()
    assert {r.doc_id: [m.item_id for m in r.matches] for r in found if r.matches} == {0: [0], 2: [1], 4: [1]}
    assert d.drop_contaminated(df, benchmark).count() == 5
    assert {r.doc_id for r in d.drop_contaminated(df, benchmark, min_chars=1).collect()} == {1, 3}
