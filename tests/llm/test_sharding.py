from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import sharding


def test_exact_sizes_gapless_slots_and_all_rows(spark):
    df = spark.range(5003).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("x"), F.lit("s").alias("shard_name"))
    df = df.repartition(7)
    rows = sharding.shuffle_into_shards(df, 6, cell_rows=100).collect()
    assert Counter(r.x for r in rows) == Counter(r.x for r in df.collect())
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, shards.values())) == [833, 834, 834, 834, 834, 834]
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_same_seed_same_place(spark):
    df = spark.range(0, 1000, 1, 5)
    one = {tuple(r) for r in sharding.shuffle_into_shards(df, 4, seed=3).collect()}
    assert one == {tuple(r) for r in sharding.shuffle_into_shards(df, 4, seed=3).collect()}
    assert one != {tuple(r) for r in sharding.shuffle_into_shards(df, 4, seed=4).collect()}


def test_counts_follow_a_uniform_shuffle():
    ends, sizes = np.cumsum([0, 30, 10, 60]), np.array([50, 50])
    draws = []
    for seed in range(3000):
        matrix = np.array([sharding.matrix_row(p, ends, sizes, seed) for p in range(3)])
        assert (matrix.sum(axis=0) == sizes).all() and (matrix.sum(axis=1) == np.diff(ends)).all()
        draws.append(matrix[:, 0])
    draws = np.array(draws)
    assert np.allclose(draws.mean(axis=0), [15, 5, 30], atol=0.3)
    # variance of a hypergeometric count: n K/N (1 - K/N) (N - n)/(N - 1)
    expected = [n * 0.25 * (100 - n) / 99 for n in (30, 10, 60)]
    assert np.allclose(draws.var(axis=0), expected, rtol=0.15)


def test_beyond_a_billion_rows_counts_are_drawn_the_same_way():
    sizes, drawn = np.array([3 * 10**9, 1, 2 * 10**9, 10**10]), 4 * 10**9
    draws = np.array([sharding.split_counts(np.random.default_rng(seed), sizes, drawn) for seed in range(2000)])
    assert (draws.sum(axis=1) == drawn).all() and (draws >= 0).all() and (draws <= sizes).all()
    share, total = sizes / sizes.sum(), sizes.sum()
    spread = np.sqrt(drawn * share * (1 - share) * (total - drawn) / (total - 1))
    assert (abs(draws.mean(axis=0) - drawn * share) < 5 * spread / np.sqrt(2000)).all()
    assert np.allclose(draws.std(axis=0), spread, rtol=0.1)


def test_draws_have_the_exact_distribution():
    sizes, drawn = np.array([150, 90, 60]), 130
    rng, exact = np.random.default_rng(5), np.random.default_rng(6)
    ours = Counter(int(sharding.split_counts(rng, sizes, drawn)[0]) for _ in range(20_000))
    theirs = Counter(exact.hypergeometric(150, 150, drawn, 20_000).tolist())
    assert all(abs(ours[n] - theirs[n]) < 5 * (theirs[n] + ours[n]) ** 0.5 + 5 for n in ours | theirs)


def test_fewer_rows_than_shards_and_none(spark):
    rows = sharding.shuffle_into_shards(spark.range(3), 8).collect()
    assert sorted(r.shard for r in rows) == [0, 1, 2] and {r.slot for r in rows} == {0}
    assert sharding.shuffle_into_shards(spark.range(0), 8).count() == 0
