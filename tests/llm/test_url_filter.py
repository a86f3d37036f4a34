import math
import os
from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from tallyframe.llm import url_filter as u

URLS = [
    ("https://Sub.Example.ORG/en/5?x=1", "sub.example.org", "/en/5", "org/"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("http://notexample.org/en/12", "notexample.org", "/en/12", "org/"),
    ("http://a.com/de", "a.com", "/de", None),
    ("http://a.com/de/", "a.com", "/de/", "com/de/"),
    ("http://a.org", "a.org", "", None),
    ("http://a.com?u=http://b.org/x", "a.com", "", None),
    ("no scheme", "", "", None),
    (None, "", "", None),
    ("", "", "", None),
    ("x://É.Com/fr/\n#a", "É.com", "/fr/\n", "com/fr/"),
]


def test_parts_and_longest_rule(spark):
    df = spark.createDataFrame([(x[0],) for x in URLS], "url string")
    got = df.select("url", u.host(F.col("url")).alias("h"), u.path(F.col("url")).alias("p")).withColumn(
        "rule", u.fitting_rule(F.col("h"), F.col("p"), u.RULES)
    )
    assert [tuple(r) for r in got.collect()] == URLS


def test_entropy(spark):
    texts = ["", "a", "aab", "http://a.b/?c=1&d=[2]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, got in df.select("t", u.entropy(F.col("t"))).collect():
        shares = [n / len(text) for n in Counter(text).values()]
        assert math.isclose(got, -sum(p * math.log2(p) for p in shares), abs_tol=1e-9)


def test_trees_learn_what_the_rules_do_not_say(spark):
    """Made-up hosts of a domain without rules follow the labels of other hosts."""
    rows = [(f"http://h{i}.{top}/{kind}/{i}", kind) for i in range(150) for top in ("com", "net") for kind in ("good", "bad")]
    df = spark.createDataFrame([*rows, (None, None)], "url string, verdict string")
    examples = df.where("url is null or url like '%.com/%'").selectExpr("url", "verdict = 'bad' AS blocked", "1 AS half")
    got = u.judge(df, {"com/good/": "block"}, examples).select("row.*", F.col("verdict").alias("v"), "rule").collect()
    assert len(got) == 601 and {r.v for r in got if r.rule} == {"block"}
    judged = [r for r in got if r.url and urlsplit(r.url).hostname.endswith(".net")]
    assert len(judged) == 300 and all(r.rule is None for r in judged)
    assert sum((r.v == "block") == (r.verdict == "bad") for r in judged) > 285


def test_held_out_labels(spark, sf001):
    """Three quarters of some 12,000 readers' labels teach; the others are told better than by the usual verdict."""
    labels = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "url_labels.parquet")).selectExpr("url", "lower(trim(verdict)) = 'drop' AS blocked")
    known = labels.dropna().withColumn("held_out", F.crc32("url") % 4 == 0)
    judged = u.judge(known.where("held_out"), {"nowhere.invalid/": "block"}, known.where("not held_out"))
    right, usual = judged.agg(
        F.avg(((F.col("verdict") == "block") == F.col("row.blocked")).cast("int")), F.avg((~F.col("row.blocked")).cast("int"))
    ).first()
    assert right > max(usual, 1 - usual) + 0.1


def test_one_kind_of_label_or_no_rows(spark):
    df = spark.createDataFrame([("http://a.org/",), ("http://a.net/",), (None,)], "url string")
    for blocked in ("true", "false", "CAST(NULL AS boolean)"):
        examples = df.selectExpr("url", f"{blocked} AS blocked")
        assert {r.verdict for r in u.judge(df, u.RULES, examples).collect()} == {"allow"}
        assert u.judge(df.limit(0), u.RULES, examples).count() == 0
        assert u.judge(df, u.RULES, examples.limit(0)).count() == 3
