"""URL filtering by host and path rules and by boosted trees on how a URL looks.

A rule such as ``example.org/en/`` holds for its host and all subdomains, where the path starts
as the rule's does; the longest fitting rule decides.  What to do with all other URLs is learned
from URLs that readers labelled: gradient-boosted trees see lexical features alone, which are lengths,
depth, digits, entropy, parameters, and how often labelled URLs with the same top-level domain,
site, first path segment or last word of the path were blocked.

Defined results: a URL that is null or has no ``://`` has an empty host and path, which no rule
fits.  Labelled rows without a URL or a label teach nothing, and repeated ones count each time.  Where
the labels are not of both kinds, URLs without a rule are allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import checkpointed, read_table

#: Rules of the page crawl: where pages are welcome and where not.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: The trees learn from a random sample of about this many labelled URLs.
TRAINING_ROWS = 20_000
TRAINING_PARTS = 4
TREES, DEPTH = 12, 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        chosen = F.when(fits & path.startswith(slash + start), F.lit(rule)).otherwise(chosen)
    return chosen


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    size = F.length(text)
    shares = F.transform(
        F.array_distinct(F.split(text, "")),
        lambda char: F.when(char == "", 0.0).otherwise((size - F.length(F.replace(text, char, F.lit("")))) / size),
    )
    return F.aggregate(
        shares, F.lit(0.0), lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    )


def count_of(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """The features that need nothing but the URL itself."""
    text = F.coalesce(url, F.lit(""))
    return {
        "url_length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": F.size(segments(path)).cast("double"),
        "labels": F.size(F.split(host, r"\.")).cast("double"),
        "digit_ratio": count_of(text, "[0-9]") / F.greatest(F.length(text), F.lit(1)),
        "entropy": entropy(text),
        "parameters": count_of(text, "[?&][^=&#]+="),
        "fragment": text.contains("#").cast("double"),
        "hyphens": count_of(text, "[-_]"),
    }


def segments(path: Column) -> Column:
    return F.array_remove(F.split(path, "/"), "")


def parts(df: DataFrame) -> DataFrame:
    """Add host and path of ``url``."""
    return df.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})


def share_keys() -> dict[str, Column]:
    """The parts of a URL whose earlier judgements tell something of it; an absent part is an empty text."""
    words = F.filter(segments(F.col("path")), lambda part: ~part.rlike("[0-9]"))
    return {
        "suffix": F.substring_index("host", ".", -1),
        "site": F.regexp_replace("host", r"^(www|m)\.", ""),
        "segment": F.element_at(F.concat(segments(F.col("path")), F.array(F.lit(""))), 1),
        "word": F.element_at(F.concat(F.array(F.lit("")), words), -1),
    }


def with_blocked_shares(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add how often labelled URLs with the same value of each of ``share_keys`` are blocked, -1 for values without any.

    Rows with a ``half`` of 0 or 1 are labelled ones and see the shares of the other half only: the trees would
    otherwise learn from a share that already holds the answer.  Every value has its own share, however many there are.
    """
    for name, key in share_keys().items():
        counts = [
            F.sum(F.when(F.col("half") != half, value)).alias(f"_{what}_{half}")
            for half in (0, 1)
            for what, value in (("blocked", F.col("label")), ("all", F.lit(1)))
        ]
        whole = [F.sum("label").alias("_blocked"), F.count("*").alias("_all")]
        shares = labelled.groupBy(key.alias("_key")).agg(*counts, *whole)
        blocked, every = (
            F.when(F.col("half") == 0, F.col(f"_{what}_0")).when(F.col("half") == 1, F.col(f"_{what}_1")).otherwise(F.col(f"_{what}"))
            for what in ("blocked", "all")
        )
        rows = (
            rows.withColumn("_key", key)
            .join(shares, "_key", "left")
            .withColumn(f"{name}_blocked", F.coalesce(F.try_divide(blocked, every), F.lit(-1.0)))
            .drop(*shares.columns)
        )
    return rows


def learn(labelled: DataFrame, count: int, seed: int) -> GBTClassificationModel:
    """Fit the trees on a random sample of the labelled URLs."""
    sample = labelled.sample(min(1.0, TRAINING_ROWS / count), seed)
    examples = with_features(sample, labelled).select("features", "label").repartition(TRAINING_PARTS)
    return GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(checkpointed(examples))


def with_features(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    lexical = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    shares = [f"{name}_blocked" for name in share_keys()]
    assembler = VectorAssembler(inputCols=[*shares, *lexical], outputCol="features")
    return assembler.transform(with_blocked_shares(rows, labelled).withColumns(lexical))


def judge(df: DataFrame, rules: dict[str, str], examples: DataFrame, url: str = "url", seed: int = 0) -> DataFrame:
    """``row`` (the input row) with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``examples`` has labelled URLs: ``url`` and the boolean ``blocked``.
    """
    verdicts = F.create_map(*(F.lit(text) for rule in rules.items() for text in rule))
    rows = parts(df.select(F.struct("*").alias("row"), F.col(url).alias("url"), F.lit(None).cast("int").alias("half")))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = parts(
        examples.where("url is not null and blocked is not null").select(
            "url", F.col("blocked").cast("double").alias("label"), F.pmod(F.xxhash64("url"), F.lit(2)).alias("half")
        )
    )
    count, least, most = labelled.agg(F.count("*"), F.min("label"), F.max("label")).first()
    if least == most:
        learned = F.lit("allow")
    else:
        rows = learn(labelled, count, seed).transform(with_features(rows, labelled))
        learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select("row", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], learned).alias("verdict"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page's URL, learned from readers' labels."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    examples = read_table(spark, folder, "url_labels").select("url", (F.lower(F.trim("verdict")) == "drop").alias("blocked"))
    return judge(pages, RULES, examples).select("row.page_id", "host", "path", "rule", "verdict")
