"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language inside the tasks and sums the counts with a Spark
aggregation; the log-probability matrix (languages x hash buckets, a few megabytes whatever
the corpus size) is broadcast, and each Arrow batch is scored as one sparse product.

Defined results: a text that is null or has no letter gets language ``und``, score 0 and no fit; ties
go to the language that sorts first; with no usable training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.staging import small_batches
from tallyframe.session import read_table

UNDETERMINED = "und"
ORDERS = 3  # n-grams of one to three characters
PIECE = 1 << 20  # characters looked at together, so a very long text needs little memory
MAX_LANGUAGES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` is the log-probability of a bucket's n-grams."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bits: int


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of a text, lower-cased, with non-letters as spaces.

    A text without letters yields nothing.
    """
    if not text or not any(map(str.isalpha, text)):
        return
    text = text.lower()
    for start in range(0, len(text), PIECE):
        piece = text[start : start + PIECE + ORDERS - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_letter_table()[codes], codes, np.uint32(32))
        hashed = codes
        for n in range(1, ORDERS + 1):
            if n > 1:
                hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)
            yield (mixed[:PIECE] >> np.uint32(32 - bits)).astype(np.int32)


def train(df: DataFrame, text: str = "text", label: str = "lang", bits: int = 16) -> LanguageModel:
    """Fit the model on every row whose text and label are known."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for words, language in zip(batch.column(0), batch.column(1)):
                counts = totals.setdefault(language.as_py(), np.zeros(1 << bits, np.int64))
                for buckets in ngram_buckets(words.as_py(), bits):
                    if len(buckets) < len(counts) // 8:
                        np.add.at(counts, buckets, 1)
                    else:
                        counts += np.bincount(buckets, minlength=len(counts))
        for language, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])],
                ["language", "bucket", "n"],
            )

    small_batches(df)
    rows = df.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    labels = rows.select("label").distinct().limit(MAX_LANGUAGES + 1).count()
    if labels > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} labels; so many languages don't fit the broadcast model")
    sums = (
        rows.mapInArrow(count, "language string, bucket int, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(sums["language"].unique()))
    counts = np.zeros((1 << bits, len(languages)))
    counts[sums["bucket"], np.searchsorted(languages, sums["language"])] = sums["n"]
    counts += 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), bits)


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Best language, its posterior probability (equal priors) and its fit for each text.

    The fit is the mean log-probability of the text's n-grams in that language, NaN without letters.
    """
    logs = np.zeros((len(texts), len(model.languages)))
    known = np.zeros(len(texts), bool)
    ngrams = np.zeros(len(texts), np.int64)
    rows: list[int] = []
    held: list[np.ndarray] = []
    size = 0

    def flush() -> None:
        if held:
            starts = np.cumsum([0, *map(len, held[:-1])])
            sums = np.add.reduceat(model.weights[np.concatenate(held)], starts, axis=0, dtype=np.float64)
            np.add.at(logs, rows, sums)

    for row, text in enumerate(texts if model.languages else []):
        for buckets in ngram_buckets(text, model.bits):
            known[row] = True
            ngrams[row] += len(buckets)
            if len(buckets):
                rows.append(row)
                held.append(buckets)
                size += len(buckets)
            if size > PIECE:
                flush()
                rows, held, size = [], [], 0
    flush()
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.full(len(texts), np.nan)
    best = logs.argmax(axis=1)
    posterior = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
    fit = np.where(known, logs.max(axis=1) / np.maximum(ngrams, 1), np.nan)
    return names, np.where(known, posterior, 0.0), fit


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``fit`` to every row; columns of these names are replaced."""
    small_batches(df)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, fit: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, fits = score_texts(shared.value, texts.to_pylist())
        columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(fits, from_pandas=True)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "fit"])

    found = predict(F.col(text))
    return df.withColumns({"lang_pred": found["lang"], "score": found["score"], "fit": found["fit"]})


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a stable quarter, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def keep_identified(df: DataFrame, min_score: float = 0.3, margin: float = 1.5) -> DataFrame:
    """Documents whose language is clear, by a model fitted on their own labels.

    Texts without letters and texts whose best language is less likely than ``min_score`` go.  So do
    texts in none of the learned languages: those whose n-grams are on average not ``e ** margin`` times
    as likely in their best language as they would be if all n-grams were equally likely.  No single label
    can move that bound, and a language with hardly any text is itself close to the even spread.
    Without any label there is nothing to compare with, and all texts with letters stay.
    """
    model = train(df)
    if not model.languages:
        return df.where(F.col("text").rlike(r"\p{L}"))
    found = identify(df.select(F.struct("*").alias("row"), "text"), model)
    fits = F.col("fit") >= margin - model.bits * log(2)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score) & fits).select("row.*")
