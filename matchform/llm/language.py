"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts per language inside every task, so only one row
per language and hash bucket is shuffled.  The table of log-probabilities has a
fixed number of buckets and goes to every task, which scores whole texts
against it with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.corpus import documents

BUCKET_BITS = 15
# The table of log-probabilities is sent to every task; at this many languages it has 131 MB.
MAX_LANGUAGES = 500
SMOOTHING = 0.5
# Characters hashed at once, so that a text of any length needs little memory.
BLOCK = 1 << 20
UNKNOWN = "und"
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_counts(text: str) -> np.ndarray:
    """How many of the text's character n-grams (one to three, lower case) fall into each hash bucket."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(text), BLOCK):
        part = f" {text[max(0, start - 1) : start + BLOCK].lower()} "
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        hashed = np.zeros(len(codes), np.uint32)
        for n, factor in enumerate(_FACTORS):
            hashed = (hashed[: len(codes) - n] ^ codes[n:]) * factor
            counts += np.bincount(hashed >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return counts


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` in order, and for each its log-prior followed by a log-probability per bucket.

    Uses every row with a language; a null text counts towards the prior only.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["_lang"], batch["_text"]):
                total = sums.setdefault(lang, np.zeros(1 + (1 << BUCKET_BITS), np.int64))
                total[0] += 1
                total[1:] += ngram_counts(text or "")
        for lang, total in sums.items():
            held = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": held, "number": total[held]})

    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("_lang"), F.col(text_col).alias("_text"))
    sums = rows.mapInPandas(counted, "lang string, bucket int, number long").groupBy("lang", "bucket").agg(F.sum("number"))
    languages = sorted(row["lang"] for row in sums.select("lang").distinct().take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    table = np.zeros((len(languages), 1 + (1 << BUCKET_BITS)))
    for lang, bucket, number in sums.collect():
        table[languages.index(lang), bucket] = number
    if languages:
        table[:, 0] = np.log(table[:, 0] / table[:, 0].sum())
        grams = table[:, 1:] + SMOOTHING
        table[:, 1:] = np.log(grams / grams.sum(axis=1, keepdims=True))
    return languages, table


def predicted_language(text: Column, languages: list[str], table: np.ndarray) -> Column:
    """A struct of ``lang`` and its ``score``, the probability from 0 to 1 that the model gives it.

    ``und`` with score 0 for a null text, one without letters, or a model
    without languages.
    """
    priors, grams = table[:, 0], np.ascontiguousarray(table[:, 1:].T, dtype=np.float32)
    shared = SparkSession.getActiveSession().sparkContext.broadcast((priors, grams))

    def best(text: str | None) -> tuple[str, float]:
        if not languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        priors, grams = shared.value
        counts = ngram_counts(text)
        held = np.flatnonzero(counts)
        scores = priors + counts[held] @ grams[held].astype(np.float64)
        top = int(scores.argmax())
        return languages[top], float(1 / np.exp(scores - scores[top]).sum())

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([best(text) for text in texts], columns=["lang", "score"])

    return predict(text)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the two thirds whose id's CRC-32 does not leave 1 on division by 3."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), *model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
