"""Quality scores for documents: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features stand in for a Gaussian kernel over about twenty
statistics of a whole text.  The normal equations of the ridge regression are
sums over documents, so each task adds up its own and Spark adds up the tasks';
all labelled documents take part at a cost that grows in proportion to them.
Isotonic regression on a fold of its own turns the raw scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.corpus import documents, settled
from matchform.sources.tables import read_named

FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
# Documents scoring below this are rejected.
LEAST_SCORE = 0.3
# Raw scores are counted in this many classes for calibration.
SCORE_CLASSES = 2000
# Tasks that add up normal equations; each sends one row per matrix entry.
FIT_TASKS = 32
SEED = 5
_LOWER, _UPPER, _DIGITS = slice(97, 123), slice(65, 91), slice(48, 58)
_ENDS, _SPACES = list(b".?!"), [9, 10, 11, 12, 13, 32]


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text that say how it is written, not what about; zeros for a null or empty one."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * 19
    n, size = len(words), len(data)
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in data.split(b"\n") if line]
    share = bytes_[bytes_ > 0] / size
    letters = bytes_[_LOWER].sum() + bytes_[_UPPER].sum() + bytes_[128:].sum()
    symbols = size - letters - bytes_[_DIGITS].sum() - bytes_[_SPACES].sum()
    last = np.frombuffer(b"".join(word[-1:] for word in words), np.uint8)
    plain_end = (last > 127) | ((last | 32) > 96) & ((last | 32) < 123)
    return [
        np.log1p(n),
        np.log1p(len(lines)),
        lengths.mean(),
        lengths.std(),
        np.log1p(lengths.max()),
        bytes_[_UPPER].sum() / max(1, letters),
        bytes_[_DIGITS].sum() / size,
        symbols / size,
        symbols / n,
        bytes_[_ENDS].sum() / n,
        bytes_[44] / n,
        bytes_[_SPACES].sum() / size,
        bytes_[128:].sum() / size,
        -(share * np.log2(share)).sum(),
        len(set(words)) / n,
        len(set(words)) / n**0.75,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        plain_end.mean(),
    ]


def statistics(text_col: str) -> Column:
    """The statistics of each whole text, as an array."""

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(text) for text in texts])

    return measured(text_col)


@dataclass(frozen=True)
class QualityModel:
    """Scales of the statistics, ridge weights of the random features, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant."""
        rng = np.random.default_rng(SEED)
        directions = rng.normal(0, 1 / KERNEL_WIDTH, (len(self.centre), FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((statistics - self.centre) / self.scale, -6, 6)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases), np.ones((len(scaled), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence by weighted least squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, count = blocks.pop()
            low = blocks[-1]
            low[0] = (low[0] * low[1] + value * weight) / (low[1] + weight)
            low[1] += weight
            low[2] += count
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 19))


def fit_quality(rows: DataFrame) -> QualityModel | None:
    """Fit on rows of ``statistics``, ``label`` (0 or 1) and ``calibrate`` (boolean: kept for calibration).

    None without labelled rows.
    """
    one = rows.where("not calibrate").select(F.posexplode("statistics"))
    moments = one.groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    if not moments:
        return None
    centre, scale = np.array([m[1] for m in moments]), np.array([m[2] or 1.0 for m in moments])
    empty = np.zeros(0)
    model = QualityModel(centre, scale, empty, empty, empty)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(_stacked(batch["statistics"]))
            total += features.T @ np.hstack([features, batch[["label"]].to_numpy(float)])
        yield pd.DataFrame({"entry": np.arange(total.size), "value": total.ravel()})

    sums = (
        rows.where("not calibrate")
        .coalesce(FIT_TASKS)
        .mapInPandas(equations, "entry int, value double")
        .groupBy("entry")
        .agg(F.sum("value"))
        .toPandas()
        .sort_values("entry")
    )
    total = sums.iloc[:, 1].to_numpy().reshape(FEATURES + 1, FEATURES + 2)
    penalty = RIDGE * total[-1, -2] * np.eye(FEATURES + 1)
    penalty[-1, -1] = 0
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    model = QualityModel(centre, scale, weights, empty, empty)

    @F.pandas_udf("int")
    def score_class(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            raw = np.clip(model.raw_scores(_stacked(batch)), -0.5, 1.5)
            yield pd.Series(((raw + 0.5) / 2 * (SCORE_CLASSES - 1)).astype(int))

    counted = (
        rows.where("calibrate")
        .groupBy(score_class("statistics").alias("score_class"))
        .agg(F.avg("label").alias("label"), F.count(F.lit(1)).alias("number"))
        .orderBy("score_class")
        .toPandas()
    )
    if counted.empty:  # too few labels to calibrate: raw scores, held to 0 and 1
        return QualityModel(centre, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    raw = (counted["score_class"].to_numpy() + 0.5) / (SCORE_CLASSES - 1) * 2 - 0.5
    return QualityModel(centre, scale, weights, raw, isotonic(counted["label"].to_numpy(float), counted["number"].to_numpy()))


def quality_score(statistics_col: Column, model: QualityModel | None) -> Column:
    """Score from 0 to 1 of a column of statistics; 1 for every text if there was nothing to learn from."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(_stacked(batch)))

    return score(statistics_col)


def _remainder(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5, F.lit(1))


def learn_quality(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> QualityModel | None:
    """Fit on the labelled documents of ``measured`` (``id_col``, ``statistics``), but for a held-out fifth.

    The fifth whose id's CRC-32 is divisible by 5 is never learned from; the
    next fifth calibrates.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
    fold = _remainder(id_col)
    rows = measured.join(known, F.col(id_col) == F.col("_id")).where(fold != 0)
    return fit_quality(settled(rows.select("statistics", "label", (fold == 4).alias("calibrate"))))


def accepted_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least 0.3, unchanged."""
    model = learn_quality(docs.select(id_col, statistics(text_col).alias("statistics")), labels, id_col)
    return docs.where(quality_score(statistics(text_col), model) >= LEAST_SCORE)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of four fifths of the documents."""
    measured = settled(documents(spark, tables_dir).select("doc_id", statistics("text").alias("statistics")))
    model = learn_quality(measured, read_named(spark, tables_dir, "labels"))
    scored = measured.select(
        "doc_id", (_remainder("doc_id") == 0).alias("held_out"), quality_score(F.col("statistics"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
