"""A quality score for texts: kernel ridge regression on document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel, so the fit needs only sums over the labelled
texts. Each partition sums its own part of the normal equations. Isotonic regression then turns
the ridge scores into shares of good texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.batches import lowered_words, sliced, type_of, whole_text
from loomstat.session import shared_root

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
BINS = 1000


def statistics(text: str) -> list[float]:
    """What a text looks like, whatever its language: shares between zero and about one."""
    data = text.encode("utf-8", "replace")
    letters = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = lowered_words(text)
    n, size = max(len(words), 1), max(len(data), 1)
    lines = [line for line in text.split("\n") if line]
    upper, lower = letters[65:91].sum(), letters[97:123].sum()
    return [
        min(np.log10(n), 4) / 4,
        min(size / n / 20, 2),
        upper / max(upper + lower, 1),
        min(letters[SYMBOLS].sum() / n, 2),
        min(letters[ord("!")] / n, 2),
        letters[48:58].sum() / size,
        letters[128:].sum() / size,
        min((letters[ord(".")] + letters[ord(",")]) / n, 1),
        sum(map(eq, words, words[1:])) / n,
        max(Counter(words).values(), default=0) / n,
        1 - len(set(lines)) / max(len(lines), 1),
    ]


class FourierFeatures:
    """Cosines of random projections, with a constant; the seed fixes them."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, size: int, width: float, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, np.where(scale > 1e-9, scale, 1.0)
        self.weights = draw.normal(0, 1 / width, (len(mean), size))
        self.shifts = draw.uniform(0, 2 * np.pi, size)

    def of(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.weights + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("statistics")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def isotonic(scores: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Nondecreasing shares that fit best, for bins sorted by score."""
    blocks: list[list[float]] = []
    for share, weight in zip(good / weights, weights):
        blocks.append([share, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            share, weight, n = blocks.pop()
            last = blocks[-1]
            last[:] = (last[0] * last[1] + share * weight) / (last[1] + weight), last[1] + weight, last[2] + n
    return np.repeat([block[0] for block in blocks], [int(block[2]) for block in blocks])


class QualityModel:
    """Ridge weights over Fourier features, and the calibration of their scores."""

    def __init__(self, waves: FourierFeatures | None, weights: np.ndarray, scores: np.ndarray, shares: np.ndarray):
        self.waves, self.weights, self.scores, self.shares = waves, weights, scores, shares

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores; 0.5 for all if nothing could be learned."""
        if self.waves is None:
            return np.full(len(statistics), 0.5)
        return np.interp(self.waves.of(statistics) @ self.weights * BINS, self.scores, self.shares)

    def score(self, text_column: str) -> Column:
        """The score of a text, as a column."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.of(np.array([statistics(text) for text in texts], float).reshape(len(texts), -1)))

        return scored(whole_text(text_column))


def text_statistics(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, statistics) of every text, stored once for learning and scoring."""
    shared_root(texts.sparkSession)

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [statistics(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.float64()))], ["id", "statistics"])

    rows = texts.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    return rows.mapInArrow(described, f"id {type_of(texts, id_column)}, statistics array<double>").checkpoint()


def learn_quality(
    known: DataFrame,
    labels: DataFrame,
    training: Column,
    id_column: str = "doc_id",
    label_column: str = "quality",
    features: int = 256,
    width: float = 3.0,
    penalty: float = 1e-3,
) -> QualityModel:
    """A model of ``labels`` (an id and 0 or 1) from the statistics of their texts.

    ``training`` says which labels may be learned from. Other labels than 0 and 1 are left out.
    """
    learned = labels.where(training & F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
    learned = known.join(learned.dropDuplicates(["id"]), "id").select("statistics", "label").checkpoint()
    size = len(statistics(""))
    spread = [f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]
    found = learned.agg(F.count("*"), *spread).first()
    if not found[0]:
        return QualityModel(None, *[np.zeros(0)] * 3)
    waves = FourierFeatures(np.array(found[1 : size + 1]), np.array(found[size + 1 :]), features, width)

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                x = waves.of(matrix(batch))
                total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(features + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": parts.row.iloc[:1], "sums": [np.sum(np.stack(parts.sums), axis=0)]})

    sums = learned.mapInArrow(equations, "row int, sums array<double>").groupBy("row").applyInPandas(added, "row int, sums array<double>")
    total = np.array([row.sums for row in sorted(sums.collect(), key=lambda row: row.row)])
    weights = np.linalg.solve(total[:, :-1] + penalty * found[0] * np.eye(features + 1) / features, total[:, -1])

    def binned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bins = np.clip(np.round(waves.of(matrix(batch)) @ weights * BINS), -BINS, 2 * BINS)
                yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int64)), batch.column("label")], ["bin", "label"])

    bins = sorted(learned.mapInArrow(binned, "bin long, label double").groupBy("bin").agg(F.sum("label"), F.count("*")).collect())
    scores, good, counts = np.array(bins, float).T
    return QualityModel(waves, weights, scores, isotonic(scores, good, counts))


def score_quality(
    texts: DataFrame, labels: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.3
) -> DataFrame:
    """(id, score, predicted), one row per input row: the calibrated share of label 1, from 0 to 1.

    Only the text counts for a score. Null texts are scored as empty ones. Without any labels
    every score is 0.5. ``predicted`` is 1 from ``threshold`` on.
    """
    known = text_statistics(texts, id_column, text_column)
    model = learn_quality(known, labels, training, id_column)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.of(matrix(batch))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    return known.mapInArrow(scored, f"id {type_of(known, 'id')}, score double, predicted int").withColumnRenamed("id", id_column)
