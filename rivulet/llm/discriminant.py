"""Quality scores by regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over transformed statistics of a text. Its covariance is shrunk
towards the pooled one, and the score comes from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.texts import blocks, keyed_texts

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?'\"()-"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of a whole text, all defined for an empty one.

    Roots spread out small shares. Adding some ordinary words to each count keeps short texts near the ordinary.
    """
    words = text.split()
    count = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    chars = len(text) + 20
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log((sum(map(len, words)) + 50) / (count + 10)),
        np.sqrt(counts[_SYMBOLS].sum() / chars),
        np.sqrt(counts[_DIGITS].sum() / chars),
        np.sqrt((counts[_PUNCTUATION].sum() + 1) / chars),
        np.sqrt((counts[_CAPITALS].sum() + 1) / chars),
        np.sqrt(repeats / (count + 10)),
        np.sqrt((len(lines) - len(set(lines))) / (len(lines) + 5)),
    ]


@dataclass
class Discriminant:
    """Prior, mean, and cached inverse Cholesky factor of each class's covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    whitening: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 of each row."""
        log_densities = [
            prior + np.log(np.diag(white)).sum() - ((rows - mean) @ white.T) ** 2 @ np.ones(rows.shape[1]) / 2
            for prior, mean, white in zip(self.log_priors, self.means, self.whitening, strict=True)]
        return 1 / (1 + np.exp(np.clip(log_densities[0] - log_densities[1], -500, 500)))


def fit(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1, noise: float = 0.02) -> Discriminant:
    """Fits the two classes 0 and 1.

    ``shrinkage`` is the weight of the pooled covariance in that of each class; the variance ``noise ** 2`` is added, so a
    statistic that never varies in a class does not rule out all others. A class without rows gets the overall mean.
    """
    groups = [rows[labels == label] for label in (0, 1)]
    centre = rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1])
    means = np.array([group.mean(axis=0) if len(group) else centre for group in groups])
    scatter = [(group - mean).T @ (group - mean) for group, mean in zip(groups, means, strict=True)]
    pooled = sum(scatter) / max(len(rows), 1)
    factors = []
    for group, own in zip(groups, scatter, strict=True):
        covariance = (1 - shrinkage) * own / max(len(group), 1) + shrinkage * pooled + noise ** 2 * np.eye(rows.shape[1])
        factors.append(np.linalg.inv(np.linalg.cholesky(covariance)))
    priors = np.log([(len(group) + 1) / (len(rows) + 2) for group in groups])
    return Discriminant(priors, means, np.array(factors))


def measured(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and the ``statistics`` of each text, null texts as empty."""
    def tasks(batches):
        for part, texts in blocks(batches):
            found = pa.array([statistics(value) for value in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("key"), found], ["key", "statistics"])

    schema = T.StructType([T.StructField("key", df.schema[key].dataType),
                           T.StructField("statistics", T.ArrayType(T.DoubleType()))])
    return keyed_texts(df, key, text).mapInArrow(tasks, schema)


def fit_quality(df: DataFrame, key: str, text: str, labels: DataFrame, label: str, most_rows: int = 50_000) -> Discriminant:
    """Fits the classes to the texts that ``labels``, a table with the same ``key``, marks as 0 or 1.

    At most ``most_rows`` labels are used, those whose keys have the smallest hashes; more would hardly
    change means and covariances. The driver gets their texts' statistics only.
    """
    rated = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).where("label in (0, 1)")
    rated = rated.orderBy(F.xxhash64("key"), "label").limit(most_rows)
    texts = df.select(df[key].alias("key"), df[text].alias("text")).join(F.broadcast(rated), "key")  # at most ``most_rows``
    found = measured(texts, "label", "text").toPandas()
    return fit(np.array(found["statistics"].tolist()).reshape(-1, len(statistics(b""))), found["key"].to_numpy())


def quality_scores(df: DataFrame, key: str, text: str, model: Discriminant) -> DataFrame:
    """``key`` and the ``score`` of each whole text, from 0 to 1; a null text counts as empty.

    Repeated rows are scored each by itself. No other column is read.
    """
    def tasks(batches):
        for part, texts in blocks(batches):
            found = model.scores(np.array([statistics(value) for value in texts]))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found)], ["key", "score"])

    schema = T.StructType([T.StructField("key", df.schema[key].dataType), T.StructField("score", T.DoubleType())])
    return keyed_texts(df, key, text).mapInArrow(tasks, schema)

