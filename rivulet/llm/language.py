"""Language identification by averaged embeddings of hashed subwords and a linear softmax.

The subwords of a text are the runs of 2 to 4 bytes in its words, with a space at each end of a word. Each has a
vector, by its hash; the mean of these vectors gives the languages' probabilities. Vectors and
softmax are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.texts import blocks, keyed_texts, word_spans

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
UNKNOWN = "und"

#: In ASCII, all but letters separates words.
_LETTERS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256))


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all subwords of the texts in a row, and where each text's end."""
    buffer, starts, ends, counts = word_spans([text.translate(_LETTERS) for text in texts])
    buffer = np.concatenate([np.full(1, 32, np.uint8), buffer, np.full(8, 32, np.uint8)])
    eights = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    # Each place but the last is the begin of a subword if only its first and last byte may be a space.
    size = int(ends[-1]) + 1 if len(ends) else 0
    codes = eights[:size]
    space = buffer == 32
    inner = np.zeros(size, bool)
    found = np.full((size, len(SIZES)), -1, np.int64)
    for column, width in enumerate(SIZES):
        if width > 2:
            inner |= space[width - 2:size + width - 2]
        code = (codes & np.uint64((1 << 8 * width) - 1)) + np.uint64(width)
        bucket = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        found[:, column] = np.where(inner, -1, bucket.astype(np.int64))
    last_words = np.cumsum(counts)
    text_ends = np.where(last_words > 0, ends[np.maximum(last_words, 1) - 1] + 1, 0) if len(ends) else last_words
    kept = found.ravel() >= 0
    before = np.concatenate([[0], np.cumsum(kept)])
    return found.ravel()[kept], before[text_ends * len(SIZES)]


@dataclass
class LanguageModel:
    """For each bucket, what it adds to the score of each language; and how far to trust the result."""

    languages: list[str]
    table: np.ndarray
    sharpness: float
    threshold: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The calibrated probability of each language, a row per text."""
        buckets, ends = subwords(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        start = 0
        for i, end in enumerate(ends.tolist()):
            for at in range(start, end, 1 << 18):
                scores[i] += self.table[buckets[at:min(end, at + (1 << 18))]].sum(axis=0)
            scores[i] /= max(end - start, 1)
            start = end
        return _softmax(scores * self.sharpness)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], width: int = 16,
          epochs: int = 8, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """Trains on bags of buckets and their shares in a text; every fifth bag calibrates instead.

    Calibration picks the sharpness under which the fifth is likeliest. The threshold is the
    probability that all but a hundredth of its right predictions reach.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, width)) / width
    weights = np.zeros((width, len(languages)))
    order = np.arange(len(bags))
    aside = order % 5 == 4
    steps = epochs * max(1, int((~aside).sum()))
    step = 0
    for _ in range(epochs):
        for i in rng.permutation(order[~aside]):
            buckets, shares = bags[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            error = _softmax(mean @ weights)
            error[labels[i]] -= 1
            change = weights @ error
            weights -= now * np.outer(mean, error)
            # A bag's subwords share its gradient; scaled up, as each share is small.
            vectors[buckets] -= now * np.outer(np.minimum(1, shares * 100), change)
    model = LanguageModel(languages, (vectors @ weights).astype(np.float32), 1.0, 0.0)
    if aside.any():
        scores = np.array([bags[i][1] @ model.table[bags[i][0]] for i in order[aside]])
        true = labels[aside]
        fits = {s: np.log(_softmax(scores * s)[np.arange(len(true)), true] + 1e-12).sum() for s in 2.0 ** np.arange(-3, 4, 0.25)}
        model.sharpness = float(max(fits, key=fits.get))
        found = _softmax(scores * model.sharpness)
        right = found.argmax(axis=1) == true
        model.threshold = float(np.quantile(found.max(axis=1)[right], 0.01)) if right.any() else 0.0
    return model


def fit_languages(df: DataFrame, key: str, text: str, language: str, per_language: int = 1000) -> LanguageModel | None:
    """Trains on up to ``per_language`` texts of each language, those whose keys have the smallest hashes.

    Rows with a null text or language are no examples. Whole texts are used, and
    the driver gets their counts of buckets. Without any example there is no model.
    """
    named = df.select(df[key].alias("key"), df[language].alias("language")).where(df[language].isNotNull() & df[text].isNotNull())
    # About twice as many as needed pass by their hash alone, so no task ranks more. There is a size per language, as in the model.
    place = F.xxhash64("key") / 2.0 ** 64 + 0.5
    sizes = named.groupBy("language").count()
    near = named.join(F.broadcast(sizes), "language").where(place * F.col("count") <= 2 * per_language)
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("key")))
    chosen = near.withColumn("_rank", rank).where(F.col("_rank") <= per_language).select("key").distinct()
    examples = df.join(F.broadcast(chosen), df[key] == chosen["key"], "left_semi").where(df[language].isNotNull())

    def tasks(batches):
        for part, texts in blocks(batches):
            buckets, ends = subwords(texts)
            bags = [np.unique(own, return_counts=True) for own in np.split(buckets, ends[:-1])]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([b for b, _ in bags], pa.list_(pa.int64())),
                 pa.array([c for _, c in bags], pa.list_(pa.int64()))], ["key", "buckets", "counts"])

    found = keyed_texts(examples, language, text).mapInArrow(
        tasks, "key string, buckets array<long>, counts array<long>").where("size(buckets) > 0").toArrow().to_pydict()
    languages = sorted(set(found["key"]))
    if not languages:
        return None
    bags = [(np.array(b), np.array(c) / sum(c)) for b, c in zip(found["buckets"], found["counts"], strict=True)]
    return train(bags, np.array([languages.index(name) for name in found["key"]]), languages)


def predict_languages(df: DataFrame, key: str, text: str, model: LanguageModel | None) -> DataFrame:
    """The likeliest ``language`` of each whole text, its calibrated probability ``score``, and ``rejected``.

    A text is rejected if its score is below the model's threshold: it may be in a language that was not learned.
    A text that is null or has no letter is ``und`` with score 0 and rejected, as are all texts without a model.
    Each row is predicted by its text alone, so repeated rows or keys each get their own result.
    """
    def tasks(batches):
        for part, texts in blocks(batches):
            lettered = np.asarray(part.column("lettered").to_numpy(zero_copy_only=False), bool)
            if model is None:
                best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            else:
                found = model.probabilities(texts)
                best = np.where(lettered, np.array(model.languages, object)[found.argmax(axis=1)], UNKNOWN)
                score = np.where(lettered, found.max(axis=1), 0.0)
            rejected = ~lettered | (score < (model.threshold if model else 1.0))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(best, pa.string()), pa.array(score), pa.array(rejected)],
                ["key", "language", "score", "rejected"])

    schema = T.StructType([
        T.StructField("key", df.schema[key].dataType), T.StructField("language", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    lettered = F.coalesce(df[text].rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return keyed_texts(df, key, text, lettered).mapInArrow(tasks, schema)
