"""Text quality learned from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.llm.tokens import AS_WRITTEN, hash_words, slices, word_bounds

#: At most so many trusted and so many unlabelled documents are learned from.
SAMPLE = 6000


def features(texts: pa.Array) -> np.ndarray:
    """Describe the whole of each text in a row of numbers that don't depend on its language.

    Shares of each ASCII character and of others; shares of capitals, digits and
    symbols; how often words repeat; and how long texts and words are.
    """
    data, starts, lengths, splits = word_bounds(texts, AS_WRITTEN)
    rows, counts = len(texts), np.diff(splits)
    owner = np.repeat(np.arange(rows), counts)
    ends = np.append(starts, len(data))[splits]  # the first word's byte on, so white space between texts is no matter
    document = np.repeat(np.arange(rows), np.diff(np.append(ends[:-1], len(data))))
    codes = np.minimum(np.frombuffer(data, np.uint8)[ends[0] :], 128)
    shares = np.bincount(document * 129 + codes, minlength=rows * 129).reshape(rows, 129).astype(float)
    shares[:, 32] = 0
    size = np.maximum(shares.sum(axis=1), 1)
    shares /= size[:, None]
    signs = [i for i in range(33, 127) if not chr(i).isalnum()]
    hashes = hash_words(data, starts, lengths)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    words = np.maximum(counts, 1)
    more = [
        shares[:, 65:91].sum(axis=1),
        shares[:, 48:58].sum(axis=1),
        shares[:, signs].sum(axis=1),
        np.bincount(owner[again], minlength=rows) / words,
        np.log1p(counts),
        size / words / 10,
    ]
    return np.column_stack([np.sqrt(shares[:, 33:]), *more])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(((x - self.mean) / self.scale) @ self.weights + self.bias)


def fit_positive_unlabelled(
    good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, decay: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic model.

    ``prior`` is the share of good documents among the unlabelled.  These stand
    for bad ones after the good ones' part in their loss is taken away; where
    that would leave less than nothing, the step undoes the overfitting instead.
    """
    every = np.concatenate([good, unlabelled])
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-3
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    w = np.zeros(good.shape[1] + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    slope = lambda x, error: np.append(error @ x, error.sum()) / len(x)
    for t in range(1, steps + 1):
        at_good, at_rest = good @ w[:-1] + w[-1], unlabelled @ w[:-1] + w[-1]
        bad_risk = np.logaddexp(0, at_rest).mean() - prior * np.logaddexp(0, at_good).mean()
        bad_slope = slope(unlabelled, sigmoid(at_rest)) - prior * slope(good, sigmoid(at_good))
        g = -bad_slope if bad_risk < 0 else prior * slope(good, sigmoid(at_good) - 1) + bad_slope
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= 0.03 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def _sample(docs: DataFrame, picked: DataFrame) -> np.ndarray:
    """The features of at most ``SAMPLE`` of the picked ids' documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column("text"))))], ["x"])

    few = picked.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(SAMPLE)
    rows = docs.join(few, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(run, "x array<double>")
    return np.array([row.x for row in rows.limit(SAMPLE).collect()])


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from ``labels(doc_id, quality)``: 1 marks the trusted good documents.

    ``docs`` themselves are the unlabelled text.  The class prior is estimated
    as the share of 1 among the labels.  Without any good document there is no
    model.
    """
    marked = labels.where("doc_id is not null and quality is not null")
    prior = marked.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    good = _sample(docs, marked.where("quality = 1")) if prior else np.empty(0)
    return fit_positive_unlabelled(good, _sample(docs, docs), min(prior, 0.99)) if len(good) else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Score the whole text of every row: ``doc_id`` and ``score`` (0 to 1, higher is better).

    Null and empty texts get the score of a text without words; without a model
    all score 0.5.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = model.score(features(batch.column("text"))) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(x)], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks a fixed quarter of all documents that models are never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def filter_quality(docs: DataFrame, model: QualityModel | None, least: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more.

    Without a model nothing is rejected.
    """
    if model is None:
        return docs

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(model.score(features(batch.column("text"))) >= least))

    return docs.mapInArrow(run, docs.schema)
