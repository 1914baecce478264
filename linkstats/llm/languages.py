"""Language identification: sparse multinomial logistic regression on TF-IDF of character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.llm.tokens import slices

#: n-grams of one to three characters fall into so many features by hash.
FEATURES = 1 << 14
#: At most so many documents of each language are learned from; a fifth of them calibrate.
SAMPLE = 1000
UNKNOWN = "und"

_PLACES = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of a whole text and how often each occurs; case makes no difference."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, total = [], np.zeros(len(codes), np.uint32)
    for n, place in enumerate(_PLACES):
        total = total[: max(len(codes) - n, 0)] + codes[n:] * place
        mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        grams.append(mixed >> np.uint32(18))
    counts = np.bincount(np.concatenate(grams), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all documents each feature occurs, and the number of documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(FEATURES, np.int64), 0
        for batch in slices(batches):
            rows += batch.num_rows
            for text in batch.column("text").to_pylist():
                found[ngram_counts(text)[0]] += 1
        columns = [pa.array(np.arange(-1, FEATURES)), pa.array(np.append(rows, found))]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "n"])

    parts = docs.select("text").mapInArrow(run, "feature long, n long")
    sums = {row.feature: row.n for row in parts.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    return np.array([sums.get(k, 0) for k in range(FEATURES)]), sums.get(-1, 0)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row per feature, the last for the bias
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = (1 + np.log(counts)) * self.idf[found]
        return np.append(found, FEATURES), np.append(x / max(np.sqrt(x @ x), 1e-9), 1.0)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, x = self.vector(*ngram_counts(text))
        p = softmax(x @ self.weights[found] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_ftrl(
    vectors: list, labels: np.ndarray, classes: int, l1: float = 0.02, l2: float = 0.1, alpha: float = 1.0, epochs: int = 3
) -> np.ndarray:
    """Follow the regularised leader, one document at a time, with an elastic-net penalty.

    A weight stays exactly zero until its gradients outweigh ``l1``.
    """
    z, n = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))
    leader = lambda z, n: np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2))
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(vectors)):
            found, x = vectors[i]
            w = leader(z[found], n[found])
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = np.outer(x, error)
            grown = n[found] + g * g
            z[found] += g - (np.sqrt(grown) - np.sqrt(n[found])) / alpha * w
            n[found] = grown
    return leader(z, n)


def learn_languages(training: DataFrame) -> LanguageModel:
    """Learn from the text and ``lang`` of ``training``, and from nothing else.

    Rows without a text or a language are not learned from, rows without an id
    give document frequencies only.  Of a document that is repeated each row counts.  An
    empty table gives a model that knows no language.
    """
    known = training.where("lang is not null and text is not null")
    frequencies, rows = document_frequencies(known)
    idf = np.log((1 + rows) / (1 + frequencies)) + 1
    known = known.where("doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # About twice the sample is drawn by hash first, so that no language is ranked whole in one task.
    # There is a row per language to compare with, as many as the model has outputs.
    share = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * 2.0**-53
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("_n")))
    drawn = known.select("doc_id", "lang").join(sizes, "lang").where(share * F.col("_n") <= 2 * SAMPLE)
    picked = drawn.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE)
    few = known.join(picked.select("doc_id").distinct(), "doc_id", "left_semi")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, counts = zip(*map(ngram_counts, batch.column("text").to_pylist()))
            columns = [batch.column("doc_id"), batch.column("lang"), pa.array(list(found)), pa.array(list(counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "found", "counts"])

    texts = few.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    sample = sorted(texts.mapInArrow(counted, "doc_id long, lang string, found array<long>, counts array<long>").collect())
    languages = sorted({row.lang for row in sample})
    model = LanguageModel(languages, idf, np.zeros((FEATURES + 1, max(len(languages), 1))))
    if sample:
        vectors = [model.vector(np.array(row.found, np.int64), np.array(row.counts)) for row in sample]
        labels = np.array([languages.index(row.lang) for row in sample])
        kept = np.arange(len(sample)) % 5 > 0
        model.weights = fit_ftrl([v for v, k in zip(vectors, kept) if k], labels[kept], len(languages))
        logits = np.array([x @ model.weights[found] for (found, x), k in zip(vectors, kept) if not k])
        right = labels[~kept]
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (its probability).

    A text that is null or has no letter is ``und`` with score 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.predict(text) if model.languages else (UNKNOWN, 0.0) for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array([x for x, _ in found]), pa.array([p for _, p in found])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double")
