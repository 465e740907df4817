"""Quality classifier: logistic regression over hashed word n-grams, fitted by FTRL.

Features are the words and word pairs of a text, and runs of up to three word shapes: the
kinds of characters in a word, repeated ones once, and whether it equals the word before.
Shapes carry over to words never seen, such as those of another language. A score is the
dot product of the text's normalized feature counts with the weights.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.llm.words import words_of

# Letters, digits and other characters by kind: A, a, 0 or themselves.
KINDS = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57
              else 32 if 9 <= b <= 13 else b for b in range(256))


@dataclass(frozen=True)
class Settings:
    """``max_rows`` bounds the labelled rows to fit on; the rows with the smallest hash are taken."""
    bits: int = 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 4
    max_rows: int = 12_000
    shards: int = 4


@dataclass
class Model:
    """Weights by feature; the last one is the intercept."""
    weights: np.ndarray = field(repr=False)

    def score(self, text: str | None) -> float:
        at, value = features(text, len(self.weights) - 1)
        z = float(self.weights[at] @ value) + float(self.weights[-1])
        return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


def features(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes below ``size`` and values of the features of a text; the values have length 1."""
    words = words_of(text)
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    kinds = np.frombuffer(text.encode().translate(KINDS), np.uint8)
    kinds = kinds[np.append(True, kinds[1:] != kinds[:-1])].tobytes().split()
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    shape = np.fromiter(map(crc32, kinds), np.uint64, len(kinds))
    shape[1:] += (word[1:] == word[:-1]) * np.uint64(0x9E3779B9)
    mixed = [word, word[1:] * np.uint64(31) + word[:-1] + np.uint64(1), shape * np.uint64(7),
             shape[1:] * np.uint64(131) + shape[:-1],
             (shape[2:] * np.uint64(137) + shape[1:-1]) * np.uint64(139) + shape[:-2]]
    keys = np.concatenate(mixed) * np.uint64(0x9E3779B97F4A7C15)
    at = np.sort(((keys >> np.uint64(40)) % np.uint64(size)).astype(np.int32))
    starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    at, value = at[starts], np.sqrt(np.diff(starts, append=len(at)))
    return at, (value / np.sqrt(value @ value)).astype(np.float32)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], settings: Settings) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularized-leader over the rows."""
    size = 1 << settings.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0.0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for i in order.permutation(len(rows)):
            at, value = np.append(rows[i][0], size), np.append(rows[i][1], 1.0)
            w = weights(at)
            gradient = (1.0 / (1.0 + np.exp(-np.clip(w @ value, -35, 35))) - labels[i]) * value
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += gradient**2
    return weights(slice(None)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(),
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit on at most ``max_rows`` labelled documents.

    They are dealt over ``shards`` tasks and the fitted weights averaged, so no task or
    driver holds more than a bounded share. Rows without an id or label are left out;
    without any labelled row the model scores everything 0.5.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
             .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(settings.max_rows))
    # at most max_rows pairs of two numbers: small enough to send to every task
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(known), "id")
            .withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(settings.shards))))

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["id", "text"])  # the same order in every run
        size = 1 << settings.bits
        weights = fit_ftrl([features(t, size) for t in batch["text"]], batch["label"].tolist(), settings)
        return pd.DataFrame({"n": [len(batch)], "weights": [pickle.dumps(weights)]})

    fitted = rows.groupBy("shard").applyInPandas(fit, "n long, weights binary").collect()
    if not fitted:
        return Model(np.zeros((1 << settings.bits) + 1, np.float32))
    total = sum(r["n"] for r in fitted)
    parts = sorted((bytes(r["weights"]), r["n"]) for r in fitted)
    return Model(sum(pickle.loads(w) * np.float32(n / total) for w, n in parts))


def with_quality(docs: DataFrame, model: Model, as_name: str = "score", text_col: str = "text") -> DataFrame:
    """Add the probability of good quality from the text alone; other columns pass through.

    Null and empty texts get the score of the intercept.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(as_name, score(F.col(text_col)))
