"""Score text quality with a factorisation machine.

A text's features are its hashed words, statistics of its structure, and its length.
The model weighs every feature and, through low-rank factors, every pair of features.
The sum over all pairs is half of (square of the sum - sum of the squares), so scoring
takes time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.llm.labelled import fold_of, training_texts
from sitecover.llm.word_hashes import WHITE_SPACE, hash_words, text_bytes, text_slices

WORD_BUCKETS = 1024
STEPS = 8  # indicator features per statistic
TRAINING_ROWS = 6000  # bound of the labelled sample the model is fitted on
FACTORS = 8
DEFAULT_THRESHOLD = 0.3


def statistics(data: np.ndarray, at: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Structure of each text as shares: letter case, marks, lines, repetition; and length.

    ``words`` counts the words of each text by hash bucket.
    """
    n = len(at) - 1
    text = np.repeat(np.arange(n), np.diff(at))
    seen = np.bincount(text * 256 + data, minlength=n * 256).reshape(n, 256).astype(np.float32)
    size = np.maximum(seen.sum(1), 1)
    count = words.sum(1)
    of = lambda chars: seen[:, list(chars.encode())].sum(1)
    return np.stack([
        of("ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size,
        of("#*$%&|<>{}[]=+~^_\\/@") / size,
        of("!?") / size,
        of("0123456789") / size,
        of(".,;:") / size,
        of("\n") / size,
        size / np.maximum(count, 1),
        words.max(1) / np.maximum(count, 1),
        (words > 0).sum(1) / np.maximum(np.minimum(count, WORD_BUCKETS), 1),
        np.log1p(count),
    ], axis=1)


def raw_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word frequencies by hash bucket (unit length) and structure statistics of each text."""
    hashes, first = hash_words(column, WHITE_SPACE, fold_case=True)
    n = len(column)
    text = np.repeat(np.arange(n), np.diff(first))
    bucket = (hashes >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS
    words = np.bincount(text * WORD_BUCKETS + bucket, minlength=n * WORD_BUCKETS)
    words = words.reshape(n, WORD_BUCKETS).astype(np.float32)
    data, at = text_bytes(column)
    stats = statistics(data, at, words)
    return words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1), stats


@dataclass
class FactorisationMachine:
    edges: np.ndarray  # upper limits of the steps of each statistic
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, words: np.ndarray, stats: np.ndarray) -> np.ndarray:
        x = with_steps(words, stats, self.edges)
        summed = x @ self.factors
        pairs = 0.5 * (summed ** 2 - (x ** 2) @ (self.factors ** 2)).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def with_steps(words: np.ndarray, stats: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Word features followed by one indicator per statistic: the step its value falls in."""
    steps = [np.eye(STEPS, dtype=np.float32)[np.searchsorted(own, stats[:, i])] for i, own in enumerate(edges)]
    return np.concatenate([words, *steps], axis=1)


def fit(words: np.ndarray, stats: np.ndarray, label: np.ndarray, passes: int = 30,
        seed: int = 7) -> FactorisationMachine:
    """Fit by stochastic gradients with adaptive steps; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    edges = np.quantile(stats, np.linspace(0, 1, STEPS + 1)[1:-1], axis=0).T
    x = with_steps(words, stats, edges)
    share = np.clip(label.mean(), 1e-6, 1 - 1e-6)
    weight = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
    theta = [np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], FACTORS))]
    squares = [np.full_like(t, 1e-6) for t in theta]
    for _ in range(passes):
        order = rng.permutation(len(x))
        for low in range(0, len(x), 128):
            rows = order[low:low + 128]
            own, summed = x[rows], x[rows] @ theta[2]
            z = (theta[0][0] + own @ theta[1]
                 + 0.5 * (summed ** 2 - (own ** 2) @ (theta[2] ** 2)).sum(1))
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label[rows]) / len(rows)
            steps = [np.array([error.sum()]), own.T @ error + 1e-5 * theta[1],
                     own.T @ (error[:, None] * summed) - ((own ** 2).T @ error)[:, None] * theta[2]
                     + 1e-5 * theta[2]]
            for t, s, g in zip(theta, squares, steps):
                s += g * g
                t -= 0.1 * g / np.sqrt(s)
    return FactorisationMachine(edges, float(theta[0][0]), theta[1].astype(np.float32),
                                theta[2].astype(np.float32))


def _collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        words, stats = raw_features(part.column("text"))
        rows = np.concatenate([words, stats], axis=1).astype("<f4")
        yield pa.RecordBatch.from_arrays(
            [pa.array([r.tobytes() for r in rows], pa.binary()), part.column("label")],
            names=["features", "label"])


def train(examples: DataFrame) -> FactorisationMachine | None:
    """A model of the ``(text, label)`` examples; None if they don't hold both labels."""
    rows = examples.mapInArrow(_collect_features, "features binary, label int").collect()
    rows.sort(key=lambda r: (r[1], bytes(r[0])))
    label = np.array([r[1] for r in rows], np.float64)
    if len(set(label.tolist())) < 2:
        return None
    x = np.stack([np.frombuffer(bytes(r[0]), "<f4") for r in rows])
    return fit(x[:, :WORD_BUCKETS], x[:, WORD_BUCKETS:], label)


def score_texts(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    Null reads as empty, and an empty text has a score like any other.  Without a model
    (no labelled rows of both kinds) every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            model = shared.value
            scores = (np.full(part.num_rows, 0.5) if model is None
                      else model.score(*raw_features(part.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores.astype(np.float64))], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(training_texts(docs, labels, "quality", fold_of("doc_id", 5) != 0, TRAINING_ROWS))
    return score_texts(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"))
