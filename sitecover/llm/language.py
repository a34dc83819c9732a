"""Identify languages by prediction by partial matching.

Each language has a context tree over the bytes of its sample texts.  A byte is
predicted from the longest context in which it was seen; shorter contexts are reached
through escape probabilities.  The statistics are frozen after training, so the code
length of a byte depends only on the bytes before it and is kept in a table.  The
language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecover.llm.labelled import fold_of
from sitecover.llm.word_hashes import text_bytes, text_slices
from sitecover.session import materialize

ORDER = 3  # longest context, in symbols
TEXTS_PER_LANGUAGE = 300  # bound of the training sample
MOST_SYMBOLS = 48  # A-Z as a-z, the most frequent other bytes, and one symbol for the rest
UNIT = 64  # table entries are in 1/64 bit


@dataclass
class ContextTrees:
    languages: list[str]
    symbol_of: np.ndarray  # by byte
    code: np.ndarray  # (context and symbol, language) -> code length


def _symbols(seen: np.ndarray) -> np.ndarray:
    """Symbols by byte, from how often each byte was seen.

    Letters fold to lower case, other ASCII is a gap, and frequent high bytes are themselves.
    """
    symbol_of = np.zeros(256, np.int32)
    symbol_of[97:123] = symbol_of[65:91] = np.arange(1, 27)
    seen = seen[128:]
    frequent = [b for b in np.argsort(-seen, kind="stable")[:MOST_SYMBOLS - 28] if seen[b]]
    symbol_of[128:] = 27
    symbol_of[128 + np.array(frequent, np.int64)] = 28 + np.arange(len(frequent))
    return symbol_of


def _contexts(symbols: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """Each symbol with the ``ORDER`` before it as one number; texts begin after gaps."""
    key = symbols.astype(np.int64)
    for back in range(1, ORDER + 1):
        before = np.zeros(len(symbols), np.int64)
        before[back:] = symbols[:-back]
        for k in range(back):
            at = begin[begin + k < len(symbols)] + k
            before[at] = 0
        key += before * size ** back
    return key


def _code_lengths(seen: np.ndarray, size: int) -> np.ndarray:
    """Bits of every symbol after every context, escaping from unseen ones to shorter contexts.

    ``seen`` holds how often each context and symbol was seen together.
    """
    shorter = np.full(size, 1 / size)
    for order in range(ORDER + 1):
        count = seen.reshape(-1, size ** (order + 1)).sum(0).reshape(-1, size)
        total, distinct = count.sum(1, keepdims=True), (count > 0).sum(1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1)
        fallback = np.broadcast_to(shorter.reshape(-1, size) if order else shorter,
                                   (max(1, size ** max(0, order - 1)), size))
        fallback = np.tile(fallback, (len(count) // len(fallback), 1))
        shorter = np.where(count > 0, count / np.maximum(total + distinct, 1), escape * fallback).ravel()
    return -np.log2(shorter)


def fit(texts: dict[str, list[str]]) -> ContextTrees | None:
    """Context trees of each language's texts; None without any text."""
    columns = {name: text_bytes(pa.array(own, pa.string())) for name, own in sorted(texts.items())}
    if not columns:
        return None
    symbol_of = _symbols(sum(np.bincount(data, minlength=256) for data, _ in columns.values()))
    size = int(symbol_of.max()) + 1
    return _trees(symbol_of, {name: np.unique(_contexts(symbol_of[data], at[:-1], size), return_counts=True)
                              for name, (data, at) in columns.items()})


def _trees(symbol_of: np.ndarray, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
    """Context trees from each language's contexts and how often they were seen."""
    size = int(symbol_of.max()) + 1
    code = np.empty((size ** (ORDER + 1), len(counts)), np.uint16)
    for i, (contexts, count) in enumerate(counts.values()):
        seen = np.zeros(len(code), np.int64)
        seen[contexts] = count
        code[:, i] = np.minimum(_code_lengths(seen, size) * UNIT, 65535).round()
    return ContextTrees(list(counts), symbol_of, code)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(256, np.int64)
    for part in text_slices(batches, "text"):
        seen += np.bincount(text_bytes(part.column("text"))[0], minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(seen)], names=["byte", "n"])


def fit_table(texts: DataFrame) -> ContextTrees | None:
    """What :func:`fit` makes of the same texts, given as ``lang`` and ``text``.

    Tasks count the contexts; only counts, whose number the alphabet bounds, reach the driver.
    """
    seen = np.zeros(256, np.int64)
    for byte, n in texts.select("text").mapInArrow(_count_bytes, "byte long, n long").groupBy("byte").sum("n").collect():
        seen[byte] = n
    if not seen.any():
        return None
    symbol_of = _symbols(seen)
    size = int(symbol_of.max()) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            data, at = text_bytes(part.column("text"))
            names = part.column("lang").dictionary_encode()
            own = np.repeat(names.indices.to_numpy(), np.diff(at)).astype(np.int64)
            keys, n = np.unique(own * size ** (ORDER + 1) + _contexts(symbol_of[data], at[:-1], size),
                                return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(keys // size ** (ORDER + 1))), pa.array(keys % size ** (ORDER + 1)),
                 pa.array(n, pa.int64())], names=["lang", "context", "n"])

    found = (texts.select("lang", "text").mapInArrow(count, "lang string, context long, n long")
             .groupBy("lang", "context").agg(F.sum("n").alias("n"))).toArrow()
    counts = {}
    for name in sorted(found.column("lang").unique().to_pylist()):
        own = found.filter(pc.equal(found.column("lang"), name))
        counts[name] = own.column("context").to_numpy(), own.column("n").to_numpy()
    return _trees(symbol_of, counts)


def code_lengths(model: ContextTrees, column: pa.Array) -> np.ndarray:
    """Bits of each whole text under each language."""
    data, at = text_bytes(column)
    out = np.zeros((len(column), len(model.languages)))
    full = np.flatnonzero(np.diff(at))
    if len(full):
        size = int(model.symbol_of.max()) + 1
        code = model.code[_contexts(model.symbol_of[data], at[:-1], size)]
        out[full] = np.add.reduceat(code, at[full], axis=0, dtype=np.int64) / UNIT
    return out


def identify(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language.

    Texts without a letter, null and empty ones are ``und`` with score 0, and so is
    every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches, "text", 1 << 20):
            names, scores = ["und"] * part.num_rows, np.zeros(part.num_rows)
            if model is not None:
                bits = code_lengths(model, part.column("text"))
                best = bits.argmin(axis=1)
                scores = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                names = [model.languages[i] for i in best]
                for i, text in enumerate(part.column("text").to_pylist()):
                    if not text or not any(map(str.isalpha, text)):
                        names[i], scores[i] = "und", 0.0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def train(docs: DataFrame, learn, per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees | None:
    """Trees from at most ``per_language`` texts of each ``lang`` for which ``learn`` holds.

    They are the first in hash order. Counts by language tell how far along that order to
    look, twice as far as needed on average, so that no task ranks a whole frequent language.
    """
    known = (docs.where(learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", "lang", F.xxhash64("doc_id").alias("place")))
    first = Window.partitionBy("lang").orderBy("place", "doc_id")
    sample = (known.join(F.broadcast(known.groupBy("lang").count()), "lang")  # a row per language, as in the model
              .where((F.col("place") / 2.0 ** 64 + 0.5) * F.col("count") <= 2 * per_language)
              .withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= per_language).select("doc_id").distinct())
    rows = docs.where("lang is not null and text is not null").join(F.broadcast(sample), "doc_id")
    texts, _ = materialize(rows.select(F.col("lang").cast("string").alias("lang"),
                                       F.col("text").cast("string").alias("text")), "language-sample")
    return fit_table(texts)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold_of("doc_id", 3) == 1
    return identify(docs, train(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
