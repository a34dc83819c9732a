"""Remove passages that occur more than once, each copy of them.

A window is a run of words of fixed length.  Nearly all windows occur once, so they are
told apart cheaply before any exact comparison:

* Every window has an anchor: of the shorter runs inside it, the one with the smallest
  hash.  Equal windows have equal anchors, and neighbouring windows mostly share one.
* Each task counts anchors in a count-min sketch.  The merged sketch never counts too few,
  so a window can only repeat if its anchor counts two or more.
* A second pass compares exactly those windows.  Windows that repeat close together are
  settled at once and send on one witness, so no frequent passage fills a task.

The sketch has a fixed size.  On a corpus that outgrows it more windows are compared
exactly; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecover.llm.tables import write_step
from sitecover.llm.word_hashes import BASE, hash_ngrams, hash_words, mix, text_slices, whole_ngrams

COUNTERS = 1 << 28  # of the sketch; what remains of it after merging is one bit each, 32 MB
BLOCK = 1 << 20  # counters merged together
CHECK_BASE = 0xC2B2AE3D27D4EB4F  # for a second hash of the windows
SLICE_BYTES = 1 << 23

COUNTS = "block int, once binary, more binary"
WINDOWS = "window long, check int, text_id long, start int, stop int, kind int"
ALONE, WITNESS, SETTLED = range(3)


def _extremes(values: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``n`` values from each position on."""
    width = 1
    while 2 * width <= n:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (n - width)], values[n - width:])


def window_anchors(words: np.ndarray, first_word: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the anchor hash of each, and one hash per occurrence of an anchor."""
    at = whole_ngrams(first_word, length)
    if not len(at):
        return at, np.empty(0, np.uint64), np.empty(0, np.uint64)
    short = max(1, length // 3)
    inside = length - short + 1
    runs = hash_ngrams(words, short)
    least = _extremes(runs, inside, np.minimum)
    # A run is an anchor if it is the least of any whole window around it.
    around = np.zeros(len(least) + 2 * (inside - 1), np.uint64)
    around[at + inside - 1] = least[at]
    chosen = runs == _extremes(around, inside, np.maximum)
    return at, least[at], runs[chosen]


def _count_anchors(length: int):
    """Count-min entries of each slice: counters hit once, and those hit more often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            _, _, anchors = window_anchors(*hash_words(part.column("text")), length)
            counter, hits = np.unique(anchors & np.uint64(COUNTERS - 1), return_counts=True)
            edges = np.searchsorted(counter, np.arange(0, COUNTERS + 1, BLOCK, dtype=np.uint64))
            place = (counter % BLOCK).astype("<u4")
            blocks = np.flatnonzero(np.diff(edges))
            parts = [(place[a:b], hits[a:b] > 1) for a, b in zip(edges[blocks], edges[blocks + 1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), pa.array([p[~m].tobytes() for p, m in parts], pa.binary()),
                 pa.array([p[m].tobytes() for p, m in parts], pa.binary())], names=["block", "once", "more"])
    return count


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit per counter of a block that all slices together hit twice or more; rows come by block."""
    block, hits = None, np.zeros(BLOCK, np.uint8)

    def result() -> pa.RecordBatch:
        bits = np.packbits(hits > 1, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits], pa.binary())],
                                          names=["block", "bits"])

    for batch in batches:
        for name, once, more in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if name != block:
                if block is not None:
                    yield result()
                block = name
                hits[:] = 0
            at = np.frombuffer(once, "<u4")
            hits[at] = np.minimum(hits[at] + 1, 2)
            hits[np.frombuffer(more, "<u4")] = 2
    if block is not None:
        yield result()


def repeated_counters(texts: DataFrame, length: int) -> np.ndarray:
    """The merged sketch as bits: which counters saw two anchors or more."""
    merged = (texts.select("text").mapInArrow(_count_anchors(length), COUNTS)
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(_merge_counts, "block int, bits binary"))
    bits = np.zeros(COUNTERS // 8, np.uint8)
    for block, own in merged.toLocalIterator():  # COUNTERS bits in all
        bits[block * BLOCK // 8:(block + 1) * BLOCK // 8] = np.frombuffer(own, np.uint8)
    return bits


def _hash_windows(words: np.ndarray, at: np.ndarray, length: int, base: int) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total *= np.uint64(base)
        total += words[at + k]
    return mix(total)


def _suspects(length: int, sketch):
    """Windows that may repeat, with those of one slice already compared."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for part in text_slices(batches, "text", SLICE_BYTES):
            words, first = hash_words(part.column("text"))
            at, anchor, _ = window_anchors(words, first, length)
            counter = anchor & np.uint64(COUNTERS - 1)
            at = at[(bits[counter >> np.uint64(3)] >> (counter & np.uint64(7)).astype(np.uint8)) & 1 == 1]
            if not len(at):
                continue
            window = _hash_windows(words, at, length, BASE)
            check = (_hash_windows(words, at, length, CHECK_BASE) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            row = np.searchsorted(first, at, "right") - 1
            text_id = part.column("text_id").to_numpy(zero_copy_only=False)[row]
            start = at - first[row]
            _, witness, group, count = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
            again = count[group] > 1
            # Settled windows that touch are one span.
            settled = np.flatnonzero(again)
            opens = np.ones(len(settled), bool)
            opens[1:] = (at[settled[1:]] > at[settled[:-1]] + length) | (row[settled[1:]] != row[settled[:-1]])
            closes = np.append(opens[1:], True)[:len(settled)]
            spans, ends = settled[opens], settled[closes]
            witness, alone = witness[count > 1], np.flatnonzero(~again)
            rows = np.concatenate([alone, witness, spans])
            kind = np.repeat([ALONE, WITNESS, SETTLED], [len(alone), len(witness), len(spans)])
            stop = np.concatenate([start[alone], start[witness], start[ends]]) + length
            yield pa.RecordBatch.from_arrays(
                [pa.array(window[rows].view(np.int64)), pa.array(check[rows], mask=kind == SETTLED),
                 pa.array(text_id[rows]), pa.array(start[rows].astype(np.int32)), pa.array(stop.astype(np.int32)),
                 pa.array(kind.astype(np.int32))], names=["window", "check", "text_id", "start", "stop", "kind"])
    return find


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(text_id, spans)``: the word ranges of each text that repeated windows cover; ranges may overlap.

    ``texts`` has ``text_id`` (equal for equal texts) and ``text``.
    """
    sketch = texts.sparkSession.sparkContext.broadcast(repeated_counters(texts, length))
    equal = Window.partitionBy("window", "check").orderBy("kind", "text_id", "start")
    other = F.lag("kind").over(equal).isNotNull() | F.lead("kind").over(equal).isNotNull()
    return (texts.select("text_id", "text").mapInArrow(_suspects(length, sketch), WINDOWS)
            .withColumn("other", other)
            .where((F.col("kind") == SETTLED) | ((F.col("kind") == ALONE) & F.col("other")))
            # Copies of a text name the same ranges, which are merged before they are sent on.
            .groupBy("text_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE_BYTES):
        counts, removed, kept = [], [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans")):
            words = (text or "").encode().split()  # splits at ASCII white space only
            counts.append(len(words))
            if spans.is_valid:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, spans.values.field("start").to_numpy(), 1)
                np.add.at(change, spans.values.field("stop").to_numpy(), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept)],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: each text without the words of repeated windows.

    A word goes if any ``length`` words in a row around it also start elsewhere, in another
    document or the same one; no copy stays.  Words are what stands between ASCII white
    space; the kept ones are joined by one space.  One row per input row: rows that repeat,
    also under one id, are each other's copies, and a null id stays null.  Null and short
    texts lose nothing; a null text becomes an empty one.  Windows are compared by 96-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        F.xxhash64(F.col("text").cast("string")).alias("text_id"))
    spans = write_step(repeated_spans(texts, length), "repeated-windows")
    return (texts.join(spans, "text_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of ``documents`` without passages of 35 words or more that repeat, as a digest."""
    kept = remove_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet"), 35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
