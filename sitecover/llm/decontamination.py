"""Find benchmark passages inside training documents and remove what they contaminate.

Every slice of the corpus gets a suffix array of its word sequences, ordered by
the fingerprint of each suffix's first ``WINDOW_WORDS`` words.  Each benchmark
suffix is looked up there by binary search, which gives all places where it
occurs; neighbouring hits are joined to the longest verbatim match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.llm.word_hashes import (ASCII_NON_ALNUM, hash_ngrams, hash_words, text_slices,
                                       whole_ngrams)
from sitecover.session import materialize

WINDOW_WORDS = 13
# Benchmark items whose windows are sent to the executors together; documents pass
# the blocks of a larger benchmark one after the other.
ITEMS_PER_PASS = 200_000
# Low bits of a suffix array entry that hold the position.
POSITION_BITS = 24

FOUND = "n_words long, matches array<struct<item_id: string, start: long, length: long>>"


@dataclass
class Windows:
    """The word windows of some benchmark items: ``rows[i]`` names the item of ``keys[i]``."""

    width: int
    keys: np.ndarray
    rows: np.ndarray
    items: list[str]


def benchmark_windows(items: list[tuple[str, str | None]], width: int = WINDOW_WORDS) -> list[Windows]:
    """All windows of ``width`` words; an item with fewer words (but any) is one window.

    One entry per distinct window width, keys in item order.
    """
    words, first = hash_words(pa.array([text for _, text in items], pa.string()),
                              ASCII_NON_ALNUM, fold_case=True)
    length = np.diff(first)
    names = [name for name, _ in items]
    out = []
    for w in sorted({min(width, int(n)) for n in length if n}):
        grams = hash_ngrams(words, w)
        at = whole_ngrams(first, w)
        row = np.searchsorted(first, at, "right") - 1
        keep = length[row] == w if w < width else length[row] >= w
        out.append(Windows(w, grams[at[keep]], row[keep], names))
    return out


def _matches(words: np.ndarray, first: np.ndarray, windows: Windows) -> Iterator[tuple[int, int, int, int]]:
    """(document, item, start, length) of the longest matches, starts counted over the slice."""
    at = whole_ngrams(first, windows.width)
    if not len(at) or not len(windows.keys):
        return
    grams = hash_ngrams(words, windows.width)
    low = np.uint64((1 << POSITION_BITS) - 1)
    for begin in range(0, len(at), 1 << POSITION_BITS):
        part = at[begin:begin + (1 << POSITION_BITS)]
        base = int(part[0])
        # The suffix array: fingerprint above, position below, so one plain sort orders it.
        suffixes = np.sort((grams[part] & ~low) | np.arange(len(part), dtype=np.uint64))
        left = np.searchsorted(suffixes, windows.keys & ~low, "left")
        right = np.searchsorted(suffixes, windows.keys | low, "right")
        count = right - left
        if not count.any():
            continue
        window = np.repeat(np.arange(len(count)), count)
        slot = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + left[window]
        place = part[(suffixes[slot] & low).astype(np.int64)]
        same = grams[place] == windows.keys[window]
        window, place = window[same], place[same]
        # Hits of following windows at following places are one longer match.
        doc = np.searchsorted(first, place, "right") - 1
        order = np.lexsort((place, place - window, windows.rows[window], doc))
        window, place, doc = window[order], place[order], doc[order]
        item = windows.rows[window]
        new = np.ones(len(place), bool)
        new[1:] = ((np.diff(place) != 1) | (np.diff(window) != 1) | (np.diff(doc) != 0)
                   | (np.diff(item) != 0))
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(new)) - 1
        for a, b in zip(heads.tolist(), tails.tolist()):
            yield int(doc[a]), int(item[a]), int(place[a]), int(place[b] - place[a]) + windows.width


def find_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                 items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Longest verbatim matches of benchmark passages in every document.

    Returns one row per input row, repeated ones included: ``doc_id``, ``n_words``, and
    ``matches`` of (item_id, first word, words).  Texts are compared as lower-cased words of
    letters and digits.  Null and empty texts have no words and no matches; an
    empty benchmark matches nothing.  Other columns of the inputs are ignored.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))

    def add_matches(rows: DataFrame, block: list[tuple[str, str | None]], last: bool) -> DataFrame:
        """The rows with the matches of one block beside those found before; the last block drops the text."""
        kept = ["doc_id"] if last else ["doc_id", "text"]
        shared = sc.broadcast(benchmark_windows(block, width))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
            for part in text_slices(batches, "text"):
                words, first = hash_words(part.column("text"), ASCII_NON_ALNUM, fold_case=True)
                found: list[list[dict]] = (part.column("matches").to_pylist() if "matches" in part.schema.names
                                           else [[] for _ in range(part.num_rows)])
                for windows in shared.value:
                    for doc, item, start, length in _matches(words, first, windows):
                        found[doc].append({"item_id": windows.items[item],
                                           "start": start - int(first[doc]), "length": length})
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, kept), pa.array(np.diff(first), pa.int64()), pa.array(found, kind)],
                    names=[*kept, "n_words", "matches"])

        return rows.mapInArrow(search, f"doc_id long, {FOUND}" if last else f"doc_id long, text string, {FOUND}")

    block: list[tuple[str, str | None]] = []
    for row in items.toLocalIterator():
        if len(block) == items_per_pass:
            rows = add_matches(rows, block, last=False)
            block = []
        block.append((row[0], row[1]))
    return add_matches(rows, block, last=True)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: words inside matches, matched items and the longest match."""
    for batch in batches:
        hit, items, digest, longest = [], [], [], []
        for matches in batch.column("matches").to_pylist():
            covered, end = 0, 0
            for m in sorted(matches or (), key=lambda m: m["start"]):
                covered += max(0, m["start"] + m["length"] - max(end, m["start"]))
                end = max(end, m["start"] + m["length"])
            names = sorted({m["item_id"] for m in matches or () if m["item_id"] is not None})
            hit.append(covered)
            items.append(len(names))
            digest.append(sha256(",".join(names).encode()).hexdigest())
            longest.append(max((m["length"] for m in matches or ()), default=0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(hit, pa.int64()),
             pa.array(items, pa.int64()), pa.array(digest, pa.string()), pa.array(longest, pa.int64())],
            names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "longest_match"])


def overlap_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document consists of benchmark passages.

    ``contaminated`` marks documents of which a twentieth or more of the words lie in
    benchmark windows.  ``items_sha256`` identifies the set of matched items.
    """
    report = find_matches(docs, benchmark).mapInArrow(
        _digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, longest_match long")
    return report.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that :func:`overlap_report` marks as contaminated.

    Every row is judged by its own text, also rows without a ``doc_id`` or that share one.
    """
    # Row numbers hold only for one reading of the input, so they are written with it.
    numbered, _ = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    report = overlap_report(numbered.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    bad = report.where("contaminated").select(F.col("doc_id").alias("_row"))
    return numbered.join(bad, "_row", "left_anti").select(docs.columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overlap report of ``documents`` with ``benchmark``."""
    return overlap_report(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
