"""Find and remove passages that occur more than once in the corpus.

A sparse suffix array holds only suffixes that begin at minimisers: positions whose
sequence of ``ANCHOR_WORDS`` words has the least hash among its neighbours.  The
choice depends on the words alone, so any two equal passages of ``least`` words have
a common minimiser.  Spark sorts the suffixes by their anchor; equal neighbours are
then extended to the left and right over the words stored around each suffix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecover.llm.word_hashes import WHITE_SPACE, hash_ngrams, hash_words, mix, text_slices, whole_ngrams
from sitecover.session import materialize

LEAST_WORDS = 50
WORD = re.compile(r"[^\x20\x09-\x0D]+")

SUFFIXES = "anchor long, row_id long, copy long, start long, before int, after int, around binary, first_row long"
SETTLED = -1  # as ``before``: a repeat that is already found, with its length as ``after``
REPEATS = "row_id long, copy long, start long, stop long, first_row long"


def minimisers(words: np.ndarray, first: np.ndarray, anchor: int, span: int) -> np.ndarray:
    """Positions of the least anchor hash among any ``span`` following ones of a text.

    Texts with fewer anchors than ``span`` are too short to hold a passage and have none.
    """
    grams = hash_ngrams(words, anchor)
    if len(grams) < span:
        return np.empty(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(grams, span)
    least = np.empty(len(view), np.int64)
    for low in range(0, len(view), 1 << 16):
        part = view[low:low + (1 << 16)]
        least[low:low + len(part)] = part.argmin(axis=1) + np.arange(low, low + len(part))
    return np.unique(least[whole_ngrams(first, anchor + span - 1)])


def _compare(reach: int, anchors, rows, before, after, around):
    """Per suffix: least and most extension to the left within repeats, first row, is a first.

    Suffixes come sorted by row, copy and start within their anchor.  For every possible
    extension to the left, the passages of full length are compared.
    """
    n = len(anchors)
    low, high = np.full(n, reach + 1), np.full(n, -1)
    first_row, is_first = rows.copy(), np.zeros(n, bool)
    factor = np.uint64(0x9E3779B97F4A7C15)
    right = [mix(anchors)]
    for k in range(reach):
        right.append(mix(right[-1] * factor + around[:, reach + k]))
    left = np.zeros(n, np.uint64)
    for k in range(reach + 1):
        if k:
            left = mix(left * factor + around[:, k - 1] + np.uint64(1))
        fits = np.flatnonzero((before >= k) & (after >= reach - k))
        key = mix(left + right[reach - k][...] * np.uint64(3) + np.uint64(k))[fits]
        _, head, back = np.unique(key, return_index=True, return_inverse=True)
        head = fits[head[back]]
        again = head != fits
        is_first[fits[~again]] = True
        hit = fits[again]
        low[hit] = np.minimum(low[hit], k)
        high[hit] = k
        first_row[hit] = np.minimum(first_row[hit], rows[head[again]])
    return low, high, first_row, is_first


def _batch(anchors, rows, copies, starts, before, after, around, first_row: pa.Array) -> pa.RecordBatch:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(around.shape[1] * 2)
    blob = pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(around).tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors.view(np.int64)), pa.array(rows, pa.int64()), pa.array(copies, pa.int64()),
         pa.array(starts, pa.int64()), pa.array(before, pa.int32()), pa.array(after, pa.int32()), blob, first_row],
        names=["anchor", "row_id", "copy", "start", "before", "after", "around", "first_row"])


def _settle(reach: int, anchors, rows, copies, starts, before, after, around):
    """Suffixes whose every passage occurs earlier in the same slice of the corpus, and their repeats.

    Returns ``(settled, low, high, first_row)``.  Only first occurrences have to meet the
    rest of the corpus, so a passage that fills much of it is thinned out before the shuffle.
    """
    order = np.lexsort((starts, copies, rows, anchors))
    same = anchors[order][1:] == anchors[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    low, high, first_row, is_first = _compare(
        reach, anchors[order], rows[order], before[order], after[order], around[order].astype(np.uint64))
    done = (high >= 0) & ~is_first
    return order[done], low[done], high[done], first_row[done]


def _suffixes(least: int, anchor: int):
    reach = least - anchor

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, first = hash_words(part.column("text"), WHITE_SPACE)
            at = minimisers(words, first, anchor, reach + 1)
            if not len(at):
                continue
            row = np.searchsorted(first, at, "right") - 1
            codes = np.pad((words >> np.uint64(48)).astype("<u2"), reach)
            # words before the anchor, nearest first, then words after it
            offsets = np.concatenate([-np.arange(1, reach + 1), anchor + np.arange(reach)])
            around = codes[at[:, None] + offsets[None, :] + reach]
            anchors = hash_ngrams(words, anchor)[at]
            rows, copies = (part.column(c).to_numpy(zero_copy_only=False)[row] for c in ("row_id", "copy"))
            starts = at - first[row]
            before, after = np.minimum(starts, reach), np.minimum(first[row + 1] - at - anchor, reach)
            settled, low, high, first_row = _settle(
                reach, anchors, rows, copies, starts, before, after, around)
            if len(settled):  # dealt by place, not by anchor
                begin = starts[settled] - high
                yield _batch(mix(rows[settled].astype(np.uint64) + mix(begin.astype(np.uint64))), rows[settled],
                             copies[settled], begin, np.full(len(settled), SETTLED), high - low + least,
                             np.empty((len(settled), 0), "<u2"), pa.array(first_row, pa.int64()))
            left = np.ones(len(at), bool)
            left[settled] = False
            yield _batch(anchors[left], rows[left], copies[left], starts[left], before[left], after[left],
                         around[left], pa.nulls(int(left.sum()), pa.int64()))
    return build


def _extend(least: int, anchor: int):
    """Repeated passages around suffixes that arrive sorted by anchor, row, copy and start.

    All but the first occurrence of a passage are repeats.  Rows of an anchor that continues in the
    next batch are carried over only if they hold a first occurrence, so a passage
    shared by any number of documents needs the memory of its distinct surroundings.
    """
    reach = least - anchor

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            settled = pc.equal(batch.column("before"), SETTLED)
            found = batch.filter(settled)
            if found.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [found.column("row_id"), found.column("copy"), found.column("start"),
                     pc.add(found.column("start"), found.column("after").cast(pa.int64())),
                     found.column("first_row")], names=["row_id", "copy", "start", "stop", "first_row"])
            batch = batch.filter(pc.invert(settled))
            if not batch.num_rows:
                continue
            columns = [batch.column(c).to_numpy(zero_copy_only=False)
                       for c in ("anchor", "row_id", "copy", "start", "before", "after")]
            _, offsets, data = batch.column("around").buffers()
            ends = np.frombuffer(offsets, np.int32)[batch.column("around").offset:][:batch.num_rows + 1]
            around = np.frombuffer(data, "<u2", (ends[-1] - ends[0]) // 2, int(ends[0]))
            columns.append(around.reshape(batch.num_rows, -1))
            old = 0
            if carried is not None and carried[0][0] == columns[0][0]:
                old = len(carried[0])
                columns = [np.concatenate(pair) for pair in zip(carried, columns)]
            anchors = columns[0]
            same = anchors[1:] == anchors[:-1]
            shared = np.append(same, False) | np.append(False, same)
            shared[anchors == anchors[-1]] = True  # may continue in the next batch
            picked = np.flatnonzero(shared)
            anchors, rows, copies, starts, before, after, around = (c[picked] for c in columns)
            low, high, first_row, is_first = _compare(
                reach, anchors.view(np.uint64), rows, before, after, around.astype(np.uint64))
            found = np.flatnonzero((high >= 0) & (picked >= old))
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[found]), pa.array(copies[found]), pa.array(starts[found] - high[found]),
                     pa.array(starts[found] - low[found] + least), pa.array(first_row[found])],
                    names=["row_id", "copy", "start", "stop", "first_row"])
            last = (anchors == anchors[-1]) & is_first
            carried = ([c[last] for c in (anchors, rows, copies, starts, before, after, around)]
                       if last.any() else None)
    return extend


def repeated_spans(rows: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``least`` words or more that occur earlier in the corpus.

    ``rows`` has ``row_id`` (its order decides which occurrence is first), ``copy`` (tells
    rows with the same ``row_id`` apart, and orders them) and ``text``.  Returns disjoint spans
    ``(row_id, copy, start, stop, first_row)`` in words; ``first_row`` is the ``row_id`` of
    an earlier occurrence.
    """
    anchor = least // 2
    found = (rows.select("row_id", "copy", F.col("text").cast("string").alias("text"))
             .mapInArrow(_suffixes(least, anchor), SUFFIXES)
             .repartition("anchor").sortWithinPartitions("anchor", "row_id", "copy", "start")
             .mapInArrow(_extend(least, anchor), REPEATS))
    # Overlapping finds of a text are one span.
    in_text = Window.partitionBy("row_id", "copy").orderBy("start", "stop")
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("new").over(in_text))
            .groupBy("row_id", "copy", "span")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first_row").alias("first_row"))
            .drop("span"))


def find_repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """One row per repeated passage: ``doc_id``, ``start_word``, ``n_words``, ``first_doc_id``.

    ``first_doc_id`` holds an earlier occurrence, by order of ``doc_id``.  A passage
    repeated inside one document names that document.  Words are what stands between
    white space.  Null and short texts have no passages.  Rows that share a ``doc_id``
    are searched each on its own, and may repeat each other; rows with a null id are left out.
    """
    return _numbered_spans(docs.withColumn("_row", F.monotonically_increasing_id()), least).select(
        F.col("row_id").alias("doc_id"), F.col("start").alias("start_word"),
        (F.col("stop") - F.col("start")).alias("n_words"), F.col("first_row").alias("first_doc_id"))


def _numbered_spans(docs: DataFrame, least: int) -> DataFrame:
    """Repeated spans of documents with a row number ``_row``, which becomes ``copy``."""
    return repeated_spans(docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("row_id"), F.col("_row").alias("copy"), "text"), least)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and the white space after them."""
    begin = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, stop in sorted(spans):
        kept.append(text[at:begin[start]])
        at = begin[stop]
    return "".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The documents without repeated passages; each passage's first occurrence stays.

    Documents of which no word is left are dropped; others keep all columns, with
    ``n_chars``, where present, counted again.  Rows with a null ``doc_id`` are unchanged.
    Rows that share a ``doc_id`` are cut each by its own passages, so of equal rows one stays.
    """
    # Row numbers hold only for one reading of the input, so they are written with it.
    numbered, _ = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    spans = _numbered_spans(numbered, least).groupBy(F.col("copy").alias("_row")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_spans"))
    spans, _ = materialize(spans, "repeats")

    @F.pandas_udf("string")
    def cut(texts, found):
        import pandas as pd
        return pd.Series([text if text is None or spans is None else
                          cut_words(text, [(s["start"], s["stop"]) for s in spans])
                          for text, spans in zip(texts, found)], dtype=object)

    joined = numbered.join(spans, "_row", "left")
    changed = F.col("_spans").isNotNull()
    out = joined.withColumn("text", F.when(changed, cut("text", "_spans")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return out.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` repeat."""
    return find_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
