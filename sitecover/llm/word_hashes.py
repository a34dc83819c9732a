"""Hashes of the words of Arrow text columns, computed on the raw UTF-8 bytes.

The overlap operators compare texts word by word.  Hashing all words of a batch
with array arithmetic avoids creating a Python string per word.  Hashes are
64-bit polynomials (a word's value does not depend on where it stands), so equal
words always agree and different ones practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# everything in ASCII but digits and letters
ASCII_NON_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())

BASE = 0x9E3779B97F4A7C15
SEGMENT_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=8)
def _byte_tables(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    byte = np.arange(256)
    if fold_case:
        byte[65:91] += 32
    return in_word, mix(byte.astype(np.uint64) + np.uint64(1))


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers 0..n-1 of BASE and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text begins; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def hash_ranges(part: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range of bytes; equal bytes have equal hashes wherever they stand."""
    _, value_of = _byte_tables(b"", False)
    power, inverse = _powers_up_to(len(part))
    total = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(value_of[part] * power[:len(part)], out=total[1:])
    return mix((total[end] - total[begin]) * inverse[begin])


def hash_words(column: pa.Array, separators: bytes = WHITE_SPACE,
               fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the index of each text's first word.

    ``fold_case`` reads A-Z as a-z.  The second array has one more entry than there
    are texts.
    """
    data, at = text_bytes(column)
    in_word_of, value_of = _byte_tables(separators, fold_case)
    hashes, begins, low = [], [], 0
    while low < len(data):
        high = min(low + SEGMENT_BYTES, len(data))
        while high < len(data) and in_word_of[data[high]]:  # never cut a word
            stop = np.flatnonzero(~in_word_of[data[high:high + SEGMENT_BYTES]])
            high = high + int(stop[0]) if len(stop) else min(high + SEGMENT_BYTES, len(data))
        part = data[low:high]
        in_word = in_word_of[part]
        first, last = in_word.copy(), in_word.copy()
        first[1:] &= ~in_word[:-1]
        last[:-1] &= ~in_word[1:]
        cuts = at[np.searchsorted(at, low, "right"):np.searchsorted(at, high, "left")] - low
        first[cuts] = in_word[cuts]  # a text's end also ends a word
        last[cuts - 1] = in_word[cuts - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _powers_up_to(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value_of[part] * power[:len(part)], out=total[1:])
        hashes.append(mix((total[end] - total[begin]) * inverse[begin]))
        begins.append(begin + low)
        low = high
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), at)


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position; positions count over all texts."""
    count = max(0, len(words) - n + 1)
    grams = np.zeros(count, np.uint64)
    for k in range(n):
        grams *= np.uint64(BASE)
        grams += words[k:k + count]
    return mix(grams)


def whole_ngrams(first_word: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words follow in the same text."""
    end_of = np.repeat(first_word[1:], np.diff(first_word))
    return np.flatnonzero(np.arange(len(end_of)) + n <= end_of)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``most_bytes`` of text (one row at least)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, at = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + most_bytes, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high
