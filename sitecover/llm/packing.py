"""Pack tokenised documents into training sequences of one length.

Online sum-of-squares packing: a level array counts the open windows by fill.  Each
document goes to the fill level that makes the sum of the squared counts smallest, so
no fill level piles up and windows close exactly full.  Every task packs its own
documents; what is open at its end is cut to fill windows, and the last rest becomes
sequences whose lengths are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.llm.word_hashes import hash_ranges, text_bytes, text_slices

WINDOW_TOKENS = 4096
# More open windows than this are filled up by cutting their documents.
MOST_OPEN = 4096
KEPT_WORDS = 2_000_000  # per Python process, about 80 MB
PART_BYTES = 1 << 20  # of text whose words are looked up together
MARK = "\x01"  # stands between words that are tokenised together; a token of its own
# Punctuation that may close a word; special tokens such as <|end|> end with none of it.
CLOSING = "".join(set(string.punctuation) - set("<|>"))

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

# ((doc_id, tokens of the document), start, ids as little-endian 32-bit numbers)
Piece = tuple[tuple[int | None, int], int, bytes]


class Packer:
    """Open windows by fill level; full ones are handed to ``close``."""

    def __init__(self, size: int, close):
        self.size, self.close = size, close
        self.count = np.zeros(size + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.open = 0

    def add(self, row: tuple[int | None, int], ids: bytes) -> None:
        whole = len(ids) // 4 // self.size * self.size
        for start in range(0, whole, self.size):
            self.close([(row, start, ids[4 * start:4 * (start + self.size)])])
        if 4 * whole < len(ids):
            self._place((row, whole, ids[4 * whole:]))

    def _place(self, piece: Piece) -> None:
        n = len(piece[2]) // 4
        # Change of the sum of squares if the piece goes on top of each fill level; 0 is a new window.
        change = 2 * (self.count[n:] - self.count[:self.size + 1 - n]) + 2
        change[0] = 2 * self.count[n] + 1
        change[-1] -= 1
        change[1:][self.count[1:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        window = self.windows[level].pop() if level else []
        self.count[level] -= level > 0
        self.open += level == 0
        window.append(piece)
        if level + n == self.size:
            self.open -= 1
            self.close(window)
        else:
            self.windows[level + n].append(window)
            self.count[level + n] += 1
            if self.open > MOST_OPEN:
                self._place_rest(self._refill())

    def _refill(self) -> list[Piece]:
        """Fill windows with the pieces of all open ones, cut where a window ends; the rest."""
        rest: list[Piece] = []
        filled = 0
        for level in range(self.size - 1, 0, -1):
            for window in self.windows[level]:
                for row, start, ids in window:
                    while ids:
                        part = ids[:4 * (self.size - filled)]
                        rest.append((row, start, part))
                        filled, start, ids = filled + len(part) // 4, start + len(part) // 4, ids[len(part):]
                        if filled == self.size:
                            self.close(rest)
                            rest, filled = [], 0
            self.windows[level] = []
        self.count[:] = 0
        self.open = 0
        return rest

    def _place_rest(self, rest: list[Piece]) -> None:
        if rest:
            level = sum(len(ids) for _, _, ids in rest) // 4
            self.windows[level].append(rest)
            self.count[level], self.open = 1, 1

    def finish(self) -> None:
        """Close everything: full windows, then lengths that are powers of two."""
        rest = self._refill()
        left = sum(len(ids) for _, _, ids in rest) // 4
        while rest:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                row, start, ids = rest.pop(0)
                part = ids[:4 * room]
                window.append((row, start, part))
                room -= len(part) // 4
                if len(part) < len(ids):
                    rest.insert(0, (row, start + len(part) // 4, ids[len(part):]))
            self.close(window)


def _of(characters: str) -> np.ndarray:
    """Which byte values are among the ASCII ``characters``."""
    return np.isin(np.arange(256), list(characters.encode()))


def word_ranges(part: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some texts, end to end in ``part``, begin and end.

    Words stand between spaces and line breaks.  Punctuation that closes a word after an
    ASCII letter or digit is a word of its own.  ``starts`` are the beginnings of texts.
    """
    inside, closing = ~_of(" \n")[part], _of(CLOSING)[part]
    place = np.where(closing, len(part), np.arange(len(part)))
    after = np.minimum.accumulate(place[::-1])[::-1]  # next byte that isn't closing punctuation
    closes = closing & np.append(~inside, True)[after]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (closes[1:] & _of(string.ascii_letters + string.digits)[part[:-1]])
    first[starts] = inside[starts]
    last = inside & np.append(~inside[1:] | first[1:], True)
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class WordEncoder:
    """Token ids of texts, with ids kept per word.

    For tokenizers that drop white space and split letters and digits from punctuation.
    Invented and rare words are common, so words not met before go to the tokenizer as one
    marked text.  Known words are kept as sorted hashes beside one array of ids, which takes
    some 40 bytes a word.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end = np.array([end_id], "<u4").tobytes()
        self.mark, = self._ids(MARK)
        self.forget()

    def forget(self) -> None:
        self.words = np.empty(0, np.uint64)  # hashes in order
        self.start = np.empty(0, np.int64)  # of each word's ids
        self.length = np.empty(0, np.int64)
        self.used = np.empty(0, bool)  # since words were last dropped
        self.ids = np.empty(0, "<u4")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, end to end, and how many each has."""
        ids, lengths = [], []
        for marked, group in groupby(words, lambda word: MARK in word):
            group = list(group)
            if marked:
                found = [self._ids(word) for word in group]
                ids += found
                lengths.append([len(own) for own in found])
                continue
            for low in range(0, len(group), 1000):
                own = self._ids(f" {MARK} ".join(group[low:low + 1000]))
                marks = np.flatnonzero(own == self.mark)
                ids.append(np.delete(own, marks))
                lengths.append(np.diff(marks, prepend=-1, append=len(own)) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    def _drop_unused(self) -> None:
        """Keep only words met again since the last time."""
        kept = np.flatnonzero(self.used)
        if len(kept) > KEPT_WORDS // 2:
            self.forget()
            return
        self.ids = self.ids[_ragged(self.start[kept], self.length[kept])]
        self.words, self.length = self.words[kept], self.length[kept]
        self.start = np.cumsum(self.length) - self.length
        self.used = np.zeros(len(kept), bool)

    def _find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the hashes stand or belong among the known ones, and which are known."""
        at = np.searchsorted(self.words, words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        return at, known

    def _encode_part(self, part: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, the number of each word's ids, and where each word begins."""
        begin, end = word_ranges(part, starts)
        words, sample, word = np.unique(hash_ranges(part, begin, end), return_index=True, return_inverse=True)
        if len(self.words) + len(words) > KEPT_WORDS:
            self._drop_unused()
        at, known = self._find(words)
        self.used[at[known]] = True
        if not known.all():
            new = sample[~known]
            ids, length = self._tokenize([part[a:b].tobytes().decode() for a, b in zip(begin[new], end[new])])
            place = at[~known]
            self.words = np.insert(self.words, place, words[~known])
            self.start = np.insert(self.start, place, len(self.ids) + np.cumsum(length) - length)
            self.length = np.insert(self.length, place, length)
            self.used = np.insert(self.used, place, False)
            self.ids = np.concatenate([self.ids, ids])
            at, _ = self._find(words)
        length = self.length[at][word]
        return self.ids[_ragged(self.start[at][word], length)], length, begin

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text and the end id, as little-endian 32-bit numbers; null reads as empty."""
        data, at = text_bytes(texts)
        ids, before, low, total = [], np.zeros(len(at), np.int64), 0, 0
        separator = _of(" \n")
        while low < len(data):
            high = min(low + PART_BYTES, len(data))
            while high < len(data) and not separator[data[high]]:  # never cut a word
                stop = np.flatnonzero(separator[data[high:high + PART_BYTES]])
                high = high + int(stop[0]) if len(stop) else min(high + PART_BYTES, len(data))
            inner = slice(*np.searchsorted(at, [low, high]))
            found, length, begin = self._encode_part(data[low:high], at[inner] - low)
            before[inner] = total + np.append(0, np.cumsum(length))[np.searchsorted(begin, at[inner] - low)]
            ids.append(found)
            total += len(found)
            low = high
        before[at == len(data)] = total
        joined = np.concatenate(ids).tobytes() if ids else b""
        return [joined[4 * a:4 * b] + self.end for a, b in zip(before[:-1].tolist(), before[1:].tolist())]


def _ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    end = np.cumsum(length)
    return np.repeat(start - end + length, length) + np.arange(end[-1] if len(end) else 0)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The encoder of this Python process, so that tasks run one after another share its words."""
    return WordEncoder(tokenizer_file, end_id)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int,
                   window: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of every document, placed in sequences of at most ``window`` tokens.

    Each document is its token ids and ``end_id``; a null or empty text is ``end_id``
    alone.  Per piece: ``start`` in its document, ``length``, ``doc_tokens``, its
    ``sequence_id`` and ``offset`` there, and ``ids`` (little-endian 32-bit numbers).
    All sequences are full or as long as a power of two.  The tokenizer must treat white
    space as a separator only and split letters from punctuation; its file must be readable
    on the executors.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, end_id)
        next_id = TaskContext.get().partitionId() << 36
        done: list[tuple] = []

        def close(pieces: list[Piece]) -> None:
            nonlocal next_id
            offset = 0
            for row, start, ids in pieces:
                name, total = row
                done.append((name, start, len(ids) // 4, total, next_id, offset, ids))
                offset += len(ids) // 4
            next_id += 1

        packer = Packer(window, close)

        def emit() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 7
            done.clear()
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for part in text_slices(batches, "text", PART_BYTES):
            for name, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
                packer.add((name, len(ids) // 4), ids)
            yield emit()
        packer.finish()
        yield emit()

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(pack, PIECES))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of ``documents`` lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
