"""Count the tokens of a byte-pair model with array arithmetic.

Distinct pre-tokens of a batch are held as one ragged array of symbols.  In each
round every pre-token applies its own lowest-rank pair, all at the same time, until
none can merge; the symbols that survive are the tokens.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_MERGE = np.int64(1 << 30)
CACHED_WORDS = 1_000_000
# Longer pre-tokens merge one by one from a heap, whose work grows in proportion to them.
LONGEST_ARRAY = 512


class PairModel:
    """Merge ranks of a sentencepiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as spm

        proto = spm.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        kinds = spm.ModelProto.SentencePiece
        own = proto.normalizer_spec
        if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
                or own.precompiled_charsmap or own.remove_extra_whitespaces or not own.add_dummy_prefix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)):
            raise ValueError(f"{model_file}: only plain BPE models with byte fallback can be counted")
        pieces = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.id = {piece: i for i, piece in enumerate(pieces)}
        _, rank = np.unique(-np.array(list(pieces.values()), np.float32), return_inverse=True)
        pairs = {}
        for piece, i in self.id.items():
            for cut in range(1, len(piece)):
                a, b = self.id.get(piece[:cut]), self.id.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * len(pieces) + b] = i
        self.size = len(pieces)
        self.pairs = pairs
        self.rank = rank.astype(np.int64)
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, and the symbol it merges to."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        merged = self.merged[at]
        return np.where(self.keys[at] == key, self.rank[merged], NO_MERGE), merged

    def count(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token (without empty ones)."""
        ids = self.id
        symbols = [[ids.get(c, -1) for c in word] for word in words]
        # A character outside the vocabulary becomes one token per UTF-8 byte.
        extra = [sum(len(c.encode()) - 1 for c, s in zip(word, own) if s < 0) if -1 in own else 0
                 for word, own in zip(words, symbols)]
        total = np.array([len(own) for own in symbols], np.int64)
        short = [i for i, own in enumerate(symbols) if len(own) <= LONGEST_ARRAY]
        for i, own in enumerate(symbols):
            if len(own) > LONGEST_ARRAY:
                total[i] = self._merge_one_by_one(own)
        if short:
            self._merge_together([symbols[i] for i in short], np.array(short), total)
        return (total + np.array(extra, np.int64)).tolist()

    def _merge_together(self, symbols: list[list[int]], name: np.ndarray, total: np.ndarray) -> None:
        length = np.array([len(own) for own in symbols], np.int64)
        flat = np.fromiter((s for own in symbols for s in own), np.int64, int(length.sum()))
        begin = np.cumsum(length) - length
        rank, merged = self._look_up(flat, np.append(flat[1:], -1))
        rank[begin + length - 1] = NO_MERGE
        while len(begin):
            place = np.arange(len(flat))
            best = np.minimum.reduceat((rank << 32) | place, begin)  # leftmost of the lowest rank
            active = (best >> 32) < NO_MERGE
            at = (best & 0xFFFFFFFF)[active]
            total[name[active]] -= 1
            flat[at] = merged[at]
            keep = np.repeat(active, length)
            keep[at + 1] = False
            last = (begin + length - 1)[active]
            at_end = at + 1 == last
            new = np.cumsum(keep) - 1
            flat, rank, merged = flat[keep], rank[keep], merged[keep]
            length = length[active] - 1
            begin, name = np.cumsum(length) - length, name[active]
            at = new[at]
            has_next = at[~at_end]
            rank[has_next], merged[has_next] = self._look_up(flat[has_next], flat[has_next + 1])
            rank[at[at_end]] = NO_MERGE
            has_previous = at[at > begin]
            rank[has_previous - 1], merged[has_previous - 1] = self._look_up(
                flat[has_previous - 1], flat[has_previous])

    def _merge_one_by_one(self, symbols: list[int]) -> int:
        symbols = symbols.copy()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(symbols) and symbols[i] >= 0 and symbols[j] >= 0:
                merged = self.pairs.get(symbols[i] * self.size + symbols[j])
                if merged is not None:
                    heapq.heappush(heap, (int(self.rank[merged]), i, symbols[i], symbols[j]))

        for i in range(len(symbols) - 1):
            offer(i)
        left = len(symbols)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j] = self.pairs[a * self.size + b], -2
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            left -= 1
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return left


@lru_cache(maxsize=2)
def load_model(model_file: str) -> PairModel:
    return PairModel(model_file)


def pre_tokens(text: str) -> list[str]:
    """Parts of the text that no merge crosses."""
    if "  " not in text and SPACE not in text and text[:1] != " " and text[-1:] != " ":
        return [SPACE + word for word in text.split(" ")] if text else []
    return PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Counts equal those of the model's own library without begin or end tokens.  A null
    text counts as empty: no bytes, no tokens.  ``model_file`` must be readable on the
    executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = load_model(model_file), {}
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                texts = [text or "" for text in part.column("text").to_pylist()]
                words = [pre_tokens(text) for text in texts]
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = list(set().union(*words).difference(known))
                for at in range(0, len(new), 50_000):
                    some = new[at:at + 50_000]
                    known.update(zip(some, model.count(some)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array([sum(map(known.__getitem__, own)) for own in words], pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of ``documents``, and which exceed a context of 4096 tokens."""
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
