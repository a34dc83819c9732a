"""Embedding vectors as whole numbers, so that sums and distances are exact in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEPS = 64  # per unit of a component
# Components beyond this would not leave room for exact squared distances in 64 bits.
LARGEST = 1 << 27


def whole_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors, and ``floor(STEPS * component)`` of each.

    Usable: ``length`` components, none null, not finite or of a size beyond ``LARGEST`` steps.
    """
    column = column.cast(pa.large_list(pa.float64()))
    at = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == length)
    flat = column.take(pa.array(at, pa.int64())).flatten().to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(flat.reshape(len(at), length) * STEPS)
        fine = (np.abs(scaled) <= LARGEST).all(axis=1)  # false for NaN, which nulls become
    return at[fine], scaled[fine].astype(np.int64)


def vector_slices(batches: Iterator[pa.RecordBatch], length: int,
                  rows: int = 4096) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number components of the usable vectors, some thousand at a time."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            part = batch.slice(low, rows)
            at, vectors = whole_vectors(part.column("embedding"), length)
            if len(at):
                yield part.column("vec_id").take(pa.array(at, pa.int64())), vectors
