"""Counts of hashes in a table of fixed size, gathered over all partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELLS_A_ROW = 1 << 16


def hashed_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, present: bool = False) -> np.ndarray:
    """How many hashes fell into each of 2**bits cells, each hash into that of its lowest bits.

    A cell counts every hash that shares it, so it bounds the count of one hash from
    above.  With `present`, cells only say 0 or 1, in a byte each.  Tasks send their tables in
    pieces that are added up one after another; memory, the rows of a task and what reaches the
    driver depend on `bits` alone.
    """
    size = 1 << bits
    width = min(size, CELLS_A_ROW)
    kind = np.uint8 if present else np.int64
    schema = "piece int, counts binary"

    def read(data) -> np.ndarray:
        return np.frombuffer(data, {1: "u1", 4: "<i4", 8: "<i8"}[len(data) // width])

    def rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for piece in range(size // width):
            part = total[piece * width:(piece + 1) * width]
            if part.any():
                sent = part if present else part.astype("<i8" if part.max() >= 1 << 31 else "<i4")
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "counts": [sent.tobytes()]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for found in hashes(batch):
                cells = (found & np.uint64(size - 1)).astype(np.int64)
                if present:
                    total[cells] = 1
                else:
                    np.add.at(total, cells, 1)
        yield from rows(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for piece, counts in zip(batch["piece"].to_pylist(), batch["counts"], strict=True):
                own = total[piece * width:(piece + 1) * width]
                own[:] = np.maximum(own, read(counts.as_buffer().to_pybytes())) if present else own + read(counts.as_buffer().to_pybytes())
        yield from rows(total)

    total = np.zeros(size, kind)
    for piece, counts in df.mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema).toLocalIterator():
        total[piece * width:(piece + 1) * width] = read(counts)
    return total
