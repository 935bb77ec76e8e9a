"""Count-min sketches of 64-bit keys: counted by partition, merged by block, then broadcast.

A sketch has a fixed number of counters, so the broadcast does not grow with the data. It can
overestimate how often a key occurs, never underestimate it. With more keys than counters the
estimates rise; callers stay right and only have more candidates left to check.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.llm.words import mix

BLOCK_BITS = 16
FLUSH = 1 << 22
_COUNTS = "block int, cells binary, counts binary"


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    """Counter of each key in one row of the sketch, numbered over all rows."""
    return (mix(keys, row + 1) >> np.uint64(64 - bits)) + np.uint64(row << bits)


def _partial_counts(keys: np.ndarray, rows: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Counters that keys raise, packed by block, each count at most 255."""
    cells, counts = np.unique(np.concatenate([_cells(keys, row, bits) for row in range(rows)]), return_counts=True)
    counts = np.minimum(counts, 255).astype(np.uint8)
    blocks, first = np.unique(cells >> np.uint64(BLOCK_BITS), return_index=True)
    bounds = [*first.tolist(), len(cells)]
    low = (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint16)
    spans = list(zip(bounds, bounds[1:]))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(blocks.astype(np.int32)),
            pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        names=["block", "cells", "counts"],
    )


class CountMin(NamedTuple):
    """A merged sketch: whether a key occurs often enough, or about how often it occurs.

    Broadcast it as a plain tuple: executors then need not have this module to read it.
    """

    table: np.ndarray
    rows: int
    bits: int

    def reached(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was counted `at_least` times, and for a few others."""
        found = np.ones(len(keys), bool)
        for row in range(self.rows):
            cell = _cells(keys, row, self.bits)
            found &= (self.table[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """An upper estimate of each key's count."""
        return np.minimum.reduce([self.table[_cells(keys, row, self.bits)] for row in range(self.rows)])


def count_keys(
    data: DataFrame,
    keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    bits: int,
    rows: int = 2,
    at_least: int | None = 2,
) -> CountMin:
    """Count the keys that `keys_of` finds in each batch, in `rows` rows of 2**bits counters.

    `at_least` keeps one bit for each counter, set from that count on, instead of 32.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                waiting.append(keys)
                size += len(keys)
                if size >= FLUSH:
                    yield from _partial_counts(np.concatenate(waiting), rows, bits)
                    waiting, size = [], 0
        if size:
            yield from _partial_counts(np.concatenate(waiting), rows, bits)

    def merge(parts: pa.Table) -> pa.Table:
        total = np.zeros(1 << BLOCK_BITS, np.uint32)
        for cells, counts in zip(parts["cells"].to_pylist(), parts["counts"].to_pylist()):
            total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint8)
        kept = np.packbits(total >= at_least, bitorder="little") if at_least else total
        return pa.table({"block": parts["block"][:1], "kept": pa.array([zlib.compress(kept.tobytes(), 1)], pa.binary())})

    merged = data.mapInArrow(count, _COUNTS).groupBy("block").applyInArrow(merge, "block int, kept binary")
    size = (rows << bits) // 8 if at_least else rows << bits
    table = np.zeros(size, np.uint8 if at_least else np.uint32)
    step = (1 << BLOCK_BITS) // 8 if at_least else 1 << BLOCK_BITS
    for block, kept in merged.collect():  # as many rows as blocks, whatever the data
        table[block * step : (block + 1) * step] = np.frombuffer(zlib.decompress(kept), table.dtype)
    return CountMin(table, rows, bits)
