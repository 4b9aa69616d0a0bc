"""A pair of Bloom filters that tell which keys of a table may occur more than once.

One filter holds the keys seen at least once, the other those seen at least twice. Every task fills its own pair;
two pairs merge into one, where a key that each has seen once counts as seen twice. The filters never miss a
repeated key. Their size is fixed: a corpus too large for them only yields more false suspects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sluice.llm.worker import small_batches

FILTER_BITS = 1 << 27
SEGMENT_BYTES = 1 << 13
PENDING = 1 << 19


class SeenFilters:
    def __init__(self, bits: int = FILTER_BITS):
        self.mask = np.uint64(bits - 1)
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def _places(self, keys: np.ndarray):
        for shift in (0, 32):
            bit = keys >> np.uint64(shift) & self.mask
            yield (bit >> np.uint64(3)).astype(np.int64), np.left_shift(1, (bit & np.uint64(7)).astype(np.uint8), dtype=np.uint8)

    def holds(self, table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for byte, bit in self._places(keys):
            found &= (table[byte] & bit) != 0
        return found

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        again = keys[(counts > 1) | self.holds(self.once, keys)]
        for table, new in ((self.once, keys), (self.twice, again)):
            for byte, bit in self._places(new):
                np.bitwise_or.at(table, byte, bit)


def repeated_keys(table: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = FILTER_BITS) -> bytes:
    """The filter of keys that occur at least twice in ``table``, to be asked with ``may_repeat``.

    ``keys_of`` yields arrays of 64-bit keys from a record batch. Few long tasks fill the filters, twice as many
    as there are cores, so that what is merged stays small beside the data; the result has a fixed size.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, pending, held = SeenFilters(bits), [], 0
        for batch in small_batches(batches):
            for keys in keys_of(batch):
                pending.append(keys)
                held += len(keys)
                if held >= PENDING:
                    filters.add(np.concatenate(pending))
                    pending, held = [], 0
        if pending:
            filters.add(np.concatenate(pending))
        once, twice = (x.reshape(-1, min(SEGMENT_BYTES, bits // 8)) for x in (filters.once, filters.twice))
        for begin in range(0, len(once), 256):
            used = begin + np.flatnonzero(once[begin : begin + 256].any(axis=1))
            yield pa.record_batch(
                [pa.array(used, pa.int32()), pa.array([once[i].tobytes() for i in used], pa.binary()), pa.array([twice[i].tobytes() for i in used], pa.binary())],
                ["segment", "once", "twice"],
            )

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once = twice = np.zeros(len(rows["once"].iloc[0]), np.uint8)
        for a, b in zip(rows["once"], rows["twice"]):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            once, twice = once | a, twice | b | (once & a)
        return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "twice": [twice.tobytes()]})

    tasks = 2 * table.sparkSession.sparkContext.defaultParallelism
    parts = table.coalesce(tasks).mapInArrow(fill, "segment int, once binary, twice binary")
    merged = parts.groupBy("segment").applyInPandas(merge, "segment int, twice binary")
    size = min(SEGMENT_BYTES, bits // 8)
    result = bytearray(bits // 8)
    for row in merged.toLocalIterator():
        result[row.segment * size : row.segment * size + size] = row.twice
    return bytes(result)


def may_repeat(twice: bytes, keys: np.ndarray) -> np.ndarray:
    """For each 64-bit key: False if it certainly occurs only once."""
    table = np.frombuffer(twice, np.uint8)
    found = np.ones(len(keys), bool)
    for shift in (0, 32):
        bit = keys >> np.uint64(shift) & np.uint64(8 * len(table) - 1)
        found &= table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
    return found
