"""Hashes of runs of bytes or words, and how often they occur in a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
COUNTERS = 1 << 20  # hashes are counted in so many counters, at any size of the corpus
SLICE = 1 << 14  # counters that are summed together


@lru_cache(2)
def powers(size: int, factor: int) -> np.ndarray:
    steps = np.full(size, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


class RunHashes:
    """Hashes of any runs of some bytes, from sums over their beginnings."""

    def __init__(self, codes: np.ndarray):
        self.size = 1 << max(16, len(codes).bit_length())
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * powers(self.size, FACTOR)[:len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * powers(self.size, INVERSE)[start])


def counter_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def count_hashes(docs: DataFrame, text: str, hashes: Callable[[list[bytes | None]], Iterator[np.ndarray]]) -> np.ndarray:
    """How often the hashes of each counter occur in all texts."""
    def slices(numbers, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array([c.astype("<i8").tobytes() for c in counts], pa.binary())],
            names=["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                for found in hashes(batch.column(0).slice(i, 500).cast(pa.binary()).to_pylist()):
                    np.add.at(total, counter_of(found), 1)
        yield slices(range(COUNTERS // SLICE), total.reshape(-1, SLICE))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, c in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(c, "<i8")
        if sums:
            yield slices(list(sums), sums.values())

    schema = "slice int, counts binary"
    parts = docs.select(docs[text].cast("string").alias("text")).mapInArrow(count, schema)
    total = np.zeros((COUNTERS // SLICE, SLICE), np.int64)
    for row in parts.repartition("slice").mapInArrow(add, schema).collect():
        total[row["slice"]] = np.frombuffer(row["counts"], "<i8")
    return total.ravel()


def hash_bits(hashes: DataFrame, name: str, bits: int) -> np.ndarray:
    """A map, of fixed size, of the lowest ``bits`` bits of the hashes in a column; see ``in_bits``."""
    place = F.col(name).bitwiseAND((1 << bits) - 1) + 1  # Spark's bitmaps count from one
    found = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((max(1, (1 << bits) // 32768), 4096), np.uint8)
    for row in found.collect():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def in_bits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those that made ``bits``: all of them, and some others."""
    place = hashes & (8 * len(bits) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
