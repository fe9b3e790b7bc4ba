"""Add up fixed-size tables of counters that every task fills for its share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .storage import text_batches


def summed_tables(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """``count`` turns one task's batches into named counter tables; the sums over all tasks.

    Tables of one name must have one length. They are added pairwise on the cluster, packed in
    as few bytes as their largest counter needs, so only the sums reach the driver.
    """

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, counts in count(batches).items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([len(counts)]), pa.array([_packed(counts)], pa.binary())], ["name", "n", "counts"])

    def add(x: tuple[int, bytes], y: tuple[int, bytes]) -> tuple[int, bytes]:
        return x[0], _packed(_unpacked(*x) + _unpacked(*y))

    parts = df.mapInArrow(tables, "name string, n long, counts binary")
    with text_batches(df.sparkSession):
        sums = parts.rdd.map(lambda r: (r["name"], (r["n"], bytes(r["counts"])))).reduceByKey(add).collect()
    return {name: _unpacked(*found) for name, found in sums}


def _packed(counts: np.ndarray) -> bytes:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def _unpacked(n: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{len(data) // n}").astype(np.int64)
