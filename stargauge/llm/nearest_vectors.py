"""Approximate nearest neighbours by cross-polytope hashing.

Fast pseudo-rotations (random signs, then a Hadamard transform, three times) turn each unit
vector; the signed axis it lies closest to is its bucket. Every table has its own rotation.
Buckets are kept apart by ranges of length: among vectors of about one length, the largest
inner product belongs to the smallest angle. Queries look into the buckets of several nearest
axes per table and range, and what they find there is ranked by its exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import saved, table
from .words import mix

BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024
RANGES = 1 << 13  # more than the powers of the square root of two that a double can hold


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Normalised Walsh-Hadamard transform of every row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def length_range(vectors: np.ndarray) -> np.ndarray:
    """The power of the square root of two nearest to each vector's length, counted from the least."""
    largest = np.abs(vectors).max(axis=1)
    rest = np.linalg.norm(vectors / largest[:, None], axis=1)  # squares of the components themselves may overflow
    return np.round(2 * (np.log2(largest) + np.log2(rest))).astype(np.int64) + RANGES // 2


def axis_scores(vectors: np.ndarray, number: int) -> np.ndarray:
    """How close each vector lies to every signed axis after the rotation of one table."""
    width = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    turned[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for k in range(3):
        signs = mix(np.arange(width, dtype=np.uint64) + np.uint64(1_000_003 * (3 * number + k + 1))) & np.uint64(1)
        turned = _hadamard(turned * (1.0 - 2.0 * signs.astype(float)))
    return np.concatenate((turned, -turned), axis=1)


def _by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """(components, rows, vectors) for some rows at a time whose vectors, in column 1, have equally many components."""
    for batch in batches:
        sizes = np.array([len(v) for v in batch.column(1)])
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            for at in range(0, len(rows), 1000):
                part = batch.take(pa.array(rows[at:at + 1000]))
                yield size, part, np.asarray(part.column(1).flatten(), dtype=float).reshape(-1, size)


def range_counts(points: DataFrame) -> dict[int, dict[int, int]]:
    """Vectors of each range of length, by number of components."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, _, vectors in _by_size(batches):
            found, n = np.unique(length_range(vectors), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([size] * len(found), pa.int32()), pa.array(found), pa.array(n)], ["size", "range", "n"])

    counts: dict[int, dict[int, int]] = {}
    for r in points.select("point", "embedding").mapInArrow(count, "size int, range long, n long").groupBy("size", "range").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(r["size"], {})[r["range"]] = r["n"]
    return counts


def _hashed(points: DataFrame, tables: int, probes: dict[int, dict[int, int]] | None = None) -> DataFrame:
    """(cell, point, embedding): a vector under the nearest axis of every table, in its range of length.

    With ``probes``, by number of components and range, under that many axes in every range.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part, vectors in _by_size(batches):
            own = length_range(vectors)[:, None]
            for number in range(tables):
                near = axis_scores(vectors, number)
                for span, wanted in [(own, 1)] if probes is None else probes[size].items():
                    wanted = min(wanted, near.shape[1])
                    axes = np.argpartition(-near, wanted - 1, axis=1)[:, :wanted] if wanted < near.shape[1] else np.tile(np.arange(wanted), (len(near), 1))
                    cells = (((size * tables + number) * RANGES + span) << 20) + axes
                    again = part.take(pa.array(np.repeat(np.arange(len(part)), wanted)))
                    yield pa.RecordBatch.from_arrays([pa.array(cells.ravel()), again.column(0), again.column(1)], ["cell", "point", "embedding"])

    return points.select("point", "embedding").mapInArrow(place, "cell long, point long, embedding array<double>")


def _best_in_blocks(index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best points for every query within each block of each cell it looks into.

    Long cells are cut into blocks of points and of queries; every pair of blocks meets once.
    """
    sizes = index.groupBy("cell").agg(F.count("*").alias("rows")).join(asked.groupBy("cell").agg(F.count("*").alias("asks")), "cell")
    sizes = F.broadcast(sizes.select("cell", F.ceil(F.col("rows") / BLOCK_ROWS).alias("rows"), F.ceil(F.col("asks") / BLOCK_QUERIES).alias("asks")))

    def dealt(df: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        here, there = F.pmod(F.xxhash64("point"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        rows = df.join(sizes, "cell").select("cell", "point", "embedding", here.alias("here"), there.alias("there"))
        block = F.xxhash64("cell", *(("there", "here") if query else ("here", "there")))
        return rows.select(block.alias("block"), F.lit(query).alias("query"), "point", "embedding")

    def rank(key: tuple, rows: pa.Table) -> pa.Table:
        asks = rows.filter(rows["query"])
        points = rows.filter(pa.compute.invert(rows["query"]))
        ids, best, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(asks) and len(points):
            x, q = (np.asarray(t["embedding"].combine_chunks().flatten()).reshape(len(t), -1) for t in (points, asks))
            names = points["point"].to_numpy()
            for at in range(0, len(q), 256):
                found = q[at:at + 256] @ x.T
                top = np.argpartition(-found, k - 1, axis=1)[:, :k] if k < len(x) else np.tile(np.arange(len(x)), (len(found), 1))
                ids.append(np.repeat(asks["point"].to_numpy()[at:at + 256], top.shape[1]))
                best.append(names[top].ravel())
                scores.append(np.take_along_axis(found, top, axis=1).ravel())
        return pa.table({"ask": np.concatenate(ids), "point": np.concatenate(best), "score": np.concatenate(scores)})

    met = dealt(index, "rows", "asks", False).union(dealt(asked, "asks", "rows", True))
    return met.groupBy("block").applyInArrow(rank, "ask long, point long, score double")


def nearest(vectors: DataFrame, queries, k: int = 20, tables: int = 16, probes: int = 6, least_rows: int = 160) -> DataFrame:
    """The ``k`` nearest other rows of every query row by largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on its rows. Each query
    looks into ``probes`` buckets of each of ``tables`` tables for every range of length, more where
    that would show it fewer than about ``least_rows`` vectors per table and range. Returns query_id, rank from 1, vec_id and
    score, nearest first, ties to the smaller vec_id; fewer rows if no more were found.

    Vectors that are null, empty, zero or hold null or non-finite components take no part, nor
    do rows without vec_id; vectors of different lengths never meet. Rows that repeat an id
    count once. Equal vectors are hashed and compared once, however many there are.
    """
    usable = (F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(queries, F.lit(False)).alias("asks"))
    points = saved(rows.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.max("asks").alias("asks")), "points")
    members = saved(rows.join(points.select("embedding", "point"), "embedding").select("vec_id", "point", "asks").distinct(), "members")

    axes = lambda size: 2 << max(0, (size - 1).bit_length())
    asks = {size: {span: max(probes, -(-least_rows * axes(size) // n)) for span, n in found.items()} for size, found in range_counts(points).items()}
    index = saved(_hashed(points, tables), "index")
    asked = _hashed(points.where("asks"), tables, asks)

    # One more than asked for, as a query finds itself. Of equal vectors only the smallest ids can be among the k.
    best = (_best_in_blocks(index, asked, k + 1).groupBy("ask", "point").agg(F.max("score").alias("score"))
            .withColumn("at", F.row_number().over(Window.partitionBy("ask").orderBy(F.desc("score"), "point"))).where(F.col("at") <= k + 1))
    first_ids = (members.select("vec_id", "point").distinct()
                 .withColumn("at", F.row_number().over(Window.partitionBy("point").orderBy("vec_id"))).where(F.col("at") <= k + 1).drop("at"))
    order = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    answers = (best.select("ask", "point", "score").join(first_ids, "point")
               .withColumn("at", F.row_number().over(order("ask"))).where(F.col("at") <= k + 1).select("ask", "vec_id", "score"))
    asking = members.where("asks").select(F.col("vec_id").alias("query_id"), F.col("point").alias("ask")).distinct()
    return (asking.join(answers, "ask").where("query_id <> vec_id")
            .withColumn("rank", F.row_number().over(order("query_id"))).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
