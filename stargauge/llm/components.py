"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Hang a node's neighbours under its smallest neighbour.

    The large step moves the neighbours above a node, the small step those below it. Each
    node needs only a minimum, so a node with very many links costs no single task.
    """
    ways = links.select("a", "b")
    if large:
        ways = ways.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = ways.join(lowest, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the smallest node reachable.

    Links may repeat, point either way or join a node to itself; nulls are ignored. Nodes of
    no link to another node are absent. No link or label is brought to the driver, only a
    count and a checksum per step, by which the end is seen.
    """
    current = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        current = saved(_stars(_stars(current, large=True), large=False), "links")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
