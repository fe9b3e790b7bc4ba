"""Merges by key: a batch into the stored raw repository table, and the changes of a change log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import schemas
from ..sources.tables import conform


def upsert_raw_repos(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows replace every stored row of their id; all other stored rows stay as they are.

    A batch row wins even if it was fetched earlier. Nothing is deleted otherwise, and
    applying the same batch twice gives the same table.
    """
    batch_rows = conform(batch, schemas.RAW_REPOS)
    ids = batch_rows.select("id").distinct()
    kept = conform(stored, schemas.RAW_REPOS).join(ids, "id", "left_anti")
    return batch_rows.unionByName(kept)


def newest_batch(key: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Keeps the rows that each ``key`` had in its newest ``batch``; a batch has one row per key."""

    def settle(changes: DataFrame) -> DataFrame:
        others = [c for c in changes.columns if c not in ("batch", *key)]
        newest = F.max_by(F.struct("batch", *others), F.col("batch")).alias("_b")
        return changes.groupBy(*key).agg(newest).select(*[F.col(c) if c in key else F.col(f"_b.{c}").alias(c) for c in changes.columns])

    return settle
