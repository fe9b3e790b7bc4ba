"""Tables of the text jobs: the input folder, and intermediate results that must outlive executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_folder


BATCH_ROWS = 1000


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs started inside hand Python at most ``BATCH_ROWS`` rows at a time, since rows of texts are long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    if not 0 < int(usual) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps read the columns they need from the written files, and a lost executor costs
    no recomputation of what came before.
    """
    path = scratch_folder(df.sparkSession, purpose)
    with text_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, at_most: int) -> DataFrame:
    """The rows of ``counts`` with the greatest ``n``, up to a count that leaves ``at_most`` rows or fewer.

    Rows are tallied by the logarithm of their count, so only a few hundred numbers reach the driver.
    """
    level = F.floor(F.log2("n") * 16)
    tally = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    kept, least = 0, None
    for at, rows in tally:
        kept += rows
        if kept > at_most:
            break
        least = at
    return counts.where(F.lit(False) if least is None else level >= least)


def with_field(df: DataFrame, *names: str) -> list[str]:
    """Column names for new fields that clash with no column of ``df``, case ignored."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        out.append(name)
    return out
