"""Readers of the landed and stored tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    Columns come back in declared order and types; nothing is inferred. Landed payload
    tables, whose rows need JSON parsing or base64 decoding, are spread over the cores
    when they arrive in too few splits (see ``spread``).
    """
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spread(df) if name in PARSED_ON_READ else df


# Tables whose rows carry text that every job parses or decodes first.
PARSED_ON_READ = ("repo_payloads", "readme_payloads", "contributor_payloads", "release_payloads")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    A file written as one row group is read by one task, which would leave JSON parsing,
    base64 decoding and the first aggregation phase on a single core. A large landed
    table arrives in many splits and is left as it is (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_raw_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored raw repository table, duplicates included."""
    return read_table(spark, data_dir, "raw_repos")


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table that may be missing; ``None`` when its file does not exist."""
    from .store import path_exists

    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        return None
    return read_table(spark, data_dir, name)


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` to a table's declared columns by name, in order, with declared types.

    A declared column that ``df`` lacks becomes NULL of the declared type.
    """
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
