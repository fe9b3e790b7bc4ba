"""Versioned Parquet tables: readers see the old or the new table, never a mix.

A table is a folder of versions ``<number>-<attempt>``. A version counts once Spark has
committed its write (the ``_SUCCESS`` marker); the newest committed version is the table.
An interrupted write leaves an uncommitted attempt that readers ignore, and a rerun writes
a fresh attempt, so nothing is ever deleted or overwritten in place. A table that changes little
at a time can be a change log instead: its versions hold only what changed. The folder may live
on any Hadoop-compatible file system. A table has one writer at a time (the daily job or
one stream); readers may run concurrently.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a completed Spark write."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def committed_versions(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Version number -> folder of its committed attempt."""
    fs, _ = _fs(spark, table_path)
    plain = re.sub(r"([\\\[\]{}*?])", r"\\\1", table_path.rstrip("/"))
    # One call lists all markers, so a table of many versions takes no look into each.
    markers = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{plain}/[0-9]*/_SUCCESS")) or []
    versions: dict[int, str] = {}
    for marker in markers:
        folder = marker.getPath().toString().removesuffix("/_SUCCESS")
        head = folder.rsplit("/", 1)[1].split("-", 1)[0]
        if head.isdigit():
            number = int(head)
            if number not in versions or folder < versions[number]:
                versions[number] = folder
    return versions


def latest_version(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    number = max(versions)
    return number, versions[number]


def write_version(df: DataFrame, table_path: str, number: int | None = None, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of the table and return its folder.

    ``number`` defaults to one past the newest committed version. Passing an explicit
    number (for example a run id) makes reruns land on the same version. With ``partition_by``
    the rows of each value of that column get a subfolder of their own.
    """
    spark = df.sparkSession
    if number is None:
        latest = latest_version(spark, table_path)
        number = 1 if latest is None else latest[0] + 1
    folder = f"{table_path.rstrip('/')}/{number:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder, partitionBy=partition_by)
    return folder


COMPACT_AFTER = 16  # changes that a reader may have to read besides the compacted table


def _compacted(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/compacted"


def read_changes(spark: SparkSession, table_path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of a change log that may still count: those of its compacted table and of later changes.

    The caller picks the row that counts for each key.
    """
    base = latest_version(spark, _compacted(table_path))
    changes = committed_versions(spark, table_path)
    folders = ([base[1]] if base else []) + [changes[n] for n in sorted(changes) if base is None or n > base[0]]
    if not folders:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(*folders)


def append_changes(df: DataFrame, table_path: str, number: int, settle: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``df`` to a change log as its change ``number``, unless that one is there already.

    A write is as large as the change. Once ``COMPACT_AFTER`` changes have come together, ``settle``
    picks the rows that still count, and they become the new compacted table.
    """
    spark = df.sparkSession
    changes = committed_versions(spark, table_path)
    if number not in changes:
        write_version(df, table_path, number)
    base = latest_version(spark, _compacted(table_path))
    if sum(n > (base[0] if base else -1) for n in {*changes, number}) >= COMPACT_AFTER:
        write_version(settle(read_changes(spark, table_path, df.schema)), _compacted(table_path), number)


def publish(df: DataFrame, folder: str) -> None:
    """Put ``df`` at ``folder`` as plain Parquet, setting aside what was published there before.

    Nothing is deleted. Between the two moves, and after a stop there, the folder itself is missing;
    ``published`` then names the newest complete one beside it.
    """
    spark, tag, folder = df.sparkSession, uuid.uuid4().hex[:12], folder.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{folder}.new-{tag}")
    fs, target = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    moves = [(path(f"{folder}.new-{tag}"), target)]
    if fs.exists(target):
        moves.insert(0, (target, path(f"{folder}.previous-{tag}")))
    for source, place in moves:
        if not fs.rename(source, place):
            raise OSError(f"could not move {source} to {place}")


def published(spark: SparkSession, folder: str) -> str | None:
    """Where the data published at ``folder`` is to be found right now; None if nothing was published."""
    folder = folder.rstrip("/")
    if committed(spark, folder):
        return folder
    fs, target = _fs(spark, folder)
    beside = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}.*/_SUCCESS")) or []
    return max(((s.getModificationTime(), s.getPath().getParent().toString()) for s in beside), default=(0, None))[1]


def read_version(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)


def read_latest(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame | None:
    latest = latest_version(spark, table_path)
    if latest is None:
        return None
    return read_version(spark, latest[1], schema)


def read_all(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """Every committed version together, one attempt per version: for append-style tables
    such as the quarantine of rejected payloads, written once per run or micro-batch."""
    folders = [folder for _, folder in sorted(committed_versions(spark, table_path).items())]
    if not folders:
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(*folders)


def empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)
