"""Exact ordinal ranks over a whole table without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Instead the
values of all ranked columns are range-partitioned on (column, value, id) in one shuffle
and sorted inside each partition; a row's rank is the number of rows in earlier
partitions of its column plus its place in its own partition. The partition counts are a
few numbers per partition, so they are summed in a tiny side frame that is broadcast
back. The tagged rows are checkpointed because sampled range boundaries may differ if a
stage were recomputed. Having ``id`` in the range key spreads a value shared by many
rows across partitions. The range shuffle leaves the partition count to adaptive query
execution, which merges neighbouring ranges of small data; merged ranges stay in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, scratch_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_normalize_columns(df: DataFrame, columns: list[str], key: str = "id",
                           suffix: str = "_rank", group: str | None = None) -> DataFrame:
    """``key`` plus ``<column><suffix>`` = r / n for each column, where n counts non-NULL
    values and r is the 1-based place in ascending (value, key) order; NULL stays NULL.

    With ``group``, ranks are taken within each group value (and the group column is
    kept). ``key`` must be unique (within a group). Keys whose values are all NULL are
    absent, so callers left-join the result.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    g = [group] if group else []
    long = (
        df.select(F.col(key).alias("k"), *g, F.explode(F.array(*[
            F.struct(F.lit(i).alias("m"), F.col(c).cast("double").alias("v"))
            for i, c in enumerate(columns)
        ])).alias("e"))
        .select("k", *g, "e.m", "e.v")
        .where(F.col("v").isNotNull())
    )
    sort = [*g, "m", "v", "k"]
    tagged = (
        long.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("pid", F.shiftright("mono", _LOCAL_BITS))
        .withColumn("local", F.col("mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    # A partition may hold the tail of one column and the head of the next; rows of one
    # column are contiguous in it, so a row's place is counted from that column's first row.
    counts = tagged.groupBy(*g, "m", "pid").agg(F.count(F.lit(1)).alias("c"), F.min("local").alias("first"))
    before = Window.partitionBy(*g, "m").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *g, "m", "pid", "first",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset"),
        F.sum("c").over(Window.partitionBy(*g, "m")).alias("n"),
    )
    if not group:
        # One row per (column, partition): bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    ranked = tagged.join(offsets, [*g, "m", "pid"]).select(
        "k", *g, "m", ((F.col("offset") + F.col("local") - F.col("first") + 1) / F.col("n")).alias("r"))
    wide = ranked.groupBy("k", *g).agg(*[
        F.max(F.when(F.col("m") == i, F.col("r"))).alias(f"{c}{suffix}")
        for i, c in enumerate(columns)
    ])
    return wide.withColumnRenamed("k", key)


def rank_normalize(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """``key``, ``value`` (the column as double) and ``rank_norm`` for one column."""
    ranks = rank_normalize_columns(df, [column], key, suffix="_rank")
    return (df.select(F.col(key), F.col(column).cast("double").alias("value"))
            .join(ranks, key, "left")
            .select(key, "value", F.col(f"{column}_rank").alias("rank_norm")))


def grouped_position(df: DataFrame, group: list[str], order: list, name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering the rows of each group in ``order``.

    ``order`` must make rows of a group distinct (end it with a unique key). One range
    shuffle on (group, order) spreads even a group holding most rows over many tasks;
    a row's number is its place in its partition plus the rows of its group in earlier
    partitions, summed in a side frame with one row per (group, partition).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sort = [F.col(g) for g in group] + list(order)
    tagged = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright("_mono", _LOCAL_BITS))
        .withColumn("_local", F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    counts = tagged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_pid", "_first", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    if not group:
        # One row per partition: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    return (tagged.join(offsets, [*group, "_pid"])
            .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int"))
            .drop("_mono", "_pid", "_local", "_offset", "_first"))


def global_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` column numbering all rows in ``order``.

    ``order`` must be a total order (end it with a unique key). Computed without a
    single-partition window (see ``grouped_position``).
    """
    return grouped_position(df, [], order, name)


def running_counts(df: DataFrame, group: list[str], order: list, keep: list[str], kind: str, kinds: int) -> DataFrame:
    """``group``, ``keep`` and ``kind`` of every row, and ``upto_<k>`` for each k below ``kinds``: how many
    rows of its group with ``kind`` k come no later than itself in ``order``.

    The place of a row among any choice of kinds is a sum of these counts, so many filtered lists
    can be numbered while they are read, without sorting or storing them. ``order`` must make
    rows of a group distinct. Only the named columns are stored between the two passes.
    """
    spark = df.sparkSession
    sort = [F.col(g) for g in group] + list(order)
    tagged = (df.repartitionByRange(*sort).sortWithinPartitions(*sort)
              .select(*group, *keep, kind, F.monotonically_increasing_id().alias("_mono")))
    path = scratch_folder(spark, "running-counts")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path).withColumn("_pid", F.shiftright("_mono", _LOCAL_BITS))
    names = [f"upto_{k}" for k in range(kinds)]
    counts = tagged.groupBy(*group, "_pid").agg(*[F.count_if(F.col(kind) == k).alias(n) for k, n in enumerate(names)])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select(*group, "_pid", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_{n}") for n in names])
    so_far = Window.partitionBy(*group, "_pid").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select("*", *[F.count_if(F.col(kind) == k).over(so_far).alias(n) for k, n in enumerate(names)])
    return local.join(earlier, [*group, "_pid"]).select(
        *group, *keep, kind, *[(F.col(n) + F.col(f"_{n}")).cast("int").alias(n) for n in names])
