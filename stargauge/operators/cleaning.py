"""Cleaning of the stored raw repository table and checks of declared keys.

Parquet enforces no keys, so the latest row per id is chosen here. The choice is an
aggregation (``max_by``) rather than a window: Spark combines rows map-side before the
shuffle, so a repository stored thousands of times never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import schemas

COUNT_COLUMNS = ("stars", "forks", "open_issues", "watchers", "size_kb")
TEXT_COLUMNS = ("description", "readme_content")


def latest_per_id(df: DataFrame, order: list, key: str | list[str] = "id") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Rows equal on ``order`` are decided by the row's own columns in declared order
    (greatest first, NULL lowest), so the pick is deterministic; exact copies are
    interchangeable. The sort key and the row travel as one struct, so the aggregation
    buffer holds each candidate once.
    """
    cols = df.columns
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols]))
    # Key columns stay the grouping keys, so a later join on them needs no other shuffle.
    return df.groupBy(*keys).agg(best.alias("_row")).select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols])


def dedup_latest(raw: DataFrame) -> DataFrame:
    """Latest stored row per id: newest ``fetched_at``, then most stars (NULL lowest).

    No filtering or filling.
    """
    return latest_per_id(raw, [F.col("fetched_at"), F.col("stars")]).select(*schemas.RAW_REPOS.fieldNames())


def clean_repos(raw: DataFrame) -> DataFrame:
    """Drop forks and incomplete rows, fill defaults, keep the latest row per id.

    ``is_fork`` must be false (NULL is dropped; archived repositories stay) and ``id``,
    ``full_name`` and ``created_at`` must be present. NULL counts become 0, NULL
    description and README become '', NULL topics become []. Filtering comes before the
    dedup, so an older valid row outlives a newer invalid one. Ties on ``fetched_at``
    go to the higher (filled) star count. Text and topic order are left as stored.
    """
    return latest_per_id(filter_and_fill(raw), [F.col("fetched_at"), F.col("stars")]) \
        .select(*schemas.RAW_REPOS.fieldNames())


def without_readmes(raw: DataFrame) -> DataFrame:
    """The raw table with empty READMEs. They come last among the columns that settle ties, so
    every other column of the row kept per repository stays the same."""
    return raw.withColumn("readme_content", F.lit(""))


def filter_and_fill(raw: DataFrame) -> DataFrame:
    """The row filter and NULL defaults of the cleaning step, without the dedup."""
    kept = raw.where(
        (F.col("is_fork") == F.lit(False))
        & F.col("id").isNotNull()
        & F.col("full_name").isNotNull()
        & F.col("created_at").isNotNull()
    )
    filled = kept.select(*[
        (F.coalesce(F.col(c), F.lit(0)).alias(c) if c in COUNT_COLUMNS
         else F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_COLUMNS
         else F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c) if c == "topics"
         else F.col(c))
        for c in raw.columns
    ])
    return filled


def check_table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys and missing required values of the stored raw tables.

    For each table: one ``duplicate_key`` row (rows whose key columns are all present,
    minus their distinct key values; exact copies count) and one ``null_required`` row per
    key or required column. Zero counts are reported too. One aggregation per table.
    """
    parts = []
    for name, (keys, required) in schemas.TABLE_KEYS.items():
        df = tables.get(name)
        if df is None:
            continue
        checked = list(keys) + [c for c in required if c not in keys]
        all_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        aggs = [
            F.count_if(all_keys).alias("_keyed"),
            F.count_distinct(*[F.col(k) for k in keys]).alias("_distinct"),
        ] + [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in checked]
        stats = df.agg(*aggs)
        rows = [F.struct(F.lit("duplicate_key").alias("check"), F.lit(",".join(keys)).alias("column_name"),
                         (F.col("_keyed") - F.col("_distinct")).alias("violations"))]
        rows += [F.struct(F.lit("null_required").alias("check"), F.lit(c).alias("column_name"),
                          F.col(f"_null_{c}").alias("violations")) for c in checked]
        parts.append(stats.select(F.lit(name).alias("table_name"), F.explode(F.array(*rows)).alias("r"))
                     .select("table_name", "r.check", "r.column_name",
                             F.col("r.violations").cast("long").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the cleaning jobs, over views named after the tables.
# Ties left after fetched_at and stars go to the greatest row, column by column.
_ROW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in schemas.RAW_REPOS.fieldNames())

DEDUP_LATEST_SQL = f"""
SELECT id, full_name, owner, name, description, language, stars, forks, open_issues, watchers,
       size_kb, created_at, updated_at, pushed_at, fetched_at, topics, license, homepage,
       default_branch, is_fork, is_archived, readme_content
FROM (
  SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY fetched_at DESC, stars DESC NULLS LAST, {_ROW_ORDER}) AS rn
  FROM raw_repos
) WHERE rn = 1
"""

CLEAN_REPOS_SQL = f"""
WITH kept AS (
  SELECT id, full_name, owner, name, coalesce(description, '') AS description, language,
         coalesce(stars, 0) AS stars, coalesce(forks, 0) AS forks,
         coalesce(open_issues, 0) AS open_issues, coalesce(watchers, 0) AS watchers,
         coalesce(size_kb, 0) AS size_kb, created_at, updated_at, pushed_at, fetched_at,
         coalesce(topics, []::VARCHAR[]) AS topics, license, homepage, default_branch,
         is_fork, is_archived, coalesce(readme_content, '') AS readme_content
  FROM raw_repos
  WHERE is_fork = false AND id IS NOT NULL AND full_name IS NOT NULL AND created_at IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, stars DESC, {_ROW_ORDER}) AS rn
  FROM kept
) WHERE rn = 1
"""

CHECK_TABLE_KEYS_SQL = """
SELECT 'raw_repos' AS table_name, 'duplicate_key' AS "check", 'id' AS column_name,
       count(id) - count(DISTINCT id) AS violations FROM raw_repos
UNION ALL SELECT 'raw_repos', 'null_required', 'id', count(*) FILTER (WHERE id IS NULL) FROM raw_repos
UNION ALL SELECT 'raw_repos', 'null_required', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM raw_repos
UNION ALL SELECT 'raw_repos', 'null_required', 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM raw_repos
UNION ALL SELECT 'raw_contributors', 'duplicate_key', 'repo_id,login',
       count(*) FILTER (WHERE repo_id IS NOT NULL AND login IS NOT NULL)
       - (SELECT count(*) FROM (SELECT DISTINCT repo_id, login FROM raw_contributors
                                WHERE repo_id IS NOT NULL AND login IS NOT NULL))
       FROM raw_contributors
UNION ALL SELECT 'raw_contributors', 'null_required', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM raw_contributors
UNION ALL SELECT 'raw_contributors', 'null_required', 'login', count(*) FILTER (WHERE login IS NULL) FROM raw_contributors
UNION ALL SELECT 'raw_contributors', 'null_required', 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM raw_contributors
UNION ALL SELECT 'raw_releases', 'duplicate_key', 'id', count(id) - count(DISTINCT id) FROM raw_releases
UNION ALL SELECT 'raw_releases', 'null_required', 'id', count(*) FILTER (WHERE id IS NULL) FROM raw_releases
UNION ALL SELECT 'raw_releases', 'null_required', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM raw_releases
UNION ALL SELECT 'raw_releases', 'null_required', 'fetched_at', count(*) FILTER (WHERE fetched_at IS NULL) FROM raw_releases
"""
