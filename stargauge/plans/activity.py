"""Landed contributor and release fetches merged into their stored tables.

Each landed row holds one JSON object. The latest fetch of a contributor or release wins as a
whole row; no stored key is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import payloads as payload_parsing
from ..sources import schemas, store
from ..sources.tables import conform
from .pipeline import RunResult, Warehouse

CONTRIBUTOR_KEY = ("repo_id", "login")
RELEASE_KEY = ("id",)


def _annotated(payloads: DataFrame, fields: str, required: str) -> DataFrame:
    """Landed rows plus the parsed object ``_j``, its keys ``_k`` and a reject ``reason``."""
    df = payloads.withColumns({"_j": F.from_json("payload", fields), "_k": F.json_object_keys("payload")})
    complete = payload_parsing.complete_object(F.col("payload"), F.col("_k"))
    return df.withColumn("reason", F.when(~complete, "malformed").when(F.col(f"_j.{required}").isNull(), f"missing_{required}"))


def _or_default(key: str, default) -> F.Column:
    """The key's value, or ``default`` where the object lacks the key; a JSON null stays NULL."""
    return F.when(F.array_contains("_k", key), F.col(f"_j.{key}")).otherwise(F.lit(default))


def parse_contributors(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contributor rows (with ``landed_at``) and rejected landed rows."""
    rows = _annotated(payloads, "login string, contributions int", "login")
    good = rows.where("reason is null").select(
        "repo_id", "_j.login", _or_default("contributions", 0).alias("contributions"), "fetched_at", "landed_at")
    return good, _rejects(rows, "raw_contributors")


def parse_releases(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Release rows (with ``landed_at``) and rejected landed rows."""
    rows = _annotated(payloads, "id long, tag_name string, name string, published_at string, prerelease boolean", "id")
    good = rows.where("reason is null").select(
        "repo_id", "_j.id", "_j.tag_name", "_j.name", payload_parsing.utc_time(F.col("_j.published_at")).alias("published_at"),
        _or_default("prerelease", False).alias("is_prerelease"), "fetched_at", "landed_at")
    return good, _rejects(rows, "raw_releases")


def _rejects(rows: DataFrame, table: str) -> DataFrame:
    return rows.where("reason is not null").select(
        F.lit(table).alias("table_name"), "repo_id", "fetched_at", "landed_at", "payload", "reason")


def latest_rows(stored: DataFrame, landed: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per key: the latest fetch; of one moment, landed before stored, then
    landed last, then the greatest row."""
    rows = stored.withColumn("landed_at", F.lit(None).cast("timestamp_ntz")).unionByName(landed)
    others = [c for c in stored.columns if c not in key and c != "fetched_at"]
    last = F.max(F.struct("fetched_at", "landed_at", *others))
    return rows.groupBy(*key).agg(last.alias("_l")).select(
        *[F.col(c) if c in key else F.col(f"_l.{c}") for c in stored.columns])


def ingest_activity(spark: SparkSession, contributor_payloads: DataFrame, release_payloads: DataFrame,
                    contributors: DataFrame | None, releases: DataFrame | None, warehouse: Warehouse) -> dict[str, RunResult]:
    """Write both stored tables as new versions, rejects beside them; results by table name.

    A missing stored table counts as empty. Merging the same fetches again changes nothing.
    """
    out, rejects = {}, []
    for name, stored, (landed, bad), key in (
            ("raw_contributors", contributors, parse_contributors(contributor_payloads), CONTRIBUTOR_KEY),
            ("raw_releases", releases, parse_releases(release_payloads), RELEASE_KEY)):
        schema = schemas.TABLES[name]
        merged = latest_rows(store.empty(spark, schema) if stored is None else stored, landed, key)
        folder = store.write_version(conform(merged, schema), warehouse.table(name))
        table = store.read_version(spark, folder, schema)
        out[name] = RunResult(table, table.count(), folder)
        rejects.append(bad)
    store.write_version(rejects[0].unionByName(rejects[1]), warehouse.table("activity_quarantine"))
    return out


def activity_rows(contributors: DataFrame, releases: DataFrame) -> DataFrame:
    """Both tables in one: ``entry`` is the login or the release id, columns a table lacks are NULL."""
    people = contributors.select(F.lit("raw_contributors").alias("table_name"), "repo_id", F.col("login").alias("entry"),
                                 "contributions", "fetched_at")
    published = releases.select(F.lit("raw_releases").alias("table_name"), "repo_id", F.col("id").cast("string").alias("entry"),
                                "tag_name", "name", "published_at", "is_prerelease", "fetched_at")
    return people.unionByName(published, allowMissingColumns=True).select(
        "table_name", "repo_id", "entry", "contributions", "tag_name", "name", "published_at", "is_prerelease", "fetched_at")


# Reference SQL (DuckDB), over views named after the tables.
_OBJECTS_SQL = """SELECT repo_id, fetched_at, landed_at,
    CASE WHEN json_valid(payload) AND trim(payload, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{{%}}' THEN payload END AS p
  FROM {table}"""

INGEST_ACTIVITY_SQL = f"""
WITH c AS ({_OBJECTS_SQL.format(table="contributor_payloads")}),
r AS ({_OBJECTS_SQL.format(table="release_payloads")}),
people AS (
  SELECT repo_id, p->>'$.login' AS login,
         CASE WHEN json_exists(p, '$.contributions') THEN try_cast(p->>'$.contributions' AS INTEGER) ELSE 0 END AS contributions,
         fetched_at, landed_at
  FROM c WHERE p->>'$.login' IS NOT NULL
  UNION ALL BY NAME SELECT repo_id, login, contributions, fetched_at FROM raw_contributors
),
published AS (
  SELECT repo_id, try_cast(p->>'$.id' AS BIGINT) AS id, p->>'$.tag_name' AS tag_name, p->>'$.name' AS name,
         try_strptime(p->>'$.published_at', '%Y-%m-%dT%H:%M:%SZ') AS published_at,
         CASE WHEN json_exists(p, '$.prerelease') THEN try_cast(p->>'$.prerelease' AS BOOLEAN) ELSE false END AS is_prerelease,
         fetched_at, landed_at
  FROM r WHERE json_type(p, '$.id') IN ('UBIGINT', 'BIGINT')
  UNION ALL BY NAME SELECT repo_id, id, tag_name, name, published_at, is_prerelease, fetched_at FROM raw_releases
)
SELECT 'raw_contributors' AS table_name, repo_id, login AS entry, contributions, NULL::VARCHAR AS tag_name, NULL::VARCHAR AS name,
       NULL::TIMESTAMP AS published_at, NULL::BOOLEAN AS is_prerelease, fetched_at
FROM (FROM people QUALIFY row_number() OVER (PARTITION BY repo_id, login
                                             ORDER BY fetched_at DESC, landed_at DESC NULLS LAST, contributions DESC NULLS LAST) = 1)
UNION ALL
SELECT 'raw_releases', repo_id, id::VARCHAR, NULL, tag_name, name, published_at, is_prerelease, fetched_at
FROM (FROM published QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC NULLS LAST, repo_id DESC) = 1)
"""
