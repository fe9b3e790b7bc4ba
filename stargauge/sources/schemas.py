"""Declared schemas of every table the jobs read or write.

Readers always pass these to Spark; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_TS = T.TimestampNTZType()
_BOOL = T.BooleanType()
_FLOAT = T.FloatType()
_DOUBLE = T.DoubleType()
_TOPICS = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_REPOS = _schema(
    ("id", _LONG), ("full_name", _STR), ("owner", _STR), ("name", _STR),
    ("description", _STR), ("language", _STR), ("stars", _INT), ("forks", _INT),
    ("open_issues", _INT), ("watchers", _INT), ("size_kb", _INT),
    ("created_at", _TS), ("updated_at", _TS), ("pushed_at", _TS), ("fetched_at", _TS),
    ("topics", _TOPICS), ("license", _STR), ("homepage", _STR), ("default_branch", _STR),
    ("is_fork", _BOOL), ("is_archived", _BOOL), ("readme_content", _STR),
)

RAW_CONTRIBUTORS = _schema(
    ("repo_id", _LONG), ("login", _STR), ("contributions", _INT), ("fetched_at", _TS),
)

RAW_RELEASES = _schema(
    ("id", _LONG), ("repo_id", _LONG), ("tag_name", _STR), ("name", _STR),
    ("published_at", _TS), ("is_prerelease", _BOOL), ("fetched_at", _TS),
)

REPOS = _schema(
    ("id", _LONG), ("full_name", _STR), ("owner", _STR), ("name", _STR),
    ("description", _STR), ("language", _STR), ("stars", _INT), ("forks", _INT),
    ("open_issues", _INT), ("watchers", _INT), ("topics", _TOPICS), ("license", _STR),
    ("homepage", _STR), ("created_at", _TS), ("pushed_at", _TS), ("fetched_at", _TS),
    ("repo_age_days", _INT), ("days_since_push", _INT), ("stars_per_day", _FLOAT),
    ("fork_to_star_ratio", _FLOAT), ("contributor_count", _INT), ("release_count", _INT),
    ("latest_release_date", _TS), ("days_since_release", _INT), ("momentum_score", _FLOAT),
    ("maintenance_score", _FLOAT), ("category", _STR), ("is_archived", _BOOL),
    ("readme_content", _STR),
)

REPO_SNAPSHOTS = _schema(
    ("repo_id", _LONG), ("snapshot_date", T.DateType()), ("stars", _INT), ("forks", _INT),
    ("open_issues", _INT), ("momentum_score", _FLOAT), ("maintenance_score", _FLOAT),
)

META = _schema(("key", _STR), ("value", _STR))

REPO_PAYLOADS = _schema(
    ("run_id", _LONG), ("search_topic", _STR), ("created_after", T.DateType()),
    ("position", _INT), ("fetched_at", _TS), ("landed_at", _TS), ("payload", _STR),
)

# Landed payload rows that could not be parsed, with the reason.
QUARANTINE = _schema(
    ("run_id", _LONG), ("search_topic", _STR), ("position", _INT), ("fetched_at", _TS),
    ("landed_at", _TS), ("payload", _STR), ("reason", _STR),
)

README_PAYLOADS = _schema(("full_name", _STR), ("fetched_at", _TS), ("content", _STR))

# Landed contributor and release fetches, one JSON object per row.
ACTIVITY_PAYLOADS = _schema(("repo_id", _LONG), ("fetched_at", _TS), ("landed_at", _TS), ("payload", _STR))

VIEW_REQUESTS = _schema(
    ("request_id", _LONG), ("session_id", _STR), ("requested_at", _TS), ("view", _STR),
    ("search_term", _STR), ("categories", _TOPICS), ("repo_names", _TOPICS),
    ("age_limit", _INT), ("sort_by", _STR), ("descending", _BOOL),
)

# The JSON object a code-host search returns per repository, restricted to the keys the
# jobs use. Timestamps stay strings here and are parsed explicitly.
PAYLOAD_JSON = T.StructType([
    T.StructField("id", _LONG),
    T.StructField("full_name", _STR),
    T.StructField("owner", T.StructType([T.StructField("login", _STR)])),
    T.StructField("name", _STR),
    T.StructField("description", _STR),
    T.StructField("language", _STR),
    T.StructField("stargazers_count", _INT),
    T.StructField("forks_count", _INT),
    T.StructField("open_issues_count", _INT),
    T.StructField("watchers_count", _INT),
    T.StructField("size", _INT),
    T.StructField("created_at", _STR),
    T.StructField("updated_at", _STR),
    T.StructField("pushed_at", _STR),
    T.StructField("topics", _TOPICS),
    T.StructField("license", T.StructType([T.StructField("spdx_id", _STR)])),
    T.StructField("homepage", _STR),
    T.StructField("default_branch", _STR),
    T.StructField("fork", _BOOL),
    T.StructField("archived", _BOOL),
])

# Parsed repository columns shared by discovery, merging and the upsert.
PARSED_REPO_COLUMNS = (
    "id", "full_name", "owner", "name", "description", "language", "stars", "forks",
    "open_issues", "watchers", "size_kb", "created_at", "updated_at", "pushed_at",
    "topics", "license", "homepage", "default_branch", "is_fork", "is_archived",
)

TABLES = {
    "raw_repos": RAW_REPOS,
    "raw_contributors": RAW_CONTRIBUTORS,
    "raw_releases": RAW_RELEASES,
    "repos": REPOS,
    "repo_snapshots": REPO_SNAPSHOTS,
    "repo_payloads": REPO_PAYLOADS,
    "readme_payloads": README_PAYLOADS,
    "contributor_payloads": ACTIVITY_PAYLOADS,
    "release_payloads": ACTIVITY_PAYLOADS,
    "view_requests": VIEW_REQUESTS,
}

# Declared keys and required (NOT NULL) columns of the stored raw tables.
TABLE_KEYS = {
    "raw_repos": (("id",), ("full_name", "fetched_at")),
    "raw_contributors": (("repo_id", "login"), ("fetched_at",)),
    "raw_releases": (("id",), ("repo_id", "fetched_at")),
}


def ddl(schema: T.StructType) -> str:
    """Spark DDL string of a schema, handy for ``applyInPandas`` and docs."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
