"""Landed search payloads -> typed repository rows, with rejects set aside.

Each landed row holds one JSON repository object as the code host's search returned it.
Field defaults apply only to keys that are absent; a key present with JSON ``null``
stays NULL (so an absent ``fork`` means "not a fork" while ``"fork": null`` is unknown).
``from_json`` cannot tell the two apart, so the object's key list is read as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from . import schemas

PARSED_COLUMNS = ("run_id", "search_topic", "created_after", "position", "fetched_at") \
    + schemas.PARSED_REPO_COLUMNS
REJECT_COLUMNS = ("run_id", "search_topic", "position", "fetched_at", "landed_at", "payload", "reason")

# (output column, payload key, default when the key is absent)
_COUNTS = (
    ("stars", "stargazers_count"),
    ("forks", "forks_count"),
    ("open_issues", "open_issues_count"),
    ("watchers", "watchers_count"),
    ("size_kb", "size"),
)


def utc_time(text: Column) -> Column:
    """ISO-8601 text (``Z`` or an offset) -> naive UTC, whatever the session's time zone."""
    seconds = (F.unix_micros(F.try_to_timestamp(text)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def complete_object(text: Column, keys: Column) -> Column:
    """Whether ``text``, whose JSON object keys are ``keys``, is one whole object; white space around it is fine.

    JSON functions stop reading after the first value. Text after it shows once the whole is put in
    an array and in another object: whatever closes one of them early breaks the other.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    inside = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))).isNotNull()
    return keys.isNotNull() & F.coalesce(alone, F.lit(False)) & inside


def annotate(payloads: DataFrame) -> DataFrame:
    """Landed rows plus the parsed object ``_j``, its key list ``_k`` and a reject ``reason``."""
    j = F.from_json(F.col("payload"), schemas.PAYLOAD_JSON)
    keys = F.json_object_keys(F.col("payload"))
    df = payloads.withColumns({"_j": j, "_k": keys})
    reason = (F.when(~complete_object(F.col("payload"), F.col("_k")), F.lit("malformed"))
              .when(F.col("_j.id").isNull(), F.lit("missing_id"))
              .when(F.col("_j.full_name").isNull(), F.lit("missing_full_name")))
    return df.withColumn("reason", reason)


def _has(key: str) -> Column:
    return F.array_contains(F.col("_k"), F.lit(key))


def _parsed_columns() -> list[Column]:
    j = "_j"
    cols = [F.col(c) for c in ("run_id", "search_topic", "created_after", "position", "fetched_at")]
    cols += [
        F.col(f"{j}.id").alias("id"),
        F.col(f"{j}.full_name").alias("full_name"),
        F.col(f"{j}.owner.login").alias("owner"),
        F.col(f"{j}.name").alias("name"),
        F.coalesce(F.substring(F.col(f"{j}.description"), 1, config.DESCRIPTION_CAP), F.lit("")).alias("description"),
        F.col(f"{j}.language").alias("language"),
    ]
    cols += [F.when(_has(key), F.col(f"{j}.{key}")).otherwise(F.lit(0)).alias(out) for out, key in _COUNTS]
    cols += [utc_time(F.col(f"{j}.{c}")).alias(c) for c in ("created_at", "updated_at", "pushed_at")]
    cols += [
        F.when(_has("topics"), F.col(f"{j}.topics")).otherwise(F.array().cast("array<string>")).alias("topics"),
        F.col(f"{j}.license.spdx_id").alias("license"),
        F.col(f"{j}.homepage").alias("homepage"),
        F.col(f"{j}.default_branch").alias("default_branch"),
        F.when(_has("fork"), F.col(f"{j}.fork")).otherwise(F.lit(False)).alias("is_fork"),
        F.when(_has("archived"), F.col(f"{j}.archived")).otherwise(F.lit(False)).alias("is_archived"),
    ]
    return cols


def parse_annotated(annotated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed rows of an annotated frame, plus any landed columns named in ``keep``."""
    return annotated.where(F.col("reason").isNull()).select(*_parsed_columns(), *keep)


def rejects_annotated(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_once(payloads: DataFrame, wanted: tuple[str, ...] = PARSED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Parsed rows and rejects from a single JSON pass that is checkpointed.

    Jobs that use the parsed rows several times (discovery, rising picks, merging,
    counts) would otherwise parse every payload again in each branch. The checkpoint
    keeps the ``wanted`` columns for all rows (others are NULL) and the payload text only for rejects.
    """
    annotated = annotate(payloads)
    ok = F.col("reason").isNull()
    parsed = annotated.select(*_parsed_columns(), "landed_at", "reason", F.when(~ok, F.col("payload")).alias("payload"))
    types = dict(parsed.dtypes)
    both = parsed.select(*(c for c in parsed.columns if c in wanted or c not in PARSED_COLUMNS)).checkpoint(eager=True)
    return (both.where(F.col("reason").isNull()).select(*[F.col(c) if c in wanted else F.lit(None).cast(types[c]).alias(c) for c in PARSED_COLUMNS]),
            both.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS))


def parse_repo_payloads(payloads: DataFrame) -> DataFrame:
    """Typed repository rows of every landed row that holds a usable object (copies stay).

    Counts default to 0, topics to [], flags to false, description to '' (it is also cut
    to 4,000 characters); owner and license come from their nested objects.
    """
    return parse_annotated(annotate(payloads))


def reject_payloads(payloads: DataFrame) -> DataFrame:
    """Landed rows that cannot become repository rows, with ``malformed``, ``missing_id``
    or ``missing_full_name``. Parsed and rejected rows together hold every input row once."""
    return rejects_annotated(annotate(payloads))


# Reference SQL (DuckDB) for parsing and rejects, over a view named repo_payloads.
_COUNT_SQL = "CASE WHEN json_exists(payload, '$.{key}') THEN try_cast(payload->>'$.{key}' AS INTEGER) ELSE 0 END"
_FLAG_SQL = "CASE WHEN json_exists(payload, '$.{key}') THEN try_cast(payload->>'$.{key}' AS BOOLEAN) ELSE false END"
_TIME_SQL = "try_strptime(payload->>'$.{key}', '%Y-%m-%dT%H:%M:%SZ')"

ANNOTATED_PAYLOADS_SQL = """
WITH flagged AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' AND rtrim(payload, ' ' || chr(9) || chr(10) || chr(13)) LIKE '%}'
                 ELSE false END AS _object
  FROM repo_payloads
)
SELECT *,
  CASE WHEN _object AND json_type(payload, '$.id') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(payload->>'$.id' AS BIGINT) END AS _id,
  CASE WHEN _object THEN payload->>'$.full_name' END AS _full_name
FROM flagged
"""

PARSE_REPO_PAYLOADS_SQL = f"""
WITH annotated AS ({ANNOTATED_PAYLOADS_SQL}),
ok AS (SELECT * FROM annotated WHERE _object AND _id IS NOT NULL AND _full_name IS NOT NULL)
SELECT run_id, search_topic, created_after, position, fetched_at,
  _id AS id, _full_name AS full_name, payload->>'$.owner.login' AS owner, payload->>'$.name' AS name,
  coalesce(substring(payload->>'$.description', 1, 4000), '') AS description,
  payload->>'$.language' AS language,
  {_COUNT_SQL.format(key="stargazers_count")} AS stars,
  {_COUNT_SQL.format(key="forks_count")} AS forks,
  {_COUNT_SQL.format(key="open_issues_count")} AS open_issues,
  {_COUNT_SQL.format(key="watchers_count")} AS watchers,
  {_COUNT_SQL.format(key="size")} AS size_kb,
  {_TIME_SQL.format(key="created_at")} AS created_at,
  {_TIME_SQL.format(key="updated_at")} AS updated_at,
  {_TIME_SQL.format(key="pushed_at")} AS pushed_at,
  CASE WHEN json_exists(payload, '$.topics') THEN from_json(json_extract(payload, '$.topics'), '["VARCHAR"]')
       ELSE []::VARCHAR[] END AS topics,
  payload->>'$.license.spdx_id' AS license,
  payload->>'$.homepage' AS homepage,
  payload->>'$.default_branch' AS default_branch,
  {_FLAG_SQL.format(key="fork")} AS is_fork,
  {_FLAG_SQL.format(key="archived")} AS is_archived
FROM ok
"""

REJECT_PAYLOADS_SQL = f"""
SELECT run_id, search_topic, position, fetched_at, landed_at, payload,
  CASE WHEN NOT _object THEN 'malformed' WHEN _id IS NULL THEN 'missing_id' ELSE 'missing_full_name' END AS reason
FROM ({ANNOTATED_PAYLOADS_SQL})
WHERE NOT _object OR _id IS NULL OR _full_name IS NULL
"""
