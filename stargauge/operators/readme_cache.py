"""README reuse: stored READMEs fresh enough to keep, and fetched ones for the rest.

A stored README (even an empty one) younger than 24 hours is reused; every other batch
repository gets the newest landed README for its exact name, decoded, or ''.
Decoding runs only on the landed rows that can win, after the cheap filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import exprs
from .discovery import (CANDIDATES_CTE, CLOCK_CTE, DISCOVERED_CTE, LATEST_RUN_CTE, PARSED_CTE,
                        RISING_CTE)


def fresh_readmes(raw: DataFrame, as_of) -> DataFrame:
    """Per id, the newest stored README fetched at or after ``as_of`` minus 24 hours.

    Ties on ``fetched_at`` go to the greatest text. ``as_of`` may be a column (per run).
    """
    now = exprs.timestamp_literal(as_of)
    cutoff = now - F.expr(f"INTERVAL {config.README_REUSE_HOURS} HOURS")
    rows = raw.where(F.col("readme_content").isNotNull() & (F.col("fetched_at") >= cutoff))
    return (rows.groupBy("id")
            .agg(F.max_by(F.struct("fetched_at", "readme_content"),
                          F.struct("fetched_at", "readme_content")).alias("_r"))
            .select("id", "_r.readme_content", "_r.fetched_at"))


def cached_readmes(fresh: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fresh stored READMEs of the batch's repositories."""
    return fresh.join(candidates.select("id"), "id", "left_semi")


def readme_worklist(candidates: DataFrame, cached: DataFrame) -> DataFrame:
    """Batch repositories with no reusable README: ``id`` and ``full_name``."""
    return candidates.select("id", "full_name").join(cached.select("id"), "id", "left_anti")


def latest_landed_readmes(readme_payloads: DataFrame, names: DataFrame, as_of) -> DataFrame:
    """Per requested name, the decoded text of its newest landed README not after ``as_of``.

    Ties on ``fetched_at`` go to the greatest decoded text.
    """
    now = exprs.timestamp_literal(as_of)
    wanted = names.select("full_name").distinct()
    rows = readme_payloads.where(F.col("fetched_at") <= now).join(wanted, "full_name", "left_semi")
    newest = rows.groupBy("full_name").agg(F.max("fetched_at").alias("_newest"))
    winners = rows.join(newest, (rows["full_name"] == newest["full_name"])
                        & (rows["fetched_at"] == newest["_newest"]), "left_semi")
    return (winners.select("full_name", exprs.decode_base64_text(F.col("content")).alias("readme_text"))
            .groupBy("full_name").agg(F.max("readme_text").alias("readme_text")))


def attach_readmes(worklist: DataFrame, readme_payloads: DataFrame, as_of) -> DataFrame:
    """Each worklist repository with its newest landed README (decoded), or ''."""
    texts = latest_landed_readmes(readme_payloads, worklist, as_of)
    return (worklist.join(texts, "full_name", "left")
            .select("id", "full_name", F.coalesce(F.col("readme_text"), F.lit("")).alias("readme_content")))


# Reference SQL (DuckDB) for README reuse, over views named after the tables. The batch
# is the latest run's, and its as_of the run's latest fetch.
def _fresh_sql(as_of_sql: str) -> str:
    return f"""fresh AS (
  SELECT id, readme_content, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, readme_content DESC) AS _rn
    FROM raw_repos
    WHERE readme_content IS NOT NULL AND fetched_at >= ({as_of_sql}) - INTERVAL 24 HOUR
  ) WHERE _rn = 1
)"""


FRESH_READMES_SQL = f"""
WITH {_fresh_sql("TIMESTAMP '2026-07-01 00:00:00'")}
SELECT * FROM fresh
"""

_BATCH = f"""{PARSED_CTE}, {LATEST_RUN_CTE}, {CLOCK_CTE}, {DISCOVERED_CTE}, {RISING_CTE}, {CANDIDATES_CTE},
batch AS (SELECT * FROM candidates WHERE run_id = (SELECT run_id FROM run)),
{_fresh_sql("SELECT as_of FROM clock WHERE run_id = (SELECT run_id FROM run)")},
cached AS (SELECT * FROM fresh WHERE id IN (SELECT id FROM batch))"""

CACHED_READMES_SQL = f"""
WITH {_BATCH}
SELECT * FROM cached
"""

README_WORKLIST_SQL = f"""
WITH {_BATCH}
SELECT id, full_name FROM batch WHERE id NOT IN (SELECT id FROM cached)
"""
