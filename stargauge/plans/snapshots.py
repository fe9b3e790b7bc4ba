"""Daily snapshots of stars, forks, issues and scores per repository.

Every fetch of a repository — a landed search result or a stored raw row — is an
observation on the day it was fetched. For each day the snapshot holds every repository
observed that day, with its latest observation of the day (cleaned like the raw table:
no forks, no undated rows, NULL counts as 0) and the scores it earns within that day's
population, taken at the end of the day from what was published by then. One job computes all days: ranks are taken
per day inside one range shuffle, so days are never processed one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import cleaning, scoring
from ..operators.cleaning import CLEAN_REPOS_SQL
from ..operators.scoring import SCORE_REPOS_SQL
from ..sources import schemas
from ..sources.payloads import PARSE_REPO_PAYLOADS_SQL
from ..sources.tables import conform


def observations(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed search results and stored raw rows as raw-table rows (README left out)."""
    landed = conform(parsed.withColumn("readme_content", F.lit(None).cast("string")), schemas.RAW_REPOS)
    stored = conform(raw.withColumn("readme_content", F.lit(None).cast("string")), schemas.RAW_REPOS)
    return landed.unionByName(stored)


def with_known_release(daily: DataFrame, releases: DataFrame) -> DataFrame:
    """Each snapshot row with the latest release published by the end of its day."""
    seen = daily.select("id", "snapshot_date", F.lit(None).cast("timestamp_ntz").alias("published_at"))
    published = releases.where("published_at is not null").select(
        F.col("repo_id").alias("id"), F.to_date("published_at").alias("snapshot_date"), "published_at")
    # Ordered by day with ties together, a day's own releases count for its snapshot.
    until = Window.partitionBy("id").orderBy("snapshot_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (seen.unionByName(published).withColumn("latest_release_date", F.max("published_at").over(until))
             .where("published_at is null").select("id", "snapshot_date", "latest_release_date"))
    return daily.join(known, ["id", "snapshot_date"], "left")


def repo_snapshots_daily(parsed: DataFrame, raw: DataFrame, releases: DataFrame | None) -> DataFrame:
    """The ``repo_snapshots`` table: one row per (repository, day it was observed)."""
    daily = cleaning.filter_and_fill(observations(parsed, raw)) \
        .withColumn("snapshot_date", F.to_date(F.col("fetched_at")))
    latest = cleaning.latest_per_id(daily, [F.col("fetched_at"), F.col("stars")], ["snapshot_date", "id"])
    end_of_day = F.col("snapshot_date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    if releases is not None:
        latest = with_known_release(latest, releases)
    scored = scoring.with_scores(latest, as_of=end_of_day, group="snapshot_date")
    return conform(scored.withColumn("repo_id", F.col("id")), schemas.REPO_SNAPSHOTS)


# Reference SQL (DuckDB) for the snapshot table, over views named after the tables: the
# scoring statement with one population per day, taken at the end of that day.
def _snapshot_sql() -> str:
    columns = ", ".join(schemas.RAW_REPOS.fieldNames()[:-1])
    observed = f"""(
  SELECT {columns}, NULL::VARCHAR AS readme_content FROM ({PARSE_REPO_PAYLOADS_SQL})
  UNION ALL
  SELECT {columns}, NULL::VARCHAR AS readme_content FROM raw_repos
)"""
    clean = (CLEAN_REPOS_SQL.replace("FROM raw_repos", f"FROM {observed}", 1)
             .replace("SELECT id, full_name, owner,", "SELECT CAST(fetched_at AS DATE) AS snapshot_date, id, "
                      "full_name, owner,", 1)
             .replace("PARTITION BY id ORDER BY", "PARTITION BY snapshot_date, id ORDER BY", 1))
    day_end = "(snapshot_date + INTERVAL 1 DAY)"
    known = f"(SELECT max(r.published_at) FROM raw_releases r WHERE r.repo_id = c.id AND r.published_at < {day_end})"
    score = (SCORE_REPOS_SQL.replace(f"WITH clean AS ({CLEAN_REPOS_SQL})", f"WITH clean AS ({clean})", 1)
             .replace("TIMESTAMP '2026-07-01 00:00:00'", day_end)
             .replace("ri.latest_release_date,\n", f"{known} AS latest_release_date,\n", 1)
             .replace("ri.latest_release_date", known)
             .replace("OVER (ORDER BY", "OVER (PARTITION BY snapshot_date ORDER BY")
             .replace("count(*) OVER ()", "count(*) OVER (PARTITION BY snapshot_date)")
             .replace("\nSELECT id, full_name, owner,", "\nSELECT snapshot_date, id, full_name, owner,", 1))
    return f"""
SELECT id AS repo_id, snapshot_date, stars, forks, open_issues, momentum_score, maintenance_score
FROM ({score})
"""


REPO_SNAPSHOTS_DAILY_SQL = _snapshot_sql()
