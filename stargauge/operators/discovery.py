"""Discovery of one or many daily runs from parsed search results.

A run searches every seed topic twice: a main search (most-starred repositories) and a
recent search (repositories created after a cutoff). All functions here work on every
run at once, keyed by ``run_id``, so a backfill over all runs is one job; pass ``run`` to
restrict to one run (the filter reaches the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import exprs
from ..sources import schemas
from ..sources.payloads import PARSE_REPO_PAYLOADS_SQL
from .cleaning import CLEAN_REPOS_SQL

_NOT_SEED = 1 << 20  # sorts non-seed topics after every seed topic


def run_clock(payloads: DataFrame) -> DataFrame:
    """``run_id`` and its default ``as_of``: the latest ``fetched_at`` landed for the run."""
    return payloads.groupBy("run_id").agg(F.max("fetched_at").alias("as_of"))


def latest_run(payloads: DataFrame) -> int | None:
    row = payloads.agg(F.max("run_id")).first()
    return None if row is None else row[0]


def run_as_of(payloads: DataFrame, run: int):
    row = payloads.where(F.col("run_id") == run).agg(F.max("fetched_at")).first()
    return None if row is None else row[0]


def with_pass(parsed: DataFrame) -> DataFrame:
    """Adds ``is_recent`` (recent search) and ``topic_idx`` (seed-topic search order)."""
    return parsed.withColumns({
        "is_recent": F.col("created_after").isNotNull(),
        "topic_idx": exprs.topic_index(F.col("search_topic")),
    })


def dedup_first_seen(parsed: DataFrame) -> DataFrame:
    """One row per (run, pass, id): the one seen first across the ordered topic searches.

    Lowest topic index, then lowest position, then earliest fetch; rows equal on all
    three are interchangeable (the smallest row, column by column, is taken so the pick is
    deterministic). An aggregation with map-side combining, so a repository found by
    every topic stays cheap.
    """
    df = with_pass(parsed)
    cols = df.columns
    first = F.min(F.struct(
        F.coalesce(F.col("topic_idx"), F.lit(_NOT_SEED)).alias("_t"),
        F.col("position").alias("_p"),
        F.col("fetched_at").alias("_f"),
        *[F.col(c) for c in cols],
    ))
    return (df.groupBy("run_id", "is_recent", "id").agg(first.alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols]))


DISCOVER_COLUMNS = ("run_id", "search_topic", "position", "fetched_at") + schemas.PARSED_REPO_COLUMNS


def _effective_limit(limit: int | None) -> int:
    return config.REPOS_PER_TOPIC if not limit else int(limit)


def discover_repos(parsed: DataFrame, run: int | None = None,
                   limit: int | None = config.REPOS_PER_TOPIC) -> DataFrame:
    """Main batch per run: top ``limit`` results of every topic search, first seen wins.

    ``limit`` 0 or None means the default. Rows are not re-filtered by language or topic.
    """
    rows = parsed if run is None else parsed.where(F.col("run_id") == run)
    rows = rows.where(F.col("created_after").isNull() & (F.col("position") <= _effective_limit(limit)))
    return dedup_first_seen(rows).select(*DISCOVER_COLUMNS, "topic_idx")


RISING_COLUMNS = ("rank", "id", "full_name", "stars", "created_at", "topic_idx", "position", "star_velocity")


def recent_first_seen(parsed: DataFrame, run: int | None = None) -> DataFrame:
    rows = parsed if run is None else parsed.where(F.col("run_id") == run)
    rows = rows.where(F.col("created_after").isNotNull()
                      & (F.col("position") <= config.RISING_CANDIDATES_PER_TOPIC))
    return dedup_first_seen(rows)


def recent_rising(parsed: DataFrame, clock: DataFrame, run: int | None = None,
                  top: int = config.RISING_TOP_N) -> DataFrame:
    """Per run, the ``top`` recent-search repositories by stars per day of age.

    ``clock`` gives each run's ``as_of``. Velocity = stars (NULL as 0) / max(whole days
    since creation, 1), 0 without a creation time. Ties keep first-seen order (topic
    index, position, id). The per-run limit is applied map-side before the shuffle.
    """
    # Only what the pick needs is shuffled, no descriptions.
    narrow = parsed.select("run_id", "search_topic", "created_after", "position", "fetched_at", "id", "full_name", "stars", "created_at")
    seen = recent_first_seen(narrow, run).join(clock, "run_id")
    age = F.greatest(exprs.whole_days(F.col("created_at"), F.col("as_of")), F.lit(1)).cast("double")
    velocity = F.when(F.col("created_at").isNull(), F.lit(0.0)) \
        .otherwise(F.coalesce(F.col("stars"), F.lit(0)).cast("double") / age)
    scored = seen.withColumn("star_velocity", velocity)
    w = Window.partitionBy("run_id").orderBy(
        F.desc("star_velocity"), F.asc_nulls_last("topic_idx"), F.asc("position"), F.asc("id"))
    return (scored.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top).select("run_id", *RISING_COLUMNS))


def new_rising_repos(rising: DataFrame, discovered: DataFrame) -> DataFrame:
    """Rising rows whose id the run's main batch does not hold (the top cut came first)."""
    return rising.join(discovered.select("run_id", "id"), ["run_id", "id"], "left_anti") \
        .select("run_id", *RISING_COLUMNS)


MERGE_COLUMNS = ("fetched_at",) + schemas.PARSED_REPO_COLUMNS + ("source",)


def merge_candidates(discovered: DataFrame, new_rising: DataFrame, parsed: DataFrame,
                     run: int | None = None) -> DataFrame:
    """A run's ingestion batch: its main batch plus its new rising repositories.

    Rising rows are their first-seen recent-search rows. A run without a main batch gets
    no batch at all, even if it has rising rows.
    """
    main = discovered.select("run_id", *MERGE_COLUMNS[:-1], F.lit("main").alias("source"))
    seen = recent_first_seen(parsed, run)
    rising = (seen.join(new_rising.select("run_id", "id"), ["run_id", "id"], "left_semi")
              .join(discovered.select("run_id").distinct(), "run_id", "left_semi")
              .select("run_id", *MERGE_COLUMNS[:-1], F.lit("rising").alias("source")))
    return main.unionByName(rising)


def lookback_cutoff(as_of, days: int = config.RISING_LOOKBACK_DAYS):
    """The date ``days`` days before the date of ``as_of`` (the recent search's cutoff)."""
    import datetime as dt
    moment = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return moment.date() - dt.timedelta(days=days)


def recent_repos_per_topic(clean: DataFrame, as_of=config.DEFAULT_AS_OF,
                           language: str = config.LANGUAGE) -> DataFrame:
    """The recent topic search answered from the repository table: per seed topic, the
    200 most starred repositories created after the 60-day lookback cutoff."""
    return top_repos_per_topic(clean, language, config.RISING_CANDIDATES_PER_TOPIC, lookback_cutoff(as_of))


def top_repos_per_topic(clean: DataFrame, language: str = config.LANGUAGE,
                        limit: int = config.REPOS_PER_TOPIC, created_after=None) -> DataFrame:
    """The topic search answered from the repository table.

    For each seed topic: repositories whose topics contain it exactly, whose language
    matches case-insensitively (NULL never matches) and, with a date, created strictly
    after it; the ``limit`` most starred, ties to the smaller id. Each topic list is cut to
    the seed topics it holds before it is exploded; the per-topic limit is applied
    map-side, so a topic held by most repositories is cut down before the shuffle.
    """
    rows = clean.where(F.lower(F.col("language")) == F.lit(language.lower()))
    if created_after is not None:
        rows = rows.where(F.to_date(F.col("created_at")) > F.lit(str(created_after)).cast("date"))
    seeds = F.array(*[F.lit(t) for t in config.SEED_TOPICS])
    # Only seed topics are exploded (array_intersect also drops repeats), so no join is needed.
    tagged = rows.select("id", "full_name", "stars",
                         F.explode(F.array_intersect(F.col("topics"), seeds)).alias("topic"))
    joined = tagged.withColumn("topic_idx", exprs.topic_index(F.col("topic")))
    w = Window.partitionBy("topic").orderBy(F.desc_nulls_last("stars"), F.asc("id"))
    return (joined.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= limit)
            .select("topic", "topic_idx", "rank", "id", "full_name", "stars"))


# Reference SQL (DuckDB) for discovery, over a view named repo_payloads; "run R" is the
# greatest run_id and its as_of the run's latest fetched_at.
PARSED_CTE = f"parsed AS ({PARSE_REPO_PAYLOADS_SQL})"
_SEED_INDEX_SQL = ("CASE search_topic " + " ".join(f"WHEN '{t}' THEN {i}" for i, t in enumerate(config.SEED_TOPICS))
                   + " END")
_ROW_COLUMNS = ", ".join(f"{c} ASC NULLS FIRST" for c in
                         ("run_id", "search_topic", "created_after", "position", "fetched_at")
                         + schemas.PARSED_REPO_COLUMNS)
_FIRST_SEEN = f"""first_seen AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, is_recent, id
              ORDER BY coalesce(topic_idx, {_NOT_SEED}), position, fetched_at, {_ROW_COLUMNS}) AS _rn
    FROM (SELECT *, created_after IS NOT NULL AS is_recent, {_SEED_INDEX_SQL} AS topic_idx FROM parsed)
  ) WHERE _rn = 1
)"""

DEDUP_FIRST_SEEN_SQL = f"""
WITH {PARSED_CTE}, {_FIRST_SEEN}
SELECT * FROM first_seen
"""

LATEST_RUN_CTE = "run AS (SELECT max(run_id) AS run_id FROM repo_payloads)"
CLOCK_CTE = "clock AS (SELECT run_id, max(fetched_at) AS as_of FROM repo_payloads GROUP BY run_id)"
DISCOVERED_CTE = f"""discovered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id
              ORDER BY coalesce(topic_idx, {_NOT_SEED}), position, fetched_at, {_ROW_COLUMNS}) AS _rn
    FROM (SELECT *, {_SEED_INDEX_SQL} AS topic_idx FROM parsed
          WHERE created_after IS NULL AND position <= 150)
  ) WHERE _rn = 1
)"""
RISING_CTE = f"""recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id
              ORDER BY coalesce(topic_idx, {_NOT_SEED}), position, fetched_at, {_ROW_COLUMNS}) AS _rn
    FROM (SELECT *, {_SEED_INDEX_SQL} AS topic_idx FROM parsed
          WHERE created_after IS NOT NULL AND position <= 200)
  ) WHERE _rn = 1
),
rising AS (
  SELECT * FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.run_id
              ORDER BY star_velocity DESC, topic_idx ASC NULLS LAST, position, id)::INTEGER AS rank
    FROM (SELECT recent.*, CASE WHEN created_at IS NULL THEN 0.0::DOUBLE
                 ELSE coalesce(stars, 0)::DOUBLE / greatest(date_sub('day', created_at, clock.as_of), 1) END
                 AS star_velocity
          FROM recent JOIN clock USING (run_id)) r
  ) WHERE rank <= 100
)"""
RISING_SQL_COLUMNS = "rank, id, full_name, stars, created_at, topic_idx::INTEGER AS topic_idx, position, star_velocity"
_DISCOVER_COLUMNS = ("run_id, search_topic, position, fetched_at, " + ", ".join(schemas.PARSED_REPO_COLUMNS))

DISCOVER_REPOS_SQL = f"""
WITH {PARSED_CTE}, {LATEST_RUN_CTE}, {DISCOVERED_CTE}
SELECT {_DISCOVER_COLUMNS} FROM discovered WHERE run_id = (SELECT run_id FROM run)
"""

RECENT_RISING_SQL = f"""
WITH {PARSED_CTE}, {LATEST_RUN_CTE}, {CLOCK_CTE}, {RISING_CTE}
SELECT {RISING_SQL_COLUMNS} FROM rising WHERE run_id = (SELECT run_id FROM run)
"""

RISING_PER_RUN_SQL = f"""
WITH {PARSED_CTE}, {CLOCK_CTE}, {RISING_CTE}
SELECT run_id, {RISING_SQL_COLUMNS} FROM rising
"""

NEW_RISING_REPOS_SQL = f"""
WITH {PARSED_CTE}, {LATEST_RUN_CTE}, {CLOCK_CTE}, {DISCOVERED_CTE}, {RISING_CTE}
SELECT {RISING_SQL_COLUMNS} FROM rising
WHERE run_id = (SELECT run_id FROM run)
  AND id NOT IN (SELECT id FROM discovered WHERE run_id = (SELECT run_id FROM run))
"""

CANDIDATES_CTE = f"""candidates AS (
  SELECT run_id, fetched_at, {", ".join(schemas.PARSED_REPO_COLUMNS)}, 'main' AS source FROM discovered
  UNION ALL
  SELECT r.run_id, r.fetched_at, {", ".join("r." + c for c in schemas.PARSED_REPO_COLUMNS)}, 'rising'
  FROM recent r
  WHERE (r.run_id, r.id) IN (SELECT run_id, id FROM rising)
    AND (r.run_id, r.id) NOT IN (SELECT run_id, id FROM discovered)
    AND r.run_id IN (SELECT run_id FROM discovered)
)"""

MERGE_CANDIDATES_SQL = f"""
WITH {PARSED_CTE}, {LATEST_RUN_CTE}, {CLOCK_CTE}, {DISCOVERED_CTE}, {RISING_CTE}, {CANDIDATES_CTE}
SELECT * EXCLUDE (run_id) FROM candidates WHERE run_id = (SELECT run_id FROM run)
"""

def _top_repos_sql(limit: int, created_after: str | None) -> str:
    after = f" AND CAST(c.created_at AS DATE) > DATE '{created_after}'" if created_after else ""
    return f"""
WITH clean AS ({CLEAN_REPOS_SQL}),
seeds AS (SELECT * FROM (VALUES {", ".join(f"('{t}', {i})" for i, t in enumerate(config.SEED_TOPICS))})
          AS s(topic, topic_idx)),
tagged AS (
  SELECT DISTINCT c.id, c.full_name, c.stars, s.topic, s.topic_idx
  FROM clean c, seeds s
  WHERE list_contains(c.topics, s.topic) AND lower(c.language) = 'python'{after}
)
SELECT topic, topic_idx::INTEGER AS topic_idx, rank::INTEGER AS rank, id, full_name, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY stars DESC NULLS LAST, id) AS rank FROM tagged
) WHERE rank <= {limit}
"""


TOP_REPOS_PER_TOPIC_SQL = _top_repos_sql(150, None)
# The recent search at the default scoring time 2026-07-01: created after 2026-05-02.
RECENT_REPOS_PER_TOPIC_SQL = _top_repos_sql(200, "2026-05-02")
