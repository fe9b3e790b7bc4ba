"""The daily pipeline: ingest a run, transform the raw table, export, and backfills.

Tables live in a warehouse folder as versioned Parquet tables (see ``sources.store``):
``raw_repos``, ``repos``, ``quarantine`` (rejected payloads) and ``export``. Every write
creates a new committed version, so readers never see a partial table and a rerun after
a stop simply writes the same content again.

Ingestion is written for many runs at once. A run's batch is its main search results
plus its new rising repositories; the batch replaces its ids in the raw table. README
reuse chains across runs (a README stored less than 24 hours before a run is kept, and
keeping it renews its age), so applying runs R1..Rk one after another equals a single
job that, per id, follows the chain of consecutive reuses back to the run whose README
was actually taken from the landed fetches. ``batch_rows`` computes that in one pass;
``replay_ingest_runs`` works out many runs that way and then commits them one by one to a
change log, so a stopped replay goes on with the run after the last one committed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions import exprs
from ..operators import discovery, scoring
from ..operators.discovery import (CANDIDATES_CTE, CLOCK_CTE, DISCOVERED_CTE, LATEST_RUN_CTE, PARSED_CTE,
                                   RISING_CTE)
from ..operators.upsert import newest_batch, upsert_raw_repos
from ..sources import payloads as payload_parsing
from ..sources import schemas, store
from ..sources.payloads import REJECT_PAYLOADS_SQL
from ..sources.tables import conform


_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Folder holding the pipeline's versioned tables."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


@dataclass
class RunResult:
    table: DataFrame
    rows_written: int
    folder: str | None = None


STORED_TABLES = ("raw_repos", "raw_contributors", "raw_releases", "repos", "repo_snapshots")


def init_tables(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Create every stored table that has no committed version yet, empty and typed, and
    stamp the schema version in ``_meta``. Idempotent: existing tables are left alone and
    the stamp is rewritten only when it differs. Returns the names created.
    """
    created = []
    for name in STORED_TABLES:
        path = warehouse.table(name)
        if store.latest_version(spark, path) is None:
            store.write_version(store.empty(spark, schemas.TABLES[name]), path)
            created.append(name)
    meta_path = warehouse.table("_meta")
    meta = store.read_latest(spark, meta_path, schemas.META)
    stamped = None if meta is None else meta.where(F.col("key") == "schema_version").first()
    if stamped is None or stamped["value"] != config.SCHEMA_VERSION:
        rows = [] if meta is None else [tuple(r) for r in meta.where(F.col("key") != "schema_version").collect()]
        store.write_version(spark.createDataFrame(rows + [("schema_version", config.SCHEMA_VERSION)],
                                                  schemas.META), meta_path)
    return created


def _clock(payloads: DataFrame, run: int | None, as_of) -> DataFrame:
    clock = discovery.run_clock(payloads if run is None else payloads.where(F.col("run_id") == run))
    if as_of is not None:
        clock = clock.withColumn("as_of", exprs.timestamp_literal(as_of))
    return clock


def batches(parsed: DataFrame, clock: DataFrame, run: int | None = None,
            limit: int | None = config.REPOS_PER_TOPIC) -> DataFrame:
    """Ingestion batches (merge candidates) of every run in ``clock``, keyed by ``run_id``."""
    discovered = discovery.discover_repos(parsed, run, limit)
    rising = discovery.recent_rising(parsed, clock, run)
    fresh_rising = discovery.new_rising_repos(rising, discovered)
    return discovery.merge_candidates(discovered, fresh_rising, parsed, run)


def batch_rows(stored: DataFrame, candidates: DataFrame, clock: DataFrame, readme_payloads: DataFrame,
               every_run: bool = False) -> DataFrame:
    """The rows that the batches of several runs, applied in run order, leave in the raw table,
    with their READMEs; with ``every_run`` also those that a later run replaces.

    Per id and run: the README is reused when the table before that run holds a README
    for the id fetched at most 24 hours before the run's ``as_of`` (the previous batch row
    of the id, or for its first batch a fresh stored README); otherwise it is the newest
    landed README for the batch row's name, decoded, or ''. So a row's README comes from
    the run where its chain of reuses started.
    """
    window_hours = F.expr(f"INTERVAL {config.README_REUSE_HOURS} HOURS")
    rows = candidates.join(clock, "run_id")
    by_id = Window.partitionBy("id").orderBy("run_id")
    rows = rows.withColumns({
        "_prev_fetch": F.lag("fetched_at").over(by_id),
        "_first_run": F.min("run_id").over(Window.partitionBy("id")),
        "_last_run": F.max("run_id").over(Window.partitionBy("id")),
    })
    # Stored READMEs reusable at the first batch run of each id.
    firsts = rows.where(F.col("run_id") == F.col("_first_run")).select("id", F.col("as_of").alias("_first_as_of"))
    cutoff = F.col("_first_as_of") - window_hours
    stored_fresh = (stored.select("id", "fetched_at", "readme_content")
                    .where(F.col("readme_content").isNotNull())
                    .join(firsts, "id")
                    .where(F.col("fetched_at") >= cutoff)
                    .groupBy("id")
                    .agg(F.max_by(F.col("readme_content"), F.struct("fetched_at", "readme_content"))
                         .alias("_stored_readme")))
    rows = rows.join(stored_fresh, "id", "left")
    reuse = F.when(F.col("run_id") == F.col("_first_run"), F.col("_stored_readme").isNotNull()) \
        .otherwise(F.col("_prev_fetch") >= F.col("as_of") - window_hours)
    rows = rows.withColumn("_reuse", reuse)
    running = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_source_run", F.max(F.when(~F.col("_reuse"), F.col("run_id"))).over(running))
    source = rows.select("id", F.col("run_id").alias("_source_run"),
                         F.col("full_name").alias("_source_name"), F.col("as_of").alias("_source_as_of"))
    kept = rows if every_run else rows.where(F.col("run_id") == F.col("_last_run"))
    kept = kept.join(source, ["id", "_source_run"], "left")
    # Landed READMEs: newest per (name, as_of) among the kept rows that need one.
    wanted = kept.where(F.col("_source_run").isNotNull()) \
        .select("id", "_source_run", F.col("_source_name").alias("full_name"), F.col("_source_as_of").alias("_as_of")).distinct()
    names = wanted.select("full_name").distinct()
    landed = readme_payloads.join(names, "full_name", "left_semi")
    matched = wanted.join(landed, "full_name").where(F.col("fetched_at") <= F.col("_as_of"))
    newest = matched.groupBy("id", "_source_run").agg(F.max("fetched_at").alias("_newest"))
    texts = (matched.join(newest, ["id", "_source_run"]).where(F.col("fetched_at") == F.col("_newest"))
             .select("id", "_source_run", exprs.decode_base64_text(F.col("content")).alias("_text"))
             .groupBy("id", "_source_run").agg(F.max("_text").alias("_landed_readme")))
    return kept.join(texts, ["id", "_source_run"], "left").withColumn(
        "readme_content",
        F.when(F.col("_source_run").isNull(), F.col("_stored_readme"))
        .otherwise(F.coalesce(F.col("_landed_readme"), F.lit(""))))


def _parsed_and_rejects(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    return payload_parsing.parse_once(payloads)


def ingest_repos(spark: SparkSession, payloads: DataFrame, readme_payloads: DataFrame,
                 stored: DataFrame, warehouse: Warehouse, run: int | None = None, as_of=None,
                 limit: int | None = config.REPOS_PER_TOPIC) -> RunResult:
    """Run one daily ingestion and write the new raw table as a new version.

    Discovers the run's repositories, adds its new rising ones, reuses READMEs stored
    within 24 hours, attaches landed READMEs to the rest, quarantines rejected payloads
    and upserts the batch by id. Returns the new table (read back) and the batch size.
    """
    if run is None:
        run = discovery.latest_run(payloads)
    run_rows = payloads.where(F.col("run_id") == run)
    # One run's rows: parsed in place; the batch built from them is checkpointed below.
    annotated = payload_parsing.annotate(run_rows)
    parsed, rejects = payload_parsing.parse_annotated(annotated), payload_parsing.rejects_annotated(annotated)
    store.write_version(rejects, warehouse.table("quarantine"), number=run)
    clock = _clock(payloads, run, as_of)
    candidates = batches(parsed, clock, run, limit).checkpoint(eager=True)
    written = candidates.count()
    table = upsert_raw_repos(stored, batch_rows(stored, candidates, clock, readme_payloads))
    # The next version number: re-ingesting an older run still becomes the current table.
    folder = store.write_version(table, warehouse.table("raw_repos"))
    return RunResult(store.read_version(spark, folder, schemas.RAW_REPOS), written, folder)


def upsert_batch(spark: SparkSession, stored: DataFrame, batch: DataFrame, warehouse: Warehouse) -> RunResult:
    """Merge ``batch`` into the stored raw table as a new version; returns it with the batch's row count."""
    batch = batch.checkpoint(eager=True)
    folder = store.write_version(upsert_raw_repos(stored, batch), warehouse.table("raw_repos"))
    return RunResult(store.read_version(spark, folder, schemas.RAW_REPOS), batch.count(), folder)


REPLAYED = T.StructType([*schemas.RAW_REPOS.fields, T.StructField("batch", T.LongType())])


def replay_ingest_runs(spark: SparkSession, payloads: DataFrame, readme_payloads: DataFrame,
                       warehouse: Warehouse, runs_per_step: int = 30,
                       limit: int | None = config.REPOS_PER_TOPIC) -> RunResult:
    """Rebuild the raw table from an empty one by applying every landed run in order.

    The batches of ``runs_per_step`` runs (each with its own latest fetch as ``as_of``) are worked
    out in one job and written by run. Then each run is committed in turn, as its own change of
    the table: a write as large as its batch. A stopped replay, called again with the same
    warehouse, goes on with the run after the last one committed. The finished table becomes
    the warehouse's newest raw table.
    """
    runs = [r[0] for r in payloads.select("run_id").distinct().orderBy("run_id").collect()]
    changes_path, settle = warehouse.table("replayed_runs"), newest_batch(["id"])
    done = max(store.committed_versions(spark, changes_path), default=None)
    pending = [r for r in runs if done is None or r > done]
    written = 0
    for start in range(0, len(pending), max(1, runs_per_step)):
        step = pending[start:start + max(1, runs_per_step)]
        step_rows = payloads.where(F.col("run_id").isin(step))
        parsed, _ = _parsed_and_rejects(step_rows)
        clock = discovery.run_clock(step_rows)
        candidates = batches(parsed, clock, None, limit).checkpoint(eager=True)
        written += candidates.count()
        # Only READMEs young enough for the step's first run can be reused; the others, most of the table, need not move.
        first = clock.agg(F.min("as_of")).first()[0]
        young = F.col("fetched_at") >= exprs.timestamp_literal(first) - F.expr(f"INTERVAL {config.README_REUSE_HOURS} HOURS")
        current = settle(store.read_changes(spark, changes_path, REPLAYED).select(
            "id", "batch", "fetched_at", F.when(young, F.col("readme_content")).alias("readme_content")))
        rows = batch_rows(current, candidates, clock, readme_payloads, every_run=True)
        rows = conform(rows.withColumn("batch", F.col("run_id")), REPLAYED).hint("rebalance", "batch")
        by_run = store.read_version(
            spark, store.write_version(rows, warehouse.table("replay_steps"), partition_by="batch"), REPLAYED)
        for run in step:
            store.append_changes(by_run.where(F.col("batch") == run), changes_path, run, settle)
    table = conform(settle(store.read_changes(spark, changes_path, REPLAYED)), schemas.RAW_REPOS)
    folder = store.write_version(table, warehouse.table("raw_repos"))
    return RunResult(store.read_version(spark, folder, schemas.RAW_REPOS), written, folder)


def transform_repos(spark: SparkSession, raw: DataFrame, contributors: DataFrame | None,
                    releases: DataFrame | None, warehouse: Warehouse,
                    as_of=config.DEFAULT_AS_OF) -> RunResult:
    """Clean and score the whole raw table and write it as the new ``repos`` version.

    Every score depends on the full population, so the table is always recomputed in
    full. Returns the written table, read back, and its row count.
    """
    scored = scoring.score_raw(raw, contributors, releases, as_of)
    folder = store.write_version(scored, warehouse.table("repos"))
    table = store.read_version(spark, folder, schemas.REPOS)
    return RunResult(table, table.count(), folder)


def export_repos(spark: SparkSession, repos: DataFrame, export_path: str,
                 single_file: bool = False) -> RunResult:
    """Publish the scored table as a plain Parquet folder at ``export_path``.

    The new export is written beside the old one and then takes its place; the old one is kept
    as ``<export_path>.previous-<id>``. One output file only on request; otherwise Spark
    writes one file per partition.
    """
    out = conform(repos, schemas.REPOS)
    if single_file:
        out = out.coalesce(1)
    store.publish(out, export_path)
    table = store.read_version(spark, export_path, schemas.REPOS)
    return RunResult(table, table.count(), export_path)


def load_raw(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The newest committed raw table of the warehouse, or an empty typed one."""
    table = store.read_latest(spark, warehouse.table("raw_repos"), schemas.RAW_REPOS)
    return table if table is not None else store.empty(spark, schemas.RAW_REPOS)


def load_repos(spark: SparkSession, warehouse: Warehouse, export_path: str | None = None) -> DataFrame:
    """The scored table for the views: the ``repos`` table, else the export, else empty."""
    table = store.read_latest(spark, warehouse.table("repos"), schemas.REPOS)
    if table is None and export_path is not None and (found := store.published(spark, export_path)):
        table = store.read_version(spark, found, schemas.REPOS)
    return table if table is not None else store.empty(spark, schemas.REPOS)


def daily_refresh(spark: SparkSession, payloads: DataFrame, readme_payloads: DataFrame,
                  stored: DataFrame, contributors: DataFrame | None, releases: DataFrame | None,
                  warehouse: Warehouse, run: int | None = None, as_of=None,
                  limit: int | None = config.REPOS_PER_TOPIC) -> tuple[RunResult, RunResult, RunResult]:
    """Make sure the stored tables exist, ingest one run, transform the new raw table with
    the same ``as_of``, export."""
    init_tables(spark, warehouse)
    if run is None:
        run = discovery.latest_run(payloads)
    if as_of is None:
        as_of = discovery.run_as_of(payloads, run)
    ingested = ingest_repos(spark, payloads, readme_payloads, stored, warehouse, run, as_of, limit)
    transformed = transform_repos(spark, ingested.table, contributors, releases, warehouse, as_of)
    exported = export_repos(spark, transformed.table, warehouse.table("export"))
    _log.info("daily refresh of run %s: %d repositories ingested, %d scored rows written",
              run, ingested.rows_written, transformed.rows_written)
    return ingested, transformed, exported


COUNT_COLUMNS = ("unique_repos", "rising_candidates", "new_rising", "cached", "uncached", "written", "rejected")


def run_counts(payloads: DataFrame, stored: DataFrame, run: int | None = None, as_of=None,
               limit: int | None = config.REPOS_PER_TOPIC) -> DataFrame:
    """What each run reports, for one run or (``run=None``) every landed run at once.

    Counts are taken against the given stored table, not a replay. A run with an empty
    main batch stops early: all counts but ``rejected`` are 0.
    """
    rows = payloads if run is None else payloads.where(F.col("run_id") == run)
    parsed, rejects = payload_parsing.parse_once(rows, (
        "run_id", "search_topic", "created_after", "position", "fetched_at", "id", "full_name", "stars", "created_at"))
    clock = _clock(payloads, run, as_of)
    discovered = discovery.discover_repos(parsed, run, limit)
    rising = discovery.recent_rising(parsed, clock, run)
    fresh_rising = discovery.new_rising_repos(rising, discovered)
    candidates = discovery.merge_candidates(discovered, fresh_rising, parsed, run)
    with_clock = candidates.select("run_id", "id").join(clock, "run_id")
    cutoff = F.col("as_of") - F.expr(f"INTERVAL {config.README_REUSE_HOURS} HOURS")
    cached = (with_clock.join(stored.select("id", F.col("fetched_at").alias("_f"), "readme_content"), "id")
              .where(F.col("readme_content").isNotNull() & (F.col("_f") >= cutoff))
              .select("run_id", "id").distinct())

    def per_run(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    out = clock.select("run_id")
    for df, name in ((discovered, "unique_repos"), (rising, "rising_candidates"), (fresh_rising, "new_rising"),
                     (cached, "cached"), (candidates, "written"), (rejects, "rejected")):
        out = out.join(per_run(df, name), "run_id", "left")
    out = out.fillna(0, subset=[c for c in COUNT_COLUMNS if c != "uncached"])
    out = out.withColumn("uncached", F.col("written") - F.col("cached"))
    stopped = F.col("unique_repos") == 0
    return out.select("run_id", *[
        F.col(c).cast("long").alias(c) if c in ("unique_repos", "rejected")
        else F.when(stopped, F.lit(0)).otherwise(F.col(c)).cast("long").alias(c)
        for c in COUNT_COLUMNS])


# Reference SQL (DuckDB) for the run counts and the upsert, over views named after the
# tables. Every run's as_of is its latest fetch; "run R" is the greatest run_id.
def _run_counts_sql(where_run: str) -> str:
    return f"""
WITH {PARSED_CTE}, {CLOCK_CTE}, {DISCOVERED_CTE}, {RISING_CTE}, {CANDIDATES_CTE},
runs AS (SELECT DISTINCT run_id FROM repo_payloads WHERE {where_run}),
cached AS (
  SELECT DISTINCT c.run_id, c.id FROM candidates c JOIN clock k USING (run_id) JOIN raw_repos r ON r.id = c.id
  WHERE r.readme_content IS NOT NULL AND r.fetched_at >= k.as_of - INTERVAL 24 HOUR
),
rejected AS ({REJECT_PAYLOADS_SQL}),
counts AS (
  SELECT run_id,
    (SELECT count(*) FROM discovered d WHERE d.run_id = runs.run_id) AS unique_repos,
    (SELECT count(*) FROM rising r WHERE r.run_id = runs.run_id) AS rising_candidates,
    (SELECT count(*) FROM rising r WHERE r.run_id = runs.run_id
       AND r.id NOT IN (SELECT id FROM discovered d WHERE d.run_id = runs.run_id)) AS new_rising,
    (SELECT count(*) FROM cached c WHERE c.run_id = runs.run_id) AS cached,
    (SELECT count(*) FROM candidates c WHERE c.run_id = runs.run_id) AS written,
    (SELECT count(*) FROM rejected j WHERE j.run_id = runs.run_id) AS rejected
  FROM runs
)
SELECT run_id, unique_repos,
  CASE WHEN unique_repos = 0 THEN 0 ELSE rising_candidates END AS rising_candidates,
  CASE WHEN unique_repos = 0 THEN 0 ELSE new_rising END AS new_rising,
  CASE WHEN unique_repos = 0 THEN 0 ELSE cached END AS cached,
  CASE WHEN unique_repos = 0 THEN 0 ELSE written - cached END AS uncached,
  CASE WHEN unique_repos = 0 THEN 0 ELSE written END AS written,
  rejected
FROM counts
"""


RUN_COUNTS_SQL = _run_counts_sql("run_id = (SELECT max(run_id) FROM repo_payloads)")
RUN_COUNTS_ALL_SQL = _run_counts_sql("true")

UPSERT_RAW_REPOS_SQL = f"""
WITH {PARSED_CTE}, {LATEST_RUN_CTE}, {CLOCK_CTE}, {DISCOVERED_CTE}, {RISING_CTE}, {CANDIDATES_CTE},
batch AS (SELECT * FROM candidates WHERE run_id = (SELECT run_id FROM run))
SELECT {", ".join(schemas.PARSED_REPO_COLUMNS[:14])}, fetched_at, {", ".join(schemas.PARSED_REPO_COLUMNS[14:])},
       NULL::VARCHAR AS readme_content
FROM batch
UNION ALL
SELECT * FROM raw_repos WHERE id IS NULL OR id NOT IN (SELECT id FROM batch)
"""
