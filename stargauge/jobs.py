"""Ready-to-run jobs over a folder of landed tables.

Every job takes a Spark session and the folder holding the table files
(``<folder>/<table>.parquet``) and returns a DataFrame. Scoring jobs use the default
``as_of`` (2026-07-01 00:00); ingestion jobs default to the latest landed run. Jobs
that write tables (ingest, transform, export, replay, streams) keep them in a new folder
under the session's shared checkpoint folder and return what they wrote, read back.

Single-item views need a choice (a name, a search term); their jobs take it from the
first logged dashboard request of that kind in ``view_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config
from .operators import approx, cleaning, discovery, readme_cache, scoring
from .operators.ranking import rank_normalize
from .plans import activity, contributors, pipeline, renames, requests, snapshots, trends, usage, views
from .plans.pipeline import Warehouse
from .session import prepare, scratch_folder
from .sources import payloads as payload_parsing
from .sources import readmes as readme_decoding
from .sources import schemas, store, tables
from .streaming import payload_stream, trending
from .streaming.payload_stream import StreamPaths


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_raw_repos(spark, data_dir)


def _without_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.without_readmes(_raw(spark, data_dir))


def _contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored contributors; none when the table is absent."""
    found = tables.read_optional(spark, data_dir, "raw_contributors")
    return store.empty(spark, schemas.TABLES["raw_contributors"]) if found is None else found


def scored_repos(spark: SparkSession, data_dir: str, as_of=config.DEFAULT_AS_OF, readmes: bool = True) -> DataFrame:
    """Clean and score the stored raw tables (missing activity tables count as empty).

    Views that show no README pass ``readmes=False``, and Spark then never reads that column.
    """
    raw = _raw(spark, data_dir) if readmes else _without_readmes(spark, data_dir)
    return scoring.score_raw(raw, tables.read_optional(spark, data_dir, "raw_contributors"),
                             tables.read_optional(spark, data_dir, "raw_releases"), as_of)


def _first_request(spark: SparkSession, data_dir: str, view: str, column: str):
    row = (tables.read_table(spark, data_dir, "view_requests")
           .where((F.col("view") == view) & F.col(column).isNotNull())
           .orderBy("request_id").select(column).first())
    return None if row is None else row[0]


# --- raw table ---------------------------------------------------------------------------

def read_raw_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw table, unchanged, duplicates included, with its declared schema."""
    return _raw(spark, data_dir)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored row per id (newest fetch, then most stars), with no other cleaning."""
    return cleaning.dedup_latest(_raw(spark, data_dir))


def clean_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw table without forks and incomplete rows, defaults filled, latest row per id."""
    return cleaning.clean_repos(_raw(spark, data_dir))


def check_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys and missing required values in each stored raw table."""
    prepare(spark)
    found = {name: tables.read_optional(spark, data_dir, name)
             for name in ("raw_repos", "raw_contributors", "raw_releases")}
    return cleaning.check_table_keys({k: v for k, v in found.items() if v is not None})


# --- scoring -----------------------------------------------------------------------------

def contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contributors per repository id."""
    prepare(spark)
    return scoring.contributor_counts(tables.read_table(spark, data_dir, "raw_contributors"))


def release_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct releases and the latest release date per repository id."""
    prepare(spark)
    return scoring.release_info(tables.read_table(spark, data_dir, "raw_releases"))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repository's ten biggest contributors."""
    prepare(spark)
    return scoring.top_contributors(_contributors(spark, data_dir))


def score_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributors scored by their share in popular repositories and in those of other strong contributors."""
    return contributors.score_contributors(_contributors(spark, data_dir), cleaning.clean_repos(_without_readmes(spark, data_dir)))


def rank_stars_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rank of stars per day over all cleaned repositories."""
    clean = cleaning.clean_repos(_without_readmes(spark, data_dir))
    return rank_normalize(scoring.rank_input(clean, "stars_per_day"), "stars_per_day")


def assign_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every cleaned repository, from its own topic order."""
    return scoring.assign_category(cleaning.clean_repos(_without_readmes(spark, data_dir)))


def score_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored repository table (ages, ratios, activity, scores, category)."""
    return scored_repos(spark, data_dir)


# --- dashboard views ---------------------------------------------------------------------

def _categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every cleaned repository; views that only count categories need no scores."""
    return scoring.assign_category(cleaning.clean_repos(_without_readmes(spark, data_dir)))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored repositories per category."""
    return views.category_counts(_categories(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all categorized repositories."""
    return views.category_share(_categories(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category labels present, numbered in code-point order."""
    return views.distinct_categories(_categories(spark, data_dir))


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill-down with no selection: every repository, most starred first."""
    return views.category_drilldown(scored_repos(spark, data_dir, readmes=False), None)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default leaderboard: every categorized repository by stars, descending."""
    return views.leaderboard(scored_repos(spark, data_dir, readmes=False))


def rising_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 repositories at most 90 days old with the highest momentum."""
    return views.rising_stars(scored_repos(spark, data_dir, readmes=False))


def rising_stars_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 youngest-and-strongest repositories within each category."""
    return views.rising_stars_per_category(scored_repos(spark, data_dir, readmes=False))


def momentum_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 young repositories by momentum, for the stars-per-day scatter."""
    return views.momentum_scatter(scored_repos(spark, data_dir, readmes=False))


def search_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with the first logged search term."""
    repos = cleaning.clean_repos(_without_readmes(spark, data_dir))
    term = _first_request(spark, data_dir, "search", "search_term")
    return views.search_repos(repos, term if term is not None else "")


def lookup_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the repository of the first logged detail request."""
    repos = scored_repos(spark, data_dir)
    names = _first_request(spark, data_dir, "detail", "repo_names") or [None]
    return views.lookup_repo(repos, names[0])


def repo_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail page of the repository of the first logged detail request."""
    repos = scored_repos(spark, data_dir)
    top = scoring.top_contributors(_contributors(spark, data_dir))
    names = _first_request(spark, data_dir, "detail", "repo_names") or [None]
    return views.repo_detail(repos, top, names[0])


def compare_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison of the names of the first logged comparison request."""
    repos = scored_repos(spark, data_dir, readmes=False)
    names = _first_request(spark, data_dir, "compare", "repo_names") or []
    return views.compare_repos(repos, names)


def description_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short description of every repository for comparisons."""
    return views.description_preview(cleaning.clean_repos(_without_readmes(spark, data_dir)))


def repo_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings of every repository's detail card."""
    return views.repo_cards(scored_repos(spark, data_dir, readmes=False))


def absolutize_readme_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every README with relative image links made absolute raw-file URLs."""
    return views.absolutize_readme_images(cleaning.clean_repos(_raw(spark, data_dir)))


# --- landed payloads and discovery ---------------------------------------------------------

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return tables.read_table(spark, data_dir, "repo_payloads")


def parse_repo_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed repository rows from every usable landed search result."""
    return payload_parsing.parse_repo_payloads(_payloads(spark, data_dir))


def reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected payload rows, written to a quarantine table and read back."""
    rejects = payload_parsing.reject_payloads(_payloads(spark, data_dir))
    folder = store.write_version(rejects, Warehouse(scratch_folder(spark, "quarantine")).table("quarantine"))
    return store.read_version(spark, folder, rejects.schema)


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen row per run, search pass and repository."""
    parsed = payload_parsing.parse_repo_payloads(_payloads(spark, data_dir))
    return discovery.dedup_first_seen(parsed)


def _latest_run(spark: SparkSession, data_dir: str):
    payloads = _payloads(spark, data_dir)
    run = discovery.latest_run(payloads)
    return payloads, run


def discover_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main batch of the latest landed run."""
    payloads, run = _latest_run(spark, data_dir)
    parsed = payload_parsing.parse_repo_payloads(payloads.where(F.col("run_id") == run))
    return discovery.discover_repos(parsed, run).drop("topic_idx")


def _run_parts(spark: SparkSession, data_dir: str):
    payloads, run = _latest_run(spark, data_dir)
    parsed = payload_parsing.parse_repo_payloads(payloads.where(F.col("run_id") == run))
    clock = discovery.run_clock(payloads.where(F.col("run_id") == run))
    discovered = discovery.discover_repos(parsed, run)
    rising = discovery.recent_rising(parsed, clock, run)
    return payloads, run, parsed, clock, discovered, rising


def recent_rising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising pick of the latest landed run."""
    *_, rising = _run_parts(spark, data_dir)
    return rising.drop("run_id")


def new_rising_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising picks of the latest run that its main batch does not hold."""
    _, _, _, _, discovered, rising = _run_parts(spark, data_dir)
    return discovery.new_rising_repos(rising, discovered).drop("run_id")


def _candidates(spark: SparkSession, data_dir: str):
    payloads, run, parsed, clock, discovered, rising = _run_parts(spark, data_dir)
    fresh = discovery.new_rising_repos(rising, discovered)
    return payloads, run, clock, discovery.merge_candidates(discovered, fresh, parsed, run)


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's ingestion batch: main batch plus new rising repositories."""
    *_, candidates = _candidates(spark, data_dir)
    return candidates.drop("run_id")


def rising_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising pick of every landed run, each with its own latest fetch as ``as_of``."""
    payloads = _payloads(spark, data_dir)
    parsed = payload_parsing.parse_repo_payloads(payloads)
    return discovery.recent_rising(parsed, discovery.run_clock(payloads))


def top_repos_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-starred Python repositories per seed topic, from the repository table."""
    return discovery.top_repos_per_topic(cleaning.clean_repos(_without_readmes(spark, data_dir)))


def recent_repos_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent topic search (created in the last 60 days, 200 per topic) from the table."""
    return discovery.recent_repos_per_topic(cleaning.clean_repos(_without_readmes(spark, data_dir)))


# --- README reuse ------------------------------------------------------------------------

def fresh_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored READMEs young enough (24 hours) to reuse at the default scoring time."""
    return readme_cache.fresh_readmes(_raw(spark, data_dir), config.DEFAULT_AS_OF)


def _readme_parts(spark: SparkSession, data_dir: str):
    payloads, run, clock, candidates = _candidates(spark, data_dir)
    as_of = discovery.run_as_of(payloads, run)
    fresh = readme_cache.fresh_readmes(tables.read_raw_repos(spark, data_dir), as_of)
    cached = readme_cache.cached_readmes(fresh, candidates)
    return as_of, candidates, cached


def cached_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reusable stored READMEs for the latest run's batch."""
    _, _, cached = _readme_parts(spark, data_dir)
    return cached


def readme_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch repositories of the latest run that need a README fetched."""
    _, candidates, cached = _readme_parts(spark, data_dir)
    return readme_cache.readme_worklist(candidates, cached)


def decode_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed README decoded from base64 and capped; '' on failure."""
    prepare(spark)
    return readme_decoding.decode_readmes(tables.read_table(spark, data_dir, "readme_payloads"))


def attach_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's README worklist with each repository's newest landed README."""
    as_of, candidates, cached = _readme_parts(spark, data_dir)
    work = readme_cache.readme_worklist(candidates, cached)
    return readme_cache.attach_readmes(work, tables.read_table(spark, data_dir, "readme_payloads"), as_of)


def readmes_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repository's latest README, also if it was fetched under an earlier name."""
    parsed = payload_parsing.parse_repo_payloads(_payloads(spark, data_dir))
    return renames.readmes_across_renames(parsed.select("id", "full_name", "fetched_at"), tables.read_table(spark, data_dir, "readme_payloads"))


# --- pipeline ----------------------------------------------------------------------------

def upsert_raw_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's batch (without READMEs) merged into the stored raw table, written
    as a new table version and read back."""
    *_, candidates = _candidates(spark, data_dir)
    return pipeline.upsert_batch(spark, tables.read_raw_repos(spark, data_dir), candidates,
                                 Warehouse(scratch_folder(spark, "upsert"))).table


def ingest_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily ingestion of the latest landed run into the stored raw table."""
    prepare(spark)
    result = pipeline.ingest_repos(
        spark, tables.read_table(spark, data_dir, "repo_payloads"),
        tables.read_table(spark, data_dir, "readme_payloads"), tables.read_raw_repos(spark, data_dir),
        Warehouse(scratch_folder(spark, "ingest")))
    return result.table


def ingest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed contributor and release fetches merged into their stored tables, both in one result."""
    prepare(spark)
    done = activity.ingest_activity(
        spark, tables.read_table(spark, data_dir, "contributor_payloads"), tables.read_table(spark, data_dir, "release_payloads"),
        tables.read_optional(spark, data_dir, "raw_contributors"), tables.read_optional(spark, data_dir, "raw_releases"),
        Warehouse(scratch_folder(spark, "activity")))
    return activity.activity_rows(done["raw_contributors"].table, done["raw_releases"].table)


def transform_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored table written as a new version and read back."""
    prepare(spark)
    result = pipeline.transform_repos(
        spark, tables.read_raw_repos(spark, data_dir), tables.read_optional(spark, data_dir, "raw_contributors"),
        tables.read_optional(spark, data_dir, "raw_releases"), Warehouse(scratch_folder(spark, "transform")))
    return result.table


def export_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored table published as a Parquet folder and read back."""
    warehouse = Warehouse(scratch_folder(spark, "export"))
    result = pipeline.export_repos(spark, scored_repos(spark, data_dir), warehouse.table("export"))
    return result.table


def load_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored table written by a transform, loaded the way the views load it."""
    prepare(spark)
    warehouse = Warehouse(scratch_folder(spark, "load"))
    pipeline.transform_repos(
        spark, tables.read_raw_repos(spark, data_dir), tables.read_optional(spark, data_dir, "raw_contributors"),
        tables.read_optional(spark, data_dir, "raw_releases"), warehouse)
    return pipeline.load_repos(spark, warehouse, warehouse.table("export"))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run: ingest the latest run, score the new raw table, export it."""
    prepare(spark)
    _, _, exported = pipeline.daily_refresh(
        spark, tables.read_table(spark, data_dir, "repo_payloads"),
        tables.read_table(spark, data_dir, "readme_payloads"), tables.read_raw_repos(spark, data_dir),
        tables.read_optional(spark, data_dir, "raw_contributors"),
        tables.read_optional(spark, data_dir, "raw_releases"), Warehouse(scratch_folder(spark, "refresh")))
    return exported.table


def replay_ingest_runs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The raw table rebuilt from empty by applying every landed run in order.

    Given the ``warehouse`` folder of a stopped replay, only runs after its last one are applied.
    """
    prepare(spark)
    result = pipeline.replay_ingest_runs(
        spark, tables.read_table(spark, data_dir, "repo_payloads"),
        tables.read_table(spark, data_dir, "readme_payloads"), Warehouse(warehouse or scratch_folder(spark, "replay")))
    return result.table


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts the latest ingestion run reports."""
    payloads, run = _latest_run(spark, data_dir)
    return pipeline.run_counts(payloads, tables.read_raw_repos(spark, data_dir), run)


def run_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion counts of every landed run, against the stored raw table."""
    payloads = _payloads(spark, data_dir)
    return pipeline.run_counts(payloads, tables.read_raw_repos(spark, data_dir), None)


# --- logged dashboard requests -------------------------------------------------------------

def _requests(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "view_requests").where(F.col("view") == view)


def batch_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search request answered in one job."""
    repos = cleaning.clean_repos(_without_readmes(spark, data_dir))
    return requests.search_requests(repos, _requests(spark, data_dir, "search"))


def batch_compare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged comparison request answered in one job."""
    repos = scored_repos(spark, data_dir, readmes=False)
    return requests.compare_requests(repos, _requests(spark, data_dir, "compare"))


def batch_detail_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged detail-page request answered in one job."""
    repos = scored_repos(spark, data_dir)
    top = scoring.top_contributors(_contributors(spark, data_dir))
    return requests.detail_requests(repos, top, _requests(spark, data_dir, "detail"))


def batch_rising_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged rising-stars request, each with its own age limit."""
    repos = scored_repos(spark, data_dir, readmes=False)
    return requests.rising_requests(repos, _requests(spark, data_dir, "rising"))


def batch_scatter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged momentum-scatter request, each with its own age limit."""
    repos = scored_repos(spark, data_dir, readmes=False)
    return requests.scatter_requests(repos, _requests(spark, data_dir, "scatter"))


def batch_leaderboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard of every distinct choice in the request log; ``request_boards`` says whose it is."""
    repos = scored_repos(spark, data_dir, readmes=False)
    return requests.boards(repos, requests.leaderboard_choices(_requests(spark, data_dir, "leaderboard")))


def batch_drilldown_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drill-down list of every distinct choice in the request log; ``request_boards`` says whose it is."""
    repos = scored_repos(spark, data_dir, readmes=False)
    return requests.boards(repos, requests.drilldown_choices(_requests(spark, data_dir, "drilldown")))


def request_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which leaderboard or drill-down list answers each logged request for one."""
    board = requests.request_boards(requests.leaderboard_choices(_requests(spark, data_dir, "leaderboard")))
    return board.unionByName(requests.request_boards(requests.drilldown_choices(_requests(spark, data_dir, "drilldown"))))


def dashboard_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log grouped into visits, with their length and path through the views."""
    prepare(spark)
    return usage.dashboard_visits(tables.read_table(spark, data_dir, "view_requests"))


def requested_repo_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars that each opened or compared repository had at that time, and how it has grown since."""
    return usage.requested_repo_growth(tables.read_table(spark, data_dir, "view_requests"), trends.star_observations(_payloads(spark, data_dir)))


# --- streams -----------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, purpose: str) -> StreamPaths:
    prepare(spark)
    return StreamPaths(scratch_folder(spark, purpose))


def stream_upsert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """By-id repository table kept current from the payload files read as a stream."""
    return payload_stream.upsert_payloads(spark, data_dir, _stream_paths(spark, "stream-upsert"))


def stream_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run landing counts from the payload stream, late rows included."""
    return payload_stream.run_counts(spark, data_dir, _stream_paths(spark, "stream-run-counts"))


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category breakdown of every repository seen in the payload stream."""
    return payload_stream.category_counts(spark, data_dir, _stream_paths(spark, "stream-categories"))


def stream_trending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per repository that gained 50 stars or more within seven days, from the payload stream."""
    return trending.trending_alerts(spark, data_dir, _stream_paths(spark, "stream-alerts"))


# --- approximations ----------------------------------------------------------------------

def approx_rank_stars_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate normalized rank of stars per day (within 0.002)."""
    clean = cleaning.clean_repos(_without_readmes(spark, data_dir))
    return approx.approx_rank_normalize(scoring.rank_input(clean, "stars_per_day"), "stars_per_day")


def approx_momentum_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate momentum of every cleaned repository (within 0.005)."""
    return approx.approx_momentum_score(cleaning.clean_repos(_without_readmes(spark, data_dir)))


def approx_repos_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct repositories per search topic (within 5%)."""
    return approx.approx_repos_per_topic(payload_parsing.parse_repo_payloads(_payloads(spark, data_dir)))


# --- snapshots ---------------------------------------------------------------------------

def repo_snapshots_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshot table from every landed and stored observation, written and read back."""
    parsed = payload_parsing.parse_repo_payloads(_payloads(spark, data_dir))
    table = snapshots.repo_snapshots_daily(
        parsed, tables.read_raw_repos(spark, data_dir), tables.read_optional(spark, data_dir, "raw_releases"))
    folder = store.write_version(table, Warehouse(scratch_folder(spark, "snapshots")).table("repo_snapshots"))
    return store.read_version(spark, folder, schemas.REPO_SNAPSHOTS)


# --- trends ------------------------------------------------------------------------------

def weekly_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week star growth of every repository, written and read back. Every run covers
    all landed rows, so late ones correct earlier weeks."""
    growth = trends.weekly_star_growth(_payloads(spark, data_dir))
    folder = store.write_version(growth, Warehouse(scratch_folder(spark, "growth")).table("star_growth"))
    return store.read_version(spark, folder, growth.schema)


def forecast_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars that every repository should have four weeks after the newest landed fetch."""
    return trends.forecast_stars(_payloads(spark, data_dir))


def weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum and place of every repository from week to week, written and read back. Every run covers
    all landed rows, so late ones correct earlier weeks."""
    weeks = trends.weekly_momentum(payload_parsing.parse_repo_payloads(_payloads(spark, data_dir)))
    folder = store.write_version(weeks, Warehouse(scratch_folder(spark, "momentum")).table("weekly_momentum"))
    return store.read_version(spark, folder, weeks.schema)


def category_trends_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repositories seen, newcomers and stars gained per week and category."""
    return trends.category_trends_weekly(_payloads(spark, data_dir))


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each repository publishes releases, and how long the latest is ago."""
    prepare(spark)
    return trends.release_cadence(tables.read_table(spark, data_dir, "raw_releases"))
