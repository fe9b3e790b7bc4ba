"""Dashboard views over the scored ``repos`` table.

Each view is a function of the scored table and the widget state, returning a DataFrame.
Sorted views carry an explicit ``position``. Top-k views use ``orderBy().limit(k)``
(a distributed top-k); views that number every row use a distributed global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import exprs
from ..operators.ranking import global_position
from ..operators.scoring import SCORE_REPOS_SQL, TOP_CONTRIBUTORS_SQL


def _numbered_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``position`` 1..k (k rows only reach one task)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def category_counts(repos: DataFrame) -> DataFrame:
    """Repositories per non-NULL category."""
    return (repos.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("repo_count")))


def category_share(repos: DataFrame) -> DataFrame:
    """Category counts with each count's share of all categorized repositories."""
    counts = category_counts(repos)
    # One row per category label: a handful of rows, so a global window is harmless.
    total = F.sum("repo_count").over(Window.partitionBy())
    return counts.select("category", "repo_count", (F.col("repo_count") / total).cast("double").alias("share"))


def distinct_categories(repos: DataFrame) -> DataFrame:
    """Distinct non-NULL labels numbered in ascending code-point order."""
    labels = repos.where(F.col("category").isNotNull()).select("category").distinct()
    return labels.select(F.row_number().over(Window.orderBy("category")).cast("int").alias("position"),
                         "category")


BOARD_OUTPUT = ("position", "id") + config.BOARD_COLUMNS


def category_drilldown(repos: DataFrame, selected: list[str] | None = None) -> DataFrame:
    """Repositories of the chosen categories, most starred first; no choice shows all."""
    rows = repos if not selected else repos.where(F.col("category").isin(list(selected)))
    board = rows.select("id", *config.BOARD_COLUMNS)
    return global_position(board, [F.desc_nulls_last("stars"), F.asc("id")]).select(*BOARD_OUTPUT)


def leaderboard(repos: DataFrame, categories: list[str] | None = None, sort_by: str = "stars",
                descending: bool = True) -> DataFrame:
    """Leaderboard of chosen categories sorted on any board column.

    ``categories=None`` shows every categorized repository, ``[]`` shows nothing. NULLs
    sort last in both directions; ties go to the smaller id.
    """
    if sort_by not in config.BOARD_COLUMNS and sort_by != "id":
        raise ValueError(f"unknown sort column {sort_by!r}; expected one of {config.BOARD_COLUMNS}")
    if categories is None:
        rows = repos.where(F.col("category").isNotNull())
    else:
        rows = repos.where(F.col("category").isin(list(categories))) if categories else repos.limit(0)
    board = rows.select("id", *config.BOARD_COLUMNS)
    key = F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by)
    return global_position(board, [key, F.asc("id")]).select(*BOARD_OUTPUT)


RISING_OUTPUT = ("position", "id") + config.RISING_COLUMNS


def _momentum_order() -> list[Column]:
    return [F.desc_nulls_last("momentum_score"), F.asc("id")]


def rising_stars(repos: DataFrame, age_limit: int | None = config.RISING_AGE_LIMIT,
                 top: int = config.RISING_STARS_TOP) -> DataFrame:
    """The ``top`` repositories at most ``age_limit`` days old with the highest momentum."""
    limit = config.RISING_AGE_LIMIT if age_limit is None else age_limit
    young = repos.where(F.col("repo_age_days") <= limit).select("id", *config.RISING_COLUMNS)
    return _numbered_top(young, _momentum_order(), top).select(*RISING_OUTPUT)


def rising_stars_per_category(repos: DataFrame, age_limit: int = config.RISING_AGE_LIMIT,
                              top: int = config.RISING_STARS_TOP) -> DataFrame:
    """Rising stars within each non-NULL category (limit applied map-side, then per category)."""
    young = repos.where((F.col("repo_age_days") <= age_limit) & F.col("category").isNotNull()) \
        .select("id", *config.RISING_COLUMNS)
    w = Window.partitionBy("category").orderBy(*_momentum_order())
    return (young.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= top).select(*RISING_OUTPUT))


SCATTER_COLUMNS = ("full_name", "category", "stars", "momentum_score", "stars_per_day")


def momentum_scatter(repos: DataFrame, age_limit: int | None = config.RISING_AGE_LIMIT,
                     top: int = config.SCATTER_TOP) -> DataFrame:
    """Top ``top`` young repositories by momentum, for the scatter of stars per day."""
    limit = config.RISING_AGE_LIMIT if age_limit is None else age_limit
    young = repos.where((F.col("repo_age_days") <= limit) & F.col("momentum_score").isNotNull()) \
        .select("id", *SCATTER_COLUMNS)
    return _numbered_top(young, _momentum_order(), top).select("position", "id", *SCATTER_COLUMNS)


def search_repos(repos: DataFrame, term: str) -> DataFrame:
    """Repositories whose lower-cased full name contains the lower-cased term literally.

    No trimming and no wildcards; an empty term matches every row. Most starred first.
    """
    rows = repos.where(F.lower(F.col("full_name")).contains(F.lower(F.lit(term))))
    found = rows.select("id", "full_name", "stars")
    return global_position(found, [F.desc_nulls_last("stars"), F.asc("id")]) \
        .select("position", "id", "full_name", "stars")


def by_name(repos: DataFrame) -> DataFrame:
    """One row per full name: the smallest id among rows sharing it."""
    return repos.groupBy("full_name").agg(F.min_by(F.struct(*[F.col(c) for c in repos.columns]),
                                                   F.col("id")).alias("_r")).select("_r.*")


def lookup_repo(repos: DataFrame, name: str) -> DataFrame:
    """The scored row whose full name equals ``name`` exactly; the smallest id if several."""
    return repos.where(F.col("full_name") == F.lit(name)).orderBy("id").limit(1)


def description_preview(repos: DataFrame) -> DataFrame:
    return repos.select("id", exprs.description_preview(F.col("description")).alias("description_preview"))


COMPARE_OUTPUT = ("position", "requested_name", "id", "full_name", "category", "stars", "momentum_score",
                  "description_preview")


def compare_requests(repos: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Comparison rows for many requests at once.

    ``requests`` has ``key`` and ``repo_names`` (ordered). Each request's first four
    names are resolved exactly (smallest id per name); unmatched names give no row.
    """
    entries = (requests.select(key, F.posexplode(F.slice(F.col("repo_names"), 1, config.COMPARE_MAX))
                               .alias("_p", "requested_name"))
               .select(key, (F.col("_p") + 1).cast("int").alias("position"), "requested_name"))
    asked = entries.select(F.col("requested_name").alias("full_name")).distinct()
    named = by_name(repos.select("id", "full_name", "category", "stars", "momentum_score", "description").join(asked, "full_name", "left_semi")) \
        .select("id", "full_name", "category", "stars", "momentum_score",
                exprs.description_preview(F.col("description")).alias("description_preview"))
    return entries.join(named, entries["requested_name"] == named["full_name"], "inner") \
        .select(key, *COMPARE_OUTPUT)


def compare_repos(repos: DataFrame, names: list[str]) -> DataFrame:
    """Side by side: the first four chosen names in the order given, repeats included."""
    spark = repos.sparkSession
    request = spark.createDataFrame([(0, list(names or []))], "request long, repo_names array<string>")
    return compare_requests(repos, request, "request").select(*COMPARE_OUTPUT)


CARD_COLUMNS = ("id", "url", "description_text", "homepage_text", "license_text", "category_text",
                "topics_text", "stars_text", "forks_text", "open_issues_text", "momentum_text",
                "maintenance_text", "stars_per_day_text", "archived_text")


def _or_na(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("N/A"))


def repo_cards(repos: DataFrame) -> DataFrame:
    """Display strings of each repository's detail card."""
    topics = F.array_join(F.transform(F.col("topics"), lambda t: F.concat(F.lit("`"), t, F.lit("`"))), " ")
    return repos.select(
        "id",
        F.concat(F.lit(config.REPO_URL_PREFIX), F.col("full_name")).alias("url"),
        _or_na(F.col("description")).alias("description_text"),
        F.nullif(F.col("homepage"), F.lit("")).alias("homepage_text"),
        _or_na(F.col("license")).alias("license_text"),
        _or_na(F.col("category")).alias("category_text"),
        F.when(F.size(F.col("topics")) > 0, topics).alias("topics_text"),
        exprs.thousands(F.col("stars")).alias("stars_text"),
        exprs.thousands(F.col("forks")).alias("forks_text"),
        exprs.thousands(F.col("open_issues")).alias("open_issues_text"),
        exprs.fixed_decimals(F.col("momentum_score"), 3).alias("momentum_text"),
        exprs.fixed_decimals(F.col("maintenance_score"), 3).alias("maintenance_text"),
        exprs.fixed_decimals(F.col("stars_per_day"), 2).alias("stars_per_day_text"),
        F.when(F.col("is_archived"), F.lit("Yes")).otherwise(F.lit("No")).alias("archived_text"),
    )


def absolutize_readme_images(repos: DataFrame) -> DataFrame:
    """Each README with relative image targets made absolute raw-file URLs of its repository."""
    return repos.select("id", "full_name",
                        exprs.absolutize_images(F.col("readme_content"), F.col("full_name")).alias("readme"))


DETAIL_COLUMNS = ("full_name", "id") + CARD_COLUMNS[1:] + ("top_contributors", "readme")


def detail_requests(repos: DataFrame, top: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Detail-page rows for many requests at once.

    ``requests`` has ``key`` and ``name``. Names are resolved exactly (smallest id);
    the card, the top contributors and the rewritten README are built once per distinct
    requested repository and then joined back to the requests.
    """
    wanted = requests.select("name").where(F.col("name").isNotNull()).distinct()
    named = by_name(repos.join(wanted, repos["full_name"] == wanted["name"], "left_semi"))
    cards = repo_cards(named)
    readmes = absolutize_readme_images(named).select("id", "readme")
    people = (top.join(named.select(F.col("id").alias("repo_id")), "repo_id", "left_semi")
              .groupBy("repo_id")
              .agg(F.sort_array(F.collect_list(F.struct("position", "login", "contributions"))).alias("_t"))
              .select(F.col("repo_id").alias("id"),
                      F.transform("_t", lambda s: F.struct(s["login"].alias("login"),
                                                           s["contributions"].alias("contributions")))
                      .alias("top_contributors")))
    details = (named.select("id", "full_name").join(cards, "id").join(readmes, "id")
               .join(people, "id", "left")
               .withColumn("top_contributors", F.coalesce(
                   F.col("top_contributors"),
                   F.array().cast("array<struct<login:string,contributions:int>>"))))
    return requests.join(details, requests["name"] == details["full_name"], "inner") \
        .select(key, *DETAIL_COLUMNS)


def repo_detail(repos: DataFrame, top: DataFrame, name: str) -> DataFrame:
    """Everything the detail page shows for one repository (no row when nothing matches)."""
    spark = repos.sparkSession
    request = spark.createDataFrame([(0, name)], "request long, name string")
    return detail_requests(repos, top, request, "request").select(*DETAIL_COLUMNS)


# Reference SQL (DuckDB) for the views with their default choices, over views named after
# the tables; the scored table is the scoring job's reference SQL.
_SCORED = f"WITH repos AS ({SCORE_REPOS_SQL})"

CATEGORY_COUNTS_SQL = f"""{_SCORED}
SELECT category, count(*) AS repo_count FROM repos WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_SHARE_SQL = f"""{_SCORED}, c AS (
  SELECT category, count(*) AS repo_count FROM repos WHERE category IS NOT NULL GROUP BY category)
SELECT category, repo_count, repo_count::DOUBLE / sum(repo_count) OVER () AS share FROM c
"""

DISTINCT_CATEGORIES_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY category)::INTEGER AS position, category
FROM (SELECT DISTINCT category FROM repos WHERE category IS NOT NULL)
"""

CATEGORY_DRILLDOWN_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY stars DESC NULLS LAST, id)::INTEGER AS position, id, full_name, category,
       stars, forks, momentum_score, maintenance_score, days_since_push
FROM repos
"""

LEADERBOARD_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY stars DESC NULLS LAST, id)::INTEGER AS position, id, full_name, category,
       stars, forks, momentum_score, maintenance_score, days_since_push
FROM repos WHERE category IS NOT NULL
"""

RISING_STARS_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY momentum_score DESC NULLS LAST, id)::INTEGER AS position, id, full_name,
       category, stars, momentum_score, repo_age_days, stars_per_day, days_since_push
FROM repos WHERE repo_age_days <= 90
ORDER BY momentum_score DESC NULLS LAST, id LIMIT 20
"""

RISING_STARS_PER_CATEGORY_SQL = f"""{_SCORED}
SELECT * FROM (
  SELECT row_number() OVER (PARTITION BY category ORDER BY momentum_score DESC NULLS LAST, id)::INTEGER
         AS position, id, full_name, category, stars, momentum_score, repo_age_days, stars_per_day,
         days_since_push
  FROM repos WHERE repo_age_days <= 90 AND category IS NOT NULL
) WHERE position <= 20
"""

MOMENTUM_SCATTER_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY momentum_score DESC NULLS LAST, id)::INTEGER AS position, id, full_name,
       category, stars, momentum_score, stars_per_day
FROM repos WHERE repo_age_days <= 90 AND momentum_score IS NOT NULL
ORDER BY momentum_score DESC NULLS LAST, id LIMIT 50
"""

DESCRIPTION_PREVIEW_SQL = f"""{_SCORED}
SELECT id, CASE WHEN description IS NULL OR description = '' THEN 'N/A'
                WHEN length(description) > 200 THEN substring(description, 1, 200) || '…'
                ELSE description END AS description_preview
FROM repos
"""

_CARD_COLUMNS_SQL = """'https://github.com/' || full_name AS url,
       coalesce(nullif(description, ''), 'N/A') AS description_text,
       nullif(homepage, '') AS homepage_text,
       coalesce(nullif(license, ''), 'N/A') AS license_text,
       coalesce(nullif(category, ''), 'N/A') AS category_text,
       CASE WHEN len(topics) > 0 THEN array_to_string(list_transform(topics, lambda t: '`' || t || '`'), ' ') END
         AS topics_text,
       format('{:,}', stars) AS stars_text, format('{:,}', forks) AS forks_text,
       format('{:,}', open_issues) AS open_issues_text,
       coalesce(format('{:.3f}', momentum_score::DOUBLE), 'N/A') AS momentum_text,
       coalesce(format('{:.3f}', maintenance_score::DOUBLE), 'N/A') AS maintenance_text,
       coalesce(format('{:.2f}', stars_per_day::DOUBLE), 'N/A') AS stars_per_day_text,
       CASE WHEN is_archived THEN 'Yes' ELSE 'No' END AS archived_text"""

REPO_CARDS_SQL = f"""{_SCORED}
SELECT id, {_CARD_COLUMNS_SQL}
FROM repos
"""

# The single-item views take their choice from the first logged request of their kind.
_FIRST_SEARCH = ("(SELECT search_term FROM view_requests WHERE view = 'search' AND search_term IS NOT NULL "
                 "ORDER BY request_id LIMIT 1)")
FIRST_DETAIL_NAMES_SQL = ("(SELECT repo_names FROM view_requests WHERE view = 'detail' AND repo_names IS NOT NULL "
                 "ORDER BY request_id LIMIT 1)")
_FIRST_COMPARE = ("(SELECT repo_names FROM view_requests WHERE view = 'compare' AND repo_names IS NOT NULL "
                  "ORDER BY request_id LIMIT 1)")

SEARCH_REPOS_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY stars DESC NULLS LAST, id)::INTEGER AS position, id, full_name, stars
FROM repos WHERE contains(lower(full_name), lower({_FIRST_SEARCH}))
"""

LOOKUP_REPO_SQL = f"""{_SCORED}
SELECT * FROM repos WHERE full_name = ({FIRST_DETAIL_NAMES_SQL})[1] ORDER BY id LIMIT 1
"""

_PREVIEW_SQL = """CASE WHEN description IS NULL OR description = '' THEN 'N/A'
       WHEN length(description) > 200 THEN substring(description, 1, 200) || '…'
       ELSE description END"""

COMPARE_REPOS_SQL = f"""{_SCORED},
named AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY id) AS _rn FROM repos)
          WHERE _rn = 1),
entries AS (SELECT unnest(names[1:4]) AS requested_name, generate_subscripts(names[1:4], 1) AS position
            FROM (SELECT {_FIRST_COMPARE} AS names))
SELECT e.position::INTEGER AS position, e.requested_name, n.id, n.full_name, n.category, n.stars, n.momentum_score,
       {_PREVIEW_SQL} AS description_preview
FROM entries e JOIN named n ON n.full_name = e.requested_name
"""

# DuckDB has no lookahead, so absolute http(s) targets are masked before each pass (their
# opening "(" or '"' is replaced by a control character), the pass inserts a placeholder
# for the base, and masks and placeholder are resolved afterwards.
_MASK, _BASE = "chr(1)", "chr(2)"
_PASS1 = f"""replace(regexp_replace(
      replace(replace(readme_content, '](http://', ']' || {_MASK} || 'http://'),
              '](https://', ']' || {_MASK} || 'https://'),
      '!\\[([^\\]]*)\\]\\(([^)]+)\\)', '![\\1](' || {_BASE} || '\\2)', 'g'),
    ']' || {_MASK}, '](')"""
_PASS2 = f"""replace(regexp_replace(
      replace(replace({_PASS1}, 'src="http://', 'src=' || {_MASK} || 'http://'),
              'src="https://', 'src=' || {_MASK} || 'https://'),
      '(<img[^>]*?\\bsrc=")([^"]+)(")', '\\1' || {_BASE} || '\\2\\3', 'g'),
    'src=' || {_MASK}, 'src="')"""

ABSOLUTIZE_README_IMAGES_SQL = f"""{_SCORED}
SELECT id, full_name,
       replace({_PASS2}, {_BASE}, 'https://raw.githubusercontent.com/' || full_name || '/HEAD/') AS readme
FROM repos
"""

# Detail page of the first logged detail request: card, top contributors, rewritten README.
REPO_DETAIL_SQL = f"""{_SCORED},
people AS ({TOP_CONTRIBUTORS_SQL}),
named AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY full_name ORDER BY id) AS _rn FROM repos)
          WHERE _rn = 1)
SELECT full_name, id, {_CARD_COLUMNS_SQL},
       coalesce((SELECT list({{'login': p.login, 'contributions': p.contributions}} ORDER BY p.position)
                 FROM people p WHERE p.repo_id = named.id), []) AS top_contributors,
       replace({_PASS2}, {_BASE}, 'https://raw.githubusercontent.com/' || full_name || '/HEAD/') AS readme
FROM named WHERE full_name = ({FIRST_DETAIL_NAMES_SQL})[1]
"""
