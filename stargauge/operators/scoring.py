"""Scores of every cleaned repository: ages, ratios, activity, momentum, maintenance, category.

Momentum is relative: three of its terms are normalized ranks over the whole cleaned
population, so the table is always scored in full. Everything is computed in double and
narrowed to float only in the stored columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import exprs
from ..sources import schemas
from ..sources.tables import conform
from .cleaning import CLEAN_REPOS_SQL, clean_repos, without_readmes
from .ranking import rank_normalize_columns

RANKED_INPUTS = ("stars_per_day", "fork_to_star_ratio", "open_issues")


def contributor_counts(contributors: DataFrame) -> DataFrame:
    """Distinct logins per repository id (case-sensitive); refetches and copies add nothing."""
    return contributors.groupBy("repo_id").agg(
        F.count_distinct("login").cast("int").alias("contributor_count"))


def release_info(releases: DataFrame) -> DataFrame:
    """Distinct release ids and the latest ``published_at`` per repository id."""
    return releases.groupBy("repo_id").agg(
        F.count_distinct("id").cast("int").alias("release_count"),
        F.max("published_at").alias("latest_release_date"))


def top_contributors(contributors: DataFrame, top: int = config.TOP_CONTRIBUTORS) -> DataFrame:
    """Each repository's ``top`` logins by contributions (latest fetch per login, NULL = 0).

    Ties go to the smaller login. The per-repository limit is applied before and after
    the shuffle (Spark's partial window group limit), so a repository with a huge
    contributor list is cut down map-side.
    """
    latest = contributors.groupBy("repo_id", "login").agg(
        F.max_by(F.coalesce(F.col("contributions"), F.lit(0)), F.col("fetched_at")).alias("contributions"))
    w = Window.partitionBy("repo_id").orderBy(F.desc("contributions"), F.asc("login"))
    return (latest.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= top)
            .select("repo_id", F.col("position").cast("int"), "login", F.col("contributions").cast("int")))


def with_scores(clean: DataFrame, contributors: DataFrame | None = None,
                releases: DataFrame | None = None, as_of=config.DEFAULT_AS_OF,
                group: str | None = None, population: DataFrame | None = None) -> DataFrame:
    """Cleaned rows plus every derived column, computed in double (not yet narrowed).

    ``as_of`` may be a column. Without ``releases``, a ``latest_release_date`` column of ``clean``
    is used as it is. With ``group``, each group value is its own population
    (ranks are taken within it), e.g. one population per snapshot date. ``population`` may give
    the same rows once more without their long texts, for the ranks.
    """
    now = exprs.timestamp_literal(as_of)
    df = clean
    if contributors is not None:
        df = df.join(contributor_counts(contributors).withColumnRenamed("repo_id", "id"), "id", "left")
    else:
        df = df.withColumn("contributor_count", F.lit(None).cast("int"))
    if releases is not None:
        df = df.join(release_info(releases).withColumnRenamed("repo_id", "id"), "id", "left")
    elif "latest_release_date" in clean.columns:
        df = df.withColumn("release_count", F.lit(None).cast("int"))
    else:
        df = df.withColumn("release_count", F.lit(None).cast("int")) \
               .withColumn("latest_release_date", F.lit(None).cast("timestamp_ntz"))

    stars = F.col("stars").cast("double")
    df = with_ranked_inputs(df, now).select(
        "*",
        F.coalesce(exprs.whole_days(F.col("pushed_at"), now), F.lit(config.NEVER_PUSHED_DAYS))
        .cast("int").alias("days_since_push"),
        exprs.whole_days(F.col("latest_release_date"), now).cast("int").alias("days_since_release"),
    ).withColumns({
        "contributor_count": F.coalesce(F.col("contributor_count"), F.lit(0)),
        "release_count": F.coalesce(F.col("release_count"), F.lit(0)),
    })

    # Normalized ranks over the whole population, on a narrow frame.
    g = [group] if group else []
    ranked = df if population is None else with_ranked_inputs(population, now)
    ranks = rank_normalize_columns(ranked.select("id", *g, *RANKED_INPUTS), list(RANKED_INPUTS), group=group)
    df = df.join(ranks, ["id", *g], "left")

    horizon = float(config.PUSH_HORIZON_DAYS)
    push = F.lit(1.0) - exprs.clamp(F.col("days_since_push").cast("double"), 0.0, horizon) / F.lit(horizon)
    release = F.when(F.col("days_since_release").isNotNull()
                     & (F.col("days_since_release") < config.RECENT_RELEASE_DAYS), F.lit(1.0)).otherwise(F.lit(0.0))
    issues = F.when(F.col("stars") > 0,
                    F.lit(1.0) - F.least(F.col("open_issues").cast("double") / stars, F.lit(1.0))) \
        .otherwise(F.lit(config.NO_STARS_ISSUE_HEALTH))
    ws, wp, wf, wi = (F.lit(w) for w in config.MOMENTUM_WEIGHTS)
    mp, mr, mi = (F.lit(w) for w in config.MAINTENANCE_WEIGHTS)
    momentum = ws * F.col("stars_per_day_rank") + wp * push + wf * F.col("fork_to_star_ratio_rank") \
        + wi * F.col("open_issues_rank")
    maintenance = mp * push + mr * release + mi * issues
    return df.withColumns({
        "momentum_score": exprs.round_half_even(momentum, config.SCORE_DECIMALS),
        "maintenance_score": exprs.round_half_even(maintenance, config.SCORE_DECIMALS),
        "category": exprs.category(F.col("topics")),
    })


def with_ranked_inputs(df: DataFrame, now: Column) -> DataFrame:
    """``df`` plus each repository's age in days, stars per day and forks per star."""
    stars = F.col("stars").cast("double")
    age = F.greatest(F.coalesce(exprs.whole_days(F.col("created_at"), now), F.lit(1)), F.lit(1)).cast("int")
    return df.withColumn("repo_age_days", age).withColumns({
        "stars_per_day": stars / F.col("repo_age_days").cast("double"),
        "fork_to_star_ratio": F.when(F.col("stars") > 0, F.col("forks").cast("double") / stars).otherwise(F.lit(0.0)),
    })


def score_raw(raw: DataFrame, contributors: DataFrame | None = None,
              releases: DataFrame | None = None, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The raw table cleaned and scored. READMEs are shuffled once, to find each repository's latest
    row; the ranks are taken over the same rows without them."""
    narrow = clean_repos(without_readmes(raw))
    return conform(with_scores(clean_repos(raw), contributors, releases, as_of, population=narrow), schemas.REPOS)


def score_repos(clean: DataFrame, contributors: DataFrame | None = None,
                releases: DataFrame | None = None, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The scored ``repos`` table: declared columns, order and types.

    A missing contributor or release table (``None``) counts as empty.
    """
    return conform(with_scores(clean, contributors, releases, as_of), schemas.REPOS)


def assign_category(clean: DataFrame) -> DataFrame:
    """``id`` and the category label from each repository's own topic order."""
    return clean.select("id", exprs.category(F.col("topics")).alias("category"))


def rank_input(clean: DataFrame, column: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """``id`` and one score input (as defined for scoring) of every cleaned repository."""
    now = exprs.timestamp_literal(as_of)
    stars = F.col("stars").cast("double")
    age = F.greatest(F.coalesce(exprs.whole_days(F.col("created_at"), now), F.lit(1)), F.lit(1)).cast("double")
    values = {
        "stars_per_day": stars / age,
        "fork_to_star_ratio": F.when(F.col("stars") > 0, F.col("forks").cast("double") / stars)
        .otherwise(F.lit(0.0)),
        "open_issues": F.col("open_issues").cast("double"),
    }
    if column not in values:
        raise ValueError(f"unknown score input {column!r}; expected one of {sorted(values)}")
    return clean.select("id", values[column].alias(column))


# Reference SQL (DuckDB) for the scoring jobs, over views named after the tables.
# Scoring time is the default as_of, 2026-07-01 00:00.
CONTRIBUTOR_COUNTS_SQL = """
SELECT repo_id, count(DISTINCT login)::INTEGER AS contributor_count
FROM raw_contributors GROUP BY repo_id
"""

RELEASE_INFO_SQL = """
SELECT repo_id, count(DISTINCT id)::INTEGER AS release_count, max(published_at) AS latest_release_date
FROM raw_releases GROUP BY repo_id
"""

TOP_CONTRIBUTORS_SQL = """
WITH latest AS (
  SELECT repo_id, login, arg_max(coalesce(contributions, 0), fetched_at) AS contributions
  FROM raw_contributors GROUP BY repo_id, login
)
SELECT repo_id, position::INTEGER AS position, login, contributions::INTEGER AS contributions FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY contributions DESC, login ASC) AS position
  FROM latest
) WHERE position <= 10
"""

# Category label of one topic tag; NULL when the tag is not in the taxonomy.
CATEGORY_OF_TAG_SQL = """CASE
  WHEN t IN ('rag', 'retrieval-augmented-generation') THEN 'RAG / Retrieval'
  WHEN t IN ('agents', 'ai-agents', 'langchain', 'autogen') THEN 'AI Agents'
  WHEN t IN ('llm', 'large-language-model', 'gpt', 'chatgpt', 'transformers') THEN 'LLM / Language Models'
  WHEN t IN ('stable-diffusion', 'diffusion', 'text-to-image') THEN 'Image Generation'
  WHEN t IN ('computer-vision', 'object-detection', 'image-classification', 'yolo') THEN 'Computer Vision'
  WHEN t IN ('nlp', 'natural-language-processing', 'text-classification', 'sentiment-analysis') THEN 'NLP'
  WHEN t IN ('machine-learning', 'deep-learning', 'pytorch', 'tensorflow', 'jax') THEN 'ML Framework'
  WHEN t IN ('mlops', 'data-pipeline', 'feature-store') THEN 'Data / ML Ops'
END"""

CATEGORY_SQL = ("coalesce(list_filter(list_transform(topics, lambda t: " + CATEGORY_OF_TAG_SQL
                + "), lambda x: x IS NOT NULL)[1], 'Other AI')")

ASSIGN_CATEGORY_SQL = f"""
SELECT id, {CATEGORY_SQL} AS category FROM ({CLEAN_REPOS_SQL})
"""

RANK_STARS_PER_DAY_SQL = f"""
WITH c AS (
  SELECT id, stars::DOUBLE / greatest(coalesce(date_sub('day', created_at, TIMESTAMP '2026-07-01 00:00:00'), 1), 1)
         AS value
  FROM ({CLEAN_REPOS_SQL})
)
SELECT id, value,
       CASE WHEN value IS NULL THEN NULL
            ELSE (row_number() OVER (PARTITION BY value IS NULL ORDER BY value, id))::DOUBLE
                 / count(value) OVER () END AS rank_norm
FROM c
"""

SCORE_REPOS_SQL = f"""
WITH clean AS ({CLEAN_REPOS_SQL}),
cc AS ({CONTRIBUTOR_COUNTS_SQL}),
ri AS ({RELEASE_INFO_SQL}),
base AS (
  SELECT c.*, coalesce(cc.contributor_count, 0) AS contributor_count,
         coalesce(ri.release_count, 0) AS release_count, ri.latest_release_date,
         greatest(coalesce(date_sub('day', c.created_at, TIMESTAMP '2026-07-01 00:00:00'), 1), 1) AS repo_age_days,
         coalesce(date_sub('day', c.pushed_at, TIMESTAMP '2026-07-01 00:00:00'), 9999) AS days_since_push,
         date_sub('day', ri.latest_release_date, TIMESTAMP '2026-07-01 00:00:00') AS days_since_release
  FROM clean c LEFT JOIN cc ON cc.repo_id = c.id LEFT JOIN ri ON ri.repo_id = c.id
),
d AS (
  SELECT *, stars::DOUBLE / repo_age_days AS spd,
         CASE WHEN stars > 0 THEN forks::DOUBLE / stars ELSE 0.0::DOUBLE END AS fsr
  FROM base
),
r AS (
  SELECT *,
    row_number() OVER (ORDER BY spd, id)::DOUBLE / count(*) OVER () AS s,
    row_number() OVER (ORDER BY fsr, id)::DOUBLE / count(*) OVER () AS f,
    row_number() OVER (ORDER BY open_issues::DOUBLE, id)::DOUBLE / count(*) OVER () AS i,
    1.0::DOUBLE - least(greatest(days_since_push::DOUBLE, 0.0::DOUBLE), 365.0::DOUBLE) / 365.0::DOUBLE AS p,
    CASE WHEN days_since_release IS NOT NULL AND days_since_release < 90 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS b,
    CASE WHEN stars > 0 THEN 1.0::DOUBLE - least(open_issues::DOUBLE / stars, 1.0::DOUBLE) ELSE 0.5::DOUBLE END AS h
  FROM d
)
SELECT id, full_name, owner, name, description, language, stars, forks, open_issues, watchers, topics,
       license, homepage, created_at, pushed_at, fetched_at, repo_age_days::INTEGER AS repo_age_days,
       days_since_push::INTEGER AS days_since_push, spd::FLOAT AS stars_per_day,
       fsr::FLOAT AS fork_to_star_ratio, contributor_count::INTEGER AS contributor_count,
       release_count::INTEGER AS release_count, latest_release_date,
       days_since_release::INTEGER AS days_since_release,
       (round_even((0.40::DOUBLE * s + 0.30::DOUBLE * p + 0.15::DOUBLE * f + 0.15::DOUBLE * i) * 10000.0::DOUBLE, 0)
        / 10000.0::DOUBLE)::FLOAT AS momentum_score,
       (round_even((0.50::DOUBLE * p + 0.30::DOUBLE * b + 0.20::DOUBLE * h) * 10000.0::DOUBLE, 0)
        / 10000.0::DOUBLE)::FLOAT AS maintenance_score,
       {CATEGORY_SQL} AS category, is_archived, readme_content
FROM r
"""
