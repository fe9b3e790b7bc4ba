"""Trends over time: weekly star growth, star forecasts, categories by week, and how regularly releases come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import exprs
from ..operators.cleaning import filter_and_fill, latest_per_id
from ..operators.ranking import grouped_position
from ..operators.scoring import CATEGORY_SQL, with_scores
from ..sources import payloads as payload_parsing
from ..sources.payloads import PARSE_REPO_PAYLOADS_SQL

GROWTH_COLUMNS = ("week_start", "id", "full_name", "stars", "previous_week", "previous_stars", "star_gain",
                  "gain_per_week")


def star_observations(payloads: DataFrame) -> DataFrame:
    """Parsed rows that say how many stars a repository had."""
    return payload_parsing.parse_annotated(payload_parsing.annotate(payloads).where("_j.stargazers_count is not null"))


def weekly_observations(payloads: DataFrame) -> DataFrame:
    """Per repository and week (from Monday, by fetch time): its last observed stars, name and topics.

    A landed row without a star count observes nothing. Observations of one moment are settled
    by more stars, then by the greater name.
    """
    last = F.max(F.struct("fetched_at", "stars", "full_name",
                          F.coalesce("topics", F.array().cast("array<string>")).alias("topics")))
    return (star_observations(payloads)
            .groupBy(F.date_trunc("week", "fetched_at").cast("date").alias("week_start"), "id").agg(last.alias("_l"))
            .select("week_start", "id", "_l.full_name", "_l.stars", "_l.topics"))


def star_growth(weeks: DataFrame) -> DataFrame:
    """``weeks`` plus each row's nearest earlier week of the same repository and the stars gained since."""
    earlier = Window.partitionBy("id").orderBy("week_start")
    gain = F.col("stars").cast("long") - F.col("previous_stars")
    return (weeks.withColumns({"previous_week": F.lag("week_start").over(earlier), "previous_stars": F.lag("stars").over(earlier)})
            .withColumn("star_gain", gain)
            .withColumn("gain_per_week", F.col("star_gain") / (F.date_diff("week_start", "previous_week") / 7)))


def weekly_star_growth(payloads: DataFrame) -> DataFrame:
    """Week-over-week star growth of every repository over all landed searches."""
    return star_growth(weekly_observations(payloads)).select(*GROWTH_COLUMNS)


def forecast_stars(payloads: DataFrame, days_ahead: int = 28, half_life_days: float = 28.0) -> DataFrame:
    """Stars of every repository ``days_ahead`` days after the newest landed fetch.

    A straight line through the last observation of each day gives the stars gained per day; an
    observation counts half as much as one made ``half_life_days`` later. The forecast goes on from
    the newest observation at that pace and never falls below zero. A repository observed for less
    than a day keeps the pace of its whole life so far, or stands still if its age is unknown.
    """
    end = F.lit(payloads.agg(F.max("fetched_at")).first()[0]).cast("timestamp_ntz")
    latest = F.max(F.struct("fetched_at", "stars", "full_name", "created_at")).alias("_l")
    days = (star_observations(payloads).where("id is not null and fetched_at is not null")
            .groupBy("id", F.to_date("fetched_at")).agg(latest).select("id", "_l.*"))
    since = lambda then, until: F.timestamp_diff("SECOND", then, until) / F.lit(86_400.0)
    x, y, w = F.col("_x"), F.col("stars"), F.col("_w")
    sums = (days.withColumn("_x", -since(F.col("fetched_at"), end)).withColumn("_w", F.pow(F.lit(2.0), x / half_life_days))
            .groupBy("id").agg(latest, (F.max(x) - F.min(x)).alias("days"), F.sum(w).alias("_s"), F.sum(w * x).alias("_sx"), F.sum(w * y).alias("_sy"),
                               F.sum(w * x * x).alias("_sxx"), F.sum(w * x * y).alias("_sxy")))
    line = F.expr("try_divide(_s * _sxy - _sx * _sy, _s * _sxx - _sx * _sx)")
    life = F.col("stars") / F.greatest(F.lit(1.0), since(F.col("created_at"), F.col("fetched_at")))
    pace = F.coalesce(F.when(F.col("days") >= 1, line).otherwise(life), F.lit(0.0))
    ahead = since(F.col("fetched_at"), end) + days_ahead
    return (sums.select("*", "_l.*").withColumn("stars_per_day", pace)
            .withColumn("forecast_stars", F.greatest(F.lit(0), F.round(F.col("stars") + F.col("stars_per_day") * ahead).cast("long")))
            .select("id", "full_name", F.col("fetched_at").alias("observed_at"), "stars", "stars_per_day",
                    (end + F.expr(f"interval {int(days_ahead)} days")).alias("forecast_at"), "forecast_stars",
                    (F.col("forecast_stars") - F.col("stars")).alias("expected_gain")))


def category_trends_weekly(payloads: DataFrame) -> DataFrame:
    """Repositories seen, newcomers and stars gained per week and category.

    A repository that changes category brings the whole gain since its last week to the new one.
    """
    return (star_growth(weekly_observations(payloads))
            .groupBy("week_start", exprs.category(F.col("topics")).alias("category"))
            .agg(F.count(F.lit(1)).alias("repo_count"), F.count_if(F.col("previous_week").isNull()).alias("new_repos"),
                 F.sum(F.coalesce("star_gain", F.lit(0))).alias("star_gain")))


def weekly_momentum(parsed: DataFrame) -> DataFrame:
    """Momentum and place of every repository at the end of each week, and how both have changed.

    ``parsed`` has parsed payload rows. Weeks start on Monday and go by fetch time. A repository counts from the
    week it was first seen, with its latest row until then, also in weeks that did not see it. Each
    week is a population of its own, and all weeks are scored in one job.
    """
    week = F.date_trunc("week", "fetched_at").cast("date")
    rows = filter_and_fill(parsed.withColumn("readme_content", F.lit(""))).withColumn("week_start", week)
    ties = [F.col(c) for c in ("fetched_at", "stars", "forks", "open_issues", "pushed_at", "created_at", "full_name")]
    narrow = rows.select("week_start", "id", "full_name", "stars", "forks", "open_issues", "pushed_at", "created_at", "fetched_at",
                         F.array().cast("array<string>").alias("topics"))
    seen = latest_per_id(narrow, ties, ["week_start", "id"])
    last_week = F.lit(rows.agg(F.max("week_start")).first()[0]).cast("date")
    until = F.coalesce(F.date_sub(F.lead("week_start").over(Window.partitionBy("id").orderBy("week_start")), 7), last_week)
    held = (seen.withColumn("_weeks", F.sequence("week_start", until, F.expr("interval 7 days")))
            .withColumn("week_start", F.explode("_weeks")).drop("_weeks"))
    week_end = F.date_add("week_start", 7).cast("timestamp_ntz")
    scored = with_scores(held, as_of=week_end, group="week_start").select("week_start", "id", "full_name", F.col("momentum_score").cast("float"))
    placed = grouped_position(scored, ["week_start"], [F.desc("momentum_score"), F.asc("id")])
    before = Window.partitionBy("id").orderBy("week_start")
    change = F.col("momentum_score").cast("double") - F.lag("momentum_score").over(before).cast("double")
    return placed.select("week_start", "id", "full_name", "momentum_score", "position", F.lag("position").over(before).alias("previous_position"),
                         F.round(change, 4).cast("float").alias("score_change"))


def release_cadence(releases: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Count, first and latest release, median and longest gap between releases per repository.

    Releases are put in order by range shuffles, so one repository may hold any share of them.
    """
    now = exprs.timestamp_literal(as_of)
    known = (releases.groupBy("id").agg(F.max_by(F.struct("repo_id", "published_at"), "fetched_at").alias("_l"))
             .select("id", "_l.repo_id", "_l.published_at").where(F.col("published_at") <= now))
    placed = grouped_position(known, ["repo_id"], [F.asc("published_at"), F.asc("id")], "place")
    before = placed.select("repo_id", (F.col("place") + 1).alias("place"), F.col("published_at").alias("before"))
    days = F.timestamp_diff("MICROSECOND", F.col("before"), F.col("published_at")) / F.lit(86_400_000_000.0)
    gaps = placed.join(before, ["repo_id", "place"]).select("repo_id", F.col("place").alias("release"), days.alias("gap"))
    ordered = grouped_position(gaps, ["repo_id"], [F.asc("gap"), F.asc("release")], "place")
    totals = known.groupBy("repo_id").agg(
        F.count(F.lit(1)).cast("int").alias("release_count"), F.min("published_at").alias("first_release_date"),
        F.max("published_at").alias("latest_release_date"))
    # Of n - 1 gaps the middle one, or the middle two.
    middle = F.expr("place between release_count div 2 and (release_count + 1) div 2")
    spread = (ordered.join(totals.select("repo_id", "release_count"), "repo_id").groupBy("repo_id")
              .agg(F.avg(F.when(middle, F.col("gap"))).alias("median_gap_days"), F.max("gap").alias("longest_gap_days")))
    return totals.join(spread, "repo_id", "left").select(
        "repo_id", "release_count", "first_release_date", "latest_release_date", "median_gap_days", "longest_gap_days",
        exprs.whole_days(F.col("latest_release_date"), now).cast("int").alias("days_since_release"))


# Reference SQL (DuckDB), over views named after the tables.
_GROWTH_CTE = f"""observed AS (
  {PARSE_REPO_PAYLOADS_SQL} WHERE try_cast(payload->>'$.stargazers_count' AS INTEGER) IS NOT NULL
),
weeks AS (
  SELECT date_trunc('week', fetched_at)::DATE AS week_start, id, full_name, stars, coalesce(topics, []::VARCHAR[]) AS topics
  FROM observed
  QUALIFY row_number() OVER (PARTITION BY date_trunc('week', fetched_at), id
                             ORDER BY fetched_at DESC, stars DESC, full_name DESC, coalesce(topics, []::VARCHAR[]) DESC) = 1
),
growth AS (
  SELECT *, lag(week_start) OVER w AS previous_week, lag(stars) OVER w AS previous_stars,
         (stars - lag(stars) OVER w)::BIGINT AS star_gain,
         (stars - lag(stars) OVER w) / ((week_start - lag(week_start) OVER w) / 7) AS gain_per_week
  FROM weeks WINDOW w AS (PARTITION BY id ORDER BY week_start)
)"""

WEEKLY_STAR_GROWTH_SQL = f"WITH {_GROWTH_CTE} SELECT {', '.join(GROWTH_COLUMNS)} FROM growth"

CATEGORY_TRENDS_WEEKLY_SQL = f"""
WITH {_GROWTH_CTE}
SELECT week_start, {CATEGORY_SQL} AS category, count(*) AS repo_count,
       count(*) FILTER (WHERE previous_week IS NULL) AS new_repos, coalesce(sum(star_gain), 0)::BIGINT AS star_gain
FROM growth GROUP BY 1, 2
"""

RELEASE_CADENCE_SQL = """
WITH known AS (
  SELECT * FROM (SELECT * FROM raw_releases QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
  WHERE published_at <= TIMESTAMP '2026-07-01 00:00:00'
),
gaps AS (
  SELECT repo_id, published_at,
         date_diff('microsecond', lag(published_at) OVER (PARTITION BY repo_id ORDER BY published_at), published_at)
           / 86400000000.0 AS gap
  FROM known
)
SELECT repo_id, count(*)::INTEGER AS release_count, min(published_at) AS first_release_date,
       max(published_at) AS latest_release_date, median(gap) AS median_gap_days, max(gap) AS longest_gap_days,
       floor(date_diff('microsecond', max(published_at), TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0)::INTEGER
         AS days_since_release
FROM gaps GROUP BY repo_id
"""
