"""Scores of contributors on the graph of who works on which repository."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

LINKS_PER_PART = 100_000


def contribution_links(contributors: DataFrame) -> DataFrame:
    """(repo_id, login, w): contributions above zero by the latest fetch of each pair."""
    latest = contributors.groupBy("repo_id", "login").agg(F.max(F.struct("fetched_at", "contributions")).alias("_l"))
    return latest.select("repo_id", "login", F.col("_l.contributions").cast("double").alias("w")).where("w > 0")


def score_contributors(contributors: DataFrame, repos: DataFrame, tolerance: float = 1e-4, most_turns: int = 100) -> DataFrame:
    """login, score, repo_count and contributions of everyone who contributed to a repository.

    A repository's score is half its share of all stars and half what its contributors bring along;
    it is handed out to them by their contributions. Scores are worked out in turns until none changes by more
    than ``tolerance`` of itself. Half of what is left goes with every turn, so they are then as
    close to the solution. ``repos`` has id and stars; a repository without a row there has none.

    A login or repository with very many links has them in several parts, each with a copy of its score.
    """
    checkpoint_root(contributors.sparkSession)
    links = contribution_links(contributors)
    ends = {}
    for own, other in (("repo_id", "login"), ("login", "repo_id")):
        ends[own] = links.groupBy(own).agg(F.sum("w").alias(own + "_w"), F.count(F.lit(1)).alias(own + "_links")) \
            .withColumn(own + "_parts", F.ceil(F.col(own + "_links") / LINKS_PER_PART)).checkpoint()
        links = links.join(ends[own], own).withColumn(own + "_part", F.pmod(F.xxhash64(other), F.col(own + "_parts")))
    links = links.select("repo_id", "login", "repo_id_part", "login_part", (F.col("w") / F.col("repo_id_w")).alias("repo_id_share"),
                         (F.col("w") / F.col("login_w")).alias("login_share")).checkpoint()

    def handed_over(scores: DataFrame, own: str, other: str) -> DataFrame:
        """What each ``other`` gets when every ``own`` hands out its score by its shares."""
        copies = scores.join(ends[own].select(own, own + "_parts"), own).select(
            own, "score", F.explode(F.sequence(F.lit(0).cast("long"), F.col(own + "_parts") - 1)).alias(own + "_part"))
        return (links.join(copies, [own, own + "_part"]).groupBy(other).agg(F.sum(F.col("score") * F.col(own + "_share")).alias("score")))

    value = ends["repo_id"].select("repo_id").join(repos.select(F.col("id").alias("repo_id"), "stars"), "repo_id", "left") \
        .select("repo_id", (F.greatest(F.coalesce("stars", F.lit(0)), F.lit(0)) + 1).cast("double").alias("v"))
    total = value.agg(F.sum("v")).first()[0] or 1.0
    value = value.select("repo_id", (F.col("v") / total).alias("share")).checkpoint()
    scores = value.withColumnRenamed("share", "score")
    for _ in range(most_turns):
        brought = handed_over(handed_over(scores, "repo_id", "login"), "login", "repo_id").withColumnRenamed("score", "brought")
        fresh = (value.join(brought, "repo_id").join(scores.withColumnRenamed("score", "old"), "repo_id")
                 .select("repo_id", (F.col("share") / 2 + F.col("brought") / 2).alias("score"), "old").checkpoint())
        change = fresh.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0] or 0.0
        scores = fresh.select("repo_id", "score")
        if change <= tolerance:
            break
    return handed_over(scores, "repo_id", "login").join(ends["login"], "login").select(
        "login", "score", F.col("login_links").alias("repo_count"), F.col("login_w").cast("long").alias("contributions"))
