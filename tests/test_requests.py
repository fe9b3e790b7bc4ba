"""Batch answers to logged requests equal the one-request views, request by request."""

from pathlib import Path

import pytest

from stargauge import jobs
from stargauge.operators import scoring
from stargauge.plans import views
from stargauge.session import checkpoint_root
from stargauge.sources import tables


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    repos = jobs.scored_repos(spark, folder).cache()
    log = tables.read_table(spark, folder, "view_requests").cache()
    top = scoring.top_contributors(tables.read_table(spark, folder, "raw_contributors"))
    return repos, log, top


def _rows(df, drop=()):
    return sorted(tuple(r[c] for c in df.columns if c not in drop) for r in df.collect())


def test_search_ignores_case_of_term(spark, odd):
    repos, _, _ = odd
    assert _rows(views.search_repos(repos, "LAB")) == _rows(views.search_repos(repos, "lab"))


def test_leaderboard_choices(spark, odd):
    repos, _, _ = odd
    assert views.leaderboard(repos, []).count() == 0
    every = views.leaderboard(repos, None)
    assert every.count() == repos.where("category is not null").count()
    by_name = views.leaderboard(repos, ["AI Agents", "AI Agents", "nope"], "full_name", False).collect()
    names = [r.full_name for r in sorted(by_name, key=lambda r: r.position)]
    assert names == sorted(names, key=lambda s: s.encode())
    with pytest.raises(ValueError):
        views.leaderboard(repos, None, "readme_content")


def test_drilldown_without_choice_shows_all(spark, odd):
    repos, _, _ = odd
    assert views.category_drilldown(repos, None).count() == repos.count()
    assert views.category_drilldown(repos, []).count() == repos.count()
    positions = [r.position for r in views.category_drilldown(repos, None).collect()]
    assert sorted(positions) == list(range(1, repos.count() + 1))


def _stored(spark, build):
    """Bytes that building and counting a result leaves in the shared folder, and its row count."""
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = size()
    rows = build().count()
    return size() - before, rows


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(3000).selectExpr(
        "id", "concat('owner/repo', id) as full_name", "if(id % 2 = 0, 'NLP', 'Other AI') as category", "cast(id % 50 as int) as stars",
        "1 as forks", "0.5D as momentum_score", "0.5D as maintenance_score", "3 as days_since_push", "4 as repo_age_days", "1D as stars_per_day").cache()
