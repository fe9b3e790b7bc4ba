"""Views on the hand-worked repository set (expected values worked out by hand)."""

import datetime as dt

import pytest

from stargauge.operators import cleaning, readme_cache, scoring
from stargauge.plans import views

from . import golden


@pytest.fixture(scope="module")
def repos(spark):
    raw, contributors, releases = golden.frames(spark)
    return scoring.score_repos(cleaning.clean_repos(raw), contributors, releases, golden.AS_OF).cache()


def _ids(df):
    return [r.id for r in sorted(df.collect(), key=lambda r: r.position)]


def test_category_breakdown(repos):
    shares = {r.category: (r.repo_count, r.share) for r in views.category_share(repos).collect()}
    assert shares == {"Other AI": (2, 0.4), "LLM / Language Models": (1, 0.2), "RAG / Retrieval": (1, 0.2),
                      "Computer Vision": (1, 0.2)}
    assert [r.category for r in sorted(views.distinct_categories(repos).collect(), key=lambda r: r.position)] == \
        ["Computer Vision", "LLM / Language Models", "Other AI", "RAG / Retrieval"]


def test_boards(repos):
    assert _ids(views.leaderboard(repos)) == [1, 5, 3, 2, 4]
    assert _ids(views.category_drilldown(repos)) == [1, 5, 3, 2, 4]
    assert views.leaderboard(repos, []).count() == 0
    assert _ids(views.leaderboard(repos, None, "momentum_score", False)) == [2, 4, 5, 1, 3]


def test_rising_stars(repos):
    assert _ids(views.rising_stars(repos, 90)) == [3, 5, 2]
    assert _ids(views.rising_stars(repos, 89)) == [3, 2]
    assert _ids(views.momentum_scatter(repos, 90)) == [3, 5, 2]


def test_search(repos):
    assert _ids(views.search_repos(repos, "GAM")) == [3]
    assert _ids(views.search_repos(repos, "acme")) == [1, 2]
    assert views.search_repos(repos, "%").count() == 0
    assert views.search_repos(repos, "").count() == 5


def test_compare_and_lookup(repos):
    rows = views.compare_repos(repos, ["zed/Gamma", "nope", "acme/alpha", "zed/Gamma", "kit/epsilon"]).collect()
    assert sorted((r.position, r.id) for r in rows) == [(1, 3), (3, 1), (4, 3)]
    assert [r.id for r in views.lookup_repo(repos, "zed/Gamma").collect()] == [3]
    assert views.lookup_repo(repos, "zed/gamma").count() == 0


def test_top_contributors_and_detail(spark, repos):
    _, contributors, _ = golden.frames(spark)
    top = scoring.top_contributors(contributors)
    assert [r.login for r in sorted(top.where("repo_id = 1").collect(), key=lambda r: r.position)] == \
        ["ann", "bo", "cy"]
    detail = views.repo_detail(repos, top, "acme/alpha").first()
    assert [c.login for c in detail.top_contributors] == ["ann", "bo", "cy"]
    assert detail.url == "https://github.com/acme/alpha" and detail.archived_text == "No"
    assert detail.stars_text == "1,000" and detail.description_text == "N/A"
    assert detail.topics_text == "`python` `llm` `rag`"
    gamma = views.repo_detail(repos, top, "zed/Gamma").first()
    assert gamma.archived_text == "Yes"


def test_fresh_readmes_on_raw_rows(spark):
    raw, _, _ = golden.frames(spark)
    fresh = {r.id for r in readme_cache.fresh_readmes(raw, golden.AS_OF).collect()}
    assert fresh == {1, 2, 3}


def test_as_of_is_the_only_clock(spark):
    raw, contributors, releases = golden.frames(spark)
    later = scoring.score_repos(cleaning.clean_repos(raw), contributors, releases, dt.datetime(2026, 6, 11))
    assert {r.id: r.repo_age_days for r in later.collect()}[1] == 110


def test_recent_topic_search_uses_the_lookback_cutoff(spark):
    from stargauge.operators import discovery
    raw, _, _ = golden.frames(spark)
    assert discovery.lookback_cutoff(golden.AS_OF) == dt.date(2026, 4, 2)
    rows = discovery.recent_repos_per_topic(cleaning.clean_repos(raw), golden.AS_OF).collect()
    # Created after 2026-04-02 with a seed topic and Python: only zed/Gamma (rag, llm).
    assert sorted((r.topic, r.id, r.rank) for r in rows) == [("llm", 3, 1), ("rag", 3, 1)]
