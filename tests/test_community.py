"""Contributor scores, READMEs of renamed repositories and weekly momentum, against plain versions."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargauge import jobs
from stargauge.operators import cleaning, scoring
from stargauge.plans import contributors, renames


def solved(links, stars):
    """The exact scores by one linear system."""
    repos, logins = sorted({r for r, _ in links}), sorted({l for _, l in links})
    w = np.zeros((len(repos), len(logins)))
    for (repo, login), n in links.items():
        w[repos.index(repo), logins.index(login)] = n
    v = np.array([max(stars.get(r, 0) or 0, 0) + 1.0 for r in repos])
    to_logins, to_repos = (w / w.sum(axis=1, keepdims=True)).T, w / w.sum(axis=0)
    scores = to_logins @ np.linalg.solve(np.eye(len(repos)) - 0.5 * to_repos @ to_logins, 0.5 * v / v.sum())
    return {login: (s, int((w[:, i] > 0).sum()), int(w[:, i].sum())) for i, (login, s) in enumerate(zip(logins, scores))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contributor_scores_solve_their_equations(spark, data_root, monkeypatch, folder):
    monkeypatch.setattr(contributors, "LINKS_PER_PART", 5)  # busy logins and repositories are split
    data = os.path.join(data_root, folder)
    links, latest = {}, {}
    for r in spark.read.parquet(f"{data}/raw_contributors.parquet").collect():
        if latest.get((r.repo_id, r.login), r.fetched_at) <= r.fetched_at:
            latest[r.repo_id, r.login], links[r.repo_id, r.login] = r.fetched_at, r.contributions
    stars = {r.id: r.stars for r in jobs.clean_repos(spark, data).select("id", "stars").collect()}
    expected = solved({k: n for k, n in links.items() if n and n > 0}, stars)
    got = {r.login: (r.score, r.repo_count, r.contributions) for r in jobs.score_contributors(spark, data).collect()}
    assert set(got) == set(expected)
    assert all(got[k][1:] == expected[k][1:] and abs(got[k][0] / expected[k][0] - 1) < 1e-3 for k in got)
    assert abs(sum(s for s, _, _ in got.values()) - 1) < 1e-6


def test_no_contributors_give_no_scores(spark):
    none = spark.createDataFrame([], "repo_id long, login string, contributions int, fetched_at timestamp_ntz")
    assert contributors.score_contributors(none, spark.createDataFrame([], "id long, stars int")).count() == 0


def plain_readmes(sightings, readmes):
    by_name, latest, names = {}, {}, {}
    for id_, name, at in sightings:
        by_name.setdefault(name, []).append((at, id_))
        names[id_] = max(names.get(id_, (at, name)), (at, name))
    for name, at, text in readmes:
        seen = by_name.get(name, [])
        before = [t for t, _ in seen if t <= at]
        if text and seen:
            time = max(before) if before else min(t for t, _ in seen)
            owner = min(i for t, i in seen if t == time)
            latest[owner] = max(latest.get(owner, (at, name, text)), (at, name, text))
    return sorted((i, names[i][1], name, at, text) for i, (at, name, text) in latest.items())


def test_readmes_follow_renames(spark):
    # Made-up names: "a/x" passes from repository 1 to 2 and back, and 3 and 4 are seen under one name at once.
    sightings = [(1, "a/x", 1), (1, "a/x", 2), (1, "a/y", 5), (2, "a/x", 5), (2, "a/x", 6), (1, "a/x", 8), (4, "b/z", 3), (3, "b/z", 3), (5, "c/q", 9)]
    readmes = [("a/x", 0, "r0"), ("a/x", 4, "r4"), ("a/x", 5, "r5"), ("a/x", 7, "r7"), ("a/y", 5, "r6"), ("b/z", 1, "zz"), ("c/q", 1, ""), ("d/n", 1, "no")]
    left = spark.createDataFrame(sightings, "id long, full_name string, day int").selectExpr(
        "id", "full_name", "timestamp_ntz'2026-01-01' + make_dt_interval(day) as fetched_at")
    right = spark.createDataFrame(readmes, "full_name string, day int, text string").selectExpr(
        "full_name", "timestamp_ntz'2026-01-01' + make_dt_interval(day) as fetched_at", "base64(cast(text as binary)) as content")
    got = sorted((r.id, r.full_name, r.readme_name, r.fetched_at.day - 1, r.readme_text) for r in renames.readmes_across_renames(left, right).collect())
    assert got == plain_readmes(sightings, readmes)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_readmes_follow_renames(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    sightings = [tuple(r) for r in jobs.parse_repo_payloads(spark, data).select("id", "full_name", "fetched_at").collect()]
    readmes = [tuple(r) for r in jobs.decode_readmes(spark, data).select("full_name", "fetched_at", "readme_text").collect()]
    assert sorted(map(tuple, jobs.readmes_across_renames(spark, data).collect())) == plain_readmes(sightings, readmes)


def test_weekly_momentum_equals_scoring_each_week_alone(spark, data_root):
    data = os.path.join(data_root, "odd")
    got = {(r.week_start, r.id): r for r in jobs.weekly_momentum(spark, data).collect()}
    weeks = sorted({week for week, _ in got})
    assert all(b - a == dt.timedelta(days=7) for a, b in zip(weeks, weeks[1:]))
    parsed = jobs.parse_repo_payloads(spark, data).withColumn("readme_content", F.lit(""))
    for week in (weeks[0], weeks[len(weeks) // 2], weeks[-1]):
        end = dt.datetime.combine(week, dt.time()) + dt.timedelta(days=7)
        clean = cleaning.clean_repos(parsed.where(F.col("fetched_at") < F.lit(str(end)).cast("timestamp_ntz")))
        alone = sorted(scoring.score_repos(clean, as_of=str(end)).select("id", "momentum_score").collect(), key=lambda r: (-r.momentum_score, r.id))
        assert [(r.id, r.momentum_score) for r in alone] == [
            (r.id, r.momentum_score) for r in sorted((r for (w, _), r in got.items() if w == week), key=lambda r: r.position)]
    for (week, id_), r in got.items():
        before = got.get((week - dt.timedelta(days=7), id_))
        assert r.previous_position == (before and before.position)
        assert r.score_change is None if before is None else abs(r.score_change - (r.momentum_score - before.momentum_score)) < 1e-4
