import math

import pytest
from pyspark.sql import functions as F

from stargauge.operators import cleaning, scoring
from stargauge.sources import schemas

from . import golden


@pytest.fixture(scope="module")
def scored(spark):
    raw, contributors, releases = golden.frames(spark)
    clean = cleaning.clean_repos(raw)
    return scoring.score_repos(clean, contributors, releases, golden.AS_OF)


def test_golden_scores(scored):
    rows = {r.id: r for r in scored.collect()}
    assert set(rows) == set(golden.EXPECTED)
    for id_, exp in golden.EXPECTED.items():
        r = rows[id_]
        got = (r.repo_age_days, r.days_since_push, r.stars_per_day, r.fork_to_star_ratio, r.contributor_count,
               r.release_count, r.days_since_release, r.momentum_score, r.maintenance_score, r.category)
        for g, e in zip(got, exp):
            if isinstance(e, float):
                assert math.isclose(g, e, rel_tol=1e-6), (id_, got, exp)
            else:
                assert g == e, (id_, got, exp)


def test_scored_schema(scored):
    assert [(f.name, f.dataType) for f in scored.schema] == [(f.name, f.dataType) for f in schemas.REPOS]


def test_clean_keeps_latest_and_fills(spark):
    raw, _, _ = golden.frames(spark)
    rows = {r.id: r for r in cleaning.clean_repos(raw).collect()}
    assert rows[1].stars == 1000 and rows[1].readme_content == "# Alpha"
    assert rows[4].stars == 0 and rows[4].topics == [] and rows[4].readme_content == ""
    assert 6 not in rows and 7 not in rows and 8 not in rows


def test_missing_activity_tables(spark):
    raw, _, _ = golden.frames(spark)
    scored = scoring.score_repos(cleaning.clean_repos(raw), None, None, golden.AS_OF)
    r = scored.where("id = 1").first()
    assert r.contributor_count == 0 and r.release_count == 0
    assert math.isclose(r.maintenance_score, 0.69, rel_tol=1e-6)


def test_scores_in_unit_interval(scored):
    bad = scored.where(~F.col("momentum_score").between(0, 1) | ~F.col("maintenance_score").between(0, 1))
    assert bad.count() == 0


def test_grouped_scores_equal_scoring_each_group_alone(spark):
    from stargauge.plans.snapshots import repo_snapshots_daily
    from stargauge.sources import schemas
    raw, contributors, releases = golden.frames(spark)
    parsed = spark.createDataFrame([], schemas.RAW_REPOS).drop("readme_content")
    snaps = repo_snapshots_daily(parsed, raw, releases).collect()
    days = sorted({r.snapshot_date for r in snaps})
    for day in days:
        alone = raw.where(F.to_date("fetched_at") == F.lit(day))
        end = F.lit(day).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
        expected = {r.id: (r.momentum_score, r.maintenance_score) for r in
                    scoring.score_repos(cleaning.clean_repos(alone), contributors, releases, end).collect()}
        got = {r.repo_id: (r.momentum_score, r.maintenance_score) for r in snaps if r.snapshot_date == day}
        assert got == expected, day
