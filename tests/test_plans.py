"""What the jobs move and start: READMEs are shuffled once, and views without scores rank nothing."""

import os

import pytest

from stargauge import jobs


def _nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _nodes(plan.children().apply(i))


def _exchanges_with(df, column):
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        return sum(n.nodeName() == "Exchange" and f'"{column}"' in n.schema().json() for n in _nodes(plan))
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [jobs.score_repos, jobs.clean_repos, jobs.absolutize_readme_images])
def test_readmes_are_shuffled_once(spark, data_root, job):
    assert _exchanges_with(job(spark, os.path.join(data_root, "sf0.001")), "readme_content") == 1


def test_rising_picks_shuffle_no_descriptions(spark, data_root):
    assert _exchanges_with(jobs.rising_per_run(spark, os.path.join(data_root, "sf0.001")), "description") == 0


@pytest.mark.parametrize("job", [jobs.description_preview, jobs.absolutize_readme_images])
def test_views_without_scores_start_no_job(spark, data_root, job):
    spark.sparkContext.setJobGroup(job.__name__, "building the plan")
    job(spark, os.path.join(data_root, "sf0.001"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
