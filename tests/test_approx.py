"""Approximate jobs stay within their stated error of the exact ones."""

import pytest
from pyspark.sql import functions as F

from stargauge import jobs
from stargauge.operators import approx
from stargauge.operators.ranking import rank_normalize


@pytest.mark.parametrize("n", [7, 900, 60_000])
def test_approx_rank_within_bound(spark, n):
    # Made-up skewed values: a third of the rows share one value, some are NULL.
    value = F.when(F.col("id") % 3 == 0, 0.0).when(F.col("id") % 17 != 0, (F.col("id") % 1009).cast("double"))
    df = spark.range(1, n + 1).select("id", value.alias("x"))
    exact = {r.id: r.rank_norm for r in rank_normalize(df, "x").collect()}
    est = {r.id: r.rank_norm for r in approx.approx_rank_normalize(df, "x").collect()}
    assert set(exact) == set(est)
    for k, e in exact.items():
        if e is None:
            assert est[k] is None
        else:
            assert 0 < est[k] <= 1 and abs(est[k] - e) <= 0.002


def test_approx_momentum_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {r.id: r.momentum_score for r in jobs.score_repos(spark, folder).collect()}
    est = {r.id: r.momentum_score for r in jobs.approx_momentum_score(spark, folder).collect()}
    assert set(exact) == set(est)
    assert all(0 <= est[k] <= 1 and abs(est[k] - exact[k]) <= 0.005 for k in exact)


def test_approx_repos_per_topic_within_five_percent(spark, data_root):
    from stargauge.sources import payloads, tables
    folder = f"{data_root}/sf0.01"
    parsed = payloads.parse_repo_payloads(tables.read_table(spark, folder, "repo_payloads"))
    exact = {r.search_topic: r.n for r in parsed.groupBy("search_topic").agg(F.count_distinct("id").alias("n")).collect()}
    est = {r.search_topic: r.approx_repos for r in approx.approx_repos_per_topic(parsed).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)
