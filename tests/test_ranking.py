"""Distributed ranks and positions equal a plain global window, whatever the partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stargauge.operators.ranking import global_position, grouped_position, rank_normalize, rank_normalize_columns


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up values: a third of the rows share one value, a few are NULL, ids are unique.
    rows = [(i * 7 + 3, 0.0 if i % 3 == 0 else (None if i % 29 == 0 else float(i % 13))) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, x double").cache()


def _plain_ranks(df):
    present = df.where(F.col("x").isNotNull())
    n = present.count()
    w = Window.orderBy("x", "id")
    return {r.id: r.r / n for r in present.select("id", F.row_number().over(w).alias("r")).collect()}


@pytest.mark.parametrize("partitions", [1, 2, 8, 31])
def test_rank_normalize_equals_plain_window(spark, skewed, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = {r.id: r.rank_norm for r in rank_normalize(skewed, "x").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = _plain_ranks(skewed)
    assert {k for k, v in got.items() if v is not None} == set(expected)
    assert all(got[k] == v for k, v in expected.items())


def test_several_columns_rank_independently(spark, skewed):
    df = skewed.withColumn("y", -F.col("x"))
    wide = {r.id: (r.x_rank, r.y_rank) for r in rank_normalize_columns(df, ["x", "y"]).collect()}
    plain_x = _plain_ranks(skewed)
    plain_y = _plain_ranks(skewed.withColumn("x", -F.col("x")))
    assert all(wide[k] == (plain_x[k], plain_y[k]) for k in plain_x)


def test_positions_are_a_permutation(spark, skewed):
    got = global_position(skewed, [F.desc_nulls_last("x"), F.asc("id")]).collect()
    assert sorted(r.position for r in got) == list(range(1, skewed.count() + 1))
    w = Window.orderBy(F.desc_nulls_last("x"), F.asc("id"))
    plain = {r.id: r.p for r in skewed.select("id", F.row_number().over(w).alias("p")).collect()}
    assert all(plain[r.id] == r.position for r in got)


def test_grouped_positions_equal_plain_window(spark, skewed):
    df = skewed.withColumn("g", (F.col("id") % 3).cast("int"))
    got = {r.id: r.position for r in grouped_position(df, ["g"], [F.asc_nulls_first("x"), F.asc("id")]).collect()}
    w = Window.partitionBy("g").orderBy(F.asc_nulls_first("x"), F.asc("id"))
    plain = {r.id: r.p for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert got == plain


def test_scoring_plan_runs_without_python(spark, data_root):
    from stargauge import jobs
    df = jobs.score_repos(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
