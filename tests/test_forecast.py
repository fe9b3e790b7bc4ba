"""Star forecasts on made-up histories and on held-out weeks."""

import datetime as dt
import json

import numpy as np
from pyspark.sql import functions as F

from stargauge.plans import trends
from stargauge.sources import tables


def test_forecasts_follow_the_pace_of_each_repository(spark, data_root):
    template = tables.read_table(spark, f"{data_root}/sf0.001", "repo_payloads")
    start = dt.datetime(2026, 1, 1)

    def row(repo, day, stars):
        body = {"id": repo, "full_name": f"a/r{repo}", "stargazers_count": stars, "created_at": "2025-12-22T00:00:00Z"}
        return {"run_id": day, "payload": json.dumps(body), "fetched_at": start + dt.timedelta(days=day)}

    rows = [row(1, d, 100 + 3 * d) for d in range(0, 29, 7)]  # steady growth
    rows += [row(2, d, max(0, 20 - 5 * d)) for d in range(5)]  # falls to zero
    rows += [row(3, 28, 76), row(3, 28, 76)]  # seen on one day, 38 days old
    names = [c for c in template.columns if c in rows[0]]
    payloads = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], template.select(names).schema)
    for field in template.schema:
        if field.name not in names:
            payloads = payloads.withColumn(field.name, F.lit(None).cast(field.dataType))
    found = {r.id: r.forecast_stars for r in trends.forecast_stars(payloads).collect()}
    assert found == {1: 100 + 3 * 56, 2: 0, 3: 76 + 2 * 28}


def test_forecasts_beat_standing_still_on_held_out_weeks(spark, data_root):
    payloads = tables.read_table(spark, f"{data_root}/sf0.01", "repo_payloads")
    end = payloads.agg(F.max("fetched_at")).first()[0]
    past = payloads.where(F.col("fetched_at") <= F.lit(end - dt.timedelta(days=28)))
    forecast = trends.forecast_stars(past).select("id", "stars", "forecast_stars")
    actual = trends.star_observations(payloads.where(F.col("fetched_at") > F.lit(end - dt.timedelta(days=3))))
    both = forecast.join(actual.groupBy("id").agg(F.max("stars").alias("actual")), "id").toPandas()
    assert len(both) > 20
    assert np.abs(both["forecast_stars"] - both["actual"]).median() < np.abs(both["stars"] - both["actual"]).median()
