"""Approximate ranks and scores without sorting the table, and approximate distinct counts.

The exact normalized rank needs a range shuffle and a sort of the whole population.
Within an absolute error the rank can instead be read off a histogram: about a thousand
cuts, taken from quantile sketches, divide the (value, id) order into buckets, every
bucket's rows are counted exactly, and a row gets the rank of the middle of its bucket.
A value that many rows share is cut by id as well, so no bucket holds more than about
0.25% of the rows and no rank is off by more than 0.002. Only sketches and counts are
shuffled, and tables of every size take this one path.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import exprs

CUTS = 1000
SKETCH_ACCURACY = 20_000
_RECORD = np.dtype([("v", "f8"), ("k", "i8")])
_LAST_KEY = np.iinfo(np.int64).max


def _records(values, keys) -> np.ndarray:
    out = np.empty(len(values), dtype=_RECORD)
    out["v"] = values
    out["k"] = keys
    return out


def _quantiles(column: str) -> F.Column:
    return F.percentile_approx(column, [i / CUTS for i in range(1, CUTS + 1)], SKETCH_ACCURACY)


def _cuts(df: DataFrame, columns: list[str], key: str) -> list[np.ndarray]:
    """Per column: sorted (value, key) records, each the last one of its bucket."""
    quantiles = df.agg(*[_quantiles(c).alias(c) for c in columns]).first()
    out = []
    for c in columns:
        shares = Counter(quantiles[c] or [])
        cuts = [(v, _LAST_KEY) for v in shares]
        # A value that fills several quantiles is cut into as many parts by key.
        common = [v for v, n in shares.items() if n > 1]
        if common:
            keys = df.where(F.col(c).isin(common)).groupBy(c).agg(_quantiles(key).alias("keys")).collect()
            cuts += [(r[c], r["keys"][-(-j * CUTS // shares[r[c]]) - 1]) for r in keys for j in range(1, shares[r[c]])]
        out.append(np.unique(_records([v for v, _ in cuts], [k for _, k in cuts])))
    return out


def approx_rank_columns(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """``df`` plus ``<column>_rank``: approximate r / n per column (NULL stays NULL).

    ``columns`` are doubles and ``key`` is an integer that settles ties.
    """
    cuts = _cuts(df, columns, key)

    def bucket(i: int) -> F.Column:
        @F.pandas_udf("int")
        def place(values: pd.Series, keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(cuts[i], _records(values.to_numpy("f8"), keys.to_numpy("i8"))))

        return F.when(F.col(columns[i]).isNotNull(), place(F.col(columns[i]), F.col(key)))

    places = F.array(*[F.struct(F.lit(i).alias("column"), bucket(i).alias("bucket")) for i in range(len(columns))])
    counted = (df.select(F.explode(places).alias("p")).where("p.bucket is not null")
               .groupBy("p.column", "p.bucket").count().collect())
    out = df
    for i, c in enumerate(columns):
        rows = np.zeros(len(cuts[i]) + 1)
        for r in counted:
            if r["column"] == i:
                rows[r["bucket"]] = r["count"]
        middles = (np.cumsum(rows) - (rows - 1) / 2) / max(rows.sum(), 1)
        ranks = F.lit([float(m) for m in middles])
        out = out.withColumn(f"{c}_rank", F.get(ranks, bucket(i)))
    return out


def approx_rank_normalize(df: DataFrame, column: str, key: str = "id") -> DataFrame:
    """``key``, ``value`` and an approximate ``rank_norm`` (see module notes)."""
    values = df.select(key, F.col(column).cast("double").alias("value"))
    return approx_rank_columns(values, ["value"], key).select(key, "value", F.col("value_rank").alias("rank_norm"))


def approx_momentum_score(clean: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Momentum of every cleaned repository from approximate ranks, unrounded, in [0, 1].

    Each rank is within 0.002 of the exact one, so the score stays within
    0.4·0.002 + 0.15·0.002 + 0.15·0.002 (+ the exact score's rounding) < 0.005.
    """
    now = exprs.timestamp_literal(as_of)
    stars = F.col("stars").cast("double")
    age = F.greatest(F.coalesce(exprs.whole_days(F.col("created_at"), now), F.lit(1)), F.lit(1)).cast("double")
    push_days = F.coalesce(exprs.whole_days(F.col("pushed_at"), now), F.lit(config.NEVER_PUSHED_DAYS))
    horizon = float(config.PUSH_HORIZON_DAYS)
    inputs = clean.select(
        "id",
        (stars / age).alias("stars_per_day"),
        F.when(F.col("stars") > 0, F.col("forks").cast("double") / stars).otherwise(F.lit(0.0))
        .alias("fork_to_star_ratio"),
        F.col("open_issues").cast("double").alias("open_issues"),
        (F.lit(1.0) - exprs.clamp(push_days.cast("double"), 0.0, horizon) / F.lit(horizon)).alias("push"),
    )
    ranked = approx_rank_columns(inputs, ["stars_per_day", "fork_to_star_ratio", "open_issues"], "id")
    ws, wp, wf, wi = (F.lit(w) for w in config.MOMENTUM_WEIGHTS)
    score = ws * F.col("stars_per_day_rank") + wp * F.col("push") + wf * F.col("fork_to_star_ratio_rank") \
        + wi * F.col("open_issues_rank")
    return ranked.select("id", exprs.clamp(score, 0.0, 1.0).alias("momentum_score"))


def approx_repos_per_topic(parsed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct repository ids per search topic (HyperLogLog++), over all runs.

    A relative standard deviation of 1% keeps the estimate within 5% of the exact count
    with overwhelming probability; the sketch is merged map-side, so no id is shuffled.
    """
    return parsed.groupBy("search_topic").agg(
        F.approx_count_distinct("id", rsd=relative_sd).cast("long").alias("approx_repos"))
