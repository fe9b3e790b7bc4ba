"""Alerts for repositories that gain stars unusually fast, from the payload stream.

Spark's streaming aggregation keeps a state per repository: the distinct observations of it so
far. After each micro-batch the repositories it touched, by late rows too, are walked through
with the lowest stars of the last seven days at hand, and their first alerts are appended to a
change log. As whole histories are judged, the newest alert of a repository counts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.upsert import newest_batch
from ..sources import payloads as payload_parsing
from ..sources import store
from ..sources.payloads import PARSE_REPO_PAYLOADS_SQL
from .payload_stream import StreamPaths, read_payload_stream, run_to_end

MIN_GAIN = 50
WINDOW_MICROS = 7 * 24 * 3600 * 1_000_000

_ALERT = "id long, full_name string, time long, stars int, gain long"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def first_alert(times: list[int], stars: list[int], min_gain: int) -> tuple[int, int] | None:
    """(place, gain) of the earliest observation whose stars exceed the lowest of the last seven days by ``min_gain``.

    Observations come by time, then stars; of those at the alert's time the last one is taken.
    """
    window = deque()  # places whose stars rise; the first is the lowest of the window
    found = None
    for i, time in enumerate(times):
        if found and times[found[0]] != time:
            break
        while window and stars[window[-1]] >= stars[i]:
            window.pop()
        window.append(i)
        while times[window[0]] < time - WINDOW_MICROS:
            window.popleft()
        if stars[i] - stars[window[0]] >= min_gain:
            found = i, stars[i] - stars[window[0]]
    return found


def first_alerts(histories: DataFrame, min_gain: int) -> DataFrame:
    """The first alert of every repository that has one; ``seen`` holds its observations (time, stars, full_name)."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alerts = []
            for id_, times, stars, names in zip(*(c.to_pylist() for c in batch.columns)):
                if found := first_alert(times, stars, min_gain):
                    place, gain = found
                    alerts.append((id_, names[place], times[place], stars[place], gain))
            columns = zip(*alerts) if alerts else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "full_name", "time", "stars", "gain"])

    ordered = histories.select("id", F.sort_array("seen").alias("seen"))
    return ordered.select("id", "seen.time", "seen.stars", "seen.full_name").mapInArrow(judge, _ALERT)


def trending_alerts(spark: SparkSession, folder: str, paths: StreamPaths, min_gain: int = MIN_GAIN,
                    files_per_trigger: int | None = None) -> DataFrame:
    """One alert per repository that gained ``min_gain`` stars or more within seven days; returns all alerts.

    The alert is the earliest such observation, whatever order rows land in. A landed row without
    a star count observes nothing. Called again with the same ``paths``, it goes on where it stopped.
    """
    table_path = paths.table("alerts")
    annotated = payload_parsing.annotate(read_payload_stream(spark, folder, files_per_trigger=files_per_trigger))
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), F.col("fetched_at")).alias("time")
    observed = payload_parsing.parse_annotated(annotated.where("_j.stargazers_count is not null")).select("id", F.struct(micros, "stars", "full_name").alias("seen"))
    # A repository may have a tenth of all rows; repeated ones are dropped before they meet.
    histories = observed.groupBy("id").agg(F.collect_set("seen").alias("seen"))

    def append(batch: DataFrame, number: int) -> None:
        alerts = first_alerts(batch, min_gain).withColumn("batch", F.lit(number))
        store.append_changes(alerts, table_path, number + 1, newest_batch(["id"]))

    run_to_end(histories.writeStream.outputMode("update").foreachBatch(append)
               .option("checkpointLocation", paths.checkpoint("trending_alerts")))
    found = store.read_changes(spark, table_path, _ALERT + ", batch int")
    return newest_batch(["id"])(found).select(
        "id", "full_name", (F.expr(_EPOCH) + F.make_dt_interval(secs=(F.col("time") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))).alias("alerted_at"),
        "stars", "gain")


# Reference SQL (DuckDB) for the final result, over a view named repo_payloads.
STREAM_TRENDING_ALERTS_SQL = f"""
WITH observed AS (
  SELECT DISTINCT id, full_name, fetched_at, stars FROM (
    {PARSE_REPO_PAYLOADS_SQL} WHERE try_cast(payload->>'$.stargazers_count' AS INTEGER) IS NOT NULL)
),
gains AS (
  SELECT *, (stars - min(stars) OVER (PARTITION BY id ORDER BY fetched_at
             RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW))::BIGINT AS gain
  FROM observed
)
SELECT id, full_name, fetched_at AS alerted_at, stars, gain FROM gains WHERE gain >= {MIN_GAIN}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, gain DESC, full_name DESC) = 1
"""
