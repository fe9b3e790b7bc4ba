"""What the log of dashboard requests says: visits, and how requested repositories have grown since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..sources.payloads import PARSE_REPO_PAYLOADS_SQL

VISIT_PAUSE = 30  # minutes


def dashboard_visits(requests: DataFrame, pause: int = VISIT_PAUSE) -> DataFrame:
    """Requests of one session grouped into visits; more than ``pause`` minutes without one start a new visit.

    A busy session is cut into hours, which are looked at one by one; then the visits are numbered
    through over its hours, of which there are few.
    """
    allowed = F.make_dt_interval(mins=F.lit(pause))
    hour = F.date_trunc("hour", F.col("requested_at"))
    order = Window.partitionBy("session_id", "hour").orderBy("requested_at", "request_id")
    rows = requests.select("session_id", "request_id", "requested_at", "view", hour.alias("hour")).withColumn(
        "starts", F.coalesce((F.col("requested_at") > F.lag("requested_at").over(order) + allowed).cast("int"), F.lit(0)))
    rows = rows.withColumn("place", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    through = Window.partitionBy("session_id").orderBy("hour")
    hours = rows.groupBy("session_id", "hour").agg(F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.sum("starts").alias("starts"))
    hours = hours.withColumn("opens", F.coalesce((F.col("first") > F.lag("last").over(through) + allowed).cast("int"), F.lit(0)))
    earlier = (F.sum(F.col("starts") + F.col("opens")).over(through.rowsBetween(Window.unboundedPreceding, 0)) - F.col("starts")).alias("earlier")
    numbered = rows.join(hours.select("session_id", "hour", earlier), ["session_id", "hour"])
    return (numbered.groupBy("session_id", (F.col("earlier") + F.col("place")).alias("visit"))
            .agg(F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
                 F.sort_array(F.collect_list(F.struct("requested_at", "request_id", "view"))).alias("_p"))
            .select("session_id", "started_at", "ended_at", "requests", F.transform("_p", lambda r: r["view"]).alias("path")))


def requested_repo_growth(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Stars of every opened or compared repository at the time of the request, and now.

    ``observations`` has id, full_name, fetched_at and stars. A request looks at the observations of its
    own day up to its time; for everything before, the last observation of each day is enough.
    """
    wanted = F.when(F.col("view") == "detail", F.slice("repo_names", 1, 1)).when(F.col("view") == "compare", F.slice("repo_names", 1, config.COMPARE_MAX))
    entries = (requests.select("request_id", "requested_at", F.posexplode(wanted).alias("_p", "requested_name")).where("requested_name is not null")
               .select("request_id", (F.col("_p") + 1).cast("int").alias("position"), "requested_name", "requested_at",
                       F.unix_date(F.to_date("requested_at")).alias("day")))
    seen = F.struct(F.col("fetched_at"), F.col("stars"), (-F.col("id")).alias("other_id"))
    names = entries.select(F.col("requested_name").alias("full_name")).distinct()
    watched = (observations.join(names, "full_name", "left_semi")
               .select(F.col("full_name").alias("requested_name"), F.unix_date(F.to_date("fetched_at")).alias("day"), seen.alias("seen")).distinct())

    today = (entries.join(watched, ["requested_name", "day"]).where("seen.fetched_at <= requested_at")
             .groupBy("request_id", "position").agg(F.max("seen").alias("today")))
    daily = watched.groupBy("requested_name", "day").agg(F.max("seen").alias("seen"))
    asked = entries.select("requested_name", "day").distinct()
    before = Window.partitionBy("requested_name").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    earlier = (asked.join(daily, ["requested_name", "day"], "full").withColumn("earlier", F.max("seen").over(before))
               .select("requested_name", "day", "earlier"))

    then = (entries.join(earlier, ["requested_name", "day"]).join(today, ["request_id", "position"], "left")
            .withColumn("then", F.coalesce("today", "earlier")).where("then is not null").withColumn("id", -F.col("then.other_id")))
    now = observations.groupBy("id").agg(F.max(F.struct("fetched_at", "stars")).alias("now"))
    return then.join(now, "id").select(
        "request_id", "position", "requested_name", "id", "requested_at", F.col("then.fetched_at").alias("seen_at"), F.col("then.stars").alias("stars_then"),
        F.col("now.stars").alias("stars_now"), (F.col("now.stars").cast("long") - F.col("then.stars")).alias("star_gain"))


# Reference SQL (DuckDB), over views named after the tables.
DASHBOARD_VISITS_SQL = f"""
WITH gaps AS (
  SELECT *, coalesce(requested_at > lag(requested_at) OVER w + INTERVAL {VISIT_PAUSE} MINUTE, true)::INTEGER AS opens
  FROM view_requests WINDOW w AS (PARTITION BY session_id ORDER BY requested_at, request_id)
),
visits AS (SELECT *, sum(opens) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS visit FROM gaps)
SELECT session_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       list(view ORDER BY requested_at, request_id) AS path
FROM visits GROUP BY session_id, visit
"""

REQUESTED_REPO_GROWTH_SQL = f"""
WITH observed AS (
  {PARSE_REPO_PAYLOADS_SQL} WHERE try_cast(payload->>'$.stargazers_count' AS INTEGER) IS NOT NULL
),
entries AS (
  SELECT request_id, requested_at, position::INTEGER AS position, repo_names[position] AS requested_name
  FROM view_requests, range(1, {config.COMPARE_MAX + 1}) AS r(position)
  WHERE position <= len(repo_names) AND (view = 'compare' OR view = 'detail' AND position = 1)
),
seen AS (
  SELECT e.*, o.id, o.fetched_at AS seen_at, o.stars AS stars_then
  FROM entries e JOIN observed o ON o.full_name = e.requested_name AND o.fetched_at <= e.requested_at
  QUALIFY row_number() OVER (PARTITION BY e.request_id, e.position ORDER BY o.fetched_at DESC, o.stars DESC, o.id) = 1
),
latest AS (SELECT id, stars FROM observed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, stars DESC) = 1)
SELECT request_id, position, requested_name, id, requested_at, seen_at, stars_then, l.stars AS stars_now, l.stars::BIGINT - stars_then AS star_gain
FROM seen JOIN latest l USING (id)
"""
