"""Streaming jobs over the landed search payloads.

Payload files are read as a file stream with the declared schema. Each job keeps its
result as a change log (``sources.store``) written from ``foreachBatch``: micro-batch ``b``
appends its changed rows as change ``b + 1``, and a change that is already
committed is skipped. Together with the stream's checkpoint this makes a restart after
a stop neither lose nor re-apply rows. No watermark is set: late rows always count.

* ``upsert_payloads`` keeps one row per repository id, arrival order winning: each
  micro-batch appends its best row per id, and readers take the best of all.
* ``run_counts`` and ``category_counts`` use Spark's stateful streaming aggregation
  (update mode); each micro-batch appends its changed groups, the latest state of a
  group counts, and the answer is a small batch aggregation over it. The state is split into
  ``spark.sql.shuffle.partitions`` parts, fixed when a checkpoint is first started, so set
  it for the expected number of repositories before the first run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..functions import exprs
from ..operators.scoring import CATEGORY_SQL
from ..operators.upsert import newest_batch
from ..sources import payloads as payload_parsing
from ..sources import schemas, store
from ..sources.payloads import ANNOTATED_PAYLOADS_SQL, PARSE_REPO_PAYLOADS_SQL

_NOT_SEED = 1 << 20


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and tables."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def read_payload_stream(spark: SparkSession, folder: str, file_glob: str = "repo_payloads*.parquet",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files of ``folder`` as a stream, with the declared schema.

    ``file_glob`` matches single files as well as folders of part files.
    """
    reader = spark.readStream.schema(schemas.REPO_PAYLOADS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def run_to_end(writer) -> None:
    """Process everything available now, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _applied(spark: SparkSession, table_path: str, batch_id: int) -> bool:
    return batch_id + 1 in store.committed_versions(spark, table_path)


def _seed_rank(topic) -> F.Column:
    return F.coalesce(exprs.topic_index(topic), F.lit(_NOT_SEED))


# --- by-id table -----------------------------------------------------------------------

UPSERT_COLUMNS = ("id", "full_name", "owner", "name", "description", "language", "stars", "forks",
                  "open_issues", "watchers", "size_kb", "created_at", "updated_at", "pushed_at", "fetched_at",
                  "topics", "license", "homepage", "default_branch", "is_fork", "is_archived", "landed_at")


def _best_per_id(rows: DataFrame) -> DataFrame:
    """Per id the row with the greatest ``_o`` (rows equal on it: greatest row wins)."""
    cols = [c for c in rows.columns if c not in ("id", "_o")]
    best = F.max(F.struct(F.col("_o"), *[F.col(c) for c in cols]))
    return (rows.groupBy("id").agg(best.alias("_b"))
            .select("id", F.col("_b._o").alias("_o"), *[F.col(f"_b.{c}").alias(c) for c in cols]))


def _upsert_batch(table_path: str, quarantine_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _applied(spark, table_path, batch_id):
            return
        annotated = payload_parsing.annotate(batch)
        if not _applied(spark, quarantine_path, batch_id):
            store.write_version(payload_parsing.rejects_annotated(annotated), quarantine_path, number=batch_id + 1)
        parsed = payload_parsing.parse_annotated(annotated, keep=("landed_at",))
        order = F.struct(F.col("landed_at").alias("landed"), F.col("fetched_at").alias("fetched"),
                         (-_seed_rank(F.col("search_topic"))).alias("topic"),
                         (-F.col("position")).alias("place"))
        fresh = _best_per_id(parsed.select("id", order.alias("_o"), *UPSERT_COLUMNS[1:]))
        store.append_changes(fresh, table_path, batch_id + 1, _best_per_id)

    return apply


def upsert_payloads(spark: SparkSession, folder: str, paths: StreamPaths,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Keep a by-id repository table current from the payload stream; returns the table.

    Per id the row that landed last wins, then the one fetched last, then the lowest
    seed-topic index, then the lowest position; a row that lands later wins even if it
    was fetched earlier. Rejected payloads go to a quarantine table.
    """
    table_path = paths.table("repos_by_id")
    stream = read_payload_stream(spark, folder, files_per_trigger=files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(_upsert_batch(table_path, paths.table("quarantine")))
                .option("checkpointLocation", paths.checkpoint("upsert")))
    return _best_per_id(store.read_changes(spark, table_path, _upsert_schema())).select(*UPSERT_COLUMNS)


def _upsert_schema() -> T.StructType:
    types = {f.name: f.dataType for f in schemas.RAW_REPOS.fields}
    types["landed_at"] = T.TimestampNTZType()
    order = T.StructType().add("landed", "timestamp_ntz").add("fetched", "timestamp_ntz").add("topic", "integer").add("place", "integer")
    return T.StructType([T.StructField("id", types["id"]), T.StructField("_o", order), *[T.StructField(c, types[c]) for c in UPSERT_COLUMNS[1:]]])


# --- stateful aggregations ---------------------------------------------------------------

def _replace_groups(table_path: str, key: list[str]):
    """``foreachBatch`` function: the batch's updated groups count from now on."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.append_changes(batch.withColumn("batch", F.lit(batch_id)), table_path, batch_id + 1, newest_batch(key))

    return apply


RUN_COUNT_COLUMNS = ("run_id", "payload_rows", "parsed_rows", "rejected_rows", "distinct_repos", "late_rows")


def run_counts(spark: SparkSession, folder: str, paths: StreamPaths,
               files_per_trigger: int | None = None) -> DataFrame:
    """Per-run landing counts from the payload stream, late rows included.

    The streaming state holds one group per (run, parsed id) (rejected rows share a NULL
    id), so distinct repositories are exact; a row is late when it landed more than 24
    hours after it was fetched.
    """
    table_path = paths.table("run_repo_counts")
    annotated = payload_parsing.annotate(read_payload_stream(spark, folder, files_per_trigger=files_per_trigger))
    parsed = F.col("reason").isNull()
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    groups = (annotated
              .select("run_id", F.when(parsed, F.col("_j.id")).alias("id"),
                      parsed.alias("_parsed"), late.alias("_late"))
              .groupBy("run_id", "id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_parsed")).alias("parsed"),
                   F.count_if(~F.col("_parsed")).alias("rejected"), F.count_if(F.col("_late")).alias("late")))
    run_to_end(groups.writeStream.outputMode("update")
                .foreachBatch(_replace_groups(table_path, ["run_id", "id"]))
                .option("checkpointLocation", paths.checkpoint("run_counts")))
    changes = "run_id long, id long, rows long, parsed long, rejected long, late long, batch int"
    table = newest_batch(["run_id", "id"])(store.read_changes(spark, table_path, changes))
    return (table.groupBy("run_id")
            .agg(F.sum("rows").alias("payload_rows"), F.sum("parsed").alias("parsed_rows"),
                 F.sum("rejected").alias("rejected_rows"),
                 F.count_if(F.col("id").isNotNull() & (F.col("parsed") > 0)).alias("distinct_repos"),
                 F.sum("late").alias("late_rows"))
            .select(*[F.col(c).cast("long") for c in RUN_COUNT_COLUMNS]))


def category_counts(spark: SparkSession, folder: str, paths: StreamPaths,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Live category breakdown of every repository seen, by its latest fetch.

    The streaming state keeps, per id, the latest fetch (ties: lowest seed-topic index,
    then lowest position, then the greatest topic list); its category follows the
    repository's own topic order. No fork, language or age filter.
    """
    table_path = paths.table("category_by_id")
    annotated = payload_parsing.annotate(read_payload_stream(spark, folder, files_per_trigger=files_per_trigger))
    parsed = payload_parsing.parse_annotated(annotated)
    latest = F.max(F.struct(
        F.col("fetched_at").alias("fetched"),
        (-_seed_rank(F.col("search_topic"))).alias("topic"),
        (-F.col("position")).alias("place"),
        F.coalesce(F.col("topics"), F.array().cast("array<string>")).alias("topics"),
    ))
    per_id = parsed.groupBy("id").agg(latest.alias("_b"))
    run_to_end(per_id.select("id", "_b").writeStream.outputMode("update")
                .foreachBatch(_replace_groups(table_path, ["id"]))
                .option("checkpointLocation", paths.checkpoint("category_counts")))
    changes = "id long, _b struct<fetched:timestamp_ntz,topic:int,place:int,topics:array<string>>, batch int"
    table = newest_batch(["id"])(store.read_changes(spark, table_path, changes))
    return (table.select(exprs.category(F.col("_b.topics")).alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("repo_count")))


# Reference SQL (DuckDB) for the final results of the streams, over a view named
# repo_payloads (the whole landed table, as if every file had arrived).
def _reference_sql():
    seed = ("CASE search_topic " + " ".join(f"WHEN '{t}' THEN {i}" for i, t in enumerate(config.SEED_TOPICS))
            + f" ELSE {_NOT_SEED} END")
    parsed_landed = PARSE_REPO_PAYLOADS_SQL.replace(
        "SELECT run_id, search_topic, created_after, position, fetched_at,",
        "SELECT run_id, search_topic, created_after, position, fetched_at, landed_at,")
    row_order = ", ".join(f"{c} DESC NULLS LAST" for c in UPSERT_COLUMNS[1:])
    upsert = f"""
WITH parsed AS ({parsed_landed})
SELECT {", ".join(UPSERT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, fetched_at DESC, {seed} ASC,
                                position ASC, {row_order}) AS _rn
  FROM parsed
) WHERE _rn = 1
"""
    counts = f"""
WITH a AS ({ANNOTATED_PAYLOADS_SQL}),
f AS (SELECT *, _object AND _id IS NOT NULL AND _full_name IS NOT NULL AS _ok FROM a)
SELECT run_id, count(*) AS payload_rows, count(*) FILTER (WHERE _ok) AS parsed_rows,
       count(*) FILTER (WHERE NOT _ok) AS rejected_rows, count(DISTINCT CASE WHEN _ok THEN _id END) AS distinct_repos,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 24 HOUR) AS late_rows
FROM f GROUP BY run_id
"""
    categories = f"""
WITH parsed AS ({PARSE_REPO_PAYLOADS_SQL}),
latest AS (
  SELECT coalesce(topics, []::VARCHAR[]) AS topics FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, {seed} ASC, position ASC,
                                  coalesce(topics, []::VARCHAR[]) DESC) AS _rn
    FROM parsed
  ) WHERE _rn = 1
)
SELECT {CATEGORY_SQL} AS category, count(*) AS repo_count FROM latest GROUP BY 1
"""
    return upsert, counts, categories


STREAM_UPSERT_PAYLOADS_SQL, STREAM_RUN_COUNTS_SQL, STREAM_CATEGORY_COUNTS_SQL = _reference_sql()
