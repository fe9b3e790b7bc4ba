"""Streams over payload files: restart safety and equality with a batch computation."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stargauge import config
from stargauge.functions import exprs
from stargauge.operators import upsert
from stargauge.sources import payloads as payload_parsing
from stargauge.sources import store, tables
from stargauge.streaming import payload_stream, trending
from stargauge.streaming.payload_stream import StreamPaths

PARTS = ((1, 40), (41, 80), (81, 120))


@pytest.fixture(scope="module")
def landed_parts(data_root, tmp_path_factory):
    """The odd payload table split by run into three files, the last one held back."""
    whole = pq.read_table(os.path.join(data_root, "odd", "repo_payloads.parquet"))
    folder = tmp_path_factory.mktemp("landing")
    held = tmp_path_factory.mktemp("held")
    for i, (lo, hi) in enumerate(PARTS):
        part = whole.filter(pc.and_(pc.greater_equal(whole["run_id"], lo), pc.less_equal(whole["run_id"], hi)))
        target = held if i == len(PARTS) - 1 else folder
        pq.write_table(part, os.path.join(target, f"repo_payloads-{i}.parquet"))
    return str(folder), str(held / f"repo_payloads-{len(PARTS) - 1}.parquet")


def _run_with_restart(job, spark, landed_parts, scratch):
    folder, last = landed_parts
    paths = StreamPaths(scratch)
    job(spark, folder, paths, files_per_trigger=1)
    shutil.copy(last, folder)
    return job(spark, folder, paths, files_per_trigger=1)


def _all_payloads(spark, data_root):
    return tables.read_table(spark, f"{data_root}/odd", "repo_payloads")


def test_upsert_stream_after_restart_equals_batch(spark, landed_parts, scratch, data_root):
    got = _run_with_restart(payload_stream.upsert_payloads, spark, landed_parts, scratch)
    parsed = payload_parsing.parse_annotated(payload_parsing.annotate(_all_payloads(spark, data_root)),
                                             keep=("landed_at",)).toPandas()
    parsed["topic_idx"] = parsed["search_topic"].map(
        {t: i for i, t in enumerate(config.SEED_TOPICS)}).fillna(1 << 20)
    parsed = parsed.sort_values(["landed_at", "fetched_at", "topic_idx", "position"],
                                ascending=[False, False, True, True])
    best = parsed.groupby("id").head(1).set_index("id")
    rows = {r.id: r for r in got.collect()}
    assert set(rows) == set(best.index)
    for id_, exp in best.iterrows():
        r = rows[id_]
        assert (r.landed_at, r.fetched_at) == (exp.landed_at.to_pydatetime(), exp.fetched_at.to_pydatetime())


def test_run_counts_stream_after_restart_equals_batch(spark, landed_parts, scratch, data_root):
    got = {r.run_id: tuple(r)[1:] for r in
           _run_with_restart(payload_stream.run_counts, spark, landed_parts, scratch).collect()}
    annotated = payload_parsing.annotate(_all_payloads(spark, data_root))
    ok = F.col("reason").isNull()
    expected = annotated.groupBy("run_id").agg(
        F.count(F.lit(1)), F.count_if(ok), F.count_if(~ok),
        F.count_distinct(F.when(ok, F.col("_j.id"))),
        F.count_if(F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")))
    assert got == {r[0]: tuple(r)[1:] for r in expected.collect()}


def test_category_stream_after_restart_equals_batch(spark, landed_parts, scratch, data_root):
    got = {r.category: r.repo_count for r in
           _run_with_restart(payload_stream.category_counts, spark, landed_parts, scratch).collect()}
    parsed = payload_parsing.parse_repo_payloads(_all_payloads(spark, data_root))
    latest = parsed.groupBy("id").agg(F.max(F.struct(
        "fetched_at", (-F.coalesce(exprs.topic_index(F.col("search_topic")), F.lit(1 << 20))).alias("t"),
        (-F.col("position")).alias("p"), F.coalesce("topics", F.array().cast("array<string>")).alias("topics")))
        .alias("b"))
    expected = latest.groupBy(exprs.category(F.col("b.topics")).alias("c")).count()
    assert got == {r.c: r["count"] for r in expected.collect()}


def test_a_replayed_micro_batch_is_not_applied_twice(spark, data_root, scratch):
    paths = StreamPaths(scratch)
    apply = payload_stream._upsert_batch(paths.table("t"), paths.table("q"))
    batch = _all_payloads(spark, data_root).limit(50)
    apply(batch, 0)
    apply(batch, 0)
    assert sorted(store.committed_versions(spark, paths.table("t"))) == [1]


def test_stream_quarantine_holds_every_reject_once(spark, landed_parts, scratch, data_root):
    from stargauge.sources import schemas as declared
    folder, _ = landed_parts
    paths = StreamPaths(scratch)
    payload_stream.upsert_payloads(spark, folder, paths, files_per_trigger=1)
    payload_stream.upsert_payloads(spark, folder, paths, files_per_trigger=1)
    got = store.read_all(spark, paths.table("quarantine"), declared.QUARANTINE).count()
    expected = payload_parsing.reject_payloads(spark.read.schema(declared.REPO_PAYLOADS).parquet(folder)).count()
    assert got == expected


def test_alerts_after_restart_equal_those_of_one_run(spark, landed_parts, scratch, data_root):
    got = sorted(_run_with_restart(trending.trending_alerts, spark, landed_parts, scratch).collect())
    whole = sorted(trending.trending_alerts(spark, f"{data_root}/odd", StreamPaths(scratch + "/whole")).collect())
    assert got == whole and got


def test_many_histories_are_judged_together(spark):
    # Made-up histories: the second has two counts at the alert's time, the third never gains enough.
    day = 24 * 3600 * 1_000_000
    seen = {1: [(0, 10, "a"), (9 * day, 59, "a"), (16 * day, 109, "a")], 2: [(day, 70, "b"), (0, 5, "b"), (day, 80, "a"), (2 * day, 900, "b")], 3: [(0, 1, "c"), (8 * day, 90, "c")]}
    histories = spark.createDataFrame([(i + 3 * n, seen[i]) for n in range(500) for i in seen], "id long, seen array<struct<time: long, stars: int, full_name: string>>")
    found = trending.first_alerts(histories, 50).collect()
    assert len(found) == 1000 and {tuple(r)[1:] for r in found if r.id % 3 == 1} == {("a", 16 * day, 109, 50)}
    assert {tuple(r)[1:] for r in found if r.id % 3 == 2} == {("a", day, 80, 75)}


def test_a_late_row_brings_an_alert_forward(spark, tmp_path):
    def land(name, rows):  # made-up search results: day, stars, name
        spark.createDataFrame([(f"2026-05-{day:02d} 06:00:00", f'{{"id": 1, "full_name": "{who}", "stargazers_count": {stars}}}') for day, stars, who in rows],
                              "fetched_at string, payload string").selectExpr(
            "1L as run_id", "'llm' as search_topic", "cast(null as date) as created_after", "1 as position", "cast(fetched_at as timestamp_ntz) as fetched_at",
            "timestamp_ntz'2026-06-01' as landed_at", "payload").coalesce(1).write.parquet(f"{tmp_path}/in/repo_payloads-{name}.parquet")
        return [(str(r.alerted_at)[:10], r.stars, r.gain, r.full_name) for r in
                trending.trending_alerts(spark, f"{tmp_path}/in", StreamPaths(f"{tmp_path}/out")).collect()]

    assert land("a", [(1, 10, "a"), (9, 59, "a")]) == []  # the lowest count is more than seven days old
    assert land("b", [(20, 100, "a"), (14, 50, "a")]) == [("2026-05-20", 100, 50, "a")]
    assert land("c", [(2, 9, "a"), (2, 9, "a")]) == [("2026-05-09", 59, 50, "a")]
    assert land("d", [(30, 9000, "a")]) == [("2026-05-09", 59, 50, "a")]
    assert land("e", [(8, 60, "b"), (8, 60, "a")]) == [("2026-05-08", 60, 51, "b")]


def test_a_change_log_is_compacted_and_reads_the_same(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 3)
    settle = upsert.newest_batch(["id"])
    for number in range(1, 8):
        change = spark.createDataFrame([(number % 3, number, number), (None, -number, number)], "id long, value long, batch int")
        store.append_changes(change, f"{scratch}/log", number, settle)
        store.append_changes(change, f"{scratch}/log", number, settle)
    rows = settle(store.read_changes(spark, f"{scratch}/log", "id long, value long, batch int")).collect()
    assert {(r.id, r.value) for r in rows} == {(0, 6), (1, 7), (2, 5), (None, -7)}
    assert sorted(store.committed_versions(spark, f"{scratch}/log/compacted")) == [3, 6]
