"""Exports, streams over folders of part files, release dates of snapshots and time zones."""

import datetime as dt
import os

from stargauge import jobs
from stargauge.plans import pipeline, snapshots
from stargauge.sources import payloads, schemas


def test_an_export_replaces_the_last_one(spark, scratch):
    for name in ("x/old", "x/new"):
        rows = spark.createDataFrame([{f: None for f in schemas.REPOS.fieldNames()} | {"id": 1, "full_name": name}], schemas.REPOS)
        pipeline.export_repos(spark, rows, f"{scratch}/export")
    assert [r.full_name for r in spark.read.parquet(f"{scratch}/export").collect()] == ["x/new"]


def test_readers_find_an_export_that_was_being_replaced(spark, scratch):
    warehouse = pipeline.Warehouse(f"{scratch}/warehouse")
    rows = spark.createDataFrame([{f: None for f in schemas.REPOS.fieldNames()} | {"id": 1, "full_name": "x/y"}], schemas.REPOS)
    assert pipeline.load_repos(spark, warehouse, f"{scratch}/export").count() == 0
    pipeline.export_repos(spark, rows, f"{scratch}/export")
    os.rename(f"{scratch}/export", f"{scratch}/export.previous-0")  # where a stop between the two moves leaves it
    assert pipeline.load_repos(spark, warehouse, f"{scratch}/export").count() == 1


def test_text_after_the_object_makes_a_payload_malformed(spark):
    whole = '{"id": 5, "full_name": "a/b"}'
    ends = ["", " \n", ' {"x":1}', " junk}", "]}", "]", "}", "},{}", ',{"x":1}', "] {}", "} {}"]
    rows = spark.createDataFrame([(i, whole + end) for i, end in enumerate(ends)], "i int, payload string")
    found = {r.i: r.reason for r in payloads.annotate(rows).collect()}
    assert found == {i: None if i < 2 else "malformed" for i in range(len(ends))}


def test_streams_read_a_folder_of_part_files(spark, scratch, data_root):
    rows = spark.read.schema(schemas.REPO_PAYLOADS).parquet(f"{data_root}/sf0.001/repo_payloads.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/repo_payloads.parquet")
    for job in (jobs.stream_run_counts, jobs.stream_category_counts, jobs.stream_upsert_payloads):
        whole = sorted(map(str, job(spark, f"{data_root}/sf0.001").collect()))
        assert whole and sorted(map(str, job(spark, scratch).collect())) == whole


def test_a_later_release_does_not_change_an_earlier_day(spark):
    day = dt.date(2026, 3, 3)
    daily = spark.createDataFrame([(1, day), (1, dt.date(2026, 6, 30))], "id long, snapshot_date date")
    releases = spark.createDataFrame([(1, dt.datetime(2026, 3, 3, 20)), (1, dt.datetime(2026, 6, 1)), (1, None)], "repo_id long, published_at timestamp_ntz")
    found = {r.snapshot_date: r.latest_release_date for r in snapshots.with_known_release(daily, releases).collect()}
    assert found == {day: dt.datetime(2026, 3, 3, 20), dt.date(2026, 6, 30): dt.datetime(2026, 6, 1)}


def test_payload_times_are_utc_in_any_session_and_white_space_is_allowed(spark, data_root):
    first = spark.read.schema(schemas.REPO_PAYLOADS).parquet(f"{data_root}/sf0.001/repo_payloads.parquet").limit(1)
    text = '{"id": 5, "full_name": "a/b", "created_at": "2026-03-04T03:04:05Z"}\n'
    rows = first.drop("payload").selectExpr("*", "'" + text.replace("\n", "\\n") + "' as payload")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = payloads.parse_repo_payloads(rows).select("id", "created_at").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in found] == [(5, dt.datetime(2026, 3, 4, 3, 4, 5))]
