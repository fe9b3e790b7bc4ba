"""Ingestion, upsert and replay behaviour, checked against applying runs one at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stargauge.operators import discovery, readme_cache
from stargauge.operators.upsert import upsert_raw_repos
from stargauge.plans import pipeline
from stargauge.sources import payloads as payload_parsing
from stargauge.sources import schemas, store, tables

RUNS = (1, 2, 3, 4)


@pytest.fixture(scope="module")
def landed(spark, data_root):
    folder = f"{data_root}/odd"
    pay = tables.read_table(spark, folder, "repo_payloads").where(F.col("run_id").isin(list(RUNS))).cache()
    readme = tables.read_table(spark, folder, "readme_payloads").cache()
    raw = tables.read_raw_repos(spark, folder).cache()
    return pay, readme, raw


def _ingest_one_run_by_the_book(stored, pay, readme, run):
    """One run as the daily job describes it, step by step, without the reuse chain."""
    run_rows = pay.where(F.col("run_id") == run)
    parsed = payload_parsing.parse_repo_payloads(run_rows)
    as_of = discovery.run_as_of(pay, run)
    clock = discovery.run_clock(run_rows)
    found = discovery.discover_repos(parsed, run)
    rising = discovery.recent_rising(parsed, clock, run)
    batch = discovery.merge_candidates(found, discovery.new_rising_repos(rising, found), parsed, run)
    cached = readme_cache.cached_readmes(readme_cache.fresh_readmes(stored, as_of), batch)
    attached = readme_cache.attach_readmes(readme_cache.readme_worklist(batch, cached), readme, as_of)
    texts = cached.select("id", "readme_content").unionByName(attached.select("id", "readme_content"))
    return upsert_raw_repos(stored, batch.join(texts, "id", "left"))


def _rows(df):
    rows = [tuple(r) for r in df.select(*schemas.RAW_REPOS.fieldNames()).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_replay_equals_runs_applied_one_by_one(spark, landed, scratch):
    pay, readme, _ = landed
    table = store.empty(spark, schemas.RAW_REPOS)
    for run in RUNS:
        table = _ingest_one_run_by_the_book(table, pay, readme, run).checkpoint()
    replayed = pipeline.replay_ingest_runs(spark, pay, readme, pipeline.Warehouse(scratch), runs_per_step=len(RUNS))
    assert _rows(replayed.table) == _rows(table)


def test_a_stopped_replay_goes_on_with_the_next_run(spark, landed, scratch, monkeypatch):
    pay, readme, _ = landed
    warehouse = pipeline.Warehouse(scratch)
    append, committed = store.append_changes, []

    def stop_at_the_third(df, path, number, settle):
        if number == RUNS[2]:
            raise InterruptedError
        committed.append(number)
        append(df, path, number, settle)

    monkeypatch.setattr(store, "append_changes", stop_at_the_third)
    with pytest.raises(InterruptedError):
        pipeline.replay_ingest_runs(spark, pay, readme, warehouse)
    monkeypatch.setattr(store, "append_changes", lambda df, path, number, settle: (
        committed.append(number), append(df, path, number, settle)))
    resumed = pipeline.replay_ingest_runs(spark, pay, readme, warehouse)
    assert committed == list(RUNS)
    whole = pipeline.replay_ingest_runs(spark, pay, readme, pipeline.Warehouse(scratch + "/again"), runs_per_step=1)
    assert _rows(resumed.table) == _rows(whole.table) == _rows(pipeline.load_raw(spark, warehouse))


def test_ingest_matches_step_by_step_flow_and_is_repeatable(spark, landed, scratch):
    pay, readme, raw = landed
    run = max(RUNS)
    expected = _ingest_one_run_by_the_book(raw, pay, readme, run)
    first = pipeline.ingest_repos(spark, pay, readme, raw, pipeline.Warehouse(scratch), run)
    again = pipeline.ingest_repos(spark, pay, readme, raw, pipeline.Warehouse(scratch), run)
    assert _rows(first.table) == _rows(expected) == _rows(again.table)
    assert first.rows_written == again.rows_written > 0


def test_upsert_replaces_every_stored_row_of_a_batch_id(spark):
    t = dt.datetime(2026, 1, 1)
    later = dt.datetime(2026, 2, 1)
    stored = spark.createDataFrame(
        [(1, "a/a", 5, later), (1, "a/a", 6, later), (2, "b/b", 1, t), (2, "b/b", 1, t), (None, "n/n", 0, t)],
        "id long, full_name string, stars int, fetched_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "a/a", 3, t)], "id long, full_name string, stars int, fetched_at timestamp_ntz")
    once = upsert_raw_repos(stored, batch)
    twice = upsert_raw_repos(once, batch)
    got = sorted((r.id or 0, r.stars) for r in once.collect())
    assert got == [(0, 0), (1, 3), (2, 1), (2, 1)]
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_upserted_rows_are_counted_and_stored(spark, landed, scratch):
    stored = landed[2].dropDuplicates(["id"])
    batch = stored.orderBy("id").limit(5).withColumn("stars", F.lit(-1))
    done = pipeline.upsert_batch(spark, stored, batch, pipeline.Warehouse(scratch))
    assert done.rows_written == 5 == done.table.where("stars = -1").count()
    assert done.table.count() == stored.count()


def test_fresh_readmes_window_is_inclusive(spark):
    as_of = dt.datetime(2026, 6, 1)
    rows = [(1, "x", as_of - dt.timedelta(hours=24)), (2, "", as_of - dt.timedelta(hours=24, seconds=1)),
            (3, None, as_of), (4, "", as_of), (4, "z", as_of), (5, "f", as_of + dt.timedelta(days=3))]
    raw = spark.createDataFrame(rows, "id long, readme_content string, fetched_at timestamp_ntz")
    got = {r.id: r.readme_content for r in readme_cache.fresh_readmes(raw, as_of).collect()}
    assert got == {1: "x", 4: "z", 5: "f"}


def test_load_repos_prefers_table_then_export_then_empty(spark, scratch):
    warehouse = pipeline.Warehouse(scratch)
    export = warehouse.table("export")
    empty = pipeline.load_repos(spark, warehouse, export)
    assert empty.count() == 0 and [f.name for f in empty.schema] == schemas.REPOS.fieldNames()
    row = {f.name: None for f in schemas.REPOS.fields}
    exported = spark.createDataFrame([{**row, "id": 1, "full_name": "x/export"}], schemas.REPOS)
    pipeline.export_repos(spark, exported, export)
    assert [r.full_name for r in pipeline.load_repos(spark, warehouse, export).collect()] == ["x/export"]
    table = spark.createDataFrame([{**row, "id": 2, "full_name": "x/table"}], schemas.REPOS)
    store.write_version(table, warehouse.table("repos"))
    assert [r.full_name for r in pipeline.load_repos(spark, warehouse, export).collect()] == ["x/table"]


def test_an_unfinished_write_is_invisible(spark, scratch):
    path = scratch + "/t"
    first = store.write_version(spark.createDataFrame([(1,)], "a int"), path)
    # An attempt that never committed: a folder without Spark's success marker.
    spark.createDataFrame([(2,)], "a int").write.parquet(path + "/000000000002-unfinished")
    fs_marker = path + "/000000000002-unfinished/_SUCCESS"
    import os
    os.remove(fs_marker.replace("file:", ""))
    assert store.latest_version(spark, path)[1].endswith(first.split("/")[-1])


def test_versions_are_listed_without_a_look_into_each(spark, scratch, monkeypatch):
    path = scratch + "/odd [1]{a}*"
    folders = {n: store.write_version(spark.range(1), path, n) for n in (3, 12)}
    monkeypatch.setattr(store, "path_exists", None)
    found = store.committed_versions(spark, path)
    assert {n: f.rsplit("/", 1)[1] for n, f in found.items()} == {n: f.rsplit("/", 1)[1] for n, f in folders.items()}
    assert store.committed_versions(spark, scratch + "/none") == {}


def test_daily_refresh_scores_the_ingested_table(spark, landed, scratch):
    from stargauge.operators import cleaning, scoring
    pay, readme, raw = landed
    warehouse = pipeline.Warehouse(scratch)
    ingested, transformed, exported = pipeline.daily_refresh(spark, pay, readme, raw, None, None, warehouse)
    as_of = discovery.run_as_of(pay, max(RUNS))
    expected = scoring.score_repos(cleaning.clean_repos(ingested.table), None, None, as_of)
    key = lambda df: sorted(map(str, df.select("id", "momentum_score", "maintenance_score", "category").collect()))
    assert key(exported.table) == key(expected) == key(transformed.table)
    assert transformed.rows_written == exported.table.count() and ingested.rows_written > 0


def test_init_tables_is_idempotent(spark, scratch):
    warehouse = pipeline.Warehouse(scratch)
    assert pipeline.init_tables(spark, warehouse) == list(pipeline.STORED_TABLES)
    assert pipeline.init_tables(spark, warehouse) == []
    assert len(store.committed_versions(spark, warehouse.table("_meta"))) == 1
    meta = store.read_latest(spark, warehouse.table("_meta"), schemas.META).collect()
    assert [(r.key, r.value) for r in meta] == [("schema_version", "0.1.0")]
    repos = store.read_latest(spark, warehouse.table("repos"), schemas.REPOS)
    assert repos.count() == 0 and repos.schema.fieldNames() == schemas.REPOS.fieldNames()


def test_refresh_twice_from_the_warehouse(spark, landed, scratch):
    pay, readme, _ = landed
    wh = pipeline.Warehouse(scratch)
    pipeline.init_tables(spark, wh)
    assert pipeline.load_raw(spark, wh).count() == 0
    first, _, _ = pipeline.daily_refresh(spark, pay.where(F.col("run_id") <= 3), readme,
                                         pipeline.load_raw(spark, wh), None, None, wh)
    second, _, exported = pipeline.daily_refresh(spark, pay, readme, pipeline.load_raw(spark, wh), None, None, wh)
    assert pipeline.load_raw(spark, wh).count() == second.table.count() >= first.table.count()
    assert pipeline.load_repos(spark, wh).count() == exported.table.count()
