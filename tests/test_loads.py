"""Load jobs and sinks: append, replace, incremental loads, restarts, keyed upserts, Parquet export."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cases import EXPECTED_REASONS, landing_rows
from helpers import assert_same_rows, listing
from matchflow.operators import flatten, sinks
from matchflow.operators.validate import valid_documents
from matchflow.plans import loads
from matchflow.schema import STORED_SCHEMA
from matchflow.sources.landing import current_files


@pytest.fixture(scope="module")
def files(spark):
    return listing(spark, landing_rows())


@pytest.fixture(scope="module")
def expected_rows(files):
    return flatten.ball_by_ball(valid_documents(current_files(files))).collect()


def _earlier(spark):
    """Stored rows from an earlier load, with an exact repeat; values are made up for the test."""
    row = (0, "Gold Owls", "Grey Wolves", "NULL", "2023-01-01", "Elm Bay", "NULL", "female", "tie", "NULL",
           "G Gray", "H Hart", "I Ives", "1", "1", "0")
    return spark.createDataFrame([row, row], STORED_SCHEMA)


def test_append_keeps_earlier_rows_and_adds_every_ball(spark, scratch, files, expected_rows):
    target = os.path.join(scratch, "balls")
    sinks.append(spark, _earlier(spark), target, "earlier")
    loads.landing_to_table(spark, files, target, target + "-rejects")
    assert_same_rows(sinks.read_table(spark, target).collect(), _earlier(spark).collect() + expected_rows)
    rejects = {r["match_id"]: r["reason"] for r in sinks.read_rejects(spark, target + "-rejects").collect()}
    assert rejects == {k: v for k, v in EXPECTED_REASONS.items() if v}


def test_every_load_adds_its_rows(spark, scratch, files, expected_rows):
    target = os.path.join(scratch, "balls")
    first = loads.landing_to_table(spark, files, target, target + "-rejects")
    second = loads.landing_to_table(spark, files, target, target + "-rejects")
    assert first != second
    assert_same_rows(sinks.read_table(spark, target).collect(), expected_rows + expected_rows)


def test_append_after_a_replace_never_revives_replaced_rows(spark, scratch, files, expected_rows):
    target = os.path.join(scratch, "balls")
    sinks.append(spark, _earlier(spark), target, "earlier")
    loads.reload_replace(spark, files, target, target + "-rejects")
    loads.landing_to_table(spark, files, target, target + "-rejects")
    assert_same_rows(sinks.read_table(spark, target).collect(), expected_rows + expected_rows)


def test_keyed_table_keeps_its_bucket_count(spark, scratch, files):
    table = os.path.join(scratch, "keyed")
    loads.upsert_revised_matches(spark, files, table, table + "-rejects", buckets=8)
    before = loads.read_upserted(spark, table).collect()
    loads.upsert_revised_matches(spark, files, table, table + "-rejects", buckets=3)
    assert_same_rows(loads.read_upserted(spark, table).collect(), before)


def test_create_if_missing_gives_empty_table(spark, scratch):
    target = os.path.join(scratch, "empty")
    assert not sinks.table_exists(spark, target)
    sinks.create_table(spark, target)
    assert sinks.table_exists(spark, target)
    assert sinks.read_table(spark, target).count() == 0
    assert sinks.read_table(spark, target).columns == STORED_SCHEMA.names


def test_uncommitted_rows_stay_invisible(spark, scratch, expected_rows):
    target = os.path.join(scratch, "balls")
    sinks.create_table(spark, target)
    sinks.write_load(_earlier(spark), target, "stopped-before-commit")
    assert sinks.read_table(spark, target).count() == 0


def test_reload_replace_is_idempotent(spark, scratch, files, expected_rows):
    target = os.path.join(scratch, "balls")
    sinks.append(spark, _earlier(spark), target, "earlier")
    loads.reload_replace(spark, files, target, target + "-rejects")
    assert_same_rows(sinks.read_table(spark, target).collect(), expected_rows)
    loads.reload_replace(spark, files, target, target + "-rejects")
    assert_same_rows(sinks.read_table(spark, target).collect(), expected_rows)


def test_incremental_load_skips_logged_paths_and_reruns_add_nothing(spark, scratch, files):
    target = os.path.join(scratch, "balls")
    log = spark.createDataFrame(
        [(1, "landing/1000001.json", None), (2, "landing/1000001.json", None), (3, "landing/gone.json", None)],
        "load_id BIGINT, path STRING, loaded_at TIMESTAMP",
    )
    new = current_files(files).join(log.select("path"), "path", "left_anti")
    expected = flatten.ball_by_ball(valid_documents(new)).collect()
    loads.incremental_load(spark, files, log, target, target + "-rejects")
    assert_same_rows(sinks.read_table(spark, target).collect(), expected)
    # The second run sees the first run's commit record as part of the log.
    loads.incremental_load(spark, files, log, target, target + "-rejects")
    assert_same_rows(sinks.read_table(spark, target).collect(), expected)
    logged = sinks.load_log(spark, target)
    assert logged.columns == ["load_id", "path", "archive", "loaded_at"]
    paths = [r["path"] for r in logged.collect()]
    assert "landing/1000001.json" not in paths and "landing/2000001.json" in paths
    assert len(paths) == len(set(paths)) == new.count()


def test_incremental_load_after_a_stopped_run_loads_each_file_once(spark, scratch, files):
    target = os.path.join(scratch, "balls")
    log = spark.createDataFrame([], "load_id BIGINT, path STRING, loaded_at TIMESTAMP")
    rows = flatten.ball_by_ball(valid_documents(current_files(files)))
    sinks.create_table(spark, target)
    sinks.write_load(rows, target, "stopped")
    loads.incremental_load(spark, files, log, target, target + "-rejects")
    assert_same_rows(sinks.read_table(spark, target).collect(), rows.collect())


def test_upsert_keeps_latest_valid_version_and_is_idempotent(spark, scratch, files):
    table = os.path.join(scratch, "keyed")
    loads.upsert_revised_matches(spark, files, table, table + "-rejects")
    first = loads.read_upserted(spark, table).collect()
    loads.upsert_revised_matches(spark, files, table, table + "-rejects")
    assert_same_rows(loads.read_upserted(spark, table).collect(), first)
    by_match = {}
    for r in first:
        by_match.setdefault(r["match_id"], set()).add((r["winned_by"], r["version_landed_at"].day))
    assert by_match["1000002"] == {("2 wickets", 9)}
    # 1000003 landed valid on the 5th; an invalid copy listed later landed earlier, on the 1st.
    assert by_match["1000003"] == {("12 runs", 5)}
    keys = [(r["match_id"], r["innings"], r["overs"], r["ball"]) for r in first]
    assert len(keys) == len(set(keys))


def test_upsert_invalid_newer_version_keeps_older_rows(spark, scratch, files):
    table = os.path.join(scratch, "keyed")
    loads.upsert_revised_matches(spark, files, table, table + "-rejects")
    broken = listing(spark, [("landing/1000001.json", None, "2024-04-01 00:00:00", "{not json")])
    loads.upsert_revised_matches(spark, broken, table, table + "-rejects")
    rows = [r for r in loads.read_upserted(spark, table).collect() if r["match_id"] == "1000001"]
    assert len(rows) == 3 and {r["version_landed_at"].month for r in rows} == {3}


def test_clean_zone_export_create_and_append(spark, scratch, files, expected_rows):
    folder = os.path.join(scratch, "clean")
    loads.clean_zone_export(files, folder, mode="create")
    assert_same_rows(spark.read.parquet(folder).collect(), expected_rows)
    with pytest.raises(Exception):
        loads.clean_zone_export(files, folder, mode="create")
    assert_same_rows(spark.read.parquet(folder).collect(), expected_rows)
    loads.clean_zone_export(files, folder, mode="append")
    assert_same_rows(spark.read.parquet(folder).collect(), expected_rows + expected_rows)


def test_catalog_table_sinks(spark, files, expected_rows):
    name = "matchflow_test_balls"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    sinks.create_catalog_table(spark, name)
    assert sinks.catalog_table_exists(spark, name)
    rows = flatten.ball_by_ball(valid_documents(current_files(files)))
    sinks.append_catalog_table(rows, name)
    sinks.append_catalog_table(rows, name)
    assert spark.table(name).count() == 2 * len(expected_rows)
    sinks.replace_catalog_table(rows, name)
    assert_same_rows(spark.sql(f"select * from {name}").collect(), expected_rows)
    assert spark.table(name).where(F.col("WINNED_BY").ilike("%RUNS%")).count() > 0
    spark.sql(f"DROP TABLE {name}")


def test_union_and_empty_accumulator(spark, files, expected_rows):
    rows = flatten.ball_by_ball(valid_documents(current_files(files)))
    empty = sinks.empty_accumulator(spark)
    assert empty.count() == 0 and empty.columns == rows.columns
    both = sinks.union_batches(empty, rows.select([F.col(c).cast("string") for c in rows.columns]), rows)
    assert both.count() == 2 * len(expected_rows)


def test_landing_folder_reader_feeds_the_same_load(spark, scratch):
    root = os.path.join(scratch, "drop", "landing")
    os.makedirs(os.path.join(root, "sub"))
    rows = [r for r in landing_rows() if r[0].startswith("landing/")]
    latest = {}
    for path, _, landed, content in rows:
        if path not in latest or landed >= latest[path][0]:
            latest[path] = (landed, content)
    for path, (_, content) in latest.items():
        with open(os.path.join(scratch, "drop", path), "w", encoding="utf-8") as f:
            f.write(content)
    from matchflow.sources.landing import read_landing_folder

    folder_listing = read_landing_folder(spark, root)
    # Spark's file sources skip `_`-prefixed names and empty files.
    visible = {p for p, (_, c) in latest.items() if c and not p.split("/")[-1].startswith("_")}
    assert {r["path"] for r in folder_listing.collect()} == visible
    seen = [r for r in rows if r[0] in visible]
    expected = flatten.ball_by_ball(valid_documents(current_files(listing(spark, seen)))).collect()
    assert_same_rows(flatten.ball_by_ball(valid_documents(current_files(folder_listing))).collect(), expected)


def test_inferred_documents_from_a_folder(spark, scratch):
    from cases import BASE
    from helpers import dumps
    from matchflow.sources.landing import read_documents_inferred

    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    for name, content in [("1.json", dumps(BASE)), ("2.json", "{cut"), ("notes.txt", "x"), ("3.JSON", dumps(BASE))]:
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write(content)
    docs = read_documents_inferred(spark, root).cache()
    assert {r["match_id"] for r in docs.select("match_id").collect()} == {"1", "2"}
    assert "_corrupt_record" in docs.columns
    good = docs.where("match_id = '1'").select("info.teams", "innings").first()
    assert good["teams"] == ["Red Kites", "Blue Herons"] and len(good["innings"]) == 2
    bad = docs.where("match_id = '2'").select("_corrupt_record").first()
    assert bad[0] == "{cut"


def test_replace_stopped_before_commit_keeps_the_earlier_table(spark, scratch, files, expected_rows):
    target = os.path.join(scratch, "balls")
    sinks.append(spark, _earlier(spark), target, "earlier")
    rows = flatten.ball_by_ball(valid_documents(current_files(files)))
    sinks.write_load(rows, target, "replace-stopped")
    assert_same_rows(sinks.read_table(spark, target).collect(), _earlier(spark).collect())
    sinks.replace(spark, rows, target, "replace-done")
    assert_same_rows(sinks.read_table(spark, target).collect(), expected_rows)
    sinks.append(spark, _earlier(spark), target, "after")
    assert_same_rows(sinks.read_table(spark, target).collect(), expected_rows + _earlier(spark).collect())


def test_keyed_merge_stopped_before_commit_changes_nothing(spark, scratch, files):
    from matchflow.operators import keyed

    table = os.path.join(scratch, "keyed")
    loads.upsert_revised_matches(spark, files, table, table + "-rejects")
    before = loads.read_upserted(spark, table).collect()
    # A merge that wrote its generation but stopped before the commit record.
    stray = spark.createDataFrame([("1000001", 0)], "match_id STRING, key_bucket INT")
    stray.write.partitionBy("key_bucket").parquet(os.path.join(table, "gen=stopped"))
    assert_same_rows(loads.read_upserted(spark, table).collect(), before)
    assert keyed.read_keyed(spark, os.path.join(scratch, "missing"), loads.UPSERT_SCHEMA).count() == 0
