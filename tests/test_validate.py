"""Validation of landed match files: current-file selection and the first failing check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cases import EXPECTED_REASONS, landing_rows
from helpers import assert_same_rows, duck_rows, listing, plan_text, save_tables
from matchflow import jobs
from matchflow.operators import flatten_sql
from matchflow.sources import landing, landing_sql


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    return save_tables(folder, match_files=listing(spark, landing_rows()))


def test_current_files_pick_latest_landing_and_skip_other_names(spark, tables):
    scan = {r["path"]: r for r in jobs.landing_scan(spark, tables).collect()}
    assert set(scan) == {f"landing/{mid}.json" for mid in EXPECTED_REASONS}
    assert scan["landing/1000002.json"]["landed_at"].day == 9
    assert scan["landing/1000003.json"]["landed_at"].day == 5
    assert scan["landing/_4000001.json"]["match_id"] == "_4000001"


def test_each_file_gets_its_first_failing_check(spark, tables):
    got = {r["match_id"]: (r["valid"], r["reason"]) for r in jobs.validate_documents(spark, tables).collect()}
    assert got == {mid: (reason is None, reason) for mid, reason in EXPECTED_REASONS.items()}


def test_reject_summary_counts_reasons(spark, tables):
    expected: dict[str, int] = {}
    for reason in EXPECTED_REASONS.values():
        if reason:
            expected[reason] = expected.get(reason, 0) + 1
    got = {r["reason"]: r["files"] for r in jobs.reject_summary(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.validate_documents, flatten_sql.VALIDATE_DOCUMENTS_SQL),
        (jobs.reject_summary, flatten_sql.REJECT_SUMMARY_SQL),
        (jobs.landing_scan, landing_sql.LANDING_SCAN_SQL),
        (jobs.latest_file_versions, landing_sql.LATEST_FILE_VERSIONS_SQL),
        (jobs.landing_volume, landing_sql.LANDING_VOLUME_SQL),
    ],
)
def test_agrees_with_sql_on_odd_files(spark, tables, job, sql):
    assert_same_rows(job(spark, tables).collect(), duck_rows(tables, sql))


def test_versions_count_repeats_once(spark, tables):
    versions = {r["path"]: r for r in jobs.latest_file_versions(spark, tables).collect()}
    assert versions["landing/1000001.json"]["rows"] == 2
    assert versions["landing/1000001.json"]["versions"] == 1
    assert versions["landing/1000002.json"]["versions"] == 2


def test_current_files_plan_shuffles_once(spark, tables):
    files = landing.current_files(spark.read.parquet(f"{tables}/match_files.parquet"))
    plan = plan_text(files).split("\n\n")[0]
    assert plan.count("Exchange") == 1
    assert files.where(F.col("match_id") == "1000002").count() == 1


def test_hot_path_landing_many_times(spark):
    from helpers import doc, dumps

    # One path holds a third of the rows: 120 landings, each copied twice, next to 240 other files.
    hot = [("landing/7000000.json", None, f"2024-01-{1 + i // 24:02d} {i % 24:02d}:00:00", dumps(doc(city=f"C{i}")))
           for i in range(120)]
    others = [(f"landing/{7100000 + i}.json", None, "2024-02-01 00:00:00", dumps(doc())) for i in range(240)]
    files = listing(spark, hot + hot + others).repartition(16)
    current = landing.current_files(files)
    rows = {r["path"]: r for r in current.select("path", "landed_at", "content").collect()}
    assert len(rows) == 241
    assert '"C119"' in rows["landing/7000000.json"]["content"]
    plan = plan_text(current)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _changed(old, new):
    from cases import BASE
    from helpers import dumps

    text = dumps(BASE)
    assert old in text
    return text.replace(old, new, 1)


def test_texts_that_are_not_one_well_typed_document(spark):
    from cases import BASE
    from helpers import dumps
    from matchflow.operators.validate import parse_files

    good = dumps(BASE)
    batter, city, gender = (f'"{key}": ' if f'"{key}": ' in good else f'"{key}":' for key in ("batter", "city", "gender"))
    # All texts are made up: valid documents, and the same with one fault each.
    bad = [good + " tail", good + good, good + ',{"a": 1}', "[" + good + "]", good[:-1] + ', "unread": NaN}', _changed(gender, gender + "5, \"x\": "),
           _changed(city, city + "{}, \"x\": "), _changed(batter + '"', batter + '7, "x": "'), _changed('"dates"', '"dates": [20240101], "x"'), "5", '"text"', " ", "\ufeff" + good]
    fine = [good, " " + good + "\n", _changed(city, city + 'null, "x": ')]
    rows = spark.createDataFrame(list(enumerate(fine + bad)), "match_id INT, content STRING")
    got = {r["match_id"]: r["reason"] for r in parse_files(rows).collect()}
    assert [got[k] for k in range(len(fine))] == [None] * len(fine)
    assert [got[k + len(fine)] for k in range(len(bad))] == ["malformed_json"] * len(bad)
