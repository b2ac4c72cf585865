"""Flattening valid documents into the stored ball table, the typed ball table and match headers."""

from __future__ import annotations

import datetime

import pytest

from cases import landing_rows
from helpers import listing, plan_text, save_tables
from matchflow import jobs
from matchflow.schema import STORED_NAMES

HEADER = ("Red Kites", "Blue Herons", "Harbour Cup", "2024-03-01", "Port Alder", "3", "male", "Red Kites", "12 runs")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("flatten"))
    return save_tables(folder, match_files=listing(spark, landing_rows()))


@pytest.fixture(scope="module")
def typed(spark, tables):
    return jobs.ball_by_ball_typed(spark, tables).collect()


def test_stored_columns_and_types(spark, tables):
    df = jobs.ball_by_ball(spark, tables)
    assert df.columns == STORED_NAMES
    assert dict(df.dtypes)["overs"] == "bigint"
    assert all(t == "string" for c, t in df.dtypes if c != "overs")


def test_golden_rows_of_one_document(spark, tables):
    rows = [tuple(r) for r in jobs.ball_by_ball_typed(spark, tables).where("match_id = '1000001'").collect()]
    stored = {tuple(r) for r in jobs.ball_by_ball(spark, tables).collect() if tuple(r)[1:10] == HEADER}
    assert len(rows) == 3
    assert (0, *HEADER, "A Ames", "B Bell", "C Cole", "4", "4", "0") in stored
    assert (0, *HEADER, "A Ames", "B Bell", "C Cole", "0", "1", "1") in stored
    assert (1, *HEADER, "C Cole", "D Dunn", "A Ames", "1", "1", "0") in stored


def test_header_defaults_and_margins(spark, tables):
    by_city = {}
    for r in jobs.match_header(spark, tables).collect():
        by_city[r["match_id"]] = r
    assert by_city["1000004"]["match_city"] is None
    assert by_city["1000005"]["event_name"] is None and by_city["1000005"]["match_number"] is None
    assert by_city["1000006"]["match_number"] == 7
    assert by_city["1000007"]["winner_team"] == "no result" and by_city["1000007"]["winned_by"] is None
    assert by_city["1000008"]["winned_by"] == "3 wickets"
    assert by_city["1000008"]["margin_wickets"] == 3 and by_city["1000008"]["margin_runs"] is None
    assert by_city["1000016"]["match_date"] == datetime.date(2024, 3, 2)
    assert by_city["1000018"]["match_date"] is None
    assert by_city["1000019"]["match_number"] is None
    assert by_city["1000002"]["winned_by"] == "2 wickets"
    stored = {tuple(r)[1:10] for r in jobs.ball_by_ball(spark, tables).collect()}
    assert ("Red Kites", "Blue Herons", "Harbour Cup", "2024-03-01", "NULL", "3", "male", "Red Kites", "12 runs") in stored
    assert ("Red Kites", "Blue Herons", "NULL", "2024-03-01", "Port Alder", "NULL", "male", "Red Kites", "12 runs") in stored
    assert ("Red Kites", "Blue Herons", "Harbour Cup", "2024-03-01", "Port Alder", "3", "male", "no result", "NULL") in stored
    assert ("Red Kites", "Blue Herons", "Harbour Cup", "2024-3-1", "Port Alder", "3", "male", "Red Kites", "12 runs") in stored
    assert ("Red Kites", "Blue Herons", "Harbour Cup", "2024-03-01", "Port Alder", "12a", "male", "Red Kites", "12 runs") in stored


def test_empty_over_gives_one_padded_row(typed):
    rows = [r for r in typed if r["match_id"] == "1000009"]
    assert len(rows) == 3
    padded = [r for r in rows if r["ball"] is None]
    assert len(padded) == 1 and padded[0]["overs"] == 1
    assert padded[0]["batter"] is None and padded[0]["total_runs"] is None


def test_delivery_values_kept_as_written(typed):
    by_key = {(r["match_id"], r["overs"], r["ball"]): r for r in typed}
    assert by_key[("1000011", 0, 0)]["non_striker"] is None
    assert by_key[("1000012", 0, 1)]["total_runs"] is None and by_key[("1000012", 0, 1)]["batter"] == "A Ames"
    assert by_key[("1000013", 1, 0)]["total_runs"] == 3 and by_key[("1000013", 1, 0)]["batter_runs"] == 1
    assert by_key[("1000014", 1, 0)]["non_striker"] == " A Ames "
    assert by_key[("1000003", 0, 0)]["match_city"] == "Saint-Étienne-sur-Mer"


def test_rows_follow_deliveries_and_never_deduplicate(spark, tables, typed):
    valid = [r["match_id"] for r in jobs.validate_documents(spark, tables).collect() if r["valid"]]
    assert {r["match_id"] for r in typed} == set(valid)
    assert jobs.ball_by_ball(spark, tables).count() == len(typed)
    keys = [(r["match_id"], r["innings"], r["overs"], r["ball"]) for r in typed]
    assert len(keys) == len(set(keys))


def test_all_innings_carries_batting_team(spark, tables):
    rows = jobs.ball_by_ball_all_innings(spark, tables).collect()
    second = [r for r in rows if r["match_id"] == "1000001" and r["innings"] == 1]
    assert len(second) == 1 and second[0]["batting_team"] == "Blue Herons"
    assert not [r for r in rows if r["match_id"] == "1000010" and r["innings"] == 1]
    no_team = [r for r in rows if r["match_id"] == "1000020" and r["innings"] == 1]
    assert len(no_team) == 1 and no_team[0]["batting_team"] is None


def test_flatten_plan_is_native_and_shuffles_once(spark, tables):
    plan = plan_text(jobs.ball_by_ball(spark, tables)).split("\n\n")[0]
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Generate") >= 2
