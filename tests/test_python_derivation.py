"""Validation and the stored ball table, derived independently with Python's json module over the
shipped tables and compared with the Spark jobs row for row."""

from __future__ import annotations

import collections
import json
import os
import re

import duckdb
import pytest

from matchflow import jobs


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _texts(v) -> bool:
    """A list of strings (nulls allowed)."""
    return isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)


def _wrong_type(value, kind) -> bool:
    """True when a present value does not have the JSON type `kind` (str, int or dict)."""
    if value is None:
        return False
    if kind is int:
        return not _is_int(value)
    return not isinstance(value, kind)


def _bad_delivery(d) -> bool:
    if d is None:
        return False
    if not isinstance(d, dict):
        return True
    if any(_wrong_type(d.get(k), str) for k in ("batter", "bowler", "non_striker")):
        return True
    runs = d.get("runs")
    if runs is None:
        return False
    return not isinstance(runs, dict) or any(_wrong_type(runs.get(k), int) for k in ("batter", "extras", "total"))


def _bad_innings(innings) -> bool:
    if innings is None:
        return False
    if not isinstance(innings, list):
        return True
    for inn in innings:
        if inn is None:
            continue
        if not isinstance(inn, dict) or _wrong_type(inn.get("team"), str):
            return True
        overs = inn.get("overs")
        if overs is None:
            continue
        if not isinstance(overs, list):
            return True
        for over in overs:
            if over is None:
                continue
            if not isinstance(over, dict):
                return True
            deliveries = over.get("deliveries")
            if deliveries is None:
                continue
            if not isinstance(deliveries, list) or any(_bad_delivery(d) for d in deliveries):
                return True
    return False


def _bad_info(info) -> bool:
    if info is None:
        return False
    if not isinstance(info, dict):
        return True
    for key in ("dates", "teams"):
        if info.get(key) is not None and not _texts(info[key]):
            return True
    if _wrong_type(info.get("city"), str) or _wrong_type(info.get("gender"), str):
        return True
    event = info.get("event")
    if event is not None:
        if not isinstance(event, dict) or _wrong_type(event.get("name"), str):
            return True
        number = event.get("match_number")
        if number is not None and not isinstance(number, (str, int, float)):
            return True
    outcome = info.get("outcome")
    if outcome is not None:
        if not isinstance(outcome, dict):
            return True
        if _wrong_type(outcome.get("winner"), str) or _wrong_type(outcome.get("result"), str):
            return True
        margin = outcome.get("by")
        if margin is not None and (
            not isinstance(margin, dict) or any(_wrong_type(margin.get(k), int) for k in ("runs", "wickets"))
        ):
            return True
    return False


def reason(text: str) -> str | None:
    """First failing check of one document, restated in plain Python."""
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict) or _bad_info(doc.get("info")) or _bad_innings(doc.get("innings")):
        return "malformed_json"
    info = doc.get("info")
    if doc.get("meta") is None:
        return "missing_meta"
    if info is None:
        return "missing_info"
    if not info.get("dates"):
        return "missing_date"
    event = info.get("event")
    if event is not None and event.get("name") is None:
        return "missing_event_name"
    if info.get("gender") is None:
        return "missing_gender"
    outcome = info.get("outcome")
    if outcome is None or (outcome.get("winner") is None and outcome.get("result") is None):
        return "missing_outcome"
    if outcome.get("winner") is not None:
        margin = outcome.get("by")
        if margin is None or (margin.get("runs") is None and margin.get("wickets") is None):
            return "missing_margin"
    teams = info.get("teams")
    if teams is None or len(teams) < 2:
        return "missing_teams"
    innings = doc.get("innings")
    if not innings or innings[0] is None or not innings[0].get("overs"):
        return "missing_overs"
    if any(over is None or over.get("deliveries") is None for over in innings[0]["overs"]):
        return "missing_deliveries"
    return None


def _text(v):
    return "NULL" if v is None else str(v)


def _current(folder):
    rows = duckdb.connect().execute(
        f"select path, landed_at, content from read_parquet('{folder}/match_files.parquet')"
    ).fetchall()
    current = {}
    for path, landed_at, content in rows:
        if re.match(r"^landing/[^/]+\.json$", path) and (path not in current or landed_at > current[path][0]):
            current[path] = (landed_at, content)
    return current


def _stored_rows(content):
    doc = json.loads(content)
    info, outcome = doc["info"], doc["info"]["outcome"]
    event, margin = info.get("event") or {}, outcome.get("by") or {}
    winner = outcome.get("winner")
    if winner is None:
        winned_by = "NULL"
    elif margin.get("wickets") is not None:
        winned_by = f"{margin['wickets']} wickets"
    else:
        winned_by = f"{margin['runs']} runs"
    header = (
        info["teams"][0], info["teams"][1], _text(event.get("name")), info["dates"][0], _text(info.get("city")),
        _text(event.get("match_number")), info["gender"], winner if winner is not None else outcome.get("result"),
        winned_by,
    )
    for position, over in enumerate(doc["innings"][0]["overs"]):
        if not over["deliveries"]:
            yield (position, *header, None, None, None, None, None, None)
        for d in over["deliveries"]:
            d = d or {}
            runs = d.get("runs") or {}
            number = [None if runs.get(k) is None else str(runs[k]) for k in ("batter", "total", "extras")]
            yield (position, *header, d.get("batter"), d.get("bowler"), d.get("non_striker"), *number)


@pytest.mark.parametrize("scale", ["sf0.1", "sf0.01"])
def test_validation_and_ball_table_match_python(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    current = _current(folder)
    expected_reasons = {path: reason(content) for path, (_, content) in current.items()}
    got_reasons = {r["path"]: r["reason"] for r in jobs.validate_documents(spark, folder).collect()}
    assert got_reasons == expected_reasons
    expected_rows = collections.Counter()
    for path, (_, content) in current.items():
        if expected_reasons[path] is None:
            expected_rows.update(_stored_rows(content))
    got_rows = collections.Counter(tuple(r) for r in jobs.ball_by_ball(spark, folder).collect())
    assert got_rows == expected_rows


def test_archive_load_matches_python(spark, data_root, scratch):
    import io
    import zipfile

    from matchflow.operators import sinks
    from matchflow.plans import loads
    from matchflow.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.1")
    archives = duckdb.connect().execute(
        f"select path, modified_at, content from read_parquet('{folder}/archives.parquet')"
    ).fetchall()
    rank = {"odis_female_json.zip": 0, "odis_male_json.zip": 1}
    accepted = sorted(
        (a for a in archives if a[0].rsplit("/", 1)[-1] in rank),
        key=lambda a: (rank[a[0].rsplit("/", 1)[-1]], a[1], a[0]),
    )
    pooled, unreadable = {}, set()
    for path, _, content in accepted:
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            unreadable.add(path)
            continue
        for info in archive.infolist():
            if not info.is_dir() and re.match(r"^[^/]+\.json$", info.filename):
                pooled[info.filename] = archive.read(info).decode("utf-8", errors="replace")
    expected = collections.Counter()
    for content in pooled.values():
        if reason(content) is None:
            expected.update(_stored_rows(content))
    target = os.path.join(scratch, "balls")
    loads.archive_to_table(spark, read_table(spark, folder, "archives"), target, target + "-rejects")
    assert collections.Counter(tuple(r) for r in sinks.read_table(spark, target).collect()) == expected
    rejects = {r["match_id"] for r in sinks.read_rejects(spark, target + "-rejects").where("reason = 'malformed_archive'").collect()}
    assert rejects == unreadable
