"""Wicket and extras reports, checked against a walk of the same valid documents in Python."""

from __future__ import annotations

import collections
import json

import pytest

from matchflow import jobs
from matchflow.plans import dismissals
from matchflow.plans.dismissals import BOWLER_CREDITED
from matchflow.sources.landing import current_files
from matchflow.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, sf_small):
    valid = {r["match_id"] for r in jobs.validate_documents(spark, sf_small).collect() if r["valid"]}
    files = current_files(read_table(spark, sf_small, "match_files")).select("match_id", "content").collect()
    return {r["match_id"]: json.loads(r["content"]) for r in files if r["match_id"] in valid}


def test_bowler_wickets(spark, sf_small, documents):
    expected = collections.Counter()
    for doc in documents.values():
        for inn in doc["innings"]:
            for over in inn.get("overs") or []:
                for d in (over or {}).get("deliveries") or []:
                    for w in d.get("wickets") or []:
                        if d.get("bowler") is not None and w.get("kind") in BOWLER_CREDITED:
                            expected[(d["bowler"], w["kind"])] += 1
    got = {(r["bowler"], r["kind"]): r["wickets"] for r in jobs.bowler_wickets(spark, sf_small).collect()}
    assert got == dict(expected)
    assert got


def test_extras_by_kind(spark, sf_small, documents):
    runs = collections.Counter()
    count = collections.Counter()
    for match_id, doc in documents.items():
        for i, inn in enumerate(doc["innings"]):
            for over in inn.get("overs") or []:
                for d in (over or {}).get("deliveries") or []:
                    for kind, value in (d.get("extras") or {}).items():
                        key = (match_id, i, inn.get("team"), kind)
                        runs[key] += value or 0
                        count[key] += 1
    got = {(r["match_id"], r["innings"], r["batting_team"], r["kind"]): (r["runs"], r["deliveries"])
           for r in jobs.extras_by_kind(spark, sf_small).collect()}
    assert got == {k: (runs[k], count[k]) for k in runs}


def test_bowler_economy(spark, sf_small, documents):
    legal = collections.Counter()
    charged = collections.Counter()
    for doc in documents.values():
        for inn in doc["innings"]:
            for over in inn.get("overs") or []:
                for d in (over or {}).get("deliveries") or []:
                    bowler = d.get("bowler")
                    if bowler is None:
                        continue
                    extras = d.get("extras") or {}
                    legal[bowler] += 0 if ("wides" in extras or "noballs" in extras) else 1
                    total = (d.get("runs") or {}).get("total") or 0
                    charged[bowler] += total - (extras.get("byes") or 0) - (extras.get("legbyes") or 0)
    got = {r["bowler"]: (r["legal_deliveries"], r["runs_charged"], r["economy"])
           for r in jobs.bowler_economy(spark, sf_small).collect()}
    assert set(got) == set(legal)
    for bowler in legal:
        economy = 6.0 * charged[bowler] / legal[bowler] if legal[bowler] else None
        assert got[bowler][:2] == (legal[bowler], charged[bowler])
        assert got[bowler][2] == pytest.approx(economy) if economy is not None else got[bowler][2] is None


def test_partnerships(spark, sf_small, documents):
    expected = {}
    for match_id, doc in documents.items():
        for i, inn in enumerate(doc["innings"]):
            fallen = 0
            for over in inn.get("overs") or []:
                for d in (over or {}).get("deliveries") or []:
                    key = (match_id, i, inn.get("team"), fallen)
                    runs, count, names, ended = expected.get(key, (0, 0, set(), False))
                    names = names | {n for n in (d.get("batter"), d.get("non_striker")) if n is not None}
                    wickets = len(d.get("wickets") or [])
                    total = (d.get("runs") or {}).get("total") or 0
                    expected[key] = (runs + total, count + 1, names, ended or wickets > 0)
                    fallen += wickets
    got = {
        (r["match_id"], r["innings"], r["batting_team"], r["partnership"]):
        (r["runs"], r["deliveries"], set(r["batters"]), r["ended_by_wicket"])
        for r in jobs.partnerships(spark, sf_small).collect()
    }
    assert got == expected


def test_innings_run_rate(spark, sf_small, documents):
    expected = {}
    for match_id, doc in documents.items():
        totals = []
        for i, inn in enumerate(doc["innings"]):
            runs = legal = seen = 0
            for over in inn.get("overs") or []:
                for d in (over or {}).get("deliveries") or []:
                    d = d or {}
                    seen += 1
                    runs += (d.get("runs") or {}).get("total") or 0
                    extras = d.get("extras") or {}
                    legal += 0 if ("wides" in extras or "noballs" in extras) else 1
            totals.append((i, inn.get("team"), runs, legal, seen))
        first = next((runs for i, _, runs, _, seen in totals if i == 0 and seen), None)
        for i, team, runs, legal, seen in totals:
            if seen:
                target = first + 1 if i == 1 and first is not None else None
                expected[(match_id, i)] = (team, runs, legal, 6.0 * runs / legal if legal else None, target)
    got = {(r["match_id"], r["innings"]): (r["batting_team"], r["runs"], r["legal_deliveries"], r["run_rate"], r["target"])
           for r in jobs.innings_run_rate(spark, sf_small).collect()}
    assert set(got) == set(expected)
    for key, (team, runs, legal, rate, target) in expected.items():
        assert got[key][:3] == (team, runs, legal) and got[key][4] == target
        assert got[key][3] == pytest.approx(rate) if rate is not None else got[key][3] is None


def test_retirements_other_ways_out_and_null_extras(spark):
    """Deliveries with odd wickets and extras, made up for the test."""
    kinds = ["retired not out", "timed out", "bowled", "retired hurt", None]
    rows = [("1", 0, "Red Kites", 0, ball, "A Ames", "C Cole", "D Dunn", 1, {"wides": None, "byes": None}, [("A Ames", kind)] if kind else None)
            for ball, kind in enumerate(kinds)]
    rows.append(("1", 0, "Red Kites", 0, 5, "A Ames", "C Cole", "D Dunn", 1, {"noballs": 1}, []))
    events = spark.createDataFrame(rows, "match_id string, innings int, batting_team string, overs int, ball int, batter string, non_striker string, "
                                         "bowler string, total_runs int, extras map<string, int>, wickets array<struct<player_out: string, kind: string>>")
    assert [tuple(r) for r in dismissals.bowler_wickets(events).collect()] == [("D Dunn", "bowled", 1)]
    assert sorted((r.partnership, r.deliveries, r.ended_by_wicket) for r in dismissals.partnerships(events).collect()) == [(0, 2, True), (1, 1, True), (2, 3, False)]
    assert dismissals.bowler_economy(events).first().legal_deliveries == 5
    assert dismissals.innings_run_rate(events).first().legal_deliveries == 5
