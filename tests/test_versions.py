"""Versions at load, monthly player summaries and united batches against plain Python."""

from __future__ import annotations

import collections
import datetime
import io
import json
import random
import zipfile

from helpers import assert_same_rows, doc, dumps, listing
from matchflow.plans import players, versions
from matchflow.sources import records

START = datetime.datetime(2024, 3, 1)


def test_version_at_load(spark):
    pick = random.Random(8)
    moment = lambda: START + datetime.timedelta(hours=pick.randrange(60))
    landed = [(pick.choice(["landing/1.json", "landing/2.json", "landing/A.JSON", "notes.txt"]), moment()) for _ in range(80)]
    landed += landed[:20]
    loads = [(k, pick.choice(["landing/1.json", "landing/a.json", "landing/2.json", "landing/A.JSON", "gone.json"]), moment()) for k in range(60)]
    loads += [(100, "landing/1.json", START - datetime.timedelta(days=1)), (101, landed[0][0], landed[0][1])]
    size = lambda path, at: len(path) + at.hour
    files = spark.createDataFrame([(p, None, t, size(p, t), "") for p, t in landed], "path string, archive string, landed_at timestamp, size bigint, content string")
    log = spark.createDataFrame(loads, "load_id bigint, path string, loaded_at timestamp")
    expected = []
    for load_id, path, at in loads:
        times = sorted({t for p, t in landed if p == path})
        seen = [t for t in times if t <= at]
        version = (seen[-1], size(path, seen[-1]), len(seen)) if seen else (None, None, None)
        expected.append((load_id, path, at, *version, len(times) - len(seen)))
    assert_same_rows(versions.version_at_load(files, log).collect(), expected)


BALLS = "match_date date, batter string, bowler string, non_striker string"


def test_players_between_months_come_from_stored_summaries(spark, scratch):
    pick = random.Random(9)
    rows = [(datetime.date(2024, month, pick.randrange(1, 28)), f"P{pick.randrange(month * 30)}", f"Q{pick.randrange(90)}", pick.choice([None, "R"]))
            for month in (1, 2, 4, 5) for _ in range(400)] + [(None, "X", "Y", "Z")]
    active = collections.defaultdict(set)
    for day, *names in rows:
        if day:
            active[day.replace(day=1)].update(set(names) - {None})

    def expected():
        return [(a, b, float(len(set().union(*[active[m] for m in active if a <= m <= b]))), float(len(active[a] & active[b])))
                for a in active for b in active if a <= b]

    folder = f"{scratch}/summaries"
    players.store_summaries(spark.createDataFrame(rows, BALLS), folder)
    assert_same_rows(players.players_between(players.read_summaries(spark, folder)).collect(), expected())
    # A month that is loaded again replaces its own summary alone.
    players.store_summaries(spark.createDataFrame([(datetime.date(2024, 4, 2), "P1", "New", None)], BALLS), folder)
    active[datetime.date(2024, 4, 1)] = {"P1", "New"}
    assert_same_rows(players.players_between(players.read_summaries(spark, folder)).collect(), expected())


def test_player_estimates_stay_within_five_percent(spark):
    """100,000 made-up names a month, half of them in both months."""
    names = spark.range(200_000).selectExpr("id", "concat('player ', id) as batter", "cast(null as string) as bowler", "cast(null as string) as non_striker")
    months = names.where("id < 100000").selectExpr("date'2024-01-09' as match_date", "batter", "bowler", "non_striker").union(
        names.where("id between 50000 and 149999").selectExpr("date'2024-02-09'", "batter", "bowler", "non_striker"))
    found = {(r.from_month.month, r.to_month.month): r for r in players.players_between(players.month_summaries(months)).collect()}
    assert abs(found[1, 2].players - 150_000) < 7_500 and abs(found[1, 2].in_both - 50_000) < 7_500
    assert abs(found[1, 1].players - 100_000) < 5_000 and found[2, 2].players == found[2, 2].in_both


def zipped(members: dict[str, str]) -> bytearray:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return bytearray(data.getvalue())


def test_united_batches(spark):
    """The odd texts are made up for the test."""
    good = doc()
    odd = ["", "{", "[1]", '"text"', "﻿" + dumps(good), dumps(good) + dumps(good), '{"info": [1]}', '{"info": "x"}', '{"info": null}', '{"meta": 1}', "{} x"]
    texts = [dumps(good), dumps(good), '{"info": {"City": null, "city": 0, "a.b": false, "": []}}', '{"info": {}}', *odd]
    files = listing(spark, [(f"landing/{k}.json", None, "2024-03-05 10:00:00", text) for k, text in enumerate(texts)])
    archives = spark.createDataFrame([
        ("downloads/1/odis_male_json.zip", START, 1, zipped({"1.json": dumps(good), "2.json": '{"info": {"city": "x", "new": 1}}', "sub/3.json": dumps(good), "4.JSON": dumps(good)})),
        ("downloads/2/odis_male_json.zip", START, 1, bytearray(b"cut short")),
        ("downloads/2/other.zip", START, 1, zipped({"1.json": dumps(good)})),
    ], "path string, modified_at timestamp, length bigint, content binary")
    batches = {"landing": [good["info"], good["info"], json.loads(texts[2])["info"], {}], "downloads/1/odis_male_json.zip": [good["info"], {"city": "x", "new": 1}]}
    fields = {name for found in batches.values() for info in found for name in info}
    expected = [(batch, name, len(found), sum(info.get(name) is not None for info in found)) for batch, found in batches.items() for name in fields]
    found = records.records(records.fetched_batches(files, archives))
    assert_same_rows(records.field_report(found).collect(), expected)
    table = records.united(found, records.field_names(found))
    assert sorted(table.columns) == sorted({"batch", *fields}) and table.count() == 6
    assert records.field_report(found.limit(0)).count() == 0
