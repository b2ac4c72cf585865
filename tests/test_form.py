"""Standings over the ball table against plain Python on made-up matches."""

from __future__ import annotations

import bisect
import collections
import datetime
import itertools
import random

import pytest

from helpers import assert_same_rows
from matchflow.operators.ranks import with_ranks
from matchflow.plans import form, overlaps

BALLS = ("match_id string, innings int, overs int, ball int, event_name string, match_city string, gender string, match_date date, "
         "batter string, bowler string, non_striker string, batter_runs int, total_runs int")


def make_balls(matches: int, seed: int) -> list[tuple]:
    pick = random.Random(seed)
    rows = []
    for m in range(matches):
        head = (pick.choice(["Harbour Cup", "Alder Cup", None]), pick.choice(["Port Alder", None]), pick.choice(["male", "female"]),
                pick.choice([None, *[datetime.date(2023, 1, 1) + datetime.timedelta(days=365 * k // 3 + pick.randrange(2)) for k in range(6)]]))
        for innings, over in itertools.product(range(2), range(3)):
            if pick.random() < 0.1:
                rows.append((f"{m}", innings, over, None, *head, None, None, None, None, None))
                continue
            for ball in range(4):
                batter = pick.choice(["A Ames", "a ames", "B Bell", "C Cole", None])
                rows.append((f"{m}", innings, over, ball, *head, batter, "D Dunn", None, pick.choice([0, 0, 1, 4, None]), pick.choice([0, 1, 4, None])))
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_balls(60, 3)


@pytest.fixture(scope="module")
def balls(spark, rows):
    return spark.createDataFrame(rows, BALLS).repartition(5).cache()


def test_subtotals(balls, rows):
    expected = collections.defaultdict(lambda: [set(), 0, 0])
    for r in rows:
        for over_all in itertools.product([False, True], repeat=3):
            group = expected[(*(None if flag else value for flag, value in zip(over_all, r[4:7])), *over_all)]
            group[0].add(r[0])
            group[1] += r[3] is not None
            group[2] += r[12] or 0
    assert_same_rows(form.runs_with_subtotals(balls).collect(), [(*key, len(ids), n, runs) for key, (ids, n, runs) in expected.items()])
    assert form.runs_with_subtotals(balls.limit(0)).count() == 0


def test_form_counts_the_year_before(balls, rows):
    scores = collections.Counter()
    for r in rows:
        if r[3] is not None and r[8] is not None and r[7] is not None:
            scores[r[8], r[0], r[7]] += r[11] or 0
    expected = []
    for (batter, match_id, day), runs in scores.items():
        before = [n for (b, _, d), n in scores.items() if b == batter and 1 <= (day - d).days <= 365]
        expected.append((batter, match_id, day, runs, sum(before), len(before)))
    assert any(row[5] > 1 for row in expected)
    assert_same_rows(form.batter_form(balls).collect(), expected)


def test_score_ranks(balls, rows):
    scores = collections.Counter()
    for r in rows:
        if r[3] is not None and r[8] is not None:
            scores[r[0], r[1], r[8]] += r[11] or 0
    every = list(scores.values())
    expected = [(*key, runs, 1 + sum(x > runs for x in every), 100 * sum(x < runs for x in every) / len(every)) for key, runs in scores.items()]
    assert_same_rows(form.score_ranks(balls).collect(), expected)


def test_ranks_over_many_partitions_with_a_hot_value_and_nulls(spark):
    values = [7] * 3000 + [None] * 5 + [k % 1000 for k in range(4000)]
    found = with_ranks(spark.createDataFrame([(v,) for v in values], "v int"), "v").distinct().collect()
    order = sorted(-1 if v is None else v for v in values)
    assert len(found) == 1001
    for r in found:
        v = -1 if r.v is None else r.v
        assert (r.lower, r.higher, r.total) == (bisect.bisect_left(order, v), len(order) - bisect.bisect_right(order, v), len(order))
    assert with_ranks(spark.createDataFrame([], "v int"), "v").count() == 0


HEADER = "match_id string, match_date date, event_name string, gender string, team_1 string, team_2 string, winner_team string, winned_by string"


def make_header(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    teams = ["Red Kites", "Blue Herons", "red kites", "Old Owls", None]
    rows = []
    for m in range(400):
        a, b = pick.choice(teams), pick.choice(teams)
        won = pick.random() < 0.85
        day = datetime.date(2023, 1, 1) + datetime.timedelta(days=pick.randrange(700))
        rows.append((f"{m}", None if m % 50 == 7 else day, pick.choice([*[f"Cup {k}" for k in range(40)], None]), pick.choice(["male", "female"]),
                     a, b, pick.choice([a, b, "Old Owls"]) if won else "tie", "3 runs" if won else None))
    return rows


def test_winning_streaks(spark):
    rows = make_header(11)
    games = collections.defaultdict(list)
    for match_id, day, _, gender, a, b, winner, by in rows:
        for team in {a, b} - {None}:
            if day is not None:
                games[team, gender].append((day, match_id, by is not None and winner == team))
    expected = []
    for (team, gender), played in games.items():
        for won, streak in itertools.groupby(sorted(played), key=lambda game: game[2]):
            streak = list(streak)
            if won:
                expected.append((team, gender, streak[0][1], streak[-1][1], streak[0][0], streak[-1][0], len(streak)))
    assert max(row[-1] for row in expected) > 2
    assert_same_rows(form.winning_streaks(spark.createDataFrame(rows, HEADER)).collect(), expected)


@pytest.mark.parametrize("days_per_bin", [1, 32, 10_000])
def test_event_overlaps(spark, days_per_bin):
    rows = [r for r in make_header(12) if r[0] < "3"]
    # Two events that only touch, and one that begins before 1970.
    rows += [(f"x{k}", datetime.date(*day), event, "male", "Grey Gulls", None, None, None)
             for k, (day, event) in enumerate([((1969, 12, 1), "Old Cup"), ((1970, 1, 20), "Old Cup"), ((1970, 1, 20), "New Cup"), ((1970, 3, 1), "New Cup"), ((1970, 3, 2), "Next Cup")])]
    events = collections.defaultdict(lambda: ([], set()))
    for _, day, event, gender, a, b, *_ in rows:
        if day is not None and event is not None:
            events[gender, event][0].append(day)
            events[gender, event][1].update({a, b} - {None})
    expected = []
    for (one, (days, teams)), (other, (other_days, other_teams)) in itertools.combinations(sorted(events.items()), 2):
        first, last = max(min(days), min(other_days)), min(max(days), max(other_days))
        if one[0] == other[0] and first <= last and teams & other_teams:
            expected.append((one[0], one[1], other[1], first, last, len(teams & other_teams)))
    assert ("male", "New Cup", "Old Cup", datetime.date(1970, 1, 20), datetime.date(1970, 1, 20), 1) in expected
    assert_same_rows(overlaps.event_overlaps(spark.createDataFrame(rows, HEADER), days_per_bin).collect(), expected)


def test_hat_tricks(spark):
    pick = random.Random(4)
    kinds = ["bowled", "caught", "run out", "retired hurt", "lbw", "Bowled", None]
    rows, games = [], collections.defaultdict(list)
    for match, innings, over in itertools.product(range(12), range(2), range(8)):
        for ball in range(6):
            bowler = pick.choice([["D Dunn", "E Eze"][over % 2], None]) if ball == 3 else ["D Dunn", "E Eze"][over % 2]
            wickets = pick.choice([None, [], [(None, pick.choice(kinds))], [(None, "bowled")], [(None, "run out"), (None, "stumped")]])
            rows.append((f"{match}", innings, over, ball, bowler, wickets))
            if bowler:
                took = any(k in {"caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket"} for _, k in wickets or [])
                games[f"{match}", innings, bowler].append((over, ball, took))
    expected = []
    for key, balls in games.items():
        for took, run in itertools.groupby(balls, key=lambda b: b[2]):
            run = list(run)
            if took and len(run) >= 3:
                expected.append((*key, run[0][0], run[0][1], len(run)))
    assert expected and any(len({b[0] for b in balls}) > 1 for balls in games.values())
    events = spark.createDataFrame(rows, "match_id string, innings int, overs int, ball int, bowler string, wickets array<struct<player_out: string, kind: string>>")
    assert_same_rows(form.hat_tricks(events.repartition(4)).collect(), expected)
