"""Bursts, missed loads and settled matches as streams, against plain Python over the same rows in any order."""

from __future__ import annotations

import datetime
import os
import random
import time

import pytest

from helpers import assert_same_rows
from matchflow.operators import sinks
from matchflow.streaming import deadlines
from matchflow.streaming import landing_stream as ls

START = datetime.datetime(2024, 1, 1)
LATENESS = datetime.timedelta(days=20)
LOADS = "load_id bigint, path string, loaded_at timestamp"


def hours(n: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=n)


def arrive(spark, folder: str, rows: list[tuple], schema: str) -> None:
    """One more file for the stream to pick up after all earlier ones."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


@pytest.fixture(scope="module")
def landings() -> list[tuple]:
    """Landings over 100 days, up to ten days out of order, with copies, revisions and names that aren't matches."""
    pick = random.Random(6)
    rows = [(f"landing/{pick.randrange(25)}.json", pick.choice(["a.zip", "b.zip", None]), hours(pick.randrange(2400) + pick.choice([0, 0.5])), pick.randrange(9), "")
            for _ in range(160)]
    rows += [("landing/30.json", "a.zip", hours(0), 1, ""), ("landing/30.json", "a.zip", hours(720), 1, ""), ("landing/30.json", "a.zip", hours(1441), 1, ""),
             ("landing/31.JSON", "a.zip", hours(5), 1, ""), ("landing/sub/32.json", "a.zip", hours(5), 1, ""), *[("landing/33.json", "a.zip", hours(9), 4, "")] * 3]
    return sorted(rows, key=lambda row: row[2] + datetime.timedelta(days=pick.randrange(10)))


def plain_bursts(rows):
    bursts = {}
    for _, archive, at, size, _ in sorted(rows, key=lambda row: row[2]):
        found = bursts.setdefault(archive, [])
        if not found or at - found[-1][1] > datetime.timedelta(minutes=30):
            found.append([at, at, 0, 0])
        found[-1][1:] = [at, found[-1][2] + 1, found[-1][3] + size]
    return [(archive, *burst) for archive, found in bursts.items() for burst in found]


def test_bursts(spark, scratch, landings):
    source, sink = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    run = lambda: ls.watch_bursts(ls.landing_stream(spark, source, files_per_trigger=1), sink, os.path.join(scratch, "cp"))
    read = lambda: sinks.read_table(spark, sink, ls.BURSTS_SCHEMA).collect()
    for part in (landings[::2], landings[1::4]):
        arrive(spark, source, part, ls.LISTING_SCHEMA)
    run()
    assert_same_rows(read(), plain_bursts([*landings[::2], *landings[1::4]]))
    # A restart counts nothing twice, and late files join earlier bursts.
    arrive(spark, source, landings[3::4], ls.LISTING_SCHEMA)
    run()
    run()
    assert any(burst[3] > 1 for burst in plain_bursts(landings))
    assert_same_rows(read(), plain_bursts(landings))
    assert_same_rows(ls.landing_bursts(spark.createDataFrame(landings, ls.LISTING_SCHEMA)).collect(), plain_bursts(landings))


def matches_only(rows):
    return {(path, at): size for path, _, at, size, _ in rows if path.count("/") == 1 and path.endswith(".json")}


def test_missed_loads(spark, scratch, landings):
    pick = random.Random(7)
    loads = [(k, f"landing/{pick.randrange(25)}.json", hours(pick.randrange(2300))) for k in range(60)]
    loads += [(90, "landing/33.json", hours(9 + 168)), (91, "landing/30.json", hours(720 + 168.1)), (92, "landing/30.json", hours(1440.9)), (93, None, hours(2300))]
    loads.sort(key=lambda row: row[2] + datetime.timedelta(days=pick.randrange(10)))
    last = max(at for *_, at in loads)
    files, log, sink = (os.path.join(scratch, name) for name in ("files", "loads", "out"))
    run = lambda: deadlines.missed_loads(
        ls.landing_stream(spark, files, files_per_trigger=1), spark.readStream.schema(LOADS).option("maxFilesPerTrigger", 1).parquet(log),
        sink, os.path.join(scratch, "cp"), lateness=LATENESS)
    half = len(landings) // 2
    arrive(spark, files, landings[:half], ls.LISTING_SCHEMA)
    arrive(spark, log, loads[:30], LOADS)
    run()
    arrive(spark, files, landings[half:], ls.LISTING_SCHEMA)
    arrive(spark, log, loads[30:], LOADS)
    run()
    end = deadlines.closing_time(last, LATENESS)
    arrive(spark, files, [("landing/end.json", None, end, 0, "")], ls.LISTING_SCHEMA)
    arrive(spark, log, [(None, "landing/end.json", end)], LOADS)
    run()
    run()
    week = datetime.timedelta(hours=168)
    expected = [(path, at, size) for (path, at), size in matches_only(landings).items()
                if at + week <= last and not any(p == path and at <= t <= at + week for _, p, t in loads)]
    found = spark.read.schema(deadlines.MISSED_SCHEMA).parquet(sink).collect()
    assert expected and ("landing/33.json", hours(9), 4) not in expected
    assert_same_rows([tuple(r) for r in found if r.landed_at + week <= last], [(p, t, s) for p, t, s in expected])


def test_missed_loads_keep_state_compact(spark, scratch):
    """A session with many shuffle partitions doesn't spread the state over all of them."""
    files, log = os.path.join(scratch, "files"), os.path.join(scratch, "loads")
    arrive(spark, files, [("landing/1.json", None, hours(0), 1, "")], ls.LISTING_SCHEMA)
    arrive(spark, log, [(1, "landing/1.json", hours(1))], LOADS)
    earlier = spark.conf.get(ls.PARTITIONS)
    spark.conf.set(ls.PARTITIONS, 40)
    try:
        query = deadlines.missed_loads(
            ls.landing_stream(spark, files), spark.readStream.schema(LOADS).parquet(log), os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
        assert spark.conf.get(ls.PARTITIONS) == "40"
    finally:
        spark.conf.set(ls.PARTITIONS, earlier)
    assert [state["numShufflePartitions"] for state in query.recentProgress[0]["stateOperators"]] == [ls.STATE_PARTITIONS] * 2


def test_settled_matches(spark, scratch, landings):
    source, sink = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    run = lambda: deadlines.settled_matches(ls.landing_stream(spark, source, files_per_trigger=1), sink, os.path.join(scratch, "cp"), lateness=LATENESS)
    third = len(landings) // 3
    arrive(spark, source, landings[:third], ls.LISTING_SCHEMA)
    arrive(spark, source, landings[third:2 * third], ls.LISTING_SCHEMA)
    run()
    arrive(spark, source, landings[2 * third:], ls.LISTING_SCHEMA)
    last = max(row[2] for row in landings)
    arrive(spark, source, [("landing/end.json", None, deadlines.closing_time(last, LATENESS), 0, "")], ls.LISTING_SCHEMA)
    run()
    run()
    wait = datetime.timedelta(hours=720)
    expected = []
    for path, at in matches_only(landings):
        times = sorted(t for p, t in matches_only(landings) if p == path)
        if at + wait <= last and not any(at < t <= at + wait for t in times):
            expected.append((path[len("landing/"):-len(".json")], at, at + wait, times.index(at) + 1))
    found = spark.read.schema(deadlines.SETTLED_SCHEMA).parquet(sink).collect()
    assert ("30", hours(720), hours(1440), 2) in expected and ("30", hours(0), hours(720), 1) not in expected
    assert_same_rows([tuple(r) for r in found if r.settled_at <= last], expected)
