"""The change log of the keyed ball table, replayed into the table it describes."""

from __future__ import annotations

import os

from helpers import assert_same_rows, doc, dumps, listing
from matchflow import jobs
from matchflow.plans import changes, loads
from matchflow.schema import TYPED_COLUMNS


def test_changes_replay_to_the_keyed_table(spark, sf_small, scratch):
    table = {}
    log = sorted(jobs.ball_table_changes(spark, sf_small).collect(), key=lambda r: (r.version_landed_at, r.change))
    for change in log:
        key, values = tuple(change)[:4], tuple(change)[4:19]
        if change.change in ("delete", "update_before"):
            assert table.pop(key) == values
        else:
            assert key not in table
            table[key] = values
    files = spark.read.parquet(os.path.join(sf_small, "match_files.parquet"))
    loads.upsert_revised_matches(spark, files, scratch + "/table", scratch + "/rejects")
    merged = loads.read_upserted(spark, scratch + "/table").select(*TYPED_COLUMNS).collect()
    assert_same_rows([key + values for key, values in table.items()], merged)


def test_every_kind_of_change(spark):
    first, second = doc(), doc()
    overs = second["innings"][0]["overs"]
    overs[0]["deliveries"][0]["batter"] = "Z Zed"
    overs[0]["deliveries"].pop()
    overs.append({"over": 2, "deliveries": []})
    rows = [("landing/1.json", None, f"2024-03-0{day} 10:00:00", text) for day, text in
            ((2, dumps(first)), (3, "{"), (4, dumps(second)), (4, dumps(second)), (5, dumps(second)))]
    found = changes.ball_table_changes(listing(spark, rows)).collect()
    assert sorted((r.version_landed_at.day, r.overs, -1 if r.ball is None else r.ball, r.change, r.batter or "") for r in found) == [
        (2, 0, 0, "insert", "A Ames"), (2, 0, 1, "insert", "A Ames"), (2, 1, 0, "insert", "C Cole"),
        (4, 0, 0, "update_after", "Z Zed"), (4, 0, 0, "update_before", "A Ames"), (4, 0, 1, "delete", "A Ames"), (4, 2, -1, "insert", "")]
