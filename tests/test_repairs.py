"""Reconciling, repairing and typing the stored ball table, on small tables made up for the tests."""

from __future__ import annotations

import collections
import datetime
import math
import re

from helpers import assert_same_rows, plan_text
from matchflow.operators import sinks
from matchflow.plans import repairs
from matchflow.schema import STORED_NAMES, STORED_SCHEMA


def row(**values) -> tuple:
    base = dict.fromkeys(STORED_NAMES, "x") | {"overs": 0, "MATCH_DATE": "2024-02-29", "MATCH_NUMBER": "7"}
    return tuple((base | values)[name] for name in STORED_NAMES)


A, B, C = row(BATTER="a"), row(BATTER="b"), row(BATTER=None, MATCH_CITY=None)
OTHER = row(FIRST_TEAM="other")


def test_stored_vs_landed(spark):
    stored = spark.createDataFrame([A, A, A, B, OTHER], STORED_SCHEMA)
    landed = spark.createDataFrame([A, B, B, C, C], STORED_SCHEMA)
    found = {(r.FIRST_TEAM, r.MATCH_CITY): tuple(r)[9:] for r in repairs.stored_vs_landed(stored, landed).collect()}
    assert found == {("x", "x"): (4, 3, 1, 2), ("x", None): (0, 2, 2, 0), ("other", "x"): (1, 0, 0, 1)}


def test_greatest_common_divisor(spark):
    lists = [[1], [7], [6, 4], [12, 18, 30], [9, 28], [2**62, 2**40], [7540113804746346429, 4660046610375530309]]
    rows = spark.createDataFrame([(values,) for values in lists], "v array<bigint>").select("v", repairs.greatest_common_divisor("v")).collect()
    assert [r[1] for r in rows] == [math.gcd(*r.v) for r in rows]


def test_undo_repeated_loads(spark, scratch):
    # A and B were loaded three times, with A twice in each load; C once, in two copies of one row and one of another.
    rows = [A] * 6 + [B] * 3 + [C] * 2 + [row(MATCH_CITY=None)] + [OTHER]
    sinks.append(spark, spark.createDataFrame(rows, STORED_SCHEMA), scratch + "/table", "first")
    for _ in range(2):
        repairs.undo_repeated_loads(spark, scratch + "/table")
        left = collections.Counter(map(tuple, sinks.read_table(spark, scratch + "/table").collect()))
        assert left == {A: 2, B: 1, C: 2, row(MATCH_CITY=None): 1, OTHER: 1}


def test_rows_are_dealt_out_before_they_are_counted(spark):
    plan = plan_text(repairs.without_repeated_loads(spark.createDataFrame([A, A, B], STORED_SCHEMA)))
    steps = [line.split(") ", 1)[1] for line in plan.splitlines() if line.startswith("(")]
    assert next(step for step in steps if step.startswith(("Exchange", "HashAggregate", "SortAggregate"))).startswith("Exchange")


def shuffled_by(frame) -> list[list[str]]:
    """The columns of each shuffle of `frame`, in order."""
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan_text(frame))]


def test_balls_of_one_bowler_stay_together_in_a_repair(spark):
    table = spark.createDataFrame([A, A, B], STORED_SCHEMA)
    repaired = repairs.without_repeated_loads(table)
    assert shuffled_by(repaired) == [[*repairs.MATCH_COLUMNS, "BOWLER"], repairs.MATCH_COLUMNS]
    # Partitions of a given number aren't merged, however small they are when compressed.
    assert plan_text(repaired).count("REPARTITION_BY_NUM") == 2


def test_balls_of_one_bowler_stay_together_in_a_comparison(spark):
    table = spark.createDataFrame([A, A, B], STORED_SCHEMA)
    assert shuffled_by(repairs.stored_vs_landed(table, table)) == [[*repairs.MATCH_COLUMNS, "BOWLER"], repairs.MATCH_COLUMNS]


def test_comparison_of_rows_with_nulls_and_of_empty_tables(spark):
    nulls = dict.fromkeys(repairs.MATCH_COLUMNS)
    stored = spark.createDataFrame([row(**nulls, BOWLER=None)] * 3 + [row(**nulls)], STORED_SCHEMA)
    landed = spark.createDataFrame([row(**nulls, BOWLER=None), row(**nulls), row(**nulls)], STORED_SCHEMA)
    assert [tuple(r)[9:] for r in repairs.stored_vs_landed(stored, landed).collect()] == [(4, 3, 1, 2)]
    assert repairs.stored_vs_landed(stored.limit(0), landed.limit(0)).collect() == []


def test_repair_of_rows_with_nulls(spark):
    nulls = dict.fromkeys(repairs.MATCH_COLUMNS)
    # One match without any known column: the copies of its rows, by different bowlers, have only 2 in common.
    rows = [row(**nulls, BOWLER=None)] * 4 + [row(**nulls, BOWLER="b")] * 6 + [row(BOWLER=None)] * 3
    left = collections.Counter(map(tuple, repairs.without_repeated_loads(spark.createDataFrame(rows, STORED_SCHEMA)).collect()))
    assert left == {row(**nulls, BOWLER=None): 2, row(**nulls, BOWLER="b"): 3, row(BOWLER=None): 1}


def test_a_load_committed_during_a_repair_stays(spark, scratch, monkeypatch):
    table = scratch + "/table"
    sinks.append(spark, spark.createDataFrame([A, A], STORED_SCHEMA), table, "first")
    repair = repairs.without_repeated_loads

    def interrupted(rows):
        sinks.append(spark, spark.createDataFrame([B] * 7, STORED_SCHEMA), table, "meanwhile")
        return repair(rows)

    monkeypatch.setattr(repairs, "without_repeated_loads", interrupted)
    repairs.undo_repeated_loads(spark, table)
    assert collections.Counter(map(tuple, sinks.read_table(spark, table).collect())) == {A: 1, B: 7}


def test_a_replace_that_runs_again_changes_nothing(spark, scratch):
    table, rows = scratch + "/table", [spark.createDataFrame([r], STORED_SCHEMA) for r in (A, B)]
    sinks.append(spark, rows[0], table, "first")
    for _ in range(2):
        sinks.replace(spark, rows[1], table, "second")
        assert list(map(tuple, sinks.read_table(spark, table).collect())) == [B]


def test_declared_table(spark, scratch):
    fits = [row(EVENT_NAME="NULL", MATCH_NUMBER="NULL"), row(MATCH_NUMBER="-03", FIRST_TEAM="é" * 30), row(MATCH_DATE=None, GENDER="NULL")]
    misfits = {
        row(overs=None): ["overs"], row(overs=2**31): ["overs"], row(FIRST_TEAM="é" * 31, EVENT_NAME="e" * 61): ["FIRST_TEAM", "EVENT_NAME"],
        row(MATCH_DATE="2023-02-29"): ["MATCH_DATE"], row(MATCH_DATE="2024-02-29\n"): ["MATCH_DATE"], row(MATCH_NUMBER="7 "): ["MATCH_NUMBER"],
        row(MATCH_NUMBER="2147483648", BOWLER="b" * 51): ["MATCH_NUMBER", "BOWLER"],
    }
    table = spark.createDataFrame([*fits, fits[0], *misfits], STORED_SCHEMA)
    repairs.load_declared_table(spark, table, scratch + "/table", scratch + "/quarantine")
    loaded = sinks.read_table(spark, scratch + "/table", repairs.DECLARED_SCHEMA)
    day = datetime.date(2024, 2, 29)
    assert_same_rows(loaded.collect(), [
        *[row(EVENT_NAME=None, MATCH_NUMBER=None, MATCH_DATE=day)] * 2, row(MATCH_NUMBER=-3, FIRST_TEAM="é" * 30, MATCH_DATE=day),
        row(MATCH_DATE=None, GENDER="NULL", MATCH_NUMBER=7)])
    apart = spark.read.parquet(scratch + "/quarantine").collect()
    assert {tuple(r)[:16]: r.misfits for r in apart} == misfits and len(apart) == len(misfits)
