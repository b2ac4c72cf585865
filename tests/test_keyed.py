"""Merges of the keyed table that run at the same time."""

from __future__ import annotations

from helpers import assert_same_rows
from matchflow.operators import keyed

SCHEMA = "k STRING, version INT, value STRING"


def test_merges_at_once_lose_nothing(spark, scratch, monkeypatch):
    table = scratch + "/table"
    merge = lambda *rows: keyed.merge_latest(spark, spark.createDataFrame(rows, SCHEMA), table, "k", "version", SCHEMA, buckets=1)
    read = lambda: keyed.read_keyed(spark, table, SCHEMA).collect()
    merge(("a", 1, "a1"), ("a", 1, "a1"), ("d", 1, "d1"))
    latest, waiting = keyed._latest, [[("b", 1, "b1"), ("a", 3, "a3")]]

    def interrupted(*args):
        if waiting:
            merge(*waiting.pop())
        return latest(*args)

    monkeypatch.setattr(keyed, "_latest", interrupted)
    merge(("c", 1, "c1"), ("a", 2, "a2"))
    expected = [("a", 3, "a3"), ("b", 1, "b1"), ("c", 1, "c1"), ("d", 1, "d1")]
    assert_same_rows(read(), expected)
    # The next merge joins both and adds its own.
    merge(("e", 1, "e1"), ("e", 1, "e1"))
    assert keyed._current_generations(spark, table).count() == 1
    assert_same_rows(read(), [*expected, ("e", 1, "e1"), ("e", 1, "e1")])
