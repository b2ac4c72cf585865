"""Column helpers: runs text by label, JSON shapes, canonical player names."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from matchflow.functions.json_shape import field_types, parse_object
from matchflow.functions.runs_text import parse_runs_text
from matchflow.plans.deliveries import canonical_name


@pytest.mark.parametrize(
    "text, expected",
    [
        ("{extras=0, total=4, batter=4}", (0, 4, 4)),
        ("{batter=1, extras=2, total=3}", (2, 3, 1)),
        ("{ total = 6 ,batter=6,extras=0 }", (0, 6, 6)),
        ("{extras=0, total=4}", (0, 4, None)),
        ("{extras=x, total=4, batter=}", (None, 4, None)),
        ("{extras=-1, total=4, batter=5}", (-1, 4, 5)),
        ("{}", (None, None, None)),
        (None, (None, None, None)),
    ],
)
def test_runs_text_read_by_label(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    row = df.select(*parse_runs_text(F.col("t"))).first()
    assert (row["extras"], row["total"], row["batter"]) == expected


def test_json_shapes():
    doc = parse_object('{"a": {"b": [1, 2.5, null]}, "c": [{"d": true}], "e": "x", "f": 1e3}')
    assert field_types(doc) == {
        ("a", "object"), ("a.b", "array"), ("a.b[]", "integer"), ("a.b[]", "float"), ("a.b[]", "null"),
        ("c", "array"), ("c[]", "object"), ("c[].d", "boolean"), ("e", "string"), ("f", "float"),
    }
    assert parse_object("[1]") is None
    assert parse_object("{\"a\": NaN}") is None
    assert parse_object("﻿{}") is None
    assert parse_object("") is None


def test_canonical_names(spark):
    decomposed = unicodedata.normalize("NFD", "José Ñúñez")
    df = spark.createDataFrame([(" José Ñúñez ",), (decomposed,), ("JOSÉ ÑÚÑEZ",), (None,)], "n STRING")
    got = [r[0] for r in df.select(canonical_name("n")).collect()]
    assert got == ["josé ñúñez", "josé ñúñez", "josé ñúñez", None]


def test_very_deep_json_is_skipped():
    from matchflow.functions.json_shape import parse_object

    assert parse_object('{"a":' * 200_000 + "1" + "}" * 200_000) is None


def test_stray_end_tag_in_a_cell_keeps_the_table():
    from matchflow.functions.html_tree import parse_html

    def cells(element):
        return (element.tag == "td") + sum(cells(child) for child in element.children)

    def depth(element, tag):
        return element.tag == tag or any(depth(child, tag) for child in element.children)

    root = parse_html("<div><table><tr><td>a</div></td><td>b</td></tr></table></div>")
    table = next(e for e in root.children[0].children if e.tag == "table") if root.children[0].tag == "div" else root
    assert cells(table) == 2 and depth(table, "td")
