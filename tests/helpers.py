"""Helpers for tests: small hand-built tables, DuckDB runs of expected-result SQL, row comparison."""

from __future__ import annotations

import collections
import datetime
import json
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "path STRING, archive STRING, landed_at TIMESTAMP, size BIGINT, content STRING"
TABLES = ["match_files", "archives", "index_pages", "load_log", "ball_rows"]


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def listing(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A match_files table from (path, archive, landed_at text, content) tuples."""
    full = [(p, a, ts(t), len(c.encode("utf-8")), c) for p, a, t, c in rows]
    return spark.createDataFrame(full, LISTING_SCHEMA)


def save_tables(folder: str, **tables: DataFrame) -> str:
    """Write each DataFrame as `<folder>/<name>.parquet`, the layout the jobs read."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run expected-result SQL in DuckDB over the Parquet tables present in `tables_dir`."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet' ) "
                        if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def bag(rows) -> collections.Counter:
    """Rows as a multiset, with floats rounded and time zones removed."""
    return collections.Counter(repr(tuple(_norm(v) for v in row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    a, e = bag(actual), bag(expected)
    if a != e:
        extra = list((a - e).elements())[:5]
        missing = list((e - a).elements())[:5]
        raise AssertionError(f"rows differ: {sum((a - e).values())} unexpected, {sum((e - a).values())} missing\n"
                             f"unexpected: {extra}\nmissing: {missing}")


def doc(**overrides) -> dict:
    """A small valid match document; keyword arguments replace top-level or info keys.

    The teams, players and places are made up for the tests.
    """
    base = {
        "meta": {"data_version": "1.1.0", "created": "2024-03-01", "revision": 1},
        "info": {
            "balls_per_over": 6,
            "dates": ["2024-03-01"],
            "city": "Port Alder",
            "event": {"name": "Harbour Cup", "match_number": 3},
            "gender": "male",
            "match_type": "ODI",
            "outcome": {"winner": "Red Kites", "by": {"runs": 12}},
            "teams": ["Red Kites", "Blue Herons"],
            "venue": "Alder Oval",
        },
        "innings": [
            {
                "team": "Red Kites",
                "overs": [
                    {"over": 0, "deliveries": [
                        {"batter": "A Ames", "bowler": "B Bell", "non_striker": "C Cole",
                         "runs": {"batter": 4, "extras": 0, "total": 4}},
                        {"batter": "A Ames", "bowler": "B Bell", "non_striker": "C Cole",
                         "runs": {"batter": 0, "extras": 1, "total": 1}, "extras": {"wides": 1}},
                    ]},
                    {"over": 1, "deliveries": [
                        {"batter": "C Cole", "bowler": "D Dunn", "non_striker": "A Ames",
                         "runs": {"batter": 1, "extras": 0, "total": 1}},
                    ]},
                ],
            },
            {
                "team": "Blue Herons",
                "overs": [
                    {"over": 0, "deliveries": [
                        {"batter": "E Eze", "bowler": "A Ames", "non_striker": "F Fox",
                         "runs": {"batter": 2, "extras": 0, "total": 2}},
                    ]},
                ],
            },
        ],
    }
    for key, value in overrides.items():
        if key in base:
            base[key] = value
        else:
            base["info"][key] = value
    return base


def plan_text(df: DataFrame) -> str:
    """The formatted physical plan of `df`, as `explain` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def dumps(document) -> str:
    return json.dumps(document, ensure_ascii=False)
