"""Flattening valid match documents into ball tables and match headers.

One plan per output: parse → header projection → posexplode(innings) → posexplode(overs) →
posexplode_outer(deliveries) → projection. All of it is native Spark expressions; the explodes
are narrow, so after the file selection no further shuffle happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.documents import header_fields
from matchflow.schema import HEADER_COLUMNS, STORED_NAMES, TYPED_COLUMNS

_HEADER = [
    "match_date", "match_date_text", "match_city", "event_name", "match_number", "match_number_text",
    "gender", "team_1", "team_2", "winner_team", "winned_by", "margin_runs", "margin_wickets",
]


def matches(valid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Header fields and the innings list of each valid document (columns `match_id`, `doc`).

    `carry` names further file columns (such as `landed_at` or `archive`) to keep alongside.
    """
    return valid.select(
        "match_id", *carry, *header_fields(F.col("doc")), F.col("doc.innings").alias("innings_list")
    )


def match_header(valid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed header row per valid document, plus any carried file columns."""
    return matches(valid, carry).select(*HEADER_COLUMNS, *carry)


def deliveries(valid: DataFrame, all_innings: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per delivery, plus one padded row (ball NULL) per over with no deliveries.

    With `all_innings=False` only the first innings is read, as the stored ball table does.
    `carry` names file columns to keep on every row.
    Columns: match_id, innings, batting_team, overs, ball, the header fields and the delivery fields.
    Positions are 0-based array positions; stored over numbers are ignored.
    """
    keep = ["match_id", *carry, *_HEADER]
    m = matches(valid, carry)
    if all_innings:
        innings = m.select(*keep, F.posexplode("innings_list").alias("innings", "inn"))
    else:
        innings = m.select(*keep, F.lit(0).alias("innings"), F.get(F.col("innings_list"), 0).alias("inn"))
    overs = innings.select(
        *keep,
        "innings",
        F.col("inn.team").cast("string").alias("batting_team"),
        F.posexplode(F.col("inn.overs")).alias("overs", "over"),
    )
    balls = overs.select(
        *keep,
        "innings",
        "batting_team",
        "overs",
        F.posexplode_outer(F.col("over.deliveries")).alias("ball", "d"),
    )
    return balls.select(
        *keep,
        "innings",
        "batting_team",
        "overs",
        "ball",
        F.col("d.batter").cast("string").alias("batter"),
        F.col("d.bowler").cast("string").alias("bowler"),
        F.col("d.non_striker").cast("string").alias("non_striker"),
        F.col("d.runs.batter").alias("batter_runs"),
        F.col("d.runs.total").alias("total_runs"),
        F.col("d.runs.extras").alias("extras"),
        F.col("d.extras").alias("extras_json"),
        F.col("d.wickets").alias("wickets_json"),
    )


def to_typed(rows: DataFrame, with_batting_team: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed ball table columns: real types and NULLs, keyed by (match_id, innings, overs, ball)."""
    cols = [
        F.col("match_id"),
        F.col("innings"),
        F.col("overs"),
        F.col("ball"),
        F.col("team_1").alias("first_team"),
        F.col("team_2").alias("second_team"),
        *[F.col(c) for c in TYPED_COLUMNS[6:]],
    ]
    if with_batting_team:
        cols.append(F.col("batting_team"))
    return rows.select(*cols, *extra)


def _null_text(c: str):
    return F.coalesce(F.col(c), F.lit("NULL"))


def to_stored(rows: DataFrame) -> DataFrame:
    """The stored table's 16 columns and values.

    Missing header values become the four-letter text NULL; missing delivery values stay SQL NULL;
    run counts become decimal text; the total is copied, never recomputed.
    """
    return rows.select(
        F.col("overs").cast("bigint").alias("overs"),
        F.col("team_1").alias("FIRST_TEAM"),
        F.col("team_2").alias("SECOND_TEAM"),
        _null_text("event_name").alias("EVENT_NAME"),
        F.col("match_date_text").alias("MATCH_DATE"),
        _null_text("match_city").alias("MATCH_CITY"),
        _null_text("match_number_text").alias("MATCH_NUMBER"),
        F.col("gender").alias("GENDER"),
        F.col("winner_team").alias("WINNER_TEAM"),
        _null_text("winned_by").alias("WINNED_BY"),
        F.col("batter").alias("BATTER"),
        F.col("bowler").alias("BOWLER"),
        F.col("non_striker").alias("NON_STRIKER"),
        F.col("batter_runs").cast("string").alias("BATTER_SCORED_RUNS_PER_BALL"),
        F.col("total_runs").cast("string").alias("TOTAL_RUNS_PER_BALL"),
        F.col("extras").cast("string").alias("EXTRAS_EARNED_PER_BALL"),
    )


def ball_by_ball(valid: DataFrame) -> DataFrame:
    """First-innings deliveries in the stored table's 16 columns."""
    out = to_stored(deliveries(valid, all_innings=False))
    assert out.columns == STORED_NAMES
    return out


def ball_by_ball_typed(valid: DataFrame) -> DataFrame:
    """First-innings deliveries with real types and a key."""
    return to_typed(deliveries(valid, all_innings=False))


def ball_by_ball_all_innings(valid: DataFrame) -> DataFrame:
    """Deliveries of every innings, typed, with the batting team of each innings."""
    return to_typed(deliveries(valid, all_innings=True), with_batting_team=True)
