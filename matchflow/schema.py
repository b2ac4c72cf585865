"""Schemas shared by the loader: the match document, the stored ball table and the typed ball table."""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

# Every document path the loader reads, with the JSON type it expects there. Keys the loader
# never reads (venue, match_type, ...) are left out, so the parser skips them without building values.
# Text is read as VARIANT, which keeps its JSON type: reading it as STRING would also take numbers and objects.
# A delivery's extras and wickets are kept as JSON text: any value fits there, so they never decide
# whether a document loads, and only the reports that need them read them. The document is the only element of `d` and
# `e` follows it, which no text with more than one JSON value in it gives. `_corrupt_record` receives the text
# of any document that is not one JSON object or holds a wrong JSON type at a path listed here.
# Kept as DDL text: `from_json` takes it as is, and building a StructType from DDL needs a session.
DOCUMENT_SCHEMA = f"""
d ARRAY<STRUCT<
 meta: STRING,
 info: STRUCT<
  dates: ARRAY<VARIANT>,
  city: VARIANT,
  event: STRUCT<name: VARIANT, match_number: VARIANT>,
  gender: VARIANT,
  outcome: STRUCT<winner: VARIANT, result: VARIANT, `by`: STRUCT<wickets: INT, runs: INT>>,
  teams: ARRAY<VARIANT>>,
 innings: ARRAY<STRUCT<
  team: VARIANT,
  overs: ARRAY<STRUCT<
   deliveries: ARRAY<STRUCT<
    batter: VARIANT, bowler: VARIANT, non_striker: VARIANT,
    runs: STRUCT<batter: INT, extras: INT, total: INT>,
    extras: STRING, wickets: STRING>>>>>>>>,
e INT,
{CORRUPT_COLUMN} STRING
"""

# Parser options: strict JSON (no single quotes, comments or unquoted names) and a column that
# flags documents the parser could not fully convert.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
}

# The 16 columns of the stored ball table, in stored order, with their stored types.
STORED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("overs", T.LongType()),
    ("FIRST_TEAM", T.StringType()),
    ("SECOND_TEAM", T.StringType()),
    ("EVENT_NAME", T.StringType()),
    ("MATCH_DATE", T.StringType()),
    ("MATCH_CITY", T.StringType()),
    ("MATCH_NUMBER", T.StringType()),
    ("GENDER", T.StringType()),
    ("WINNER_TEAM", T.StringType()),
    ("WINNED_BY", T.StringType()),
    ("BATTER", T.StringType()),
    ("BOWLER", T.StringType()),
    ("NON_STRIKER", T.StringType()),
    ("BATTER_SCORED_RUNS_PER_BALL", T.StringType()),
    ("TOTAL_RUNS_PER_BALL", T.StringType()),
    ("EXTRAS_EARNED_PER_BALL", T.StringType()),
]

STORED_NAMES: list[str] = [name for name, _ in STORED_COLUMNS]

STORED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STORED_COLUMNS])

# The same 16 names, all nullable text: the empty accumulator a notebook session starts from.
ALL_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in STORED_NAMES])

# Typed ball table: real types, real nulls, and the key (match_id, innings, overs, ball).
TYPED_COLUMNS: list[str] = [
    "match_id", "innings", "overs", "ball",
    "first_team", "second_team", "event_name", "match_date", "match_city", "match_number",
    "gender", "winner_team", "winned_by",
    "batter", "bowler", "non_striker", "batter_runs", "total_runs", "extras",
]

HEADER_COLUMNS: list[str] = [
    "match_id", "match_date", "match_city", "event_name", "match_number", "gender",
    "team_1", "team_2", "winner_team", "winned_by", "margin_runs", "margin_wickets",
]

# Archive names the loader accepts, in the order their members are pooled: on a member name
# clash the copy from the later archive wins.
ALLOWED_ARCHIVES: list[str] = ["odis_female_json.zip", "odis_male_json.zip"]
