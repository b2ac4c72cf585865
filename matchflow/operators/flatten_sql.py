"""DuckDB SQL stating the expected result of validation, headers and the ball tables, over the raw tables.

These restate the rules of `validate`, `flatten` and `documents` with DuckDB's JSON functions
instead of Spark's parser, so a test can compare the two implementations row for row. The input
views are named after the tables (`match_files`).
"""

from __future__ import annotations


def _kind(path: str) -> str:
    return f"coalesce(json_type(c, '{path}'), 'NULL')"


def _present(path: str) -> str:
    return f"({_kind(path)} <> 'NULL')"


def _not(kinds: str, path: str) -> str:
    return f"({_kind(path)} NOT IN ({kinds}))"


def _any_not(kinds: str, wildcard: str) -> str:
    return f"(len(list_filter(json_extract(c, '{wildcard}'), lambda x: json_type(x) NOT IN ({kinds}))) > 0)"


def _int_out_of_range(wildcard: str) -> str:
    return (
        f"(len(list_filter(json_extract(c, '{wildcard}'), lambda x: json_type(x) IN ('UBIGINT', 'BIGINT') "
        f"AND abs(CAST(CAST(x AS VARCHAR) AS HUGEINT)) > 2147483647)) > 0)"
    )


_OBJ, _ARR, _INT = "'OBJECT', 'NULL'", "'ARRAY', 'NULL'", "'UBIGINT', 'BIGINT', 'NULL'"

# A document with a wrong JSON type at any path the loader reads as an object, array or integer.
_WRONG_TYPE = " OR ".join(
    [
        _not(_OBJ, "$.info"), _not(_OBJ, "$.info.event"), _not(_OBJ, "$.info.outcome"),
        _not(_OBJ, "$.info.outcome.by"),
        _not(_ARR, "$.info.dates"), _not(_ARR, "$.info.teams"), _not(_ARR, "$.innings"),
        _not(_INT, "$.info.outcome.by.runs"), _not(_INT, "$.info.outcome.by.wickets"),
        _int_out_of_range("$.info.outcome.by.*"),
        _any_not(_OBJ, "$.innings[*]"),
        _any_not(_ARR, "$.innings[*].overs"),
        _any_not(_OBJ, "$.innings[*].overs[*]"),
        _any_not(_ARR, "$.innings[*].overs[*].deliveries"),
        _any_not(_OBJ, "$.innings[*].overs[*].deliveries[*]"),
        _any_not(_OBJ, "$.innings[*].overs[*].deliveries[*].runs"),
        _any_not(_INT, "$.innings[*].overs[*].deliveries[*].runs.batter"),
        _any_not(_INT, "$.innings[*].overs[*].deliveries[*].runs.extras"),
        _any_not(_INT, "$.innings[*].overs[*].deliveries[*].runs.total"),
        _int_out_of_range("$.innings[*].overs[*].deliveries[*].runs.*"),
    ]
)

_FIRST_OVERS_LACK_DELIVERIES = (
    "(len(list_filter(range(CAST(coalesce(json_array_length(c, '$.innings[0].overs'), 0) AS BIGINT)), "
    "lambda i: coalesce(json_type(c, '$.innings[0].overs[' || i || '].deliveries'), 'NULL') = 'NULL')) > 0)"
)

CURRENT_FILES_SQL = r"""
SELECT path, regexp_extract(path, '^landing/([^/]+)\.json$', 1) AS match_id, archive, landed_at, size,
       content AS c
FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) AS version_rank
  FROM match_files WHERE regexp_matches(path, '^landing/[^/]+\.json$')
) WHERE version_rank = 1
"""

REASON_SQL = f"""
CASE
  WHEN c IS NULL OR NOT json_valid(c) OR json_type(c) <> 'OBJECT' OR {_WRONG_TYPE} THEN 'malformed_json'
  WHEN NOT {_present('$.meta')} THEN 'missing_meta'
  WHEN NOT {_present('$.info')} THEN 'missing_info'
  WHEN coalesce(json_array_length(c, '$.info.dates'), 0) = 0 THEN 'missing_date'
  WHEN {_present('$.info.event')} AND NOT {_present('$.info.event.name')} THEN 'missing_event_name'
  WHEN NOT {_present('$.info.gender')} THEN 'missing_gender'
  WHEN NOT {_present('$.info.outcome')}
       OR (NOT {_present('$.info.outcome.winner')} AND NOT {_present('$.info.outcome.result')})
    THEN 'missing_outcome'
  WHEN {_present('$.info.outcome.winner')}
       AND NOT {_present('$.info.outcome.by.runs')} AND NOT {_present('$.info.outcome.by.wickets')}
    THEN 'missing_margin'
  WHEN coalesce(json_array_length(c, '$.info.teams'), 0) < 2 THEN 'missing_teams'
  WHEN coalesce(json_array_length(c, '$.innings'), 0) = 0
       OR coalesce(json_array_length(c, '$.innings[0].overs'), 0) = 0 THEN 'missing_overs'
  WHEN {_FIRST_OVERS_LACK_DELIVERIES} THEN 'missing_deliveries'
END
"""

VALIDATE_DOCUMENTS_SQL = f"""
SELECT path, match_id, reason IS NULL AS valid, reason
FROM (SELECT *, {REASON_SQL} AS reason FROM ({CURRENT_FILES_SQL}))
"""

REJECT_SUMMARY_SQL = f"""
SELECT reason, count(*) AS files FROM ({VALIDATE_DOCUMENTS_SQL}) WHERE reason IS NOT NULL GROUP BY reason
"""

_WICKETS = "CAST(json_extract(c, '$.info.outcome.by.wickets') AS INTEGER)"
_RUNS = "CAST(json_extract(c, '$.info.outcome.by.runs') AS INTEGER)"
_HAS_WINNER = _present("$.info.outcome.winner")

# Valid current files with their header fields, typed and as written.
VALID_MATCHES_SQL = f"""
SELECT match_id, path, archive, landed_at, c,
       json_extract_string(c, '$.info.dates[0]') AS match_date_text,
       CASE WHEN regexp_matches(json_extract_string(c, '$.info.dates[0]'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
            THEN TRY_CAST(json_extract_string(c, '$.info.dates[0]') AS DATE) END AS match_date,
       json_extract_string(c, '$.info.city') AS match_city,
       json_extract_string(c, '$.info.event.name') AS event_name,
       json_extract_string(c, '$.info.event.match_number') AS match_number_text,
       CASE WHEN regexp_matches(json_extract_string(c, '$.info.event.match_number'), '^-?[0-9]+$')
            THEN TRY_CAST(json_extract_string(c, '$.info.event.match_number') AS INTEGER) END AS match_number,
       json_extract_string(c, '$.info.gender') AS gender,
       json_extract_string(c, '$.info.teams[0]') AS team_1,
       json_extract_string(c, '$.info.teams[1]') AS team_2,
       coalesce(json_extract_string(c, '$.info.outcome.winner'), json_extract_string(c, '$.info.outcome.result'))
         AS winner_team,
       CASE WHEN {_HAS_WINNER} THEN {_WICKETS} END AS margin_wickets,
       CASE WHEN {_HAS_WINNER} AND {_WICKETS} IS NULL THEN {_RUNS} END AS margin_runs,
       CASE WHEN {_HAS_WINNER} THEN coalesce({_WICKETS} || ' wickets', {_RUNS} || ' runs') END AS winned_by
FROM (SELECT *, {REASON_SQL} AS reason FROM ({CURRENT_FILES_SQL}))
WHERE reason IS NULL
"""

MATCH_HEADER_SQL = f"""
SELECT match_id, match_date, match_city, event_name, match_number, gender, team_1, team_2, winner_team,
       winned_by, margin_runs, margin_wickets
FROM ({VALID_MATCHES_SQL})
"""


def _deliveries_sql(all_innings: bool) -> str:
    innings = (
        "unnest(range(CAST(coalesce(json_array_length(c, '$.innings'), 0) AS BIGINT)))" if all_innings else "0"
    )
    return f"""
WITH m AS ({VALID_MATCHES_SQL}),
inn AS (
  SELECT m.*, CAST({innings} AS INTEGER) AS innings FROM m
),
ovr AS (
  SELECT inn.*, json_extract_string(c, '$.innings[' || innings || '].team') AS batting_team,
         CAST(unnest(range(CAST(coalesce(json_array_length(c, '$.innings[' || innings || '].overs'), 0) AS BIGINT))) AS INTEGER)
           AS overs
  FROM inn
),
balls AS (
  SELECT ovr.*, json_extract(c, '$.innings[' || innings || '].overs[' || overs || ']') AS over_json,
         CAST(unnest(CASE WHEN coalesce(json_array_length(
                json_extract(c, '$.innings[' || innings || '].overs[' || overs || ']'), '$.deliveries'), 0) = 0
              THEN [NULL]::BIGINT[]
              ELSE range(CAST(json_array_length(
                json_extract(c, '$.innings[' || innings || '].overs[' || overs || ']'), '$.deliveries') AS BIGINT)) END)
              AS INTEGER) AS ball
  FROM ovr
)
SELECT match_id, innings, overs, ball, team_1 AS first_team, team_2 AS second_team, event_name, match_date,
       match_city, match_number, gender, winner_team, winned_by,
       json_extract_string(over_json, '$.deliveries[' || ball || '].batter') AS batter,
       json_extract_string(over_json, '$.deliveries[' || ball || '].bowler') AS bowler,
       json_extract_string(over_json, '$.deliveries[' || ball || '].non_striker') AS non_striker,
       CAST(json_extract(over_json, '$.deliveries[' || ball || '].runs.batter') AS INTEGER) AS batter_runs,
       CAST(json_extract(over_json, '$.deliveries[' || ball || '].runs.total') AS INTEGER) AS total_runs,
       CAST(json_extract(over_json, '$.deliveries[' || ball || '].runs.extras') AS INTEGER) AS extras,
       batting_team, match_date_text, match_number_text,
       json_extract(over_json, '$.deliveries[' || ball || ']') AS delivery_json
FROM balls
"""


DELIVERIES_FIRST_INNINGS_SQL = _deliveries_sql(all_innings=False)
DELIVERIES_ALL_INNINGS_SQL = _deliveries_sql(all_innings=True)

BALL_BY_BALL_TYPED_SQL = f"""
SELECT match_id, innings, overs, ball, first_team, second_team, event_name, match_date, match_city,
       match_number, gender, winner_team, winned_by, batter, bowler, non_striker, batter_runs, total_runs, extras
FROM ({DELIVERIES_FIRST_INNINGS_SQL})
"""

BALL_BY_BALL_ALL_INNINGS_SQL = f"""
SELECT match_id, innings, overs, ball, first_team, second_team, event_name, match_date, match_city,
       match_number, gender, winner_team, winned_by, batter, bowler, non_striker, batter_runs, total_runs, extras,
       batting_team
FROM ({DELIVERIES_ALL_INNINGS_SQL})
"""

BALL_BY_BALL_SQL = f"""
SELECT CAST(overs AS BIGINT) AS overs, first_team AS FIRST_TEAM, second_team AS SECOND_TEAM,
       coalesce(event_name, 'NULL') AS EVENT_NAME, match_date_text AS MATCH_DATE,
       coalesce(match_city, 'NULL') AS MATCH_CITY, coalesce(match_number_text, 'NULL') AS MATCH_NUMBER,
       gender AS GENDER, winner_team AS WINNER_TEAM, coalesce(winned_by, 'NULL') AS WINNED_BY,
       batter AS BATTER, bowler AS BOWLER, non_striker AS NON_STRIKER,
       CAST(batter_runs AS VARCHAR) AS BATTER_SCORED_RUNS_PER_BALL,
       CAST(total_runs AS VARCHAR) AS TOTAL_RUNS_PER_BALL,
       CAST(extras AS VARCHAR) AS EXTRAS_EARNED_PER_BALL
FROM ({DELIVERIES_FIRST_INNINGS_SQL})
"""
