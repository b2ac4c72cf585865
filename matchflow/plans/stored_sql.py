"""DuckDB SQL stating the expected result of the stored ball table queries, over the `ball_rows` view."""

_STORED = (
    "overs, FIRST_TEAM, SECOND_TEAM, EVENT_NAME, MATCH_DATE, MATCH_CITY, MATCH_NUMBER, GENDER, WINNER_TEAM, "
    "WINNED_BY, BATTER, BOWLER, NON_STRIKER, BATTER_SCORED_RUNS_PER_BALL, TOTAL_RUNS_PER_BALL, EXTRAS_EARNED_PER_BALL"
)

STORED_ROWS_SCAN_SQL = f"SELECT {_STORED} FROM ball_rows"

NOT_WON_BY_RUNS_SQL = f"SELECT {_STORED} FROM ball_rows WHERE NOT (WINNED_BY ILIKE '%runs%')"

ROW_COUNT_SQL = "SELECT count(*) AS n FROM ball_rows"

STORED_DUPLICATES_SQL = f"SELECT {_STORED}, count(*) AS copies FROM ball_rows GROUP BY ALL HAVING count(*) >= 2"

_INT = "CASE WHEN regexp_matches({c}, '^-?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END"

STORED_ROWS_BY_TEAM_SQL = (
    "SELECT FIRST_TEAM, count(*) AS rows, CAST(coalesce(sum("
    + _INT.format(c="TOTAL_RUNS_PER_BALL")
    + "), 0) AS BIGINT) AS runs FROM ball_rows GROUP BY FIRST_TEAM"
)

STORED_BATTER_RUNS_SQL = (
    "SELECT BATTER, count(*) AS balls, CAST(coalesce(sum("
    + _INT.format(c="BATTER_SCORED_RUNS_PER_BALL")
    + "), 0) AS BIGINT) AS runs FROM ball_rows WHERE BATTER IS NOT NULL GROUP BY BATTER"
)

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS sql_nulls, "
    f"count(*) FILTER (WHERE CAST({c} AS VARCHAR) = 'NULL') AS null_texts FROM ball_rows"
    for c in _STORED.split(", ")
)
