"""DuckDB SQL stating the expected result of the delivery-level analytics, over the raw tables."""

from __future__ import annotations

from matchflow.operators.flatten_sql import BALL_BY_BALL_ALL_INNINGS_SQL, BALL_BY_BALL_SQL

_BALLS = f"({BALL_BY_BALL_ALL_INNINGS_SQL})"
_DELIVERED = f"(SELECT * FROM {_BALLS} WHERE ball IS NOT NULL)"

INNINGS_TOTALS_SQL = f"""
SELECT match_id, innings, any_value(batting_team) AS batting_team,
       CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs, CAST(coalesce(sum(extras), 0) AS BIGINT) AS extras,
       count(ball) AS deliveries, count(DISTINCT overs) AS overs
FROM {_BALLS} GROUP BY match_id, innings
"""

BATTER_TOTALS_SQL = f"""
SELECT batter, CAST(coalesce(sum(batter_runs), 0) AS BIGINT) AS runs, count(*) AS balls,
       count(DISTINCT match_id) AS matches, 100.0 * coalesce(sum(batter_runs), 0) / count(*) AS strike_rate
FROM {_DELIVERED} WHERE batter IS NOT NULL GROUP BY batter
"""

BOWLER_TOTALS_SQL = f"""
SELECT bowler, count(*) AS deliveries, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs_conceded,
       CAST(coalesce(sum(extras), 0) AS BIGINT) AS extras, count(*) FILTER (WHERE total_runs = 0) AS dot_balls,
       count(DISTINCT match_id) AS matches, (count(*) FILTER (WHERE total_runs = 0)) / count(*) AS dot_share
FROM {_DELIVERED} WHERE bowler IS NOT NULL GROUP BY bowler
"""

TOP_BATTERS_SQL = f"""
SELECT gender, batter, runs, CAST(rank AS INTEGER) AS rank FROM (
  SELECT gender, batter, runs, rank() OVER (PARTITION BY gender ORDER BY runs DESC) AS rank FROM (
    SELECT gender, batter, CAST(coalesce(sum(batter_runs), 0) AS BIGINT) AS runs
    FROM {_DELIVERED} WHERE batter IS NOT NULL AND gender IS NOT NULL GROUP BY gender, batter))
WHERE rank <= 10
"""

BATTING_PAIRS_SQL = f"""
SELECT player_a, player_b, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs, count(*) AS deliveries,
       count(DISTINCT match_id) AS matches
FROM (SELECT *, CASE WHEN batter < non_striker THEN batter ELSE non_striker END AS player_a,
             CASE WHEN batter < non_striker THEN non_striker ELSE batter END AS player_b
      FROM {_DELIVERED} WHERE batter IS NOT NULL AND non_striker IS NOT NULL AND batter <> non_striker)
GROUP BY player_a, player_b
"""

OVER_RUN_PROFILE_SQL = f"""
SELECT innings, overs, count(DISTINCT match_id) AS instances, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs,
       coalesce(sum(total_runs), 0) / count(DISTINCT match_id) AS avg_runs
FROM {_BALLS} GROUP BY innings, overs
"""

CUMULATIVE_SCORE_SQL = f"""
SELECT match_id, innings, overs, ball, total_runs,
       CAST(sum(coalesce(total_runs, 0)) OVER w AS BIGINT) AS cumulative_runs, count(*) OVER w AS deliveries_so_far
FROM {_DELIVERED}
WINDOW w AS (PARTITION BY match_id, innings ORDER BY overs, ball ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_STORED = (
    "overs, FIRST_TEAM, SECOND_TEAM, EVENT_NAME, MATCH_DATE, MATCH_CITY, MATCH_NUMBER, GENDER, WINNER_TEAM, "
    "WINNED_BY, BATTER, BOWLER, NON_STRIKER, BATTER_SCORED_RUNS_PER_BALL, TOTAL_RUNS_PER_BALL, EXTRAS_EARNED_PER_BALL"
)

IDENTICAL_DELIVERY_ROWS_SQL = f"""
SELECT {_STORED}, count(*) AS copies FROM ({BALL_BY_BALL_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

PLAYER_TEAM_ROSTER_SQL = f"""
SELECT batting_team, batter, count(DISTINCT match_id) AS matches, min(match_date) AS first_date,
       max(match_date) AS last_date
FROM {_DELIVERED} WHERE batter IS NOT NULL AND batting_team IS NOT NULL GROUP BY batting_team, batter
"""

RUNS_MISMATCH_SQL = f"""
SELECT match_id, innings, overs, ball, batter_runs, extras, total_runs, total_runs - batter_runs - extras AS difference
FROM {_BALLS}
WHERE batter_runs IS NOT NULL AND extras IS NOT NULL AND total_runs IS NOT NULL AND total_runs <> batter_runs + extras
"""

EMPTY_OVERS_SQL = f"""
SELECT match_id, innings, overs, batting_team FROM {_BALLS} WHERE ball IS NULL
"""

APPROX_DISTINCT_PLAYERS_EXACT_SQL = f"""
SELECT gender, CAST(count(DISTINCT name) AS DOUBLE) AS players FROM (
  SELECT gender, unnest([batter, bowler, non_striker]) AS name FROM {_BALLS})
WHERE name IS NOT NULL AND gender IS NOT NULL GROUP BY gender
"""

NAME_VARIANTS_SQL = f"""
WITH b AS ({BALL_BY_BALL_ALL_INNINGS_SQL}),
names AS (
  SELECT batter AS name FROM b WHERE batter IS NOT NULL
  UNION ALL SELECT bowler FROM b WHERE bowler IS NOT NULL
  UNION ALL SELECT non_striker FROM b WHERE non_striker IS NOT NULL
),
forms AS (SELECT name, count(*) AS uses, lower(nfc_normalize(trim(name))) AS canonical FROM names GROUP BY name)
SELECT canonical, name AS written, uses FROM forms
WHERE canonical IN (SELECT canonical FROM forms GROUP BY canonical HAVING count(*) >= 2)
"""
