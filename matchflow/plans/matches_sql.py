"""DuckDB SQL stating the expected result of the match-level analytics, over the raw tables."""

from __future__ import annotations

from matchflow.operators.flatten_sql import BALL_BY_BALL_ALL_INNINGS_SQL, MATCH_HEADER_SQL, VALID_MATCHES_SQL

_HEADER = f"({MATCH_HEADER_SQL})"

VENUE_SUMMARY_SQL = f"""
SELECT h.match_city, count(*) AS matches, avg(coalesce(f.runs, 0)) AS first_innings_avg
FROM {_HEADER} h LEFT JOIN (
  SELECT match_id, sum(total_runs) AS runs FROM ({BALL_BY_BALL_ALL_INNINGS_SQL}) WHERE innings = 0 GROUP BY match_id
) f USING (match_id)
GROUP BY h.match_city
"""

EVENT_SUMMARY_SQL = f"""
SELECT event_name, count(*) AS matches, min(match_date) AS first_date, max(match_date) AS last_date,
       (SELECT count(DISTINCT t) FROM (SELECT unnest([h2.team_1, h2.team_2]) AS t FROM {_HEADER} h2
        WHERE h2.event_name IS NOT DISTINCT FROM h.event_name)) AS teams
FROM {_HEADER} h GROUP BY event_name
"""

TEAM_RESULTS_SQL = f"""
WITH sides AS (
  SELECT DISTINCT match_id, winner_team, winned_by, s.team, s.opponent FROM (
    SELECT match_id, winner_team, winned_by,
           unnest([{{'team': team_1, 'opponent': team_2}}, {{'team': team_2, 'opponent': team_1}}]) AS s
    FROM {_HEADER})
)
SELECT team, count(*) AS played,
       count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = team) AS won,
       count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = opponent AND winner_team <> team) AS lost,
       count(*) - count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = team)
         - count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = opponent AND winner_team <> team) AS other
FROM sides WHERE team IS NOT NULL GROUP BY team
"""

HEAD_TO_HEAD_SQL = f"""
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = team_a) AS a_wins,
       count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = team_b) AS b_wins,
       count(*) - count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = team_a)
         - count(*) FILTER (WHERE winned_by IS NOT NULL AND winner_team = team_b) AS others
FROM (SELECT *, least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b FROM {_HEADER}
      WHERE team_1 <> team_2)
GROUP BY team_a, team_b
"""

MARGIN_SUMMARY_SQL = f"""
SELECT gender, unit, count(*) AS matches, min(margin) AS min_margin, max(margin) AS max_margin,
       avg(margin) AS avg_margin
FROM (SELECT gender,
             CASE WHEN margin_wickets IS NOT NULL THEN 'wickets' WHEN margin_runs IS NOT NULL THEN 'runs' END AS unit,
             coalesce(margin_wickets, margin_runs) AS margin
      FROM {_HEADER})
GROUP BY gender, unit
"""

MATCHES_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', match_date) AS DATE) AS month, gender, count(*) AS matches
FROM {_HEADER} GROUP BY ALL
"""

LATE_LANDINGS_SQL = f"""
SELECT match_id, match_date, landed_at, days_late FROM (
  SELECT match_id, match_date, landed_at,
         CAST(floor((epoch_us(landed_at) - CAST(date_diff('day', DATE '1970-01-01', match_date) AS BIGINT)
                     * 86400000000) / 86400000000) AS INTEGER) AS days_late
  FROM ({VALID_MATCHES_SQL}) WHERE match_date IS NOT NULL)
WHERE days_late > 14
"""

GENDER_MISMATCH_SQL = f"""
SELECT match_id, archive, archive_gender, gender FROM (
  SELECT match_id, archive, gender,
         CASE WHEN contains(archive, '_female_') THEN 'female' WHEN contains(archive, '_male_') THEN 'male' END
           AS archive_gender
  FROM ({VALID_MATCHES_SQL}) WHERE archive IS NOT NULL)
WHERE archive_gender IS NOT NULL AND archive_gender IS DISTINCT FROM gender
"""

WINNER_NOT_IN_TEAMS_SQL = f"""
SELECT match_id, winner_team, team_1, team_2,
       coalesce(lower(winner_team) = lower(team_1) OR lower(winner_team) = lower(team_2), false) AS same_ignoring_case
FROM {_HEADER}
WHERE winned_by IS NOT NULL AND NOT coalesce(winner_team = team_1, false) AND NOT coalesce(winner_team = team_2, false)
"""

MULTI_DAY_MATCHES_SQL = f"""
SELECT match_id, days, first_date, earliest_date, coalesce(first_date > earliest_date, false) AS out_of_order FROM (
  SELECT match_id, CAST(json_array_length(c, '$.info.dates') AS INTEGER) AS days,
         CASE WHEN regexp_matches(json_extract_string(c, '$.info.dates[0]'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST(json_extract_string(c, '$.info.dates[0]') AS DATE) END AS first_date,
         CASE WHEN regexp_matches(list_min(json_extract_string(c, '$.info.dates[*]')), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
              THEN TRY_CAST(list_min(json_extract_string(c, '$.info.dates[*]')) AS DATE) END AS earliest_date
  FROM ({VALID_MATCHES_SQL}) WHERE json_array_length(c, '$.info.dates') >= 2)
"""

TEAM_GROUPS_SQL = f"""
WITH RECURSIVE h AS ({MATCH_HEADER_SQL}),
nodes AS (
  SELECT team_1 AS team FROM h WHERE team_1 IS NOT NULL
  UNION SELECT team_2 FROM h WHERE team_2 IS NOT NULL
),
edges AS (
  SELECT team_1 AS src, team_2 AS dst FROM h WHERE team_1 IS NOT NULL AND team_2 IS NOT NULL
  UNION SELECT team_2, team_1 FROM h WHERE team_1 IS NOT NULL AND team_2 IS NOT NULL
),
reach(team, label) AS (
  SELECT team, team FROM nodes
  UNION SELECT e.dst, r.label FROM reach r JOIN edges e ON r.team = e.src
),
groups AS (SELECT team, min(label) AS group_name FROM reach GROUP BY team)
SELECT team, group_name, count(*) OVER (PARTITION BY group_name) AS group_size FROM groups
"""
