"""DuckDB SQL stating the expected result of the wicket and extras reports, over the raw tables."""

from matchflow.operators.flatten_sql import DELIVERIES_ALL_INNINGS_SQL

# Real deliveries of every innings of valid current files, with each delivery's JSON.
_DELIVERIES = f"SELECT * FROM ({DELIVERIES_ALL_INNINGS_SQL}) WHERE ball IS NOT NULL"

BOWLER_WICKETS_SQL = f"""
SELECT bowler, kind, count(*) AS wickets FROM (
  SELECT bowler, json_extract_string(w, '$.kind') AS kind
  FROM (SELECT bowler, unnest(json_extract(delivery_json, '$.wickets[*]')) AS w FROM ({_DELIVERIES})
        WHERE bowler IS NOT NULL)
)
WHERE kind IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')
GROUP BY bowler, kind
"""

EXTRAS_BY_KIND_SQL = f"""
SELECT match_id, innings, batting_team, kind,
       CAST(coalesce(sum(CAST(json_extract(delivery_json, '$.extras."' || kind || '"') AS INTEGER)), 0) AS BIGINT)
         AS runs,
       count(*) AS deliveries
FROM (SELECT match_id, innings, batting_team, delivery_json,
             unnest(json_keys(json_extract(delivery_json, '$.extras'))) AS kind
      FROM ({_DELIVERIES}))
GROUP BY match_id, innings, batting_team, kind
"""

BOWLER_ECONOMY_SQL = f"""
SELECT bowler, legal_deliveries, runs_charged,
       CASE WHEN legal_deliveries > 0 THEN 6.0 * runs_charged / legal_deliveries END AS economy
FROM (
  SELECT bowler,
         count(*) FILTER (WHERE json_extract_string(delivery_json, '$.extras.wides') IS NULL
                            AND json_extract_string(delivery_json, '$.extras.noballs') IS NULL) AS legal_deliveries,
         CAST(sum(coalesce(total_runs, 0)
                  - coalesce(CAST(json_extract(delivery_json, '$.extras.byes') AS INTEGER), 0)
                  - coalesce(CAST(json_extract(delivery_json, '$.extras.legbyes') AS INTEGER), 0)) AS BIGINT)
           AS runs_charged
  FROM ({_DELIVERIES}) WHERE bowler IS NOT NULL GROUP BY bowler
)
"""

PARTNERSHIPS_SQL = f"""
WITH d AS (
  SELECT match_id, innings, batting_team, overs, ball, batter, non_striker, total_runs,
         coalesce(len(list_filter(json_extract(delivery_json, '$.wickets[*]'),
           lambda w: coalesce(json_extract_string(w, '$.kind') NOT IN ('retired hurt', 'retired not out'), true))), 0) AS fell
  FROM ({_DELIVERIES})
),
n AS (
  SELECT *, coalesce(sum(fell) OVER (PARTITION BY match_id, innings ORDER BY overs, ball
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS partnership
  FROM d
)
SELECT match_id, innings, batting_team, CAST(partnership AS INTEGER) AS partnership,
       CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs, count(*) AS deliveries,
       list_sort(list_distinct(flatten(list([batter, non_striker])))) AS batters,
       sum(fell) > 0 AS ended_by_wicket
FROM n GROUP BY match_id, innings, batting_team, partnership
"""

INNINGS_RUN_RATE_SQL = f"""
WITH i AS (
  SELECT match_id, innings, batting_team, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs,
         count(*) FILTER (WHERE json_extract_string(delivery_json, '$.extras.wides') IS NULL
                            AND json_extract_string(delivery_json, '$.extras.noballs') IS NULL) AS legal_deliveries
  FROM ({_DELIVERIES}) GROUP BY match_id, innings, batting_team
)
SELECT match_id, innings, batting_team, runs, legal_deliveries,
       CASE WHEN legal_deliveries > 0 THEN 6.0 * runs / legal_deliveries END AS run_rate,
       CASE WHEN innings = 1 THEN max(CASE WHEN innings = 0 THEN runs END) OVER (PARTITION BY match_id) + 1 END
         AS target
FROM i
"""
