"""DuckDB SQL stating the expected result of what the load and stream jobs leave in their targets."""

from matchflow.operators.flatten_sql import BALL_BY_BALL_ALL_INNINGS_SQL, BALL_BY_BALL_SQL
from matchflow.plans.stored_sql import STORED_ROWS_SCAN_SQL

# Appending one load of the landing folder to a table holding the stored rows.
LANDING_TO_TABLE_SQL = f"{STORED_ROWS_SCAN_SQL} UNION ALL {BALL_BY_BALL_SQL}"

# Replacing the table, or exporting the ball table to a new Parquet folder.
RELOAD_REPLACE_SQL = BALL_BY_BALL_SQL
CLEAN_ZONE_EXPORT_SQL = BALL_BY_BALL_SQL

ARCHIVE_SCAN_SQL = r"""
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, modified_at, length FROM archives
WHERE regexp_extract(path, '([^/]*)$', 1) IN ('odis_female_json.zip', 'odis_male_json.zip')
"""

STREAM_DEDUPE_FILES_SQL = "SELECT DISTINCT path, archive, landed_at, size, content FROM match_files"

STREAM_TEAM_RUNS_SQL = f"""
SELECT batting_team, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs, count(DISTINCT match_id) AS matches
FROM ({BALL_BY_BALL_ALL_INNINGS_SQL}) WHERE batting_team IS NOT NULL GROUP BY batting_team
"""
