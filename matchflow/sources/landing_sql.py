"""DuckDB SQL stating the expected result of the landing folder and load log queries."""

from matchflow.operators.flatten_sql import CURRENT_FILES_SQL

LANDING_SCAN_SQL = f"SELECT path, match_id, landed_at, size FROM ({CURRENT_FILES_SQL})"

LATEST_FILE_VERSIONS_SQL = """
SELECT path, count(*) AS rows, count(DISTINCT landed_at) AS versions, min(landed_at) AS first_landed_at,
       max(landed_at) AS latest_landed_at, arg_max(size, landed_at) AS latest_size
FROM match_files GROUP BY path
"""

LANDING_VOLUME_SQL = """
WITH landings AS (
  SELECT path, landed_at, count(*) AS copies, sum(size) AS bytes FROM match_files GROUP BY path, landed_at
), firsts AS (SELECT path, min(landed_at) AS first_landed_at FROM landings GROUP BY path)
SELECT CAST(to_timestamp(floor(epoch_us(landed_at) / 86400000000) * 86400) AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT path) AS paths,
       CAST(sum(copies - 1) AS BIGINT) AS repeat_rows,
       CAST(sum(CASE WHEN landed_at > first_landed_at THEN copies ELSE 0 END) AS BIGINT) AS revisions
FROM landings JOIN firsts USING (path) GROUP BY day
"""

SKIP_LOADED_SQL = f"""
SELECT path, match_id, landed_at FROM ({CURRENT_FILES_SQL}) cur
WHERE NOT EXISTS (SELECT 1 FROM load_log l WHERE l.path = cur.path)
"""

LOAD_AUDIT_SQL = f"""
WITH cur AS (SELECT path, landed_at FROM ({CURRENT_FILES_SQL})),
logs AS (SELECT path, count(*) AS loads, max(loaded_at) AS last_loaded_at FROM load_log GROUP BY path)
SELECT coalesce(cur.path, logs.path) AS path, cur.path IS NOT NULL AS in_landing,
       coalesce(logs.loads, 0) AS loads, logs.last_loaded_at,
       coalesce(cur.landed_at > logs.last_loaded_at, false) AS changed_since_load
FROM cur FULL OUTER JOIN logs ON cur.path = logs.path
"""
