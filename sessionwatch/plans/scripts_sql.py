"""Reference SQL (DuckDB dialect) stating what the script-corpus jobs return."""

# Every script line with its tokens and classification.
CLASSIFIED_CTE = r"""
WITH b AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g') AS s
  FROM scripts),
t AS (SELECT path, line_no, CASE WHEN s = '' THEN [] ELSE regexp_split_to_array(s, '[ \t]+') END AS tok FROM b),
n AS (
  SELECT path, line_no, tok, tok[1] AS verb,
         CASE WHEN regexp_full_match(tok[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(tok[2] AS DOUBLE)) THEN TRY_CAST(tok[2] AS DOUBLE) END AS a1,
         CASE WHEN regexp_full_match(tok[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(tok[3] AS DOUBLE)) THEN TRY_CAST(tok[3] AS DOUBLE) END AS a2
  FROM t),
c AS (
  SELECT path, line_no, CASE WHEN len(tok) = 0 THEN NULL ELSE verb END AS verb,
         CASE WHEN verb = 'move' AND a1 IS NOT NULL AND a2 IS NOT NULL THEN a1 END AS distance,
         CASE WHEN verb = 'move' AND a1 IS NOT NULL AND a2 IS NOT NULL THEN a2 END AS direction,
         CASE WHEN verb = 'load' THEN tok[2] END AS target,
         CASE WHEN len(tok) = 0 THEN 'blank'
              WHEN verb = 'move' THEN CASE WHEN a1 IS NOT NULL AND a2 IS NOT NULL THEN 'ok' ELSE 'invalid' END
              WHEN verb = 'load' THEN CASE WHEN tok[2] IS NOT NULL THEN 'ok' ELSE 'invalid' END
              WHEN verb IN ('current', 'q') THEN 'ok'
              ELSE 'ignored' END AS status,
         regexp_extract(path, '([^/]*)/[^/]*$', 1) AS class
  FROM n)
"""

CLASSIFY_SCRIPT_COMMANDS_SQL = CLASSIFIED_CTE + """
SELECT path, line_no, verb, distance, direction, target, status FROM c
"""

SCRIPT_CLASS_INVENTORY_SQL = CLASSIFIED_CTE + """
SELECT class, count(DISTINCT path) AS scripts, count(*) AS lines,
       count(*) FILTER (WHERE verb = 'move' AND status = 'ok') AS ok_moves,
       count(*) FILTER (WHERE status = 'invalid') AS invalid,
       count(*) FILTER (WHERE status = 'ignored') AS ignored,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE verb = 'load' AND status = 'ok') AS loads,
       count(*) FILTER (WHERE verb = 'current' AND status = 'ok') AS currents,
       count(*) FILTER (WHERE verb = 'q' AND status = 'ok') AS quits
FROM c GROUP BY class
"""

REQUESTED_MOVE_STATS_SQL = CLASSIFIED_CTE + """
SELECT class, count(*) AS moves, count(*) FILTER (WHERE distance < 0) AS negative,
       count(*) FILTER (WHERE distance = 0) AS zero, count(*) FILTER (WHERE distance > 100) AS beyond_arena,
       min(distance) AS min_distance, quantile_cont(distance, 0.5) AS median_distance,
       max(distance) AS max_distance
FROM c WHERE verb = 'move' AND status = 'ok' GROUP BY class
"""
