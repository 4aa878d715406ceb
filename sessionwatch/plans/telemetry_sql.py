"""Reference SQL (DuckDB dialect) stating what the telemetry audits return."""

from sessionwatch.plans.features_sql import EXTRACT_FEATURES_POINT2_SQL
from sessionwatch.plans.evaluation_sql import LABELS_CTE

# One row per event (replayed copies share seq), with the point number.
EVENTS_CTE = """
WITH e AS (
  SELECT *, CASE current_function WHEN 'move_robot()BEFORE_SERVICE_CALL' THEN 1
                                  WHEN 'move_robot()AFTER_SERVICE_CALL' THEN 2
                                  WHEN 'handle_request()RECEIVED_MOVE' THEN 3 END AS point
  FROM telemetry QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts) = 1)
"""

DEDUP_TELEMETRY_SQL = """
SELECT log_file, count(*) AS rows, count(DISTINCT seq) AS events, count(*) - count(DISTINCT seq) AS replayed,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM telemetry GROUP BY log_file
"""

OUTCOME_COUNTS_SQL = EVENTS_CTE + """
SELECT point, outcome, CASE outcome WHEN 'success' THEN 0 WHEN 'obstructed' THEN 1 END AS obstructed_code,
       count(*) AS events, sum(count(*)) OVER (PARTITION BY point)::BIGINT AS point_events
FROM e GROUP BY point, outcome
"""

MOVE_OUTCOME_AUDIT_SQL = EVENTS_CTE + """,
x AS (SELECT seq, sessionID, current_id, distance, distance_moved, outcome,
             CASE WHEN isfinite(distance) AND isfinite(distance_moved)
                  THEN CASE WHEN distance_moved < distance THEN 'obstructed' ELSE 'success' END END AS expected
      FROM e WHERE point = 2)
SELECT * FROM x WHERE outcome IS DISTINCT FROM expected
"""

BOUNDARY_VIOLATIONS_SQL = EVENTS_CTE + """,
p AS (SELECT sessionID, x, y, x IS NOT NULL AND y IS NOT NULL AS known FROM e WHERE point = 2)
SELECT sessionID, count(*) AS events,
       count(*) FILTER (WHERE known AND NOT (x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100)) AS outside,
       max(CASE WHEN known THEN greatest(0.0, -x, x - 100, -y, y - 100) END) AS max_excess
FROM p GROUP BY sessionID
HAVING count(*) FILTER (WHERE known AND NOT (x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100)) > 0
"""

SESSION_TIMELINE_SQL = EVENTS_CTE + """,
t AS (SELECT sessionID, point,
             CASE WHEN regexp_full_match(timestamp, '[0-9]{8}-[0-9]{6}')
                  THEN try_strptime(timestamp, '%Y%m%d-%H%M%S') END AS ts FROM e),
s AS (SELECT sessionID, min(ts) AS first_event, max(ts) AS last_event,
             count(*) FILTER (WHERE point = 1) AS point1_events,
             count(*) FILTER (WHERE point = 2) AS point2_events,
             count(*) FILTER (WHERE point = 3) AS point3_events
      FROM t GROUP BY sessionID),
s2 AS (SELECT *, CASE WHEN regexp_full_match(sessionID, 'CLI-[0-9]{8}-[0-9]{6}')
                      THEN try_strptime(substr(sessionID, 5), '%Y%m%d-%H%M%S') END AS session_start FROM s)
SELECT sessionID, session_start, first_event, last_event,
       (epoch(last_event) - epoch(first_event))::BIGINT AS duration_s,
       (epoch(first_event) - epoch(session_start))::BIGINT AS start_lag_s,
       point1_events, point2_events, point3_events
FROM s2
"""

MOVE_POINT_COMPLETENESS_SQL = EVENTS_CTE + """,
c AS (SELECT sessionID, current_id,
             count(*) FILTER (WHERE point = 1) AS point1_rows,
             count(*) FILTER (WHERE point = 2) AS point2_rows,
             count(*) FILTER (WHERE point = 3) AS point3_rows
      FROM e GROUP BY sessionID, current_id)
SELECT *, list_filter([CASE WHEN point1_rows = 0 THEN 1 END, CASE WHEN point2_rows = 0 THEN 2 END,
                       CASE WHEN point3_rows = 0 THEN 3 END], lambda v: v IS NOT NULL) AS missing
FROM c WHERE NOT (point1_rows = 1 AND point2_rows = 1 AND point3_rows = 1)
"""

COMMAND_ID_GAPS_SQL = """
WITH ids AS (SELECT DISTINCT sessionID, current_id FROM telemetry
             WHERE current_function = 'move_robot()AFTER_SERVICE_CALL'),
s AS (SELECT sessionID, count(current_id) AS moves, min(current_id) AS min_id, max(current_id) AS max_id
      FROM ids GROUP BY sessionID)
SELECT sessionID, moves, min_id, max_id, (max_id::BIGINT - min_id + 1 - moves) AS skipped,
       (max_id::BIGINT - min_id + 1 - moves)::DOUBLE / (max_id::BIGINT - min_id + 1) AS skip_share
FROM s
"""

# Client events with their latency in nanoseconds when '<digits>ns' fits a signed 64-bit integer.
LATENCY_CTE = EVENTS_CTE + """,
l AS (SELECT point, log_file, timestamp, response_time,
             CASE WHEN regexp_full_match(response_time, '[0-9]+ns')
                  THEN TRY_CAST(rtrim(response_time, 'ns') AS BIGINT) END AS ns
      FROM e WHERE point IN (1, 2))
"""

LATENCY_PARSE_AUDIT_SQL = LATENCY_CTE + """
SELECT point, log_file, count(*) AS events, count(*) FILTER (WHERE ns IS NULL) AS unparsed,
       min(CASE WHEN ns IS NULL THEN response_time END COLLATE "C") AS example
FROM l GROUP BY point, log_file
"""

LATENCY_PERCENTILES_SQL = LATENCY_CTE + """,
d AS (SELECT point, ns, CASE WHEN regexp_full_match(timestamp, '[0-9]{8}-[0-9]{6}')
                             THEN try_strptime(timestamp, '%Y%m%d-%H%M%S')::DATE END AS day
      FROM l WHERE ns IS NOT NULL)
SELECT point, day, count(*) AS events, quantile_cont(ns::DOUBLE, 0.5) AS p50,
       quantile_cont(ns::DOUBLE, 0.95) AS p95, quantile_cont(ns::DOUBLE, 0.99) AS p99
FROM d WHERE day IS NOT NULL GROUP BY point, day
"""

APPROX_DAILY_SESSIONS_SQL = EVENTS_CTE + """,
d AS (SELECT point, sessionID, CASE WHEN regexp_full_match(timestamp, '[0-9]{8}-[0-9]{6}')
                                    THEN try_strptime(timestamp, '%Y%m%d-%H%M%S')::DATE END AS day FROM e)
SELECT point, day, count(DISTINCT sessionID) AS sessions, count(*) AS events
FROM d WHERE day IS NOT NULL GROUP BY point, day
"""

SESSION_SIZE_DISTRIBUTION_SQL = EVENTS_CTE + """,
s AS (SELECT point, sessionID, count(*) AS n FROM e GROUP BY point, sessionID)
SELECT point, count(*) AS sessions, sum(n)::BIGINT AS events,
       quantile_cont(n::DOUBLE, 0.5) AS median_events, quantile_cont(n::DOUBLE, 0.99) AS p99_events,
       max(n) AS max_events, arg_min(sessionID, (-n, sessionID COLLATE "C")) AS largest_session,
       max(n)::DOUBLE / sum(n) AS largest_share
FROM s GROUP BY point
"""

SIBLING_ESTIMATE_SQL = EVENTS_CTE + """
SELECT seq, point, sessionID, current_id, parent_id,
       current_id::BIGINT - parent_id - 1 AS sibling_estimate,
       (count(*) OVER (PARTITION BY point, sessionID, parent_id) - 1)::BIGINT AS sibling_count,
       (count(*) OVER (PARTITION BY point, sessionID, parent_id) - 1) - (current_id::BIGINT - parent_id - 1) AS gap
FROM e
"""

REGISTER_DELTA_OVERFLOW_AUDIT_SQL = EVENTS_CTE + """,
r AS (SELECT seq, sessionID, point, reg AS register, val,
             lag(val) OVER (PARTITION BY point, sessionID, reg ORDER BY seq) AS prev
      FROM (UNPIVOT (SELECT seq, sessionID, point, instruction_pointer, stack_pointer, frame_pointer,
                            rax, rbx, rcx, rdx, rsi FROM e)
            ON instruction_pointer, stack_pointer, frame_pointer, rax, rbx, rcx, rdx, rsi
            INTO NAME reg VALUE val))
SELECT seq, register, sessionID, point, prev AS previous, val AS current,
       (val::DECIMAL(21,0) - prev::DECIMAL(21,0)) AS delta
FROM r WHERE prev IS NOT NULL
  AND (val::DECIMAL(21,0) - prev::DECIMAL(21,0) > 9223372036854775807
       OR val::DECIMAL(21,0) - prev::DECIMAL(21,0) < -9223372036854775808)
"""

SCENARIO_FEATURE_PROFILE_SQL = LABELS_CTE + """,
f AS (""" + EXTRACT_FEATURES_POINT2_SQL + """),
c AS (SELECT DISTINCT sessionID, scenarioType FROM labels2)
SELECT scenarioType, count(*) AS events, avg(obstructed::DOUBLE) AS obstructed_share,
       avg(distance_error_absolute) AS mean_error_abs,
       avg(CASE WHEN in_boundary = 0 THEN 1.0 ELSE 0.0 END) AS outside_share,
       avg(registers_changed::DOUBLE) AS mean_registers_changed, avg(response_time_log) AS mean_latency_log
FROM f JOIN c ON f.sessionID = c.sessionID GROUP BY scenarioType
"""


def _differ(name: str) -> str:
    """Neither equal (nulls and NaN included) nor finite and within the logs' precision."""
    a, b = f"client_{name}", f"server_{name}"
    return (f"{a} IS DISTINCT FROM {b} AND NOT coalesce(isfinite({a}) AND isfinite({b}) "
            f"AND abs({a} - {b}) <= 0.00001 * greatest(abs({a}), abs({b})), false)")


MATCH_CLIENT_SERVER_MOVES_SQL = EVENTS_CTE + f""",
p AS (SELECT c.seq AS client_seq, s.seq AS server_seq, c.sessionID, c.current_id,
             c.parent_id AS client_parent_id, s.parent_id AS server_parent_id,
             c.distance AS client_distance, s.distance AS server_distance,
             c.direction AS client_direction, s.direction AS server_direction,
             c.x AS client_x, s.x AS server_x, c.y AS client_y, s.y AS server_y
      FROM e c JOIN e s ON c.point = 1 AND s.point = 3 AND c.sessionID = s.sessionID AND c.current_id = s.current_id),
v AS (SELECT *, list_filter([
        CASE WHEN client_parent_id IS DISTINCT FROM server_parent_id THEN 'parent_id' END,
        CASE WHEN {_differ("distance")} THEN 'distance' END,
        CASE WHEN {_differ("direction")} THEN 'direction' END,
        CASE WHEN {_differ("x")} THEN 'x' END,
        CASE WHEN {_differ("y")} THEN 'y' END], lambda n: n IS NOT NULL) AS changed FROM p)
SELECT client_seq, server_seq, sessionID, current_id, changed, client_parent_id, server_parent_id, client_distance,
       server_distance, client_direction, server_direction, client_x, server_x, client_y, server_y
FROM v WHERE len(changed) > 0
"""

CONCURRENT_SESSIONS_SQL = EVENTS_CTE + """,
t AS (SELECT log_file, sessionID, try_strptime(timestamp, '%Y%m%d-%H%M%S') AS second FROM e
      WHERE point = 3 AND regexp_full_match(timestamp, '[0-9]{8}-[0-9]{6}')),
s AS (SELECT log_file, sessionID, min(second) AS low, max(second) AS high FROM t WHERE second IS NOT NULL GROUP BY ALL),
p AS (SELECT a.log_file, a.sessionID AS session_a, b.sessionID AS session_b,
             greatest(a.low, b.low) AS overlap_start, least(a.high, b.high) AS overlap_end
      FROM s a JOIN s b ON a.log_file = b.log_file AND a.sessionID < b.sessionID AND a.low <= b.high AND b.low <= a.high)
SELECT p.*, (SELECT count(*) FROM t WHERE t.log_file = p.log_file AND t.sessionID = session_a
                                      AND second BETWEEN overlap_start AND overlap_end) AS events_a,
       (SELECT count(*) FROM t WHERE t.log_file = p.log_file AND t.sessionID = session_b
                                 AND second BETWEEN overlap_start AND overlap_end) AS events_b
FROM p
"""
