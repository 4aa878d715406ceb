"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

A plain window per (session) over one point's deduplicated rows: the
straightforward statement of the semantics, used to test the chunked,
skew-safe Spark plan.
"""

from sessionwatch.schemas import POINT_TAGS


def _point_features_sql(point: int, columns: list[str]) -> str:
    tag = POINT_TAGS[point]
    latency = ("CASE WHEN regexp_full_match(response_time, '[0-9]+ns') "
               "THEN ln(1 + TRY_CAST(rtrim(response_time, 'ns') AS BIGINT)::DOUBLE) END")
    body = f"""
WITH r AS (
  SELECT * FROM telemetry WHERE current_function = '{tag}'
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY arrival_ts) = 1),
d AS (
  SELECT seq, sessionID, parent_id, current_id, call_depth, x, y,
         CASE WHEN isfinite(distance) THEN distance END AS distance, direction, distance_moved,
         instruction_pointer, stack_pointer, frame_pointer, rax, rbx, rcx, rdx, rsi, outcome, response_time
  FROM r),
st AS (
  SELECT sessionID, arg_min(x, seq) AS sx, arg_min(y, seq) AS sy FROM d
  WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY sessionID),
w AS (
  SELECT d.*,
    count(*) OVER (PARTITION BY sessionID, parent_id) - 1 AS sib,
    lag(instruction_pointer) OVER s AS p_ip, lag(stack_pointer) OVER s AS p_sp,
    lag(frame_pointer) OVER s AS p_fp, lag(rax) OVER s AS p_rax, lag(rbx) OVER s AS p_rbx,
    lag(rcx) OVER s AS p_rcx, lag(rdx) OVER s AS p_rdx, lag(rsi) OVER s AS p_rsi,
    lag(x) OVER s AS p_x, lag(y) OVER s AS p_y,
    row_number() OVER s AS rn,
    first_value(stack_pointer) OVER (PARTITION BY sessionID ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sp0
  FROM d WINDOW s AS (PARTITION BY sessionID ORDER BY seq)),
f AS (
  SELECT w.*, st.sx, st.sy,
    CASE WHEN rn > 1 AND p_ip = instruction_pointer THEN 0 ELSE 1 END AS IP_changed,
    CASE WHEN rn > 1 AND p_rax = rax THEN 0 ELSE 1 END AS rax_changed,
    CASE WHEN rn > 1 AND p_rbx = rbx THEN 0 ELSE 1 END AS rbx_changed,
    CASE WHEN rn > 1 AND p_rcx = rcx THEN 0 ELSE 1 END AS rcx_changed,
    CASE WHEN rn > 1 AND p_rdx = rdx THEN 0 ELSE 1 END AS rdx_changed,
    CASE WHEN rn > 1 AND p_rsi = rsi THEN 0 ELSE 1 END AS rsi_changed,
    coalesce(p_x, x) AS prev_x, coalesce(p_y, y) AS prev_y
  FROM w LEFT JOIN st ON w.sessionID = st.sessionID)
SELECT seq, sessionID, current_id, call_depth, sib::INTEGER AS sibling_count,
  IP_changed, rax_changed, rbx_changed, rcx_changed, rdx_changed, rsi_changed,
  (rax_changed + rbx_changed + rcx_changed + rdx_changed + rsi_changed)::INTEGER AS registers_changed,
  CASE outcome WHEN 'success' THEN 0 WHEN 'obstructed' THEN 1 END AS obstructed,
  CASE WHEN x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100 THEN 1 ELSE 0 END AS in_boundary,
  x, y, distance, direction, distance_moved,
  CASE WHEN rn = 1 THEN 0 ELSE (instruction_pointer - p_ip)::DOUBLE END AS IP_delta,
  CASE WHEN rn = 1 THEN 0 ELSE (stack_pointer - p_sp)::DOUBLE END AS SP_delta,
  CASE WHEN rn = 1 THEN 0 ELSE (frame_pointer - p_fp)::DOUBLE END AS FP_delta,
  (sp0 - stack_pointer)::DOUBLE AS stack_depth,
  CASE WHEN rn = 1 THEN 0 ELSE (rax - p_rax)::DOUBLE END AS rax_delta,
  CASE WHEN rn = 1 THEN 0 ELSE (rbx - p_rbx)::DOUBLE END AS rbx_delta,
  CASE WHEN rn = 1 THEN 0 ELSE (rcx - p_rcx)::DOUBLE END AS rcx_delta,
  CASE WHEN rn = 1 THEN 0 ELSE (rdx - p_rdx)::DOUBLE END AS rdx_delta,
  CASE WHEN rn = 1 THEN 0 ELSE (rsi - p_rsi)::DOUBLE END AS rsi_delta,
  prev_x, prev_y, x - prev_x AS delta_x, y - prev_y AS delta_y,
  sqrt((x - sx) * (x - sx) + (y - sy) * (y - sy)) AS distance_from_session_start,
  sqrt(x * x + y * y) AS distance_from_origin,
  least(abs(x), abs(100 - x)) AS distance_from_x_boundary,
  least(abs(y), abs(100 - y)) AS distance_from_y_boundary,
  cos(direction) AS direction_cos, sin(direction) AS direction_sin,
  {latency} AS response_time_log,
  distance_moved - distance AS distance_error,
  abs(distance_moved - distance) AS distance_error_absolute,
  CASE WHEN distance = 0 THEN 0.0 ELSE distance_moved / distance END AS distance_error_ratio
FROM f
"""
    return f"SELECT {', '.join(columns)} FROM ({body})"


def _columns(point: int) -> list[str]:
    from sessionwatch.operators.features import POINT_COLUMNS
    return POINT_COLUMNS[point]


EXTRACT_FEATURES_POINT1_SQL = _point_features_sql(1, _columns(1))
EXTRACT_FEATURES_POINT2_SQL = _point_features_sql(2, _columns(2))
EXTRACT_FEATURES_POINT3_SQL = _point_features_sql(3, _columns(3))
