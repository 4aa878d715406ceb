"""Reference SQL (DuckDB dialect) for the session-recency jobs behind the splits."""

# First appearance (smallest seq) of each session at the after-call point.
FIRSTS_CTE = """
WITH f AS (SELECT sessionID, min(seq) AS first_seq FROM telemetry
           WHERE current_function = 'move_robot()AFTER_SERVICE_CALL' GROUP BY sessionID),
r AS (SELECT sessionID, first_seq,
             row_number() OVER (ORDER BY first_seq DESC, sessionID COLLATE "C") AS recency FROM f)
"""

LAST_SESSIONS_SQL = FIRSTS_CTE + """
SELECT sessionID, first_seq, recency::INTEGER AS recency FROM r WHERE recency <= 1000
"""

SESSION_STRATA_SQL = FIRSTS_CTE + """
SELECT sessionID, CASE WHEN recency <= 1000 THEN 'long' ELSE 'short' END AS scenario_type FROM r
"""

# Completeness and consistency of each stored detector; the first failed
# check names the problem.
DETECTOR_INTEGRITY_CHECK_SQL = """
WITH f AS (
  SELECT model, count(*) AS d, count(*) FILTER (WHERE scaled) AS n_scaled,
         min(position) AS pmin, max(position) AS pmax, count(DISTINCT position) AS pdistinct,
         count(*) FILTER (WHERE scaled AND (mean IS NULL OR scale IS NULL OR NOT isfinite(scale) OR scale = 0))
           AS bad_scaler,
         max(position) FILTER (WHERE scaled) AS last_scaled,
         min(position) FILTER (WHERE NOT scaled) AS first_unscaled,
         count(DISTINCT trim(name)) AS names
  FROM detector_features GROUP BY model),
s AS (
  SELECT model, layer, activation, len(weights) AS n_out, len(weights[1]) AS n_in,
         list_bool_and(list_transform(weights, lambda r: len(r) = len(weights[1]))) AS rows_equal,
         len(bias) = len(weights) AS bias_ok,
         lag(len(weights)) OVER (PARTITION BY model ORDER BY layer) AS prev_out
  FROM detector_layers),
l AS (
  SELECT model, count(*) AS layers, count(DISTINCT layer) AS ldistinct, min(layer) AS lmin, max(layer) AS lmax,
         max(n_in) FILTER (WHERE layer = 1) AS in1,
         count(*) FILTER (WHERE layer > 1 AND n_in IS DISTINCT FROM prev_out) AS bad_chain,
         max(n_out) FILTER (WHERE layer = 6) AS out_last,
         count(*) FILTER (WHERE NOT rows_equal OR NOT bias_ok) AS bad_shapes,
         count(*) FILTER (WHERE activation NOT IN ('linear', 'leaky_relu')) AS bad_act
  FROM s GROUP BY model),
m AS (SELECT model, count(*) AS meta_rows, count(*) FILTER (WHERE isfinite(threshold)) AS meta_finite
      FROM detector_meta GROUP BY model),
ids AS (SELECT model FROM detector_features UNION SELECT model FROM detector_layers
        UNION SELECT model FROM detector_meta),
j AS (SELECT ids.model, coalesce(f.d, 0) AS d, coalesce(f.n_scaled, 0) AS n_scaled,
             coalesce(l.layers, 0) AS layers, f.*, l.*, m.*
      FROM ids LEFT JOIN f ON ids.model = f.model LEFT JOIN l ON ids.model = l.model
      LEFT JOIN m ON ids.model = m.model),
p AS (
  SELECT model, d, n_scaled, layers,
    CASE WHEN NOT coalesce(d > 0 AND pmin = 0 AND pmax = d - 1 AND pdistinct = d, false) THEN 'positions'
         WHEN coalesce(bad_scaler, 0) > 0 THEN 'scaler'
         WHEN coalesce(last_scaled > first_unscaled, false) THEN 'order'
         WHEN coalesce(names, 0) <> d THEN 'names'
         WHEN NOT coalesce(layers = 6 AND ldistinct = 6 AND lmin = 1 AND lmax = 6, false) THEN 'layers'
         WHEN NOT coalesce(in1 = d, false) THEN 'input_width'
         WHEN coalesce(bad_chain, 0) > 0 THEN 'chain'
         WHEN NOT coalesce(out_last = d, false) THEN 'output_width'
         WHEN coalesce(bad_shapes, 0) > 0 THEN 'shapes'
         WHEN coalesce(bad_act, 0) > 0 THEN 'activation'
         WHEN NOT coalesce(meta_rows = 1 AND meta_finite = 1, false) THEN 'meta' END AS problem
  FROM j)
SELECT model, d::INTEGER AS d, n_scaled::INTEGER AS n_scaled, layers::INTEGER AS layers,
       problem IS NULL AS ok, problem FROM p
"""
