"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return.

Tables are read as views named after the landed tables.  The tests run
these statements over the same Parquet files and compare with the jobs.
"""

# Session-map rows with their scenario class, file and label, and distinct
# score rows paired with every label row of their session.
LABELS_CTE = r"""
WITH m AS (SELECT sessionID, replace(filename, '\', '/') AS f FROM session_map),
labels AS (
  SELECT sessionID,
         CASE WHEN strpos(f, '/') > 0 THEN substr(f, 1, strpos(f, '/') - 1) ELSE f END AS scenarioType,
         CASE WHEN strpos(f, '/') > 0 THEN substr(f, strpos(f, '/') + 1) END AS file
  FROM m),
labels2 AS (
  SELECT *, CASE WHEN scenarioType IN ('benign_load', 'benign_regular', 'boundary_stress')
                 THEN 0 ELSE 1 END AS true_anomaly
  FROM labels),
s AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly FROM scores),
l AS (SELECT s.*, labels2.scenarioType, labels2.file, labels2.true_anomaly
      FROM s JOIN labels2 ON s.sessionID = labels2.sessionID)
"""

SESSION_LABELS_SQL = LABELS_CTE + "SELECT sessionID, scenarioType, file, true_anomaly FROM labels2"

LABELLED_SCORES_SQL = LABELS_CTE + "SELECT * FROM l"

SCENARIO_SUMMARY_SQL = LABELS_CTE + """
SELECT model, scenarioType,
       count(command_id) AS commands,
       avg(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS mean_score,
       stddev_samp(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS std_score,
       100.0 * avg(CASE WHEN isAnomaly = 1 THEN 1.0 ELSE 0.0 END) AS anomaly_rate
FROM l GROUP BY model, scenarioType
"""

CONFUSION_MATRIX_SQL = LABELS_CTE + """
SELECT model,
       count(*) FILTER (WHERE true_anomaly = 0 AND coalesce(isAnomaly, 0) <> 1) AS tn,
       count(*) FILTER (WHERE true_anomaly = 0 AND isAnomaly = 1) AS fp,
       count(*) FILTER (WHERE true_anomaly = 1 AND coalesce(isAnomaly, 0) <> 1) AS fn,
       count(*) FILTER (WHERE true_anomaly = 1 AND isAnomaly = 1) AS tp
FROM l GROUP BY model
"""

DETECTION_METRICS_SQL = """
WITH c AS (""" + CONFUSION_MATRIX_SQL + """)
SELECT model,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

RECALL_BY_SCENARIO_SQL = LABELS_CTE + """
SELECT model, scenarioType,
       count(*) FILTER (WHERE true_anomaly = 1) AS positives,
       count(*) FILTER (WHERE true_anomaly = 1 AND isAnomaly = 1) AS detected,
       CASE WHEN count(*) FILTER (WHERE true_anomaly = 1) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE true_anomaly = 1 AND isAnomaly = 1))::DOUBLE
                 / count(*) FILTER (WHERE true_anomaly = 1) END AS recall
FROM l GROUP BY model, scenarioType
"""

EVALUATION_REPORT_SQL = LABELS_CTE + """,
per AS (
  SELECT model, scenarioType, count(*) AS commands,
         avg(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS mean_score,
         stddev_samp(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS std_score,
         100.0 * avg(CASE WHEN isAnomaly = 1 THEN 1.0 ELSE 0.0 END) AS anomaly_rate,
         count(*) FILTER (WHERE true_anomaly = 1 AND isAnomaly = 1) AS ctp,
         count(*) FILTER (WHERE true_anomaly = 1 AND coalesce(isAnomaly, 0) <> 1) AS cfn
  FROM l GROUP BY model, scenarioType),
tot AS (
  SELECT model,
       count(*) FILTER (WHERE true_anomaly = 0 AND coalesce(isAnomaly, 0) <> 1) AS tn,
       count(*) FILTER (WHERE true_anomaly = 0 AND isAnomaly = 1) AS fp,
       count(*) FILTER (WHERE true_anomaly = 1 AND coalesce(isAnomaly, 0) <> 1) AS fn,
       count(*) FILTER (WHERE true_anomaly = 1 AND isAnomaly = 1) AS tp
  FROM l GROUP BY model)
SELECT per.model, scenarioType, commands, mean_score, std_score, anomaly_rate,
       CASE WHEN ctp + cfn = 0 THEN 0.0 ELSE ctp / (ctp + cfn) END AS class_recall,
       tn, fp, fn, tp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM per JOIN tot ON per.model = tot.model
"""

SCORE_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly FROM scores)
SELECT model, count(*) AS rows,
       count(*) FILTER (WHERE NOT isfinite(anomalyScore)) AS nonfinite,
       min(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS min_score,
       max(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS max_score,
       avg(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS mean_score,
       100.0 * avg(CASE WHEN isAnomaly = 1 THEN 1.0 ELSE 0.0 END) AS flagged_pct
FROM s GROUP BY model
"""

TOP_SCORES_SQL = """
WITH s AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly FROM scores),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY isnan(anomalyScore), anomalyScore DESC,
                                   sessionID COLLATE "C", command_id) AS rank FROM s)
SELECT model, rank::INTEGER AS rank, sessionID, command_id, distance, direction, anomalyScore, isAnomaly
FROM r WHERE rank <= 20
"""

BOTTOM_SCORES_SQL = """
WITH s AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly FROM scores),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY isnan(anomalyScore), anomalyScore,
                                   sessionID COLLATE "C", command_id) AS rank FROM s)
SELECT model, rank::INTEGER AS rank, sessionID, command_id, distance, direction, anomalyScore, isAnomaly
FROM r WHERE rank <= 20
"""

REFLAG_SCORES_SQL = """
WITH s AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly FROM scores)
SELECT s.model, sessionID, command_id, anomalyScore, threshold, isAnomaly,
       CASE WHEN NOT isnan(anomalyScore) AND anomalyScore > threshold THEN 1 ELSE 0 END AS new_flag,
       CASE WHEN (CASE WHEN NOT isnan(anomalyScore) AND anomalyScore > threshold THEN 1 ELSE 0 END)
                 <> coalesce(isAnomaly, 0) THEN 1 ELSE 0 END AS changed
FROM s JOIN detector_meta m ON s.model = m.model
"""

ROC_AUC_BY_MODEL_SQL = LABELS_CTE + """,
v AS (SELECT model, anomalyScore, true_anomaly FROM l WHERE NOT isnan(anomalyScore)),
pos AS (SELECT model, anomalyScore FROM v WHERE true_anomaly = 1),
neg AS (SELECT model, anomalyScore FROM v WHERE true_anomaly = 0),
cnt AS (SELECT model, count(*) FILTER (WHERE true_anomaly = 1) AS positives,
               count(*) FILTER (WHERE true_anomaly = 0) AS negatives FROM v GROUP BY model),
pairs AS (SELECT p.model,
                 sum(CASE WHEN p.anomalyScore > n.anomalyScore THEN 1.0
                          WHEN p.anomalyScore = n.anomalyScore THEN 0.5 ELSE 0.0 END) AS wins
          FROM pos p JOIN neg n ON p.model = n.model GROUP BY p.model)
SELECT cnt.model, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS auc
FROM cnt LEFT JOIN pairs ON cnt.model = pairs.model
"""

BENIGN_SCORE_THRESHOLD_SQL = LABELS_CTE + """,
b AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly
      FROM l WHERE true_anomaly = 0 AND isfinite(anomalyScore)),
q AS (SELECT model, count(*) AS rows, quantile_cont(anomalyScore, 0.95) AS threshold FROM b GROUP BY model),
models AS (SELECT DISTINCT model FROM l)
SELECT models.model, coalesce(q.rows, 0) AS rows, q.threshold,
       (SELECT 100.0 * avg(CASE WHEN b.anomalyScore > q.threshold THEN 1.0 ELSE 0.0 END)
        FROM b WHERE b.model = models.model) AS flagged_pct
FROM models LEFT JOIN q ON models.model = q.model
"""

SESSION_RISK_RANKING_SQL = """
WITH s AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly FROM scores),
per AS (SELECT model, sessionID, count(*) AS commands,
               sum(CASE WHEN isAnomaly = 1 THEN 1 ELSE 0 END) AS flagged,
               max(CASE WHEN NOT isnan(anomalyScore) THEN anomalyScore END) AS max_score
        FROM s GROUP BY model, sessionID)
SELECT model, sessionID, commands, flagged, flagged::DOUBLE / commands AS flagged_share, max_score,
       row_number() OVER (PARTITION BY model ORDER BY flagged::DOUBLE / commands DESC,
                          max_score DESC NULLS LAST, sessionID COLLATE "C")::INTEGER AS rank
FROM per
"""

DAILY_FLAG_RATE_SQL = """
WITH s AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly FROM scores),
d AS (SELECT *, try_strptime(substr(sessionID, 5, 8), '%Y%m%d')::DATE AS day FROM s
      WHERE regexp_full_match(sessionID, 'CLI-[0-9]{8}-[0-9]{6}'))
SELECT model, day, count(DISTINCT sessionID) AS sessions, count(*) AS commands,
       100.0 * avg(CASE WHEN isAnomaly = 1 THEN 1.0 ELSE 0.0 END) AS flagged_pct,
       avg(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS mean_score
FROM d WHERE day IS NOT NULL GROUP BY model, day
"""

MAP_FANOUT_SESSIONS_SQL = LABELS_CTE + """,
per AS (SELECT sessionID, count(*) AS map_rows FROM session_map GROUP BY sessionID HAVING count(*) >= 2),
files AS (SELECT sessionID, list_sort(list(DISTINCT filename) FILTER (WHERE filename IS NOT NULL)) AS files
          FROM session_map GROUP BY sessionID),
classes AS (SELECT sessionID, list_sort(list(DISTINCT scenarioType) FILTER (WHERE scenarioType IS NOT NULL)) AS classes
            FROM labels2 GROUP BY sessionID),
sc AS (SELECT sessionID, count(*) AS scored_rows FROM s GROUP BY sessionID)
SELECT per.sessionID, map_rows, files.files, classes.classes, coalesce(scored_rows, 0) AS scored_rows,
       coalesce(scored_rows, 0) * (map_rows - 1) AS extra_joined
FROM per JOIN files USING (sessionID) JOIN classes USING (sessionID) LEFT JOIN sc USING (sessionID)
"""

UNLABELLED_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT sessionID FROM telemetry),
sc AS (SELECT DISTINCT sessionID FROM scores),
mp AS (SELECT sessionID, count(*) AS map_rows, count(filename) AS named FROM session_map GROUP BY sessionID),
ids AS (SELECT sessionID FROM t UNION SELECT sessionID FROM sc UNION SELECT sessionID FROM mp),
d AS (SELECT ids.sessionID, t.sessionID IS NOT NULL AS in_telemetry, sc.sessionID IS NOT NULL AS in_scores,
             coalesce(mp.map_rows, 0) AS map_rows, coalesce(mp.named, 0) AS named
      FROM ids LEFT JOIN t ON ids.sessionID = t.sessionID LEFT JOIN sc ON ids.sessionID = sc.sessionID
      LEFT JOIN mp ON ids.sessionID = mp.sessionID),
p AS (SELECT *, CASE WHEN (in_telemetry OR in_scores) AND map_rows = 0 THEN 'no_map_row'
                     WHEN (in_telemetry OR in_scores) AND named = 0 THEN 'null_filename'
                     WHEN NOT (in_telemetry OR in_scores) THEN 'never_logged' END AS problem FROM d)
SELECT sessionID, problem, in_telemetry, in_scores, map_rows FROM p WHERE problem IS NOT NULL
"""

SCORE_COVERAGE_SQL = """
WITH mv AS (SELECT DISTINCT sessionID, current_id FROM telemetry
            WHERE current_function = 'move_robot()AFTER_SERVICE_CALL'),
sm AS (SELECT sessionID, count(*) AS moves FROM mv GROUP BY sessionID),
sc AS (SELECT DISTINCT model, sessionID, command_id FROM scores),
j AS (SELECT sc.model, sc.sessionID, count(*) AS scored, count(mv.current_id) AS matched
      FROM sc LEFT JOIN mv ON sc.sessionID = mv.sessionID AND sc.command_id = mv.current_id
      GROUP BY sc.model, sc.sessionID)
SELECT j.model, j.sessionID, scored, coalesce(moves, 0) AS moves, matched,
       coalesce(moves, 0) - matched AS unscored, scored - matched AS orphan_scores
FROM j LEFT JOIN sm ON j.sessionID = sm.sessionID
"""

THRESHOLD_SWEEP_SQL = LABELS_CTE + """,
p AS (SELECT model, anomalyScore AS threshold,
             count(*) FILTER (WHERE true_anomaly = 1) AS np, count(*) FILTER (WHERE true_anomaly = 0) AS nn
      FROM l WHERE isfinite(anomalyScore) GROUP BY model, anomalyScore),
c AS (SELECT model, threshold,
             sum(np) OVER (PARTITION BY model ORDER BY threshold DESC) - np AS tp,
             sum(nn) OVER (PARTITION BY model ORDER BY threshold DESC) - nn AS fp,
             sum(np) OVER (PARTITION BY model) AS positives
      FROM p)
SELECT model, threshold, (tp + fp)::BIGINT AS flagged, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN positives = 0 THEN 0.0 ELSE tp / positives END AS recall
FROM c
"""

DETECTOR_DRIFT_SQL = LABELS_CTE + """,
b AS (SELECT DISTINCT model, sessionID, command_id, distance, direction, anomalyScore, isAnomaly
      FROM l WHERE true_anomaly = 0),
w AS (SELECT *, date_trunc('week', try_strptime(substr(sessionID, 5, 15), '%Y%m%d-%H%M%S'))::DATE AS week
      FROM b WHERE regexp_full_match(sessionID, 'CLI-[0-9]{8}-[0-9]{6}')),
t AS (SELECT model, max(threshold) AS threshold FROM detector_meta GROUP BY model),
per AS (SELECT w.model, week, count(DISTINCT sessionID) AS sessions, count(*) AS commands,
               avg(CASE WHEN isfinite(anomalyScore) THEN anomalyScore END) AS mean_score,
               max(t.threshold) AS threshold,
               100.0 * avg(CASE WHEN t.threshold IS NULL THEN NULL
                                WHEN NOT isnan(anomalyScore) AND anomalyScore > t.threshold THEN 1.0
                                ELSE 0.0 END) AS above_threshold_pct
        FROM w LEFT JOIN t ON w.model = t.model WHERE week IS NOT NULL GROUP BY w.model, week)
SELECT model, week, sessions, commands, mean_score, threshold,
       CASE WHEN threshold > 0 THEN mean_score / threshold END AS mean_to_threshold, above_threshold_pct
FROM per
"""
