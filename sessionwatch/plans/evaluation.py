"""Evaluation jobs over stored detector verdicts and the session map.

Each job is a function of (spark, data_dir) that reads the landed tables
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionwatch.operators import evaluation as ev
from sessionwatch.operators.detection import detect, load_detectors
from sessionwatch.operators.intervals import metric_intervals
from sessionwatch.session import output_path
from sessionwatch.sources import (
    read_detector, read_log_lines, read_scores, read_session_map, read_table, read_telemetry,
)
from sessionwatch.sources.files import read_score_files, read_session_map_file
from sessionwatch.sources.logs import in_log_order, parse_log_lines, quarantine, typed_rows
from sessionwatch.sources.sinks import write_and_reload, write_table
from sessionwatch.functions.columns import at_point


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.labelled_scores(read_scores(spark, data_dir), ev.session_labels(read_session_map(spark, data_dir)))


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario class, script file and ground-truth label of every map row."""
    return ev.session_labels(read_session_map(spark, data_dir))


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score row paired with each label row of its session."""
    return _labelled(spark, data_dir)


def scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class: commands, score mean and deviation, percent flagged."""
    return ev.scenario_summary(_labelled(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: joined rows by truth and stored verdict."""
    return ev.confusion_counts(_labelled(spark, data_dir))


def detection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model precision, recall and F1 of the stored verdicts."""
    return ev.metrics_from_counts(ev.confusion_counts(_labelled(spark, data_dir))).select(
        "model", "precision", "recall", "f1")


def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class: share of truly anomalous commands that were flagged."""
    return ev.recall_by_scenario(_labelled(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and class summary plus the model's confusion counts and metrics.

    Inputs are read with explicit schemas; the report is written as a table.
    """
    report = ev.evaluation_report(_labelled(spark, data_dir))
    return write_and_reload(spark, report, output_path(spark, "evaluation_report"))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, non-finite rows, score range and mean, percent flagged."""
    return ev.score_summary(read_scores(spark, data_dir))


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest-scoring commands of each model."""
    return ev.ranked_scores(read_scores(spark, data_dir), 20, worst=True)


def bottom_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 lowest-scoring commands of each model."""
    return ev.ranked_scores(read_scores(spark, data_dir), 20, worst=False)


def reflag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores re-flagged with each model's stored threshold."""
    return ev.reflag_scores(read_scores(spark, data_dir), read_table(spark, data_dir, "detector_meta"))


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model area under the ROC curve of scores against session labels."""
    return ev.roc_auc(_labelled(spark, data_dir))


def benign_score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the exact 95th percentile of benign-session scores."""
    return ev.benign_score_threshold(_labelled(spark, data_dir))


def apply_benign_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the benign thresholds into the stored detector meta table.

    The result is a new meta table, so rerunning gives the same one.
    """
    meta = read_table(spark, data_dir, "detector_meta")
    merged = ev.apply_thresholds(meta, ev.benign_score_threshold(_labelled(spark, data_dir)))
    return write_and_reload(spark, merged.select("model", "point", "threshold", "quantile", "seed", "best_epoch",
                                                 "changed"), output_path(spark, "detector_meta"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based score percentiles per model and class."""
    return ev.approx_score_quantiles(_labelled(spark, data_dir))


def session_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored sessions of each model ranked by flagged share, then max score."""
    return ev.session_risk(read_scores(spark, data_dir))


def daily_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and day of session start: sessions, commands, percent flagged."""
    return ev.daily_flag_rate(read_scores(spark, data_dir))


def map_fanout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with several map rows and the extra joined rows they cause."""
    return ev.map_fanout_sessions(read_session_map(spark, data_dir), read_scores(spark, data_dir))


def unlabelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged sessions without a usable label, and map rows that never logged."""
    return ev.unlabelled_sessions(read_telemetry(spark, data_dir), read_scores(spark, data_dir),
                                  read_session_map(spark, data_dir))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and session: scored moves, logged moves, matches and orphans."""
    moves = at_point(read_telemetry(spark, data_dir), 2).select("sessionID", "current_id")
    return ev.score_coverage(read_scores(spark, data_dir), moves)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, precision and recall at every distinct stored score as threshold."""
    return ev.threshold_sweep(_labelled(spark, data_dir))


def detector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and week, benign-session scores against the stored threshold."""
    return ev.detector_drift(_labelled(spark, data_dir), read_table(spark, data_dir, "detector_meta"))


def detection_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model precision, recall and F1 with 95% intervals over sessions."""
    return metric_intervals(_labelled(spark, data_dir))


def time_to_first_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and hostile session, the first flagged command and the delay until it."""
    moves = at_point(read_telemetry(spark, data_dir), 2).select("sessionID", "current_id", "timestamp")
    return ev.time_to_first_flag(read_scores(spark, data_dir), ev.session_labels(read_session_map(spark, data_dir)), moves)


def evaluate_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw log lines to the evaluation report: parse, derive features, detect, label and measure.

    Writes the invalid lines, the verdicts and the report.  Log lines carry no
    event number, so a session's events follow their place in the logs: file
    name, then line.
    """
    parsed = write_and_reload(spark, parse_log_lines(read_log_lines(spark, data_dir)), output_path(spark, "parsed_logs"))
    write_table(quarantine(parsed), output_path(spark, "log_quarantine"))
    detectors = load_detectors(*read_detector(spark, data_dir))
    verdicts = detect(spark, in_log_order(typed_rows(parsed)), detectors)
    verdicts = write_and_reload(spark, verdicts, output_path(spark, "log_verdicts"))
    labelled = verdicts.join(ev.session_labels(read_session_map(spark, data_dir)), "sessionID")
    return write_and_reload(spark, ev.evaluation_report(labelled), output_path(spark, "evaluation_report"))


def evaluate_result_files(spark: SparkSession, score_dir: str, map_path: str) -> DataFrame:
    """The evaluation report from score files, one for each model, and a session map file.

    Lands both as typed tables first.
    """
    scores = write_and_reload(spark, read_score_files(spark, score_dir), output_path(spark, "scores"))
    session_map = write_and_reload(spark, read_session_map_file(spark, map_path), output_path(spark, "session_map"))
    report = ev.evaluation_report(ev.labelled_scores(scores, ev.session_labels(session_map)))
    return write_and_reload(spark, report, output_path(spark, "evaluation_report"))
