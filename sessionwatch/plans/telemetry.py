"""Telemetry jobs: feature tables and data-quality audits.

Each job is a function of (spark, data_dir) returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionwatch.operators import audits as A
from sessionwatch.operators import concurrency
from sessionwatch.operators import evaluation as ev
from sessionwatch.operators.features import (
    FEATURE_TABLE_COLUMNS, FEATURE_TYPES, POINT_COLUMNS, point_features,
)
from sessionwatch.session import output_path
from sessionwatch.sources import read_log_lines, read_session_map, read_telemetry
from sessionwatch.sources.logs import VALID_COLUMNS, parse_log_lines, quarantine, typed_rows
from sessionwatch.sources.sinks import write_and_reload, write_table


def _features(spark: SparkSession, data_dir: str, point: int) -> DataFrame:
    """Compute one point's features, store them in the feature table
    (partitioned by point, replacing only this point) and return them."""
    feats = point_features(read_telemetry(spark, data_dir), point)
    # The stored table has one schema for all points; columns a point does
    # not report are null there.
    feats = feats.select(*[F.col(c) if c in POINT_COLUMNS[point] else F.lit(None).cast(FEATURE_TYPES[c]).alias(c)
                           for c in FEATURE_TABLE_COLUMNS], F.lit(point).alias("point"))
    path = output_path(spark, "features")
    write_table(feats, path, partition_by=["point"])
    return spark.read.parquet(path).where(F.col("point") == point).select(*POINT_COLUMNS[point])


def extract_features_point1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before-call (point 1) features: lags, deltas, geometry and latency."""
    return _features(spark, data_dir, 1)


def extract_features_point2(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-call (point 2) features, including move error and outcome."""
    return _features(spark, data_dir, 2)


def extract_features_point3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server-side (point 3) features: lags, deltas and geometry."""
    return _features(spark, data_dir, 3)


def dedup_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one copy of every replayed event; report copies per log file."""
    tel = read_telemetry(spark, data_dir)
    write_table(A.dedup(tel), output_path(spark, "telemetry_dedup"))
    return A.replay_report(tel)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point, events by logged outcome."""
    return A.outcome_counts(read_telemetry(spark, data_dir))


def move_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """After-call events whose logged outcome disagrees with the distances."""
    return A.move_outcome_audit(read_telemetry(spark, data_dir))


def boundary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with after-call positions outside the arena."""
    return A.boundary_violations(read_telemetry(spark, data_dir))


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: start, first and last event, duration, events per point."""
    return A.session_timeline(read_telemetry(spark, data_dir))


def move_point_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands lacking, or repeating, one of their three point rows."""
    return A.move_point_completeness(read_telemetry(spark, data_dir))


def command_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, command ids used up without a logged move."""
    return A.command_id_gaps(read_telemetry(spark, data_dir))


def latency_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point and log file, latency fields that do not parse."""
    return A.latency_parse_audit(read_telemetry(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily latency percentiles at the client points."""
    return A.latency_percentiles(read_telemetry(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based daily latency percentiles at the client points."""
    return A.approx_latency_percentiles(read_telemetry(spark, data_dir))


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions and exact events per point and day."""
    return A.approx_daily_sessions(read_telemetry(spark, data_dir))


def session_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How events spread over sessions, per point, and the largest session."""
    return A.session_size_distribution(read_telemetry(spark, data_dir))


def sibling_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-local sibling estimate beside the exact look-ahead count."""
    return A.sibling_estimate(read_telemetry(spark, data_dir))


def register_delta_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register changes too large for signed 64-bit arithmetic."""
    return A.register_delta_overflow(read_telemetry(spark, data_dir))


def nonfinite_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and infinite values of every feature column per point."""
    return A.nonfinite_feature_audit(read_telemetry(spark, data_dir))


def scenario_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical after-call behaviour per scenario class."""
    feats = point_features(read_telemetry(spark, data_dir), 2)
    labels = ev.session_labels(read_session_map(spark, data_dir))
    return A.scenario_feature_profile(feats, labels)


def match_client_server_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves whose request or position the server saw otherwise than the client sent it.

    Writes the table of all matched moves first.
    """
    moves = concurrency.matched_moves(read_telemetry(spark, data_dir))
    moves = write_and_reload(spark, moves, output_path(spark, "matched_moves"))
    return moves.where(F.size("changed") > 0)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sessions that drove one robot at the same time, with their events in that time."""
    return concurrency.concurrent_sessions(read_telemetry(spark, data_dir))


def ingest_telemetry_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into typed telemetry; quarantine invalid lines.

    Valid rows are written partitioned by point and invalid lines (with the
    first failed check) to a quarantine table; both writes replace earlier
    runs, so rerunning over the same files adds no rows.
    """
    parsed = parse_log_lines(read_log_lines(spark, data_dir)).persist()
    try:
        write_table(quarantine(parsed), output_path(spark, "log_quarantine"))
        path = output_path(spark, "telemetry_ingested")
        write_table(typed_rows(parsed), path, partition_by=["point"], dynamic=False)
    finally:
        parsed.unpersist()
    return spark.read.parquet(path).select(*VALID_COLUMNS)
