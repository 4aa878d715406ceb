"""Offline detection: features → input vector → scaling → network → flag.

Every model serves one monitoring point.  All points' features come from
one pass of the feature engine; each row then carries the vector of every
model of its point (a projection, no join), and one pandas UDF scores all
models batch by batch.  No shuffle is added after the feature engine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionwatch.functions.columns import flag
from sessionwatch.operators.features import DEFAULT_CHUNK_SPAN, session_features, telemetry_rows, training_features
from sessionwatch.operators.network import Layer, check_network, load_networks, score_column
from sessionwatch.operators.scaling import Profile, all_finite, check_profile, load_profiles, scaled_expr, vector_expr


@dataclass
class Detector:
    model: int
    point: int | None
    profile: Profile
    layers: list[Layer]
    threshold: float | None


def load_detectors(detector_features: DataFrame, detector_layers: DataFrame,
                   detector_meta: DataFrame | None = None, models: list[int] | None = None) -> dict[int, Detector]:
    """Read the detector tables (model-sized) into detectors, by model.

    Without a meta table, model m serves point m.
    """
    profiles = load_profiles(detector_features)
    networks = load_networks(detector_layers)
    meta = {}
    if detector_meta is not None:
        meta = {r["model"]: (r["point"], r["threshold"]) for r in
                detector_meta.select("model", "point", "threshold").collect()}
    wanted = models if models is not None else (sorted(meta) if meta else sorted(profiles))
    out = {}
    for m in wanted:
        point, threshold = meta.get(m, (m, None))
        if m not in profiles:
            raise ValueError(f"model {m}: no detector features")
        out[m] = Detector(m, point, profiles[m], networks.get(m, []), threshold)
    return out


def features_for_detection(telemetry: DataFrame, detectors: dict[int, Detector],
                           chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Features of every point some detector serves, with training-time extras."""
    points = sorted({d.point for d in detectors.values()})
    return training_features(session_features(telemetry_rows(telemetry, points), chunk_span))


def model_rows(features: DataFrame, detectors: dict[int, Detector], scaled: bool = True,
               keep: list[str] | None = None) -> DataFrame:
    """One row per (model, event): the model's input vector for the event.

    Output columns: model, d, the kept columns, ``vector`` (unscaled) and,
    when ``scaled``, ``scaled``.  Fails when a profile names a column the
    features do not have.
    """
    for det in detectors.values():
        check_profile(det.profile, features.columns)
    keep = keep or ["seq", "sessionID"]
    entries = []
    for m, det in sorted(detectors.items()):
        fields = [F.lit(m).alias("model"), F.lit(det.profile.d).alias("d"),
                  vector_expr(det.profile).alias("vector")]
        if scaled:
            fields.append(scaled_expr(det.profile).alias("scaled"))
        entries.append(F.when(F.col("point") == det.point, F.struct(*fields)))
    exploded = features.select(*keep, F.explode(F.array(*entries)).alias("_m")).where(F.col("_m").isNotNull())
    return exploded.select(F.col("_m.model").cast("int").alias("model"), F.col("_m.d").cast("int").alias("d"),
                           *keep, "_m.vector", *(["_m.scaled"] if scaled else []))


def score_rows(spark: SparkSession, rows: DataFrame, detectors: dict[int, Detector]) -> DataFrame:
    """Add ``score``: reconstruction error of the scaled vector; null when any
    entry is null or non-finite."""
    for det in detectors.values():
        check_network(det.model, det.layers, det.profile.d)
    nets = {m: det.layers for m, det in detectors.items()}
    score = score_column(spark, nets, F.col("model"), F.col("scaled"))
    return rows.withColumn("score", F.when(all_finite(F.col("scaled")), score))


def is_flagged(detectors: dict[int, Detector], model: str = "model", score: str = "score") -> Column:
    """1 where a row's score is above its model's threshold, else 0."""
    thresholds = F.create_map(*[x for m, d in detectors.items() for x in (F.lit(m), F.lit(d.threshold).cast("double"))])
    return flag(F.col(score), F.try_element_at(thresholds, F.col(model))).cast("int")


def detect(spark: SparkSession, telemetry: DataFrame, detectors: dict[int, Detector],
           chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Score and flag every event with the detector(s) of its point."""
    feats = features_for_detection(telemetry, detectors, chunk_span)
    keep = ["seq", "sessionID", "current_id", "x", "y", "distance", "direction"]
    rows = score_rows(spark, model_rows(feats, detectors, True, keep), detectors)
    return rows.select(
        "model", "seq", "sessionID", F.col("current_id").alias("command_id"), "x", "y", "distance",
        "direction", F.col("score").alias("anomalyScore"),
        is_flagged(detectors).alias("isAnomaly"))
