"""Detector jobs: splits, scaling, vectors, scoring, thresholds and checks.

Each job is a function of (spark, data_dir) returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionwatch.functions.columns import at_point, is_finite
from sessionwatch.operators import agreement as G
from sessionwatch.operators import detection as D
from sessionwatch.operators import explain as X
from sessionwatch.operators import splits as S
from sessionwatch.operators.evaluation import session_labels
from sessionwatch.operators.features import point_features, training_features
from sessionwatch.operators.importance import input_importance
from sessionwatch.operators.integrity import integrity
from sessionwatch.operators.ordered import exact_quantiles
from sessionwatch.operators.scaling import scaler_frame, standardize_within
from sessionwatch.schemas import WIDE_PROFILE
from sessionwatch.session import output_path
from sessionwatch.sources import read_detector, read_scores, read_session_map, read_table, read_telemetry
from sessionwatch.sources.sinks import write_and_reload, write_table

SPLIT_POINT = 2
LONG_SESSIONS = 1000
SEED = 42


# -- splits -----------------------------------------------------------------

def last_sessions(spark: SparkSession, data_dir: str, point: int = SPLIT_POINT, n: int = LONG_SESSIONS) -> DataFrame:
    """The n most recently started sessions at a point, by first seq."""
    return S.last_sessions(read_telemetry(spark, data_dir), point, n)


def session_strata(spark: SparkSession, data_dir: str, point: int = SPLIT_POINT, n: int = LONG_SESSIONS) -> DataFrame:
    """Every session at a point tagged long (recent) or short."""
    return S.session_strata(read_telemetry(spark, data_dir), point, n)


def _stratified(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    strata = S.session_strata(read_telemetry(spark, data_dir), SPLIT_POINT, LONG_SESSIONS)
    return S.split_sessions(strata, seed=seed)


def split_sessions_stratified(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Whole sessions to train/validation/test, stratified long/short.

    Writes the session-to-split table and the event rows carrying their
    session's split.
    """
    splits = write_and_reload(spark, _stratified(spark, data_dir, seed), output_path(spark, "session_splits"),
                              columns=["sessionID", "scenario_type", "split"])
    events = at_point(read_telemetry(spark, data_dir), SPLIT_POINT).select("seq", "sessionID").dropDuplicates(["seq"])
    write_table(events.join(splits.select("sessionID", "split"), "sessionID"), output_path(spark, "split_events"),
                partition_by=["split"])
    return splits


def split_sessions_unstratified(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Whole sessions to train/validation/test without strata."""
    sessions = at_point(read_telemetry(spark, data_dir), SPLIT_POINT).select("sessionID").distinct()
    return S.split_sessions(sessions, seed=seed, stratum=None).select("sessionID", "split")


def split_sessions_hashed(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per-session hash split with approximate quotas."""
    sessions = at_point(read_telemetry(spark, data_dir), SPLIT_POINT).select("sessionID")
    return S.split_sessions_hashed(sessions, seed=seed)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and event rows per split and stratum."""
    rows = at_point(read_telemetry(spark, data_dir), SPLIT_POINT).select("seq", "sessionID")
    return S.split_balance(_stratified(spark, data_dir), rows)


def describe_by_split(spark: SparkSession, data_dir: str, feature: str = "distance_error_absolute") -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of a feature per split."""
    feats = point_features(read_telemetry(spark, data_dir), SPLIT_POINT)
    j = feats.join(_stratified(spark, data_dir).select("sessionID", "split"), "sessionID")
    v = j.where(F.col(feature).isNotNull()).select("split", F.col(feature).cast("double").alias("v"))
    stats = v.groupBy("split").agg(F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
                                   F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                   F.max("v").alias("max"))
    q = exact_quantiles(v, ["split"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return stats.join(q, "split").select("split", "count", "mean", "std", "min", "q1", "median", "q3", "max")


# -- vectors and scaling ---------------------------------------------------------

def _detector_rows(spark: SparkSession, data_dir: str, with_meta: bool, scaled: bool,
                   keep: list[str] | None = None):
    feats_t, layers_t, meta_t = read_detector(spark, data_dir)
    dets = D.load_detectors(feats_t, layers_t, meta_t if with_meta else None)
    feats = D.features_for_detection(read_telemetry(spark, data_dir), dets)
    return dets, D.model_rows(feats, dets, scaled, keep)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's ordered, unscaled input vector for every model of its point."""
    _, rows = _detector_rows(spark, data_dir, False, False)
    return rows.select("model", "seq", "sessionID", "d", "vector")


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's input vector standardised with the stored scaler."""
    _, rows = _detector_rows(spark, data_dir, False, True)
    return rows.select("model", "seq", "sessionID", "scaled")


def reconstruction_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruction error of every event under its point's stored network."""
    dets, rows = _detector_rows(spark, data_dir, False, True)
    return D.score_rows(spark, rows, dets).select("model", "seq", "sessionID", "score")


def batch_detect(spark: SparkSession, data_dir: str, detector_dir: str | None = None) -> DataFrame:
    """Score and flag every event offline.

    ``detector_dir`` is the folder with the detector tables, such as one that
    training has written; by default they lie beside the telemetry.
    """
    feats_t, layers_t, meta_t = read_detector(spark, detector_dir or data_dir)
    dets = D.load_detectors(feats_t, layers_t, meta_t)
    scored = D.detect(spark, read_telemetry(spark, data_dir), dets)
    return write_and_reload(spark, scored, output_path(spark, "offline_scores"))


def top_detected_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k worst-scoring events per detector from the offline run."""
    s = batch_detect(spark, data_dir)
    w = Window.partitionBy("model").orderBy(F.col("anomalyScore").desc_nulls_last(), "sessionID", "seq")
    return (s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("model", F.col("rank").cast("int"), "seq", "sessionID", "command_id", "x", "y", "distance",
                    "direction", "anomalyScore", "isAnomaly"))


def extreme_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled inputs of the single worst and best scoring event per model."""
    dets, rows = _detector_rows(spark, data_dir, True, True)
    scored = D.score_rows(spark, rows, dets).where(F.col("score").isNotNull())
    event = ["sessionID", "seq", "score", "vector"]
    # As in a descending order, NaN comes before all other scores.
    worst = F.min(F.struct(~F.isnan("score"), -F.col("score"), *event))
    best = F.min(F.struct(F.col("score").alias("least"), *event))
    ends = scored.groupBy("model").agg(worst.alias("worst"), best.alias("best"))
    both = F.array(*(F.struct(F.lit(n).alias("which"), *(F.col(n)[c].alias(c) for c in event)) for n in ("worst", "best")))
    return ends.select("model", F.inline(both)).select("model", "which", "seq", F.col("score").alias("anomalyScore"), "vector")


def explain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every flagged event, the detector input that drove the error, with its actual and expected value."""
    return X.explained_flags(spark, read_telemetry(spark, data_dir), D.load_detectors(*read_detector(spark, data_dir)))


def detector_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector input and week, how far live values lie from those of training."""
    feats_t, layers_t, meta_t = read_detector(spark, data_dir)
    return X.input_drift(read_telemetry(spark, data_dir), D.load_detectors(feats_t, layers_t, meta_t))


def combine_detector_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each voting rule over the detectors' verdicts finds hostile sessions.

    Writes the table of moves with each detector's verdict.
    """
    models = sorted(r["model"] for r in read_table(spark, data_dir, "detector_meta").select("model").collect())
    moves = X.move_votes(batch_detect(spark, data_dir), models)
    moves = write_and_reload(spark, moves, output_path(spark, "move_votes"))
    return X.voting_metrics(moves, session_labels(read_session_map(spark, data_dir)), len(models))


def live_offline_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, how often the stored live verdicts agree with a new offline run.

    Writes the pairs whose verdicts differ, with both scores.
    """
    pairs = G.verdict_pairs(read_scores(spark, data_dir), batch_detect(spark, data_dir))
    pairs = write_and_reload(spark, pairs, output_path(spark, "verdict_pairs"))
    write_table(pairs.where(F.col("live_flag") != F.col("offline_flag")).where(F.col("seq").isNotNull()),
                output_path(spark, "verdict_differences"))
    return G.agreement(pairs)


def detector_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each detector input's error, and the rest without it, ranks hostile sessions above benign ones."""
    labels = session_labels(read_session_map(spark, data_dir))
    return input_importance(spark, read_telemetry(spark, data_dir), labels, D.load_detectors(*read_detector(spark, data_dir)))


def detector_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and consistency of every stored detector."""
    return integrity(*read_detector(spark, data_dir))


def calibrate_threshold(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Each detector's threshold: the exact q-quantile of validation errors.

    Writes threshold and quantile into the stored detector meta table.
    """
    dets, rows = _detector_rows(spark, data_dir, False, True)
    val = split_sessions_stratified(spark, data_dir).where(F.col("split") == "validation").select("sessionID")
    scored = D.score_rows(spark, rows.join(val, "sessionID", "left_semi"), dets)
    finite = scored.where(is_finite("score"))
    qs = exact_quantiles(finite, ["model"], "score", {"threshold": q}, count_name="rows")
    models = spark.createDataFrame([(m, d.point) for m, d in dets.items()], "model int, point int")
    out = (models.join(qs, "model", "left")
           .select("model", "point", "threshold", F.lit(float(q)).alias("quantile"),
                   F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    out = write_and_reload(spark, out, output_path(spark, "calibrated_thresholds"))
    meta = read_table(spark, data_dir, "detector_meta")
    merged = (meta.join(out.select("model", F.col("threshold").alias("_t")), "model", "left")
              .select("model", "point", F.coalesce("_t", "threshold").alias("threshold"),
                      F.when(F.col("_t").isNotNull(), F.lit(float(q))).otherwise(F.col("quantile")).alias("quantile"),
                      "seed", "best_epoch"))
    write_table(merged, output_path(spark, "detector_meta_calibrated"))
    return out


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's scaler fitted on training sessions only.

    Writes the fitted scaler as detector feature rows.
    """
    feats_t, layers_t, _ = read_detector(spark, data_dir)
    dets = D.load_detectors(feats_t, layers_t, None)
    feats = D.features_for_detection(read_telemetry(spark, data_dir), dets)
    train = split_sessions_stratified(spark, data_dir).where(F.col("split") == "train").select("sessionID")
    feats = feats.join(train, "sessionID", "left_semi")
    parts = []
    for m, det in sorted(dets.items()):
        names = [n for n, s in zip(det.profile.names, det.profile.scaled) if s]
        positions = [i for i, s in enumerate(det.profile.scaled) if s]
        if not names:
            continue
        stats = scaler_frame(feats.where(F.col("point") == det.point).withColumn("_g", F.lit(m)), names, "_g")
        entries = [F.struct(F.lit(p).alias("position"), F.lit(n).alias("name"),
                            F.col(f"{n}__mean").alias("mean"), F.col(f"{n}__scale").alias("scale"))
                   for p, n in zip(positions, names)]
        parts.append(stats.select(F.col("_g").cast("int").alias("model"), F.explode(F.array(*entries)).alias("_e"))
                     .select("model", F.col("_e.position").cast("int").alias("position"), "_e.name",
                             "_e.mean", "_e.scale"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    fitted = write_and_reload(spark, out, output_path(spark, "fitted_scaler"))
    stored = (feats_t.join(fitted.select("model", "position", F.col("mean").alias("_m"), F.col("scale").alias("_s")),
                           ["model", "position"], "left")
              .select("model", "position", "name", "scaled", F.coalesce("_m", "mean").alias("mean"),
                      F.coalesce("_s", "scale").alias("scale")))
    write_table(stored, output_path(spark, "detector_features_fitted"))
    return fitted


WIDE_SCALED = [n for n, s in WIDE_PROFILE if s]


def standardize_within_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-1 wide-profile columns scaled by each split's own statistics."""
    feats = training_features(point_features(read_telemetry(spark, data_dir), 1))
    j = feats.join(_stratified(spark, data_dir).select("sessionID", "split"), "sessionID")
    cols = j.select("seq", "split", *WIDE_SCALED)
    return standardize_within(cols, WIDE_SCALED, "split").select("seq", "split", *WIDE_SCALED)
