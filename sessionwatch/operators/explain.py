"""What stands behind the detectors' verdicts: driving inputs, drifting inputs, and votes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionwatch.functions.columns import is_finite, session_start
from sessionwatch.operators.detection import Detector, features_for_detection, is_flagged, model_rows, score_rows
from sessionwatch.operators.evaluation import metrics_from_counts
from sessionwatch.operators.network import output_column
from sessionwatch.operators.scaling import Profile, check_profile


def _of_input(detectors: dict[int, Detector], values, place: Column) -> Column:
    """``values(profile)`` of the row's model at a 1-based input place."""
    lists = [x for m, d in detectors.items() for x in (F.lit(m), F.array(*[v if isinstance(v, Column) else F.lit(v) for v in values(d.profile)]))]
    return F.element_at(F.element_at(F.create_map(*lists), F.col("model")), place)


def _means(p: Profile) -> list[Column]:
    return [F.lit(m if s else 0.0).cast("double") for m, s in zip(p.mean, p.scaled)]


def _scales(p: Profile) -> list[Column]:
    return [F.lit(v if s else 1.0).cast("double") for v, s in zip(p.scale, p.scaled)]


def explained_flags(spark: SparkSession, telemetry: DataFrame, detectors: dict[int, Detector]) -> DataFrame:
    """The input with the largest reconstruction error of every flagged event.

    ``actual`` is its value, ``expected`` what the network made of it in the
    same unit, and ``share`` its part of the event's whole error (null when
    that is infinite).  Of equal errors the first input counts.  Only flagged
    events go through the network a second time.
    """
    rows = model_rows(features_for_detection(telemetry, detectors), detectors, True, ["seq", "sessionID", "current_id"])
    flagged = score_rows(spark, rows, detectors).where(is_flagged(detectors) == 1)
    output = output_column(spark, {m: d.layers for m, d in detectors.items()}, F.col("model"), F.col("scaled"))
    errors = F.zip_with("scaled", "_out", lambda a, b: (a - b) * (a - b))
    found = flagged.withColumn("_out", output).withColumn("_errors", errors)
    found = found.withColumn("_top", F.array_position("_errors", F.array_max("_errors")).cast("int"))
    total = F.aggregate("_errors", F.lit(0.0), lambda a, b: a + b)
    top = F.col("_top")
    expected = F.element_at("_out", top) * _of_input(detectors, _scales, top) + _of_input(detectors, _means, top)
    return found.select(
        "model", "seq", "sessionID", F.col("current_id").alias("command_id"), F.col("score").alias("anomalyScore"),
        _of_input(detectors, lambda p: p.names, top).alias("top_input"), F.element_at("vector", top).alias("actual"),
        expected.alias("expected"),
        F.when(is_finite(total), F.try_divide(F.element_at("_errors", top), total)).alias("share"))


def input_drift(telemetry: DataFrame, detectors: dict[int, Detector]) -> DataFrame:
    """Mean and spread of each scaled input by model and week of session start.

    Values are scaled as for detection, so data like that of training give
    about 0 and 1.  ``missing`` counts null and non-finite values.  Events of
    sessions whose id tells no start are left out.
    """
    feats = features_for_detection(telemetry, detectors)
    inputs = []
    for m, d in sorted(detectors.items()):
        check_profile(d.profile, feats.columns)
        p = d.profile
        inputs.append(F.when(F.col("point") == d.point, F.array(*[
            F.struct(F.lit(m).alias("model"), F.lit(i).alias("position"), F.lit(name).alias("name"),
                     ((F.col(name).cast("double") - mean) / scale).alias("value"))
            for i, (name, scaled, mean, scale) in enumerate(zip(p.names, p.scaled, _means(p), _scales(p))) if scaled])))
    week = F.date_trunc("week", session_start("sessionID")).cast("date")
    values = (feats.withColumn("week", week).where(F.col("week").isNotNull())
                   .select("week", F.explode(F.array(*inputs)).alias("_inputs"))
                   .select("week", F.inline("_inputs")))
    value = F.when(is_finite("value"), F.col("value"))
    return values.groupBy("model", "position", "week", "name").agg(
        F.count(F.lit(1)).alias("events"), (F.count(F.lit(1)) - F.count(value)).alias("missing"),
        F.avg(value).alias("mean_shift"), F.stddev_pop(value).alias("spread")).select(
        "model", "position", "week", "name", "events", "missing", "mean_shift", "spread")


def move_votes(verdicts: DataFrame, models: list[int]) -> DataFrame:
    """One row for each move: every model's verdict (null without one) and ``votes``, how many flagged it."""
    by_model = [F.max(F.when(F.col("model") == m, F.col("isAnomaly"))).alias(f"verdict_{m}") for m in models]
    votes = sum((F.coalesce(F.col(f"verdict_{m}"), F.lit(0)) for m in models), F.lit(0))
    return verdicts.groupBy("sessionID", "command_id").agg(*by_model).withColumn("votes", votes)


def voting_metrics(moves: DataFrame, labels: DataFrame, models: int) -> DataFrame:
    """Confusion counts, precision, recall and F1 when 1, 2, ... ``models`` votes flag a move.

    A move counts once for each label of its session.
    """
    counts = (moves.join(labels.select("sessionID", "true_anomaly"), "sessionID")
                   .groupBy("true_anomaly", "votes").agg(F.count(F.lit(1)).alias("n")))
    hostile = F.col("true_anomaly") == 1

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))

    rules = [F.struct(F.lit(v).alias("votes_needed"), total(F.lit(True)).alias("moves"),
                      total(~hostile & (F.col("votes") < v)).alias("tn"), total(~hostile & (F.col("votes") >= v)).alias("fp"),
                      total(hostile & (F.col("votes") < v)).alias("fn"), total(hostile & (F.col("votes") >= v)).alias("tp"))
             for v in range(1, models + 1)]
    return metrics_from_counts(counts.agg(F.array(*rules).alias("_rules")).select(F.inline("_rules")))
