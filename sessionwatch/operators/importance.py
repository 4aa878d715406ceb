"""How much each detector input helps to tell hostile from benign sessions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionwatch.operators.detection import Detector, features_for_detection, model_rows
from sessionwatch.operators.network import Layer, forward
from sessionwatch.operators.scaling import all_finite
from sessionwatch.session import output_path, ship_package
from sessionwatch.sources.sinks import write_and_reload

VALUES_PER_TASK = 1_000_000


def input_errors(layers: list[Layer], x: np.ndarray) -> np.ndarray:
    """For each row the mean error, then each input's error, then the sum of the errors of all others.

    The others are summed from both ends towards the input: taking its error
    off the total would lose small errors beside a large one.
    """
    errors = (x - forward(layers, x)) ** 2
    before = np.cumsum(errors, axis=1)
    after = np.cumsum(errors[:, ::-1], axis=1)[:, ::-1]
    none = np.zeros((len(x), 1))
    others = np.hstack([none, before[:, :-1]]) + np.hstack([after[:, 1:], none])
    return np.hstack([np.mean(errors, axis=1, keepdims=True), errors, others])


def _value_counts(networks: dict[int, list[tuple]]):
    """Rows and positive rows at each different value of every place, batch by batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models, rows, positives = (batch.column(c).to_numpy() for c in ("model", "_c", "_p"))
            for m in np.unique(models):
                at = np.flatnonzero(models == m)
                x = batch.column("scaled").take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1)
                errors = input_errors([Layer(*l) for l in networks[m]], x)
                finite = np.isfinite(errors[:, 0])
                at, errors = at[finite], errors[finite]
                for place, column in enumerate(errors.T):
                    values, of = np.unique(column, return_inverse=True)
                    counts = [np.bincount(of, w[at], len(values)).astype(np.int64) for w in (rows, positives)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), m, np.int32)), pa.array(np.full(len(values), place, np.int32)),
                         pa.array(values), *map(pa.array, counts)], names=["model", "_place", "_value", "_c", "_p"])

    return run


def _pairs_won(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each model and place in a range of values: its least value, positives, negatives, and twice the pairs won.

    A pair is won where the positive has the higher value, and half won where both are equal.
    """
    parts = [[c.to_numpy() for c in batch.columns] for batch in batches if batch.num_rows]
    if not parts:
        return
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.lexsort(columns[2::-1])
    model, place, value, rows, positives = (c[order] for c in columns)
    opens = np.append(True, (model[1:] != model[:-1]) | (place[1:] != place[:-1]))
    at = np.flatnonzero(opens | np.append(True, value[1:] != value[:-1]))
    won, lost = np.add.reduceat(positives, at), np.add.reduceat(rows - positives, at)
    groups = np.flatnonzero(opens[at])
    lower = np.cumsum(lost) - lost
    lower -= np.repeat(lower[groups], np.diff(np.append(groups, len(at))))
    first = at[groups]
    sums = [np.add.reduceat(c, groups) for c in (won, lost, won * (2.0 * lower + lost))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (model[first], place[first], value[first], *sums)],
                                     names=["model", "_place", "_least", "_p", "_n", "_twice"])


def _aucs(values: DataFrame, tasks: int) -> DataFrame:
    """AUC of each model and place from the rows and positive rows at each value.

    Values are shuffled once, by range.  Pairs within a range are counted there;
    between ranges, the numbers of positives and negatives suffice.
    """
    ranges = values.repartitionByRange(tasks, "model", "_place", "_value").mapInArrow(
        _pairs_won, "model int, _place int, _least double, _p long, _n long, _twice double")
    earlier = Window.partitionBy("model", "_place").orderBy("_least").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("double")
    sums = ranges.withColumn("_twice", F.col("_twice") + 2 * F.col("_p") * lower).groupBy("model", "_place").agg(
        F.sum("_twice").alias("_twice"), F.sum("_p").cast("double").alias("_p"), F.sum("_n").cast("double").alias("_n"))
    return sums.select("model", "_place", F.try_divide("_twice", 2 * F.col("_p") * F.col("_n")).alias("auc"))


def input_importance(spark: SparkSession, telemetry: DataFrame, labels: DataFrame,
                     detectors: dict[int, Detector]) -> DataFrame:
    """AUC of each input's reconstruction error, of all others' without it, and of the whole score.

    An event counts once for each label of its session.  Labels are counted
    for each session first, so events are not repeated.  ``auc_without`` well
    below ``auc_all`` marks an input that the detector needs.  Only the input
    vectors are stored: their errors are twice as many numbers.
    """
    per_session = labels.groupBy("sessionID").agg(F.count(F.lit(1)).alias("_c"),
                                                  F.count_if(F.col("true_anomaly") == 1).alias("_p"))
    rows = model_rows(features_for_detection(telemetry, detectors), detectors).join(per_session, "sessionID")
    rows = write_and_reload(spark, rows.where(all_finite(F.col("scaled"))).select("model", "_c", "_p", "scaled"),
                            output_path(spark, "scaled_inputs"))
    ship_package(spark)
    networks = {m: [(l.weights, l.bias, l.activation) for l in d.layers] for m, d in detectors.items()}
    values = rows.mapInArrow(_value_counts(networks), "model int, _place int, _value double, _c long, _p long")
    places = 2 * max((d.profile.d for d in detectors.values()), default=0) + 1
    auc = _aucs(values, rows.count() * places // VALUES_PER_TASK + 1)
    # One value for each model and place from here on.
    places = auc.groupBy("model").agg(F.map_from_entries(F.collect_list(F.struct("_place", "auc"))).alias("_auc"))
    inputs = spark.createDataFrame([(m, i, name, d.profile.d) for m, d in detectors.items()
                                    for i, name in enumerate(d.profile.names)],
                                   "model int, position int, name string, _d int")
    at = lambda place: F.try_element_at("_auc", place)
    return inputs.join(places, "model", "left").select(
        "model", "position", "name", at(F.col("position") + 1).alias("auc_alone"),
        at(F.col("position") + 1 + F.col("_d")).alias("auc_without"), at(F.lit(0)).alias("auc_all"))
