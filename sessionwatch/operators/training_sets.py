"""Scaled train, validation and test vectors, for trainers outside this engine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionwatch.operators.ordered import ordered_index
from sessionwatch.operators.scaling import Profile


def split_by_model(rows: DataFrame, benign: DataFrame, seed: int = 42) -> DataFrame:
    """The split of every benign session of every model: a fifth tests, a tenth of the rest validates.

    Both numbers are rounded up.  A model's sessions are ordered by a hash of
    seed and id, so the same seed gives the same sets.
    """
    sessions = rows.select("model", "sessionID").distinct().join(benign, "sessionID", "left_semi")
    hashed = sessions.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("sessionID"))))
    placed = ordered_index(hashed, ["model"], [F.col("_h"), F.col("sessionID")], name="_rank")
    counts = placed.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    test = F.floor((F.col("_n") + 4) / 5)
    validation = F.floor((F.col("_n") - test + 9) / 10)
    split = (F.when(F.col("_rank") <= test, "test").when(F.col("_rank") <= test + validation, "validation")
              .otherwise("train"))
    return placed.join(counts, "model").select("model", "sessionID", split.alias("split"))


def fitted_scalers(train: DataFrame, profiles: dict[int, Profile]) -> list[tuple]:
    """(model, position, name, scaled, mean, scale) of every input, fitted on train vectors in one pass.

    A constant input gets its value as mean and scale 1, so that it scales to
    exactly 0.  Inputs that are not scaled have neither, nor has any input of
    a model without train rows.
    """
    widest = max((p.d for p in profiles.values()), default=0)
    at = [F.get("vector", F.lit(i)) for i in range(widest)]
    stats = [F.struct(F.min(v).alias("low"), F.max(v).alias("high"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("scale"))
             .alias(f"s{i}") for i, v in enumerate(at)]
    found = {r["model"]: r for r in train.groupBy("model").agg(F.count(F.lit(1)).alias("n"), *stats).collect()}
    out = []
    for m, p in sorted(profiles.items()):
        for i, (name, scaled) in enumerate(zip(p.names, p.scaled)):
            s = found[m][f"s{i}"] if scaled and m in found else None
            mean, scale = (None, None) if s is None else (s["low"], 1.0) if s["low"] == s["high"] else (s["mean"], s["scale"])
            out.append((m, i, name, scaled, mean, scale))
    return out


def scaled_vectors(spark: SparkSession, rows: DataFrame, scalers: list[tuple]) -> DataFrame:
    """Scale ``vector`` by the fitted scalers; inputs that are not scaled stay as they are."""
    by_model: dict[int, tuple] = {}
    for m, _, _, scaled, mean, scale in scalers:
        means, scales = by_model.setdefault(m, ([], []))
        means.append(mean if scaled else 0.0)
        scales.append(scale if scaled else 1.0)
    # One row for each detector, so it may go to every task.
    table = spark.createDataFrame([(m, *x) for m, x in by_model.items()],
                                  "model int, _means array<double>, _scales array<double>")
    centred = F.zip_with("vector", "_means", lambda v, mean: v - mean)
    return (rows.join(F.broadcast(table), "model")
                .withColumn("vector", F.zip_with(centred, "_scales", lambda v, scale: v / scale)).drop("_means", "_scales"))
