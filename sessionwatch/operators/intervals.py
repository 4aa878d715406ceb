"""Confidence intervals of detection metrics, by resampling whole sessions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionwatch.operators.evaluation import confusion_counts, metrics_from_counts
from sessionwatch.session import output_path, ship_package
from sessionwatch.sources.sinks import write_and_reload

METRICS = ("precision", "recall", "f1")
COUNTS = ["tp", "fp", "fn"]
BLOCK_KINDS = 20_000
AT_ONCE = 1 << 22


def resampled_counts(kinds: pd.DataFrame, sizes: list[int], samples: int, seed: int) -> pd.DataFrame:
    """One block's part of every resample: the summed counts of the sessions drawn from it.

    How many draws fall into each block is drawn from ``seed`` and the model
    alone, so all blocks of a model agree on it.
    """
    model, block = int(kinds["model"].iloc[0]), int(kinds["block"].iloc[0])
    kinds = kinds.sort_values(COUNTS)
    total = sum(sizes)
    source = [seed, model & 0xFFFFFFFF]
    drawn = np.random.default_rng(source).multinomial(total, np.array(sizes) / total, size=samples)[:, block]
    rng = np.random.default_rng([*source, block + 1])
    share = kinds["sessions"].to_numpy() / kinds["sessions"].sum()
    counts = kinds[COUNTS].to_numpy(dtype=np.int64)
    step = max(1, AT_ONCE // len(kinds))
    sums = np.vstack([rng.multinomial(drawn[i:i + step], share) @ counts for i in range(0, samples, step)])
    return pd.DataFrame({"model": model, "sample": np.arange(samples), **dict(zip(COUNTS, sums.T))})


def metric_intervals(labelled: DataFrame, samples: int = 4000, seed: int = 7, block_kinds: int = BLOCK_KINDS) -> DataFrame:
    """Precision, recall and F1 of each model with the middle 95% of their resampled values.

    A resample draws as many sessions as the model has, with replacement, each
    with all of its commands.  Only a session's counts of true and false
    positives and misses matter, so sessions with equal counts are drawn as
    one kind.  Kinds are hashed into blocks of about ``block_kinds``, one task
    each.  The driver sees the number of sessions in each block.
    """
    sessions = confusion_counts(labelled, ("model", "sessionID"))
    kinds = sessions.groupBy("model", *COUNTS).agg(F.count(F.lit(1)).alias("sessions"))
    spark = labelled.sparkSession
    ship_package(spark)
    kinds = write_and_reload(spark, kinds, output_path(spark, "session_kinds"))
    blocks = kinds.count() // block_kinds + 1
    kinds = kinds.withColumn("block", F.pmod(F.xxhash64(*COUNTS), F.lit(blocks)).cast("int"))
    sizes: dict[int, list[int]] = {}
    for r in kinds.groupBy("model", "block").agg(F.sum("sessions").alias("n")).collect():
        sizes.setdefault(r["model"], [0] * blocks)[r["block"]] = r["n"]

    def resample(rows: pd.DataFrame) -> pd.DataFrame:
        return resampled_counts(rows, sizes[int(rows["model"].iloc[0])], samples, seed)

    drawn = (kinds.groupBy("model", "block").applyInPandas(resample, "model int, sample int, tp long, fp long, fn long")
                  .groupBy("model", "sample").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    value_at = lambda share, m: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {m})")
    ends = metrics_from_counts(drawn).groupBy("model").agg(
        *[value_at(share, m).alias(f"{m}_{end}") for m in METRICS for end, share in (("low", 0.025), ("high", 0.975))])
    whole = metrics_from_counts(kinds.groupBy("model").agg(
        F.sum("sessions").alias("sessions"), *[F.sum(F.col(c) * F.col("sessions")).alias(c) for c in COUNTS]))
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col("sessions"), F.col(m).alias("value"),
                              F.col(f"{m}_low").alias("low"), F.col(f"{m}_high").alias("high")) for m in METRICS])
    return whole.join(ends, "model").select("model", F.inline(rows))
