"""Evaluation summary that stays current while detector verdicts arrive.

Every batch adds the scores that are new to a table, by day of session start,
and merges their moments into those of the batches before.  Replayed scores
(same model, session and command) count once: a batch is compared with stored
scores of its own days alone, so its work doesn't grow with the history, and no
keys are held in memory.

Store layout under ``store``: ``checkpoint``, ``scores/run=<run>-<attempt>/day=<d>``,
``moments/<run>-<attempt>`` and ``progress`` with the folder of every completed
run.  A run becomes visible when it is entered there, so readers always find the
summary of a completed one.  What a broken run left is never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sessionwatch import schemas
from sessionwatch.operators import evaluation as ev
from sessionwatch.streaming.logs import complete_run, completed_runs

KEY = ["model", "sessionID", "command_id"]
STORED_SCHEMA = T.StructType([*(schemas.SCORES[c] for c in ev.SCORE_COLUMNS),
                              T.StructField("run", T.StringType()), T.StructField("day", T.StringType())])


def read_score_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.SCORES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _stored(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    root = os.path.join(store, "scores")
    return spark.read.schema(STORED_SCHEMA).option("basePath", root).parquet(
        *[os.path.join(root, f"run={f}") for f in folders])


def _moments(spark: SparkSession, store: str, runs: dict[int, str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], ev.MOMENTS_SCHEMA)
    return spark.read.schema(ev.MOMENTS_SCHEMA).parquet(os.path.join(store, "moments", runs[max(runs)]))


def current_summary(spark: SparkSession, store: str) -> DataFrame:
    """The scenario summary of all scores up to the last completed run; empty before the first."""
    return ev.summary_of_moments(_moments(spark, store, completed_runs(spark, store)))


def add_scores(scores: DataFrame, run: int, session_map: DataFrame, store: str) -> None:
    """Store the scores that no earlier run has stored, and update the summary; a completed run is left as it is."""
    spark = scores.sparkSession
    runs = completed_runs(spark, store)
    if run in runs:
        return
    # Ids without a start share one folder.
    start = F.to_date(F.try_to_timestamp(F.regexp_extract("sessionID", "[0-9]{8}", 0), F.lit("yyyyMMdd")))
    arrived = scores.select(*ev.SCORE_COLUMNS, F.coalesce(start.cast("string"), F.lit("unknown")).alias("day"))
    days = [r.day for r in arrived.select("day").distinct().collect()]
    known = _stored(spark, store, list(runs.values())).where(F.col("day").isin(days)).select(*KEY)
    folder = f"{run}-{uuid.uuid4().hex}"
    (arrived.dropDuplicates(KEY).join(known, KEY, "left_anti")
            .write.partitionBy("day").parquet(os.path.join(store, "scores", f"run={folder}")))
    labels = ev.session_labels(session_map).select("sessionID", "scenarioType")
    added = ev.scenario_moments(_stored(spark, store, [folder]).join(labels, "sessionID"))
    merged = ev.merged_moments(_moments(spark, store, runs).unionByName(added))
    merged.coalesce(1).write.parquet(os.path.join(store, "moments", folder))
    complete_run(spark, store, run, folder)


def keep_current(scores: DataFrame, session_map: DataFrame, store: str) -> StreamingQuery:
    """Add all scores that have arrived in the stream since the last call, then stop."""
    query = (scores.writeStream.foreachBatch(lambda batch, number: add_scores(batch, number + 1, session_map, store))
                   .option("checkpointLocation", os.path.join(store, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
