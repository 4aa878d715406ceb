"""Keep telemetry current while client and server logs grow.

Each run takes the files that arrived since the last one, as the stream's
checkpoint remembers them.  Lines that are delivered again under another file
name are recognised by log file and line number; only stored lines of the same
log files are read for that.

Store layout under ``store``: ``checkpoint``, ``runs/<run>-<attempt>/bucket=<b>``
with the lines that a run added, and ``progress`` with the folder of every
completed run.  A run becomes visible when its folder is entered there.  What a
run left that broke off is never read, and the next one does its work again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionwatch import schemas
from sessionwatch.session import path_exists
from sessionwatch.sources.logs import VALID_COLUMNS, parse_log_lines, quarantine, typed_rows

BUCKETS = 64
PROGRESS_SCHEMA = "run int, folder string"
TELEMETRY_TYPES = {f.name: f.dataType for f in schemas.TELEMETRY.fields} | {"point": T.IntegerType()}
LINE_SCHEMA = T.StructType([*(T.StructField(c, TELEMETRY_TYPES[c]) for c in VALID_COLUMNS),
                            T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
                            T.StructField("run", T.IntegerType()), T.StructField("bucket", T.IntegerType())])


def completed_runs(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder of each completed run."""
    path = os.path.join(store, "progress")
    if not path_exists(spark, path):
        return {}
    return {r.run: r.folder for r in spark.read.schema(PROGRESS_SCHEMA).parquet(path).collect()}


def complete_run(spark: SparkSession, store: str, run: int, folder: str) -> None:
    """Make what a run wrote visible, by one new file."""
    (spark.createDataFrame([(run, folder)], PROGRESS_SCHEMA).coalesce(1)
          .write.mode("append").parquet(os.path.join(store, "progress")))


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """Valid and invalid lines of all completed runs."""
    folders = completed_runs(spark, store).values()
    if not folders:
        return spark.createDataFrame([], LINE_SCHEMA)
    # Without a common base path each folder is a table root, and its buckets are partitions.
    parts = [spark.read.schema(LINE_SCHEMA).parquet(os.path.join(store, "runs", f)) for f in folders]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingested_telemetry(spark: SparkSession, store: str) -> DataFrame:
    """Typed telemetry rows, one for each valid line, with the run that added it."""
    return stored_lines(spark, store).where("reason is null").select(*VALID_COLUMNS, "run")


def ingested_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Lines that failed a check, once each, with the first check that they failed."""
    return stored_lines(spark, store).where("reason is not null").select("log_file", "line_no", "line", "reason", "run")


def add_lines(lines: DataFrame, run: int, store: str) -> None:
    """Parse ``lines`` and store those that no earlier run has stored; a completed run is left as it is."""
    spark = lines.sparkSession
    if run in completed_runs(spark, store):
        return
    bucket = F.pmod(F.xxhash64("log_file"), F.lit(BUCKETS)).cast("int")
    touched = [r.bucket for r in lines.select(bucket.alias("bucket")).distinct().collect()]
    known = stored_lines(spark, store).where(F.col("bucket").isin(touched)).select("log_file", "line_no")
    folder = f"{run}-{uuid.uuid4().hex}"
    # Parsed once, for valid and invalid lines.
    parsed = parse_log_lines(lines.join(known, ["log_file", "line_no"], "left_anti")).persist()
    try:
        new = typed_rows(parsed).unionByName(quarantine(parsed).dropDuplicates(["log_file", "line_no"]), allowMissingColumns=True)
        new = new.withColumn("run", F.lit(run)).withColumn("bucket", bucket).select(*LINE_SCHEMA.fieldNames())
        new.write.partitionBy("bucket").parquet(os.path.join(store, "runs", folder))
    finally:
        parsed.unpersist()
    complete_run(spark, store, run, folder)


def ingest_new_logs(spark: SparkSession, landing: str, store: str) -> None:
    """Read the Parquet files of log lines that are new in ``landing``, then stop.

    Runs are numbered from 1; one without new files has no number.
    """
    lines = spark.readStream.schema(schemas.LOG_LINES).parquet(landing)
    query = (lines.writeStream.foreachBatch(lambda batch, number: add_lines(batch, number + 1, store))
                  .option("checkpointLocation", os.path.join(store, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
